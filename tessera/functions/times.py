"""Wall-clock timestamps (``timestamp_ntz``) handled without the session
time zone: all arithmetic goes through whole seconds since 1970-01-01."""
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_column


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds_ntz(ts: "Column | str") -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock value."""
    return F.timestamp_diff("SECOND", _epoch(), as_column(ts))


def epoch_to_ntz(seconds: "Column | str") -> Column:
    """Seconds since 1970-01-01 as a wall-clock value (UTC reading of the epoch)."""
    return F.timestamp_add("SECOND", as_column(seconds), _epoch())


def truncate_ntz(ts: "Column | str", unit_seconds: int) -> Column:
    """A wall-clock value truncated to a multiple of ``unit_seconds`` (3600
    gives the start of its hour), still a ``timestamp_ntz``."""
    s = epoch_seconds_ntz(ts)
    return epoch_to_ntz(F.floor(s / unit_seconds) * unit_seconds)
