"""Fixed-width clock and duration strings.

Durations are logged as ``HH:MM:SS.fffffff`` and clock times as ``HH:MM:SS``.
Hours, minutes and seconds are read from characters 1-2, 4-5 and 7-8; the
separators and any fraction are ignored and no range check is applied, so
``25:61:00`` is 93660 seconds. A slice that is not an integer (``1:02:03``,
``0x``, an empty string) makes the part NULL, and a NULL part makes the total
NULL. ``try_cast`` keeps this NULL-on-error behaviour under ANSI mode too.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_column


def _two_digits(text: Column, position: int) -> Column:
    return F.substring(text, position, 2).try_cast("int")


def duration_parts(text: "Column | str") -> tuple[Column, Column, Column]:
    """Hours, minutes and seconds of a fixed-width duration, each an int or NULL."""
    c = as_column(text)
    return _two_digits(c, 1), _two_digits(c, 4), _two_digits(c, 7)


def duration_seconds(text: "Column | str") -> Column:
    """``3600*h + 60*m + s`` of a fixed-width duration, NULL if any part is bad."""
    hours, minutes, seconds = duration_parts(text)
    return hours * 3600 + minutes * 60 + seconds


def clock_seconds(text: "Column | str") -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` clock time (no range check)."""
    return duration_seconds(text)
