"""Tab-separated integer files.

Each line is split on every tab. Empty pieces are skipped; any other piece
must be an integer, possibly padded with spaces (``' 28'`` is 28).
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_column

# \z, unlike $, does not match before a final line break.
_INTEGER = r"^[+-]?[0-9]+\z"


def tab_fields(line: "Column | str") -> Column:
    """Array of the tab-separated pieces of a line, empty pieces kept."""
    return F.split(as_column(line), "\t", -1)


def is_integer_token(piece: "Column | str") -> Column:
    """True when the piece, trimmed of spaces, is an integer."""
    return F.trim(as_column(piece)).rlike(_INTEGER)


def integer_token(piece: "Column | str") -> Column:
    """The piece as a bigint, NULL when it is not an integer or overflows."""
    c = as_column(piece)
    return F.when(is_integer_token(c), F.trim(c).try_cast("bigint"))
