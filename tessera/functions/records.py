"""Raw delimited records.

Airport exports are comma-separated with double-quoted strings that may hold
commas. A comma separates fields only outside quotes, and the quotes stay in
the fields. The split appends a comma and extracts every
``((?:[^,"]++|"[^"]*+")*+),`` match: possessive quantifiers keep it linear
on very wide lines. Lines with an odd number of quotes are malformed; callers
reject them with :func:`has_balanced_quotes`.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_column

_QUOTED_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'


def quoted_fields(line: "Column | str") -> Column:
    """Array of the fields of a comma-separated line, quotes kept."""
    return F.regexp_extract_all(
        F.concat(as_column(line), F.lit(",")), F.lit(_QUOTED_FIELD), 1
    )


def has_balanced_quotes(line: "Column | str") -> Column:
    """True when the line holds an even number of double quotes."""
    c = as_column(line)
    quotes = F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))
    return quotes % 2 == 0


def strip_quotes(field: "Column | str") -> Column:
    """Remove one pair of surrounding double quotes, if present."""
    c = as_column(field)
    wrapped = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(wrapped, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def first_field(line: "Column | str", separator: str = "\t") -> Column:
    """Text before the first separator, or the whole line if there is none."""
    return F.substring_index(as_column(line), separator, 1)
