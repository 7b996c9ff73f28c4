"""Word tokenising.

A line is split on every single space character (tabs are not separators and
empty pieces are kept). Each piece is lower-cased and reduced to its leading
run of allowed characters; pieces whose run is empty are dropped. So
``well-known`` gives ``well``, ``café`` gives ``caf`` and ``"Quoted`` gives
nothing. With :data:`LETTERS_AND_APOSTROPHE`, ``don't`` and ``'tis`` survive.
"""
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_column

# Character classes for the leading run of a word.
LETTERS = "a-z"
LETTERS_AND_APOSTROPHE = "a-z'"


def split_tokens(text: "Column | str", separator: str = " ") -> Column:
    """Split on a literal separator, keeping empty pieces."""
    return F.split(as_column(text), re.escape(separator), -1)


def leading_run(piece: "Column | str", letters: str = LETTERS) -> Column:
    """The leading run of ``[letters]`` of the lower-cased piece ('' if none)."""
    return F.regexp_extract(F.lower(as_column(piece)), f"^[{letters}]*", 0)


def words(text: "Column | str", letters: str = LETTERS) -> Column:
    """Array of the non-empty words of a line, in order.

    Equivalent to splitting on single spaces, taking :func:`leading_run` of
    each piece and dropping empty results, but done as one regex pass: a word
    is a maximal run of ``[letters]`` that starts the line or follows a space.
    """
    pattern = f"(?<![^ ])[{letters}]+"
    return F.regexp_extract_all(F.lower(as_column(text)), F.lit(pattern), 0)
