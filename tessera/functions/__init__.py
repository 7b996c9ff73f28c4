"""Column expressions used by the operators and jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
from tessera.functions.durations import clock_seconds, duration_parts, duration_seconds
from tessera.functions.numbers import integer_token, is_integer_token, tab_fields
from tessera.functions.ratios import safe_ratio
from tessera.functions.records import (
    first_field,
    has_balanced_quotes,
    quoted_fields,
    strip_quotes,
)
from tessera.functions.text import (
    LETTERS,
    LETTERS_AND_APOSTROPHE,
    leading_run,
    split_tokens,
    words,
)
from tessera.functions.geo import EARTH_RADIUS_KM, haversine_km
from tessera.functions.times import epoch_seconds_ntz, epoch_to_ntz, truncate_ntz

__all__ = [
    "EARTH_RADIUS_KM",
    "LETTERS",
    "LETTERS_AND_APOSTROPHE",
    "clock_seconds",
    "duration_parts",
    "duration_seconds",
    "epoch_seconds_ntz",
    "epoch_to_ntz",
    "first_field",
    "has_balanced_quotes",
    "haversine_km",
    "integer_token",
    "is_integer_token",
    "leading_run",
    "quoted_fields",
    "safe_ratio",
    "split_tokens",
    "strip_quotes",
    "tab_fields",
    "truncate_ntz",
    "words",
]
