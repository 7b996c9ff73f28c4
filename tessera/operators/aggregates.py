"""Grouped, conditional and multi-level aggregation.

Every aggregate here is declarative, so Spark combines partial results on
the map side before the shuffle: a hot key costs one row per task, not one
row per input row.
"""
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_where(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``condition`` is true (NULL if none)."""
    return F.sum(F.when(condition, value))


def sum_or_zero(value: Column) -> Column:
    """Sum that is 0 instead of NULL when there is nothing to add."""
    return F.coalesce(F.sum(value), F.lit(0).cast("bigint"))


def rollup_with_level(df: DataFrame, keys: Sequence[str], *aggs: Column, level: str = "level") -> DataFrame:
    """``rollup`` that labels each row with how many trailing keys were
    rolled up: 0 for full detail, ``len(keys)`` for the grand total. The
    label tells a subtotal from a detail row whose key is NULL."""
    rolled = df.rollup(*keys).agg(*aggs, F.grouping_id().alias("_gid"))
    # grouping_id sets one bit per rolled-up key; rollup only rolls up a suffix.
    level_col = F.lit(0)
    for i in range(len(keys)):
        level_col = level_col + F.col("_gid").bitwiseAND(1 << i).cast("boolean").cast("int")
    return rolled.withColumn(level, level_col.cast("int")).drop("_gid")


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    category: Column,
    value: Column,
    categories: Sequence[str],
    other: str | None = "other",
) -> DataFrame:
    """One row per key with a column summing ``value`` for each listed
    category, plus ``other`` for everything else (NULL categories included).
    Sums over no values are 0. The categories are fixed, so this is one pass
    with conditional sums rather than a pivot that first scans for values."""
    cols = [sum_or_zero(F.when(category == c, value)).alias(c) for c in categories]
    if other:
        in_list = category.isin(list(categories))
        cols.append(sum_or_zero(F.when(~in_list | category.isNull(), value)).alias(other))
    return df.groupBy(*keys).agg(*cols)
