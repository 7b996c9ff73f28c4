"""Sorts and top-k.

``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k and a merge, with no full sort. ``top_k_per_group`` ranks within
groups without sending a whole group to one task.
"""
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k rows in the given order; give tie-breakers for a
    repeatable result."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
    spread: int = 32,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with a ``rank`` column.

    ``order`` must be a total order within a group (end with unique columns).
    Rows are first spread over ``spread`` sub-groups by a hash of their
    non-group columns and the top k of each sub-group kept, so a hot group is ranked by
    many tasks; the global top k of a group is always among those survivors,
    which leaves at most ``spread * k`` rows per group for the final ranking.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns if c not in groups]), F.lit(spread))
    local = Window.partitionBy(*groups, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_salt", "_local")
    )
    final = Window.partitionBy(*groups).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
