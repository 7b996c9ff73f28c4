"""Joins against dimension tables.

A dimension is broadcast only after a row count proves it small; otherwise
the join is left to Spark (sort-merge, with AQE free to switch strategy or
split skewed partitions at run time). Broadcasting a proven-small dimension
also keeps a hot fact key from landing in one shuffle partition.
"""
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim``.

    The check counts at most ``max_rows + 1`` rows of the dimension, which
    is cheap next to a fact-table scan.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(dim) if small else dim


def bounded_broadcasts(*dims: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several dimensions, proving all their
    sizes in one Spark job."""
    probes = [d.limit(max_rows + 1).select(F.lit(i).alias("_dim")) for i, d in enumerate(dims)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    # At most one row per dimension.
    sizes = {r["_dim"]: r["n"] for r in union.groupBy("_dim").agg(F.count("*").alias("n")).collect()}
    return [F.broadcast(d) if sizes.get(i, 0) <= max_rows else d for i, d in enumerate(dims)]
