"""Ordered sequences within groups: sessions, successor gaps, runs and
overlapping intervals, all as window functions over shuffled partitions."""
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import epoch_seconds_ntz
from tessera.sources.storage import checkpoint_root


def sessions(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Split each key's events into sessions that end after more than
    ``gap_seconds`` without an event. Returns ``key, session_start,
    session_end, events``.

    A key with a huge share of the events is not ranked in one task: events
    are first sessionised within (key, time bucket), which spreads a hot key
    over its buckets, and the much smaller set of per-bucket sessions is then
    stitched per key, merging neighbours closer than the gap.
    """
    t = epoch_seconds_ntz(ts)
    events = df.select(key, ts, tiebreak).withColumn("_t", t).withColumn(
        "_bucket", F.floor(F.col("_t") / bucket_seconds)
    )
    w1 = Window.partitionBy(key, "_bucket").orderBy("_t", tiebreak)
    local = (
        events.withColumn("_prev", F.lag("_t").over(w1))
        .withColumn("_new", (F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_seconds)).cast("int"))
        .withColumn("_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_bucket", "_sid")
        .agg(
            F.min("_t").alias("_s"),
            F.max("_t").alias("_e"),
            F.min(ts).alias("session_start"),
            F.max(ts).alias("session_end"),
            F.count("*").alias("events"),
        )
    )
    w2 = Window.partitionBy(key).orderBy("_s", "_bucket")
    return (
        local.withColumn("_prev_e", F.lag("_e").over(w2))
        .withColumn("_new", (F.col("_prev_e").isNull() | (F.col("_s") - F.col("_prev_e") > gap_seconds)).cast("int"))
        .withColumn("_gsid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_gsid")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("_gsid")
    )


def run_starts(
    df: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str], flag: str
) -> DataFrame:
    """Add ``run_start``: 1 where ``flag`` is true and the previous row of the
    group (in ``order``) is not, i.e. the first row of each maximal run.
    ``bucket`` splits groups as in :func:`bucketed_neighbour`."""
    with_prev = bucketed_neighbour(df, groups, bucket, order, [flag], direction="prev")
    prev = F.coalesce(F.col(f"prev_{flag}"), F.lit(False))
    return with_prev.withColumn("run_start", (F.col(flag) & ~prev).cast("int")).drop(f"prev_{flag}")


def overlapping_pair_counts(df: DataFrame, groups: Sequence[str], start: str, end: str) -> DataFrame:
    """Per group, the number of intervals and of unordered pairs of intervals
    ``[start, end)`` that intersect. ``end`` must be greater than ``start``.

    Starts and ends are first counted per instant, so a group has no more
    rows than it has different instants, however many intervals it holds. A
    running sum then tells how many intervals are open: ``n`` that start
    while ``o`` are open add ``n * o`` pairs, and ``n * (n - 1) / 2`` among
    themselves. Those that end at an instant are closed before others start,
    because touching intervals do not overlap. An interval without a start or
    end is counted but overlaps nothing.
    """
    placed = F.col(start).isNotNull() & F.col(end).isNotNull()
    known, none = placed.cast("bigint"), F.lit(0).cast("bigint")

    def event(at: str, entries: Column, begun: Column, ended: Column) -> Column:
        instant = F.when(placed, F.col(at).cast("bigint"))
        return F.struct(instant.alias("_at"), entries.alias("_n"), begun.alias("_begun"), ended.alias("_ended"))

    both = F.array(event(start, F.lit(1).cast("bigint"), known, none), event(end, none, none, known))
    instants = df.select(*groups, F.inline(both)).groupBy(*groups, "_at").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_begun", "_ended")]
    )
    earlier = Window.partitionBy(*groups).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("_begun") - F.col("_ended")).over(earlier), none)
    begun = F.col("_begun")
    pairs = begun * (F.col("_before") - F.col("_ended")) + F.floor(begun * (begun - 1) / 2)
    return instants.withColumn("_before", before).groupBy(*groups).agg(
        F.sum("_n").alias("entries"), F.sum(pairs).cast("bigint").alias("overlapping_pairs")
    )


def bucketed_prefix_sum(
    df: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str], value: str, out: str
) -> DataFrame:
    """Running sum of ``value`` over each group in ``order`` (the current row
    included), computed without ranking a whole group in one task.

    ``bucket`` must never decrease along ``order`` within a group, and
    ``order`` must be a total order. Sums run within (group, bucket); each
    bucket then adds the total of the group's earlier buckets. The bucket
    totals are read off the last row of each bucket in the same windowed
    pass, giving a per-bucket table far smaller than the data.
    """
    keys = [*groups, bucket]
    w = Window.partitionBy(*keys).orderBy(*order)
    # The rows feed both the per-bucket sums and the per-bucket totals;
    # checkpointing them once spares recomputing their whole lineage.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    local = (
        df.withColumn("_local", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    )
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.where("_last")
        .select(*keys, F.col("_local").alias("_bucket_total"))
        .withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)))
        .drop("_bucket_total")
    )
    return (
        local.join(offsets, keys)
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_local", "_offset", "_last")
    )


def bucketed_neighbour(
    df: DataFrame,
    groups: Sequence[str],
    bucket: str,
    order: Sequence[str],
    cols: Sequence[str],
    direction: str = "next",
) -> DataFrame:
    """Add ``next_<c>`` (or ``prev_<c>``) for each column: its value on the
    following (preceding) row of the group in ``order``, NULL at the end.

    ``bucket`` must never decrease along ``order`` within a group, and
    ``order`` must be a total order. Neighbours are found within
    (group, bucket). A bucket's last (first) row takes the first (last) row
    of the group's next (previous) non-empty bucket; those edge rows are
    picked out in the same windowed pass and passed along a per-bucket
    table, so no whole group is ranked in one task.
    """
    forward = direction == "next"
    prefix = "next_" if forward else "prev_"
    keys = [*groups, bucket]
    w = Window.partitionBy(*keys).orderBy(*order)
    shift, other = (F.lead, F.lag) if forward else (F.lag, F.lead)
    # The rows feed both the in-bucket neighbours and the per-bucket edges;
    # checkpointing them once spares recomputing their whole lineage.
    checkpoint_root(df.sparkSession)
    out = df.checkpoint()
    for c in cols:
        out = out.withColumn(f"_{prefix}{c}", shift(c).over(w))
    out = out.withColumn("_has", shift(F.lit(1)).over(w).isNotNull()).withColumn(
        "_edge", other(F.lit(1)).over(w).isNull()
    )
    across = Window.partitionBy(*groups).orderBy(bucket)
    carry = (
        out.where("_edge")
        .select(*keys, F.struct(*[F.col(c).alias(c) for c in cols]).alias("_row"))
        .withColumn("_carry", shift("_row").over(across))
        .drop("_row")
    )
    joined = out.join(carry, keys)
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_has"), F.col(f"_{prefix}{c}")).otherwise(F.col("_carry")[c])
        ).drop(f"_{prefix}{c}")
    return joined.drop("_has", "_edge", "_carry")
