"""Mix sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight, but
gives at most ``max_epochs`` times its own size; what a capped source leaves
over goes to the others by weight. Within a source, documents are taken in
whole repetitions, and the rest of the target in one more, partial pass over
the documents in a seeded order.
"""
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"

# The seeded order of a source is cut into ranges, of about this many rows of
# the whole table, so that no source is ordered in one task.
RANGE_ROWS = 1 << 12


def word_count(text: str) -> Column:
    """How many words a text has; none if it is NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """``target`` for each row of ``source`` and ``source_size``.

    Sources in code-point order, NULL last, weigh ``weights``, repeating, and
    share ``share`` times the total size. With the sources ordered by how soon
    they reach their cap, a source is capped as long as the level that would
    serve it and all later ones exceeds its own.
    """
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*(F.lit(float(x)) for x in weights))
    rank = F.row_number().over(everything.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8")))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = everything.orderBy("reach", F.col("source").isNull(), F.encode("source", "UTF-8"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", F.element_at(cycle, ((rank - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", cap)
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") < F.col("reach"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 42,
    whole: bool = False,
) -> DataFrame:
    """How much of each document a mix takes.

    Returns, for each row of ``docs``, ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, ``target`` (the words its source should give) and
    ``taken``: the words the mix takes, repetitions counted. Every source's
    taken words add up to its target, rounded: the last document of the
    partial pass is taken in part. With ``whole``, it is taken or left as a
    whole, whichever is nearer, and ``taken`` is a multiple of ``size``.

    The seed and the document alone decide the order, so reruns agree. A NULL
    source is a source of its own, ranked last. A NULL or empty text has size
    0 and is never taken. Rows that repeat a ``doc_id`` are taken in turn.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    lot = F.xxhash64(F.lit(seed), "doc_id", "text")
    path = scratch_dir(spark, "sizes")
    docs.select("doc_id", "source", word_count("text").alias("size"), lot.alias("lot")).write.parquet(path)
    sized = spark.read.parquet(path)
    sized = sized.withColumn("range", F.pmod("lot", F.lit(1 + sized.count() // RANGE_ROWS)))

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, max_epochs)
    targets = targets.withColumn("rounds", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).withColumn(
        "rest", F.round("target").cast("bigint") - F.col("rounds") * F.col("source_size")
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    placed = (
        ranges.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "range", "range_start", "source_size", "target", "rounds", "rest")
    )
    within = Window.partitionBy("d.source", "d.range").orderBy("lot", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start")))
    if whole:
        part = F.when(part * 2 >= F.col("size"), F.col("size")).otherwise(0)
    return (
        sized.alias("d")
        .join(placed.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")))
        .withColumn("start", start)
        .select(
            "doc_id",
            F.col("d.source").alias("source"),
            "size",
            "source_size",
            "target",
            (F.col("rounds") * F.col("size") + part).cast("bigint").alias("taken"),
        )
    )
