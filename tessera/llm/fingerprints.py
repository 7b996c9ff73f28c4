"""Document fingerprints of closed syncmers, with SQL functions only.

A text is read as pieces: its words, long ones cut every ``PIECE`` code
points. Of all runs of ``k`` pieces, those are kept whose smallest inner run
of ``s`` pieces (by hash) lies at either end. Whether a run is kept depends
on nothing outside it, so texts that share a passage keep the same anchors in
it wherever it stands, and an edit changes only the anchors that touch it.

In a short text an edit may touch every such run, so it also keeps runs of
code points, found in the same way.
"""
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.expressions import let, positions
from tessera.sources.storage import scratch_dir

PIECE = 12
_PIECES = rf"[^\x20\x09-\x0D]{{1,{PIECE}}}"


# Texts of fewer code points than the first number also keep runs of ``k``
# code points by inner runs of ``s``. Two thirds of a longer text hold a
# syncmer of the next larger kind.
_SHORT = ((400, 8, 4), (24, 2, 1))


def syncmers(codes: Column, k: int, s: int) -> Column:
    """The closed syncmers of an array of hashes as ``array<struct<at, code>>``:
    the index of the first, and a 32-bit hash of all ``k``."""
    width = k - s + 1

    def closed(inner: Column) -> Column:
        def at_an_end(i: Column) -> Column:
            low = F.array_min(F.slice(inner, i, width))
            return (F.element_at(inner, i) == low) | (F.element_at(inner, i + width - 1) == low)

        found = F.filter(positions(F.lit(1), F.size(codes) - k + 1), at_an_end)
        return F.transform(found, lambda i: F.struct((i - 1).alias("at"), F.hash(F.slice(codes, i, k)).alias("code")))

    return let(F.transform(positions(F.lit(1), F.size(codes) - s + 1), lambda i: F.xxhash64(F.slice(codes, i, s))), closed)


def anchors(text: Column, k: int = 10, s: int = 2) -> Column:
    """The closed syncmers of a text's pieces, and those of its code points if
    it is short. A text without any has one anchor: the hash of all pieces."""
    text = F.coalesce(text, F.lit(""))
    hashes = lambda pattern: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.xxhash64(x))
    none = F.array().cast("array<struct<at:int,code:int>>")
    below = lambda n, found: F.when(F.char_length(text) < n, found).otherwise(none)

    def of(codes: Column) -> Column:
        short = let(hashes("(?s)."), lambda points: F.concat(*(below(n, syncmers(points, *size)) for n, *size in _SHORT)))
        whole = F.array(F.struct(F.lit(0).alias("at"), F.hash(codes).alias("code")))
        found = F.concat(syncmers(codes, k, s), below(_SHORT[0][0], short))
        return let(found, lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    return let(hashes(_PIECES), of)


def fingerprint(found: Column) -> Column:
    """Anchors as text: eight hex digits for each different one, in order."""
    codes = F.array_distinct(found["code"])
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(one: Column, two: Column) -> Column:
    """The share of two texts' different anchors that both have."""
    shared = F.size(F.array_intersect(one["code"], two["code"]))
    return shared / (F.size(F.array_distinct(one["code"])) + F.size(F.array_distinct(two["code"])) - shared)


def next_ids(docs: DataFrame) -> DataFrame:
    """Each different ``doc_id`` with the next smaller one as ``next_id``; the
    smallest is followed by the largest."""
    spark = docs.sparkSession
    path = scratch_dir(spark, "order")
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    files = 1 + ids.count() // (1 << 16)
    ids.repartitionByRange(files, F.desc("doc_id")).withColumn("part", F.spark_partition_id()).write.parquet(path)
    ids = spark.read.parquet(path)
    # One row for each 65,536 ids.
    parts = ids.groupBy("part").agg(F.max("doc_id").alias("top"))
    order, all_parts = Window.orderBy("part"), Window.partitionBy(F.lit(0))
    parts = parts.select("part", F.coalesce(F.lead("top").over(order), F.max("top").over(all_parts)).alias("carry"))
    within = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return ids.join(parts, "part").select("doc_id", F.coalesce(F.lead("doc_id").over(within), "carry").alias("next_id"))


def edited_fingerprints(docs: DataFrame, k: int = 10, s: int = 2) -> DataFrame:
    """Fingerprint every text and an edited version of it.

    The edit replaces the last third of the text's code points (rounded down)
    by as many from the start of the next document in descending ``doc_id``
    order; after the smallest comes the largest. Returns, for each row of
    ``docs``, ``doc_id``, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the first to the second
    (``near_edited``) and to the next document's (``near_next``).

    A NULL text is empty; all empty texts have the same fingerprint. Of rows
    that share a ``doc_id``, the least text follows others. A row with a NULL
    ``doc_id`` is followed by an empty text and follows none. Other columns
    are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    links = next_ids(texts)
    sized = texts.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("longest"))
    wanted = links.join(sized, "doc_id").select(F.col("doc_id").alias("before"), "next_id", F.floor(F.col("longest") / 3).cast("int").alias("need"))
    # Both joins below read one shuffle of the texts. For that they need the
    # same key, which is never NULL; rows without an id are spread.
    texts = texts.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    # What a document lends to the one before it: its start, and its anchors.
    lent = F.struct(F.expr("substring(text, 1, need)").alias("head"), anchors(F.col("text"), k, s).alias("anchors"))
    heads = texts.join(wanted, F.col("key") == F.col("next_id")).select("before", F.when(F.col("doc_id").isNotNull(), lent).alias("next"))
    heads = heads.groupBy(F.col("before").alias("key")).agg(F.min("next").alias("following"))
    following = F.when(F.col("doc_id").isNotNull(), F.col("following"))
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring(F.coalesce(following["head"], F.lit("")), F.lit(1), cut))
    nothing = anchors(F.lit(""), k, s)
    return (
        texts.join(heads, "key", "left")
        .select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), anchors(F.col("text"), k, s).alias("own"), F.coalesce(following["anchors"], nothing).alias("following"))
        .select("*", anchors(F.col("edited"), k, s).alias("changed"))
        .select(
            "doc_id",
            "n_chars",
            "edited",
            fingerprint(F.col("own")).alias("fingerprint"),
            fingerprint(F.col("changed")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )
