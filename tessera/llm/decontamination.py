"""Find benchmark questions in documents, also re-parameterised ones.

Texts become templates: numbers, names and units turn into typed
placeholders. Windows of template words are joined by hash. A question that
was given new numbers and names still has the same templates, and swaps each
of its values for the same new one throughout; text that merely looks alike does
not. As names show by their capital only, windows that take them as plain words
are joined too, which finds copies in any case. SQL functions only.
"""
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.expressions import let, positions
from tessera.operators.joins import bounded_broadcast
from tessera.sources.storage import scratch_dir

# Numbers, or runs of letters and marks.
_TOKENS = r"\d+(?:[.,]\d+)*|[\p{L}\p{M}]+"
# A name is a word that starts with a capital and goes on in lower case.
_NAME = r"^\p{Lu}\p{Ll}"
NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = (
    "cm", "days", "dollars", "euros", "feet", "ft", "grams", "hours", "inches", "kg", "km", "lb", "litres", "liters",
    "meters", "metres", "miles", "minutes", "ml", "mm", "mph", "oz", "pounds", "seconds", "weeks", "years",
)


def tokens(text: Column) -> Column:
    """The numbers and words of a text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKENS), F.lit(0))


def plain_template(words: Column) -> Column:
    """The hashes of words in lower case, with one and the same for all
    numbers and for all units."""

    def code(x: Column) -> Column:
        # Of all words, only numbers sort before a colon.
        low = F.lower(x)
        return F.when(x < ":", F.xxhash64(F.lit(NUMBER))).when(low.isin(*UNITS), F.xxhash64(F.lit(UNIT))).otherwise(F.xxhash64(low))

    return F.transform(words, code)


def template(words: Column, plain: Column) -> Column:
    """``plain``, the plain template of ``words``, with one and the same hash
    for all names."""
    return F.zip_with(words, plain, lambda x, code: F.when(x.rlike(_NAME), F.xxhash64(F.lit(NAME))).otherwise(code))


def is_slot(code: Column) -> Column:
    """Whether a template's hash stands for a name, number or unit."""
    return code.isin(*(F.xxhash64(F.lit(x)) for x in (NAME, NUMBER, UNIT)))


def template_windows(text: Column, size: int) -> Column:
    """``array<struct<at, codes>>``: the hashes of every ``size`` words of a
    text in its template and its plain template, by the index of the first
    word. A window without names has one hash."""

    def of(plain: Column, named: Column) -> Column:
        code = lambda codes, i: F.xxhash64(F.slice(codes, i, size))
        return F.transform(
            positions(F.lit(1), F.size(plain) - size + 1),
            lambda i: F.struct((i - 1).alias("at"), F.array_distinct(F.array(code(named, i), code(plain, i))).alias("codes")),
        )

    return let(tokens(text), lambda words: let(plain_template(words), lambda plain: let(template(words, plain), lambda named: of(plain, named))))


def find_benchmark_texts(
    docs: DataFrame, benchmark: DataFrame, size: int = 8, least_share: float = 0.5, least_consistent: float = 0.8
) -> DataFrame:
    """Documents that hold a benchmark item, with or without its own values.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per document
    and item it holds: ``doc_id``, ``item_id``, ``share`` (of the item's
    template windows found), ``consistent`` (the share of the item's numbers,
    names and units that are always swapped for the same value) and
    ``changed`` (whether any value differs, apart from its case). They
    describe the fullest occurrence, if possible one without changes.

    An occurrence is judged by itself, so a document may hold an item several
    times with different values. An item whose parts are scattered over a
    document is found if all of them agree.

    An item shorter than a window cannot be found. NULL texts hold nothing.
    Each row is searched by itself; rows that share a ``doc_id`` are reported
    together, and rows without one are not searched. Other columns are ignored.
    """
    # Places in one text say nothing about another under the same id.
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    docs = docs.where("doc_id is not null").select(row.alias("doc_id"), "text")
    asked = benchmark.where("item_id is not null").select("item_id", tokens(F.col("text")).alias("words"))
    asked = asked.withColumn("plain", plain_template(F.col("words")))
    kind = lambda named, codes: F.struct(F.lit(named).alias("named"), codes.alias("codes"))
    kinds = F.explode(F.array(kind(True, template(F.col("words"), F.col("plain"))), kind(False, F.col("plain"))))
    lower = lambda words: F.transform(words, F.lower)
    asked = asked.select("item_id", lower(F.col("words")).alias("asked"), kinds.alias("kind")).select(
        "item_id", "asked", "kind.named", "kind.codes", F.transform("kind.codes", is_slot).alias("swaps")
    )
    items = asked.select("item_id", "named", "codes", "swaps", F.explode(positions(F.lit(0), F.size("codes") - size)).alias("item_at"))
    part = lambda name: F.slice(name, F.col("item_at") + 1, size)
    # A window of which more than half are placeholders says too little.
    items = items.where(F.size(F.filter(part("swaps"), lambda x: x)) * 2 <= size)
    items = items.select("item_id", "named", "item_at", F.xxhash64(part("codes")).alias("code"))
    totals = items.groupBy("item_id", "named").agg(F.countDistinct("code").alias("windows"))
    found = docs.select("doc_id", F.explode(template_windows(F.col("text"), size)).alias("w"))
    found = found.select("doc_id", F.col("w.at").alias("doc_at"), F.explode("w.codes").alias("code"))
    found = found.join(bounded_broadcast(items), "code")
    enough = F.col("hits") >= F.col("windows") * F.lit(least_share)
    key = ["doc_id", "item_id", "named"]
    likely = (
        found.groupBy(*key)
        .agg(F.countDistinct("code").alias("hits"), F.collect_set(F.struct("item_at", "doc_at", "code")).alias("places"))
        .join(bounded_broadcast(totals), ["item_id", "named"])
        .where(enough)
        .select(*key, "windows", "places")
    )
    path = scratch_dir(docs.sparkSession, "likely")
    likely.write.parquet(path)
    likely = docs.sparkSession.read.parquet(path)
    given = docs.join(bounded_broadcast(likely.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", lower(tokens(F.col("text"))).alias("given"))

    def pairs(place: Column) -> Column:
        part = lambda name, at: F.slice(F.col(name), place[at] + 1, size).alias(name)
        both = F.arrays_zip(part("asked", "item_at"), part("swaps", "item_at"), part("given", "doc_at"))
        return F.transform(F.filter(both, lambda x: x["swaps"]), lambda x: F.struct(x["asked"].alias("asked"), x["given"].alias("given")))

    key.append("occurrence")
    slots = (
        _occurrences(likely, size // 2)
        .groupBy(*key, "windows")
        .agg(F.countDistinct("place.code").alias("hits"), F.collect_list("place").alias("places"))
        .where(enough)
        .join(bounded_broadcast(asked.select("item_id", "named", "asked", "swaps")), ["item_id", "named"])
        .join(given, "doc_id")
        .select(*key, (F.col("hits") / F.col("windows")).alias("share"), F.explode_outer(F.flatten(F.transform("places", pairs))).alias("slot"))
    )
    by_value = slots.groupBy(*key, "share", F.col("slot.asked").alias("asked")).agg(
        (F.min("slot.given") < F.max("slot.given")).alias("mixed"), F.max(F.col("slot.asked") != F.col("slot.given")).alias("changed")
    )
    judged = (
        by_value.groupBy(*key, "share")
        .agg(F.avg(F.when(F.col("mixed"), 0.0).otherwise(1.0)).alias("consistent"), F.coalesce(F.max("changed"), F.lit(False)).alias("changed"))
        .where(F.col("consistent") >= least_consistent)
    )
    best = F.max(F.struct("share", (~F.col("changed")).alias("same"), "consistent")).alias("best")
    return judged.groupBy("doc_id.doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.share", "best.consistent", (~F.col("best.same")).alias("changed"))


def _occurrences(likely: DataFrame, slack: int) -> DataFrame:
    """Each place of ``likely`` once for every ``occurrence`` it may belong to:
    the places that are aligned word by word, those whose alignment shifts by
    no more than ``slack`` words at a time, and all of the document."""
    places = likely.select("doc_id", "item_id", "named", "windows", F.explode("places").alias("place"))
    places = places.withColumn("start", F.col("place.doc_at") - F.col("place.item_at"))
    order = Window.partitionBy("doc_id", "item_id", "named").orderBy("start")
    places = places.withColumn("apart", (F.col("start") - F.lag("start").over(order) > slack).cast("int"))
    places = places.withColumn("run", F.coalesce(F.sum("apart").over(order), F.lit(0)))
    one = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.cast("bigint").alias("at"))
    return places.withColumn("occurrence", F.explode(F.array(one(0, F.col("start")), one(1, F.col("run")), one(2, F.lit(0)))))
