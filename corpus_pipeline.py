"""From raw documents to the token files of a training mix.

Each stage takes the documents that the one before it kept and decides on all
of them: poor and toxic documents go, one of each group of near copies stays,
documents that hold benchmark items go, sources are mixed to target weights,
and what remains is written as token ids. Every stage's result is written and
read again, so no stage repeats another's work and a lost executor costs the
running stage at most. An empty table passes through all stages.
"""
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import quality
from tessera.llm.decontamination import find_benchmark_texts
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.queries import END_ID, tokenizer_file
from tessera.llm.token_files import read_tokens, write_tokens
from tessera.sources import load_table
from tessera.sources.storage import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows that the quality classifier accepts, each by its own text."""
    return quality.train(docs, load_table(spark, tables_dir, "labels")).accepted(docs)


def _numbered(spark: SparkSession, docs: DataFrame, once: bool = False) -> DataFrame:
    """``docs`` with a number for each row, ``_row``: its ``doc_id`` where all
    rows have one of their own, else its place by ``doc_id``, NULL last, and
    text. With ``once``, rows equal in both are one."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("bigint"))
    path = scratch_dir(spark, "rows")
    docs = docs.dropDuplicates(["doc_id", "text"]) if once else docs
    ordered = docs.sort(F.col("doc_id").asc_nulls_last(), "text")
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _by_row(rows: DataFrame) -> DataFrame:
    """The rows with their number as ``doc_id``."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies (a shingle similarity of 0.8 or
    more), the one with the smallest ``doc_id``. Rows that share a ``doc_id``,
    or have none, are judged by their own texts."""
    rows = _numbered(spark, docs, once=True)
    kept = near_duplicates(_by_row(rows), percent=80).where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows whose text holds no benchmark item, whatever their ``doc_id``."""
    rows = _numbered(spark, docs)
    leaks = find_benchmark_texts(_by_row(rows), load_table(spark, tables_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each row repeated as often as the mix takes it, as a whole. Rows
    without words are never taken."""
    rows = _numbered(spark, docs)
    times = F.floor(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mix_sources(_by_row(rows), whole=True).select(F.col("doc_id").alias("_row"), times.alias("_times"))
    repeated = rows.join(taken, "_row").withColumn("_times", F.explode(F.array_repeat(F.lit(0), F.col("_times"))))
    return repeated.select(docs.columns)


def write_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """What the token files hold of each row, a NULL text included."""
    path = scratch_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer_file(), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token output", write_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_dir(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
