"""Shared pieces of the broadcast-log jobs: the declared log schema, the
star join and the commercial-airtime measures."""
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import duration_seconds, safe_ratio
from tessera.operators import bounded_broadcasts, sum_or_zero, sum_where
from tessera.sources import read_delimited_tables

# Programme-class codes that count as commercial airtime (compared after trim).
COMMERCIAL_CODES = ("COM", "PRC", "PGI", "PRO", "LOC", "SPO", "MER", "SOL")

# Declared layout of the broadcast log; Duration, StartTime and EndTime stay text.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("BroadcastLogID", T.LongType()),
        T.StructField("LogServiceID", T.LongType()),
        T.StructField("LogDate", T.DateType()),
        T.StructField("SequenceNO", T.IntegerType()),
        T.StructField("AudienceTargetAgeID", T.IntegerType()),
        T.StructField("CategoryID", T.IntegerType()),
        T.StructField("ClosedCaptionID", T.IntegerType()),
        T.StructField("ProgramClassID", T.IntegerType()),
        T.StructField("ProgramTitle", T.StringType()),
        T.StructField("Duration", T.StringType()),
        T.StructField("StartTime", T.StringType()),
        T.StructField("EndTime", T.StringType()),
        T.StructField("ProductionNO", T.StringType()),
        T.StructField("LogEntryTs", T.TimestampNTZType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log against its declared schema (no inference)."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/broadcast_logs.parquet")


def read_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_duration(log: DataFrame) -> DataFrame:
    return log.withColumn("duration_seconds", duration_seconds("Duration"))


def is_commercial(code_col: str = "ProgramClassCD") -> "F.Column":
    return F.trim(F.col(code_col)).isin(list(COMMERCIAL_CODES))


def primary_identifiers(identifiers: DataFrame) -> DataFrame:
    return identifiers.where(F.col("PrimaryFG") == 1).select("LogServiceID", "LogIdentifierID")


def category_lookup(categories: DataFrame) -> DataFrame:
    return categories.select("CategoryID", "CategoryCD", F.col("EnglishDescription").alias("Category_Description"))


def class_lookup(classes: DataFrame) -> DataFrame:
    return classes.select(
        "ProgramClassID", "ProgramClassCD", F.col("EnglishDescription").alias("ProgramClass_Description")
    )


def star_join(log: DataFrame, identifiers: DataFrame, categories: DataFrame, classes: DataFrame) -> DataFrame:
    """Each log row with its primary channel identifier (inner: rows without
    one are lost), category and programme class (left: NULLs when missing).
    Duplicate dimension keys multiply rows. Technical ids are dropped and
    ``duration_seconds`` appended. The dimensions are broadcast behind a row
    count, so the fact table is never shuffled for the joins."""
    base = with_duration(log.drop("BroadcastLogID", "SequenceNO"))
    ids, cats, cls = bounded_broadcasts(
        primary_identifiers(identifiers), category_lookup(categories), class_lookup(classes)
    )
    joined = (
        base.join(ids, "LogServiceID", "inner")
        .join(cats, "CategoryID", "left")
        .join(cls, "ProgramClassID", "left")
    )
    return joined.select(
        "LogServiceID", "LogDate", "AudienceTargetAgeID", "CategoryID", "ClosedCaptionID", "ProgramClassID",
        "ProgramTitle", "Duration", "StartTime", "EndTime", "ProductionNO", "LogEntryTs", "duration_seconds",
        "LogIdentifierID", "CategoryCD", "Category_Description", "ProgramClassCD", "ProgramClass_Description",
    )


# Names of the log and its dimensions, as tables or as files.
STAR_TABLES = ("broadcast_logs", "log_identifiers", "categories", "program_classes")


def joined_log(spark: SparkSession, tables_dir: str, files: dict[str, str] | None = None) -> DataFrame:
    """The star join over the tables under ``tables_dir`` or, with ``files``
    (a path for each of :data:`STAR_TABLES`), over pipe-delimited files
    with headers: the log against its declared schema, so Duration stays
    text, and the dimensions with inferred types."""
    if files:
        t = read_delimited_tables(spark, {n: files[n] for n in STAR_TABLES}, schemas={"broadcast_logs": LOG_SCHEMA})
    else:
        t = {"broadcast_logs": read_log(spark, tables_dir)}
        t.update({n: read_dimension(spark, tables_dir, n) for n in STAR_TABLES[1:]})
    return star_join(t["broadcast_logs"], t["log_identifiers"], t["categories"], t["program_classes"])


def commercial_measures(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: commercial and total airtime (NULL sums become 0) and their
    ratio (0.0 when the total is 0)."""
    ds = F.col("duration_seconds")
    return (
        joined.groupBy(*keys)
        .agg(
            F.coalesce(sum_where(is_commercial(), ds), F.lit(0).cast("bigint")).alias("duration_commercial"),
            sum_or_zero(ds).alias("duration_total"),
        )
        .withColumn("commercial_ratio", safe_ratio("duration_commercial", "duration_total"))
    )
