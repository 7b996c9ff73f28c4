"""Delimited-text and text sources and sinks.

Readers never cache or collect. Sinks fail when the output folder exists
unless another save mode is asked for, and write only to the given path.
"""
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared layout of headerless airport exports, in file order.
AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("IATA_code", T.StringType()),
        T.StructField("ICAO_code", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("Altitude", T.DoubleType()),
        T.StructField("Timezone_DST", T.StringType()),
        T.StructField("Timezone_Olson", T.StringType()),
    ]
)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Comma CSV with a header; names from the header, types inferred by a pass over the data."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless quoted CSV against a declared schema (permissive: extra
    fields dropped, missing or unparsable ones NULL). ``escape='"'`` reads
    doubled quotes inside quoted fields."""
    return spark.read.csv(path, schema=schema, sep=sep, header=False, quote='"', escape='"', mode="PERMISSIVE")


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "|",
    schema: T.StructType | str | None = None,
    timestamp_format: str | None = "yyyy-MM-dd",
) -> DataFrame:
    """Delimited file with a header. With a schema the types are declared
    (no inference pass); otherwise they are inferred. The date-only
    ``timestampFormat`` keeps clock strings such as ``01:02:03.0000000``
    from being inferred as timestamps."""
    reader = spark.read.option("sep", sep).option("header", True)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_delimited_tables(
    spark: SparkSession,
    paths: dict[str, str],
    sep: str = "|",
    schemas: dict[str, T.StructType | str] | None = None,
    timestamp_format: str | None = "yyyy-MM-dd",
) -> dict[str, DataFrame]:
    """Read a named set of delimited files with shared options, e.g. a fact
    log and its dimensions; tables without a declared schema are inferred."""
    schemas = schemas or {}
    return {
        name: read_delimited(spark, path, sep=sep, schema=schemas.get(name), timestamp_format=timestamp_format)
        for name, path in paths.items()
    }


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``; blank lines are kept."""
    return spark.read.text(path)


def read_text_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """All files matching a glob as one table of lines."""
    return spark.read.text(pattern)


def coalesced(df: DataFrame, n_files: int | None) -> DataFrame:
    """Cap the number of output files; None, zero or negative leaves it alone.
    ``coalesce`` avoids a shuffle but also narrows the last stage, so keep n
    large enough for the data."""
    return df.coalesce(n_files) if n_files and n_files > 0 else df


def write_csv(df: DataFrame, path: str, n_files: int | None = None, mode: str = "errorifexists") -> None:
    """Comma-separated, no header; NULL as nothing, the empty string as ``""``."""
    coalesced(df, n_files).write.mode(mode).csv(path, header=False)


def write_json(df: DataFrame, path: str, n_files: int | None = None, mode: str = "errorifexists") -> None:
    """One JSON object per line; NULL fields are omitted."""
    coalesced(df, n_files).write.mode(mode).json(path)


def write_text(df: DataFrame, path: str, n_files: int | None = None, mode: str = "errorifexists") -> None:
    """Each value of the single string column written verbatim as a line."""
    coalesced(df, n_files).write.mode(mode).text(path)
