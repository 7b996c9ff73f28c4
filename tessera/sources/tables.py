"""Named Parquet tables in a folder: ``<tables_dir>/<name>.parquet``."""
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table; naming columns prunes the scan to them."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream of the files that appear under its path.

    The path may be one Parquet file or a folder of part files. The file source
    wants a folder or a glob, so the name is written as a glob that only it
    matches.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", tables_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
