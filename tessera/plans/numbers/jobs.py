"""Sums and checks of tab-separated integers. Lines are split with array
functions, so per-line work never leaves the JVM and needs no shuffle."""
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import integer_token, is_integer_token, tab_fields
from tessera.sources import load_table, read_text


def _lines(spark: SparkSession, tables_dir: str, text_path: str | None = None) -> DataFrame:
    """Number lines from the table, or from a text file (ids in file order
    are then not defined, so ``line_id`` is NULL)."""
    if text_path:
        lines = read_text(spark, text_path)
        return lines.select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))
    return load_table(spark, tables_dir, "number_lines", "line_id", "line")


def line_checks(lines: DataFrame) -> DataFrame:
    """Per line: fields, empty fields, integer fields, other fields and the
    sum of the integers (NULL if none)."""
    pieces = tab_fields("line")
    ints = F.filter(pieces, lambda p: is_integer_token(p))
    total = F.aggregate(ints, F.lit(0).cast("bigint"), lambda acc, p: acc + integer_token(p))
    return lines.select(
        "line_id",
        F.size(pieces).alias("fields"),
        F.size(F.filter(pieces, lambda p: p == "")).alias("empty_fields"),
        F.size(ints).alias("integers"),
        (F.size(pieces) - F.size(F.filter(pieces, lambda p: p == "")) - F.size(ints)).alias("bad_fields"),
        F.when(F.size(ints) > 0, total).alias("line_total"),
    )


def number_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line validation of the number files."""
    return line_checks(_lines(spark, tables_dir))


def sum_numbers(spark: SparkSession, tables_dir: str, text_path: str | None = None) -> DataFrame:
    """Sum of all integers; empty tokens are skipped. Any other token that is
    not an integer fails the job, and so does one beyond 64 bits. NULL when there is no token. With
    ``text_path`` the lines come from that text file."""
    checked = line_checks(_lines(spark, tables_dir, text_path))
    line_total = F.when(
        F.col("bad_fields") > 0,
        F.raise_error(F.concat(F.lit("not an integer token in line "), F.col("line_id").cast("string"))),
    ).when(
        (F.col("integers") > 0) & F.col("line_total").isNull(),
        F.raise_error(F.concat(F.lit("an integer beyond 64 bits in line "), F.coalesce(F.col("line_id").cast("string"), F.lit("?")))),
    ).otherwise(F.col("line_total"))
    return checked.agg(F.sum(line_total.cast("bigint")).alias("total"))


def number_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, min, max and mean of the integer tokens."""
    pieces = tab_fields("line")
    tokens = _lines(spark, tables_dir).select(F.explode(F.filter(pieces, lambda p: is_integer_token(p))).alias("t"))
    v = integer_token("t")
    return tokens.agg(
        F.count(v).alias("tokens"),
        F.count_distinct(v).alias("distinct_values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
    )
