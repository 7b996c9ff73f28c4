"""Grouped totals over candy tallies (State, Color, Count)."""
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import pivot_sums, rollup_with_level, top_k
from tessera.sources import load_table, read_csv_inferred, write_split

# Colour columns of the per-state colour table, in output order.
STANDARD_COLORS = ("Yellow", "Blue", "Red", "Green", "Orange", "Brown")


def _tallies(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """The tallies table, or, with ``csv_path``, a comma CSV file with a
    header whose types are inferred."""
    if csv_path:
        return read_csv_inferred(spark, csv_path).select("State", "Color", "Count")
    return load_table(spark, tables_dir, "candy_counts", "State", "Color", "Count")


def totals(tallies: DataFrame) -> DataFrame:
    """Sum of Count per (State, Color) as stored; NULL Color is a group and
    an all-NULL group sums to NULL."""
    return tallies.groupBy("State", "Color").agg(F.sum("Count").alias("total"))


def top_totals(tallies: DataFrame, k: int) -> DataFrame:
    return top_k(
        totals(tallies), k, F.desc_nulls_last("total"), F.asc_nulls_last("State"), F.asc_nulls_last("Color")
    )


def candy_totals(spark: SparkSession, tables_dir: str, k: int = 60, csv_path: str | None = None) -> DataFrame:
    """The k largest (State, Color) totals (of a CSV file, with ``csv_path``)."""
    return top_totals(_tallies(spark, tables_dir, csv_path), k)


def candy_totals_for_state(
    spark: SparkSession, tables_dir: str, state: str = "CA", k: int = 10, csv_path: str | None = None
) -> DataFrame:
    """The k largest colour totals of one state (matched exactly)."""
    return top_totals(_tallies(spark, tables_dir, csv_path).where(F.col("State") == state), k)


def candy_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct (State, Color) groups, NULL Color one value."""
    return _tallies(spark, tables_dir).select("State", "Color").distinct().agg(F.count("*").alias("groups"))


def _known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tallies(spark, tables_dir).where(F.col("Color").isNotNull() & F.col("Count").isNotNull())


def candy_color_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each colour's share of its state's total count. The state total is
    a window over the already aggregated (State, Color) rows."""
    per_color = totals(_known(spark, tables_dir))
    state_total = F.sum("total").over(Window.partitionBy("State"))
    share = F.coalesce(F.try_divide(F.col("total").cast("double"), state_total), F.lit(0.0))
    return per_color.withColumn("share", share)


def candy_top_color_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The colour with the largest total per state (ties: smallest colour).
    The smallest (-total, Color) pair per state is one aggregate, combined
    on the map side."""
    per_color = totals(_known(spark, tables_dir))
    best = per_color.groupBy("State").agg(F.min(F.struct((-F.col("total")).alias("neg"), "Color")).alias("_b"))
    return best.select("State", F.col("_b.Color").alias("Color"), (-F.col("_b.neg")).alias("total"))


def candy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per (State, Color), per State (level 1) and overall (level 2)."""
    rolled = rollup_with_level(_tallies(spark, tables_dir), ["State", "Color"], F.sum("Count").alias("total"))
    return rolled.select("State", "Color", "level", "total")


def candy_colors_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per state with each standard colour's total in its own column."""
    return pivot_sums(
        _tallies(spark, tables_dir), ["State"], F.col("Color"), F.col("Count"), STANDARD_COLORS, other="other_colors"
    )


def candy_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the non-NULL counts."""
    c = F.col("Count")
    return _tallies(spark, tables_dir).agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def clean_tallies(tallies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise State (trimmed, upper case) and Color (trimmed, initial
    capital); split into accepted rows and rejected rows with a reason."""
    state = F.upper(F.trim("State"))
    color = F.trim("Color")
    color = F.concat(F.upper(F.substring(color, 1, 1)), F.lower(F.substring(color, 2, 1 << 30)))
    normal = tallies.select(
        state.alias("State"),
        color.alias("Color"),
        F.col("Count"),
        F.col("State").alias("_raw_state"),
        F.col("Color").alias("_raw_color"),
    )
    reason = (
        F.when(~F.coalesce(F.col("State").rlike(r"^[A-Z]{2}\z"), F.lit(False)), "bad_state")
        .when(F.col("Color").isNull(), "missing_color")
        .when(F.col("Count").isNull(), "missing_count")
        .when(F.col("Count") < 0, "negative_count")
    )
    flagged = normal.withColumn("reason", reason)
    accepted = flagged.where(F.col("reason").isNull()).select("State", "Color", "Count")
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        F.col("_raw_state").alias("State"), F.col("_raw_color").alias("Color"), "Count", "reason"
    )
    return accepted, rejected


def candy_clean_load(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load validated, normalised tallies into the table ``output``, and
    rejected ones with a reason into ``quarantine``; without paths, into new
    scratch folders."""
    tallies = _tallies(spark, tables_dir)
    accepted, rejected = clean_tallies(tallies)
    return write_split(tallies, accepted, rejected, output, quarantine)


