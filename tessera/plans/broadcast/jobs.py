"""Batch jobs over the broadcast log. Each is ``job(spark, tables_dir, ...)``."""
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import LETTERS, clock_seconds, duration_parts, duration_seconds, safe_ratio, words
from tessera.operators import (
    bounded_broadcast,
    describe_columns,
    exact_percentiles,
    bucketed_neighbour,
    latest_per_key,
    overlapping_pair_counts,
    pivot_sums,
    rollup_with_level,
    run_starts,
    similar_pairs,
    sum_or_zero,
    top_k,
    top_k_per_group,
)
from tessera.plans.broadcast.core import (
    COMMERCIAL_CODES,
    class_lookup,
    commercial_measures,
    is_commercial,
    joined_log,
    primary_identifiers,
    read_dimension,
    read_log,
    with_duration,
)
from tessera.sources import write_csv, write_split



def _ds() -> "F.Column":
    return F.col("duration_seconds")


# --- channel commercial share -------------------------------------------------


def commercial_ratio(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    n_files: int | None = None,
    files: dict[str, str] | None = None,
) -> DataFrame:
    """Share of each channel's logged airtime that is commercial.

    Star join of the log with its three dimensions, then per channel
    identifier the commercial and total seconds and their ratio. With
    ``output`` the result is also written as header-less CSV, failing if the
    folder exists; ``n_files`` caps the number of files. With ``files`` the
    log and dimensions are read from pipe-delimited files instead of tables.
    """
    result = commercial_measures(joined_log(spark, tables_dir, files), ["LogIdentifierID"])
    if output:
        write_csv(result, output, n_files=n_files)
    return result


def top_commercial_channels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k channels with the highest commercial ratio (ties: larger total,
    then identifier)."""
    ratios = commercial_ratio(spark, tables_dir)
    return top_k(ratios, k, F.desc("commercial_ratio"), F.desc("duration_total"), F.asc("LogIdentifierID"))


def commercial_ratio_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels whose ratio is defined (a non-zero total); the others are
    dropped instead of being reported as 0."""
    return commercial_ratio(spark, tables_dir).where(F.col("duration_total") != 0)


def daily_commercial_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial ratio per channel and broadcast day."""
    return commercial_measures(joined_log(spark, tables_dir), ["LogIdentifierID", "LogDate"])


def weekly_commercial_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial ratio per channel and ISO week (weeks start on Monday),
    for trend reports over the broadcast period."""
    joined = joined_log(spark, tables_dir).withColumn("week_start", F.date_sub("LogDate", F.weekday("LogDate")))
    return commercial_measures(joined, ["LogIdentifierID", "week_start"])


def commercial_ratio_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial ratio per programme category of the joined log."""
    return commercial_measures(joined_log(spark, tables_dir), ["CategoryID", "CategoryCD", "Category_Description"])


def broadcast_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The denormalised log: each entry with channel, category and class."""
    return joined_log(spark, tables_dir)


def airtime_by_program_class(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k programme classes by airtime; codes untrimmed, unmatched rows
    form one NULL group."""
    totals = joined_log(spark, tables_dir).groupBy("ProgramClassCD", "ProgramClass_Description").agg(
        F.sum(_ds()).alias("duration_total")
    )
    return top_k(
        totals,
        k,
        F.desc_nulls_last("duration_total"),
        F.asc_nulls_last("ProgramClassCD"),
        F.asc_nulls_last("ProgramClass_Description"),
    )


def longest_channel_entries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k longest joined entries over all channels."""
    rows = joined_log(spark, tables_dir).select("LogIdentifierID", "duration_seconds")
    return top_k(rows, k, F.desc_nulls_last("duration_seconds"), F.asc_nulls_last("LogIdentifierID"))


def airtime_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airtime per channel and trimmed class code, with channel subtotals
    (level 1) and a grand total (level 2)."""
    joined = joined_log(spark, tables_dir).withColumn("class_code", F.trim("ProgramClassCD"))
    rolled = rollup_with_level(joined, ["LogIdentifierID", "class_code"], sum_or_zero(_ds()).alias("duration_total"))
    return rolled.select("LogIdentifierID", "class_code", "level", "duration_total")


def airtime_pivot_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per channel with its seconds in each commercial class code
    and the rest in ``other_seconds``."""
    joined = joined_log(spark, tables_dir)
    return pivot_sums(
        joined, ["LogIdentifierID"], F.trim("ProgramClassCD"), _ds(), COMMERCIAL_CODES, other="other_seconds"
    )


def unmatched_log_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services whose rows the channel join loses (no primary identifier),
    with the rows and seconds lost."""
    log = with_duration(read_log(spark, tables_dir))
    primary = primary_identifiers(read_dimension(spark, tables_dir, "log_identifiers")).select("LogServiceID")
    lost = log.join(bounded_broadcast(primary), "LogServiceID", "left_anti")
    return lost.groupBy("LogServiceID").agg(F.count("*").alias("lost_rows"), sum_or_zero(_ds()).alias("lost_seconds"))


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys held by two or more rows, which would multiply log rows."""
    checks = [
        ("log_identifiers", primary_identifiers(read_dimension(spark, tables_dir, "log_identifiers")), "LogServiceID"),
        ("categories", read_dimension(spark, tables_dir, "categories"), "CategoryID"),
        ("program_classes", read_dimension(spark, tables_dir, "program_classes"), "ProgramClassID"),
    ]
    parts = [
        dim.groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
        .select(F.lit(name).alias("dimension"), "key_value", "copies")
        for name, dim, key in checks
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- the raw log ---------------------------------------------------------------


def longest_log_entries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k longest entries of the raw log, before any join."""
    rows = with_duration(read_log(spark, tables_dir)).select(
        "LogServiceID", "LogDate", "ProgramTitle", "Duration", "duration_seconds"
    )
    return top_k(
        rows,
        k,
        F.desc_nulls_last("duration_seconds"),
        F.asc("LogServiceID"),
        F.asc("LogDate"),
        F.asc_nulls_last("ProgramTitle"),
        F.asc_nulls_last("Duration"),
    )


def distinct_duration_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct Duration with its hour, minute and second parts."""
    distinct = read_log(spark, tables_dir).select("Duration").distinct()
    hours, minutes, seconds = duration_parts("Duration")
    return distinct.select("Duration", hours.alias("hours"), minutes.alias("minutes"), seconds.alias("seconds"))


def distinct_duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct Duration with its length in seconds."""
    distinct = read_log(spark, tables_dir).select("Duration").distinct()
    return distinct.select("Duration", duration_seconds("Duration").alias("Duration_seconds"))


def clean_broadcast_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without technical ids, with seconds, lower-case column names."""
    cleaned = with_duration(read_log(spark, tables_dir).drop("BroadcastLogID", "SequenceNO"))
    return cleaned.toDF(*[c.lower() for c in cleaned.columns])


def broadcast_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each numeric or text log column."""
    return describe_columns(read_log(spark, tables_dir))


def broadcast_log_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact min, p10, p90 and max of each integer column and of duration."""
    log = with_duration(read_log(spark, tables_dir))
    integer_columns = [f.name for f in log.schema.fields if f.dataType.typeName() in ("integer", "long")]
    return exact_percentiles(log, integer_columns, [0.1, 0.9])


def broadcast_log_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Any n rows of the log, unchanged."""
    return read_log(spark, tables_dir).limit(n)


def broadcast_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without exact repeated rows; corrections are kept."""
    return read_log(spark, tables_dir).distinct()


def broadcast_log_ingest(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Accepted log rows (readable Duration) with ``duration_seconds``.

    They are written to a table partitioned by LogDate, and rejected rows go
    to a quarantine table with reason ``bad_duration``; a rerun on the same
    paths replaces both. Without paths, new scratch folders are used.
    """
    log = with_duration(read_log(spark, tables_dir))
    accepted = log.where(_ds().isNotNull())
    rejected = log.where(_ds().isNull()).drop("duration_seconds").withColumn("reason", F.lit("bad_duration"))
    return write_split(log, accepted, rejected, output, quarantine, partition_by=["LogDate"])


def airtime_by_audience_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and airtime per audience target age code."""
    log = with_duration(read_log(spark, tables_dir))
    return log.groupBy("AudienceTargetAgeID").agg(
        F.count("*").alias("entries"), sum_or_zero(_ds()).alias("duration_total")
    )


def closed_caption_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each service's airtime that carries a closed-caption code."""
    log = with_duration(read_log(spark, tables_dir))
    return (
        log.groupBy("LogServiceID")
        .agg(
            sum_or_zero(F.when(F.col("ClosedCaptionID").isNotNull(), _ds())).alias("duration_captioned"),
            sum_or_zero(_ds()).alias("duration_total"),
        )
        .withColumn("captioned_ratio", safe_ratio("duration_captioned", "duration_total"))
    )


def top_titles_per_channel(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k titles with most airtime on each service."""
    log = with_duration(read_log(spark, tables_dir)).where(F.col("ProgramTitle").isNotNull())
    totals = log.groupBy("LogServiceID", "ProgramTitle").agg(sum_or_zero(_ds()).alias("duration_total"))
    ranked = top_k_per_group(totals, ["LogServiceID"], [F.desc("duration_total"), F.asc("ProgramTitle")], k)
    return ranked.select("LogServiceID", "rank", "ProgramTitle", "duration_total")


def channel_running_airtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily airtime per service and its running total over the period.
    Days are summed first, so the running window sees one row per day."""
    log = with_duration(read_log(spark, tables_dir))
    daily = log.groupBy("LogServiceID", "LogDate").agg(sum_or_zero(_ds()).alias("duration_day"))
    running = Window.partitionBy("LogServiceID").orderBy("LogDate").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("duration_cumulative", F.sum("duration_day").over(running))


def airtime_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and airtime by ISO weekday of LogDate and starting hour."""
    log = with_duration(read_log(spark, tables_dir))
    return log.groupBy(
        (F.weekday("LogDate") + 1).alias("weekday"),
        F.substring("StartTime", 1, 2).try_cast("int").alias("hour"),
    ).agg(F.count("*").alias("entries"), sum_or_zero(_ds()).alias("duration_total"))


def late_entry_report(spark: SparkSession, tables_dir: str, late_days: int = 2) -> DataFrame:
    """Per service, entries recorded ``late_days`` or more after their day,
    and the longest delay in days."""
    log = read_log(spark, tables_dir)
    delay = F.datediff(F.to_date("LogEntryTs"), F.col("LogDate"))
    return log.groupBy("LogServiceID").agg(
        F.count("*").alias("entries"),
        F.count(F.when(delay >= late_days, 1)).alias("late_entries"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def title_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over programme titles, tokenised like the books."""
    titles = read_log(spark, tables_dir).select("ProgramTitle").where(F.col("ProgramTitle").isNotNull())
    return titles.select(F.explode(words("ProgramTitle", LETTERS)).alias("word")).groupBy("word").count()


def distinct_titles_per_service_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct titles per service."""
    log = read_log(spark, tables_dir)
    return log.groupBy("LogServiceID").agg(
        F.approx_count_distinct("ProgramTitle", rsd).cast("double").alias("distinct_titles")
    )


def _with_class_code(spark: SparkSession, tables_dir: str, log: DataFrame) -> DataFrame:
    classes = class_lookup(read_dimension(spark, tables_dir, "program_classes")).select(
        "ProgramClassID", "ProgramClassCD"
    )
    return log.join(bounded_broadcast(classes), "ProgramClassID", "left")


def duration_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per class code."""
    log = _with_class_code(spark, tables_dir, with_duration(read_log(spark, tables_dir)))
    q = F.percentile_approx(_ds(), [0.5, 0.9], accuracy)
    return (
        log.groupBy(F.trim("ProgramClassCD").alias("class_code"))
        .agg(F.count(_ds()).alias("entries"), q.alias("_q"))
        .select("class_code", "entries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# --- schedules: latest version of each entry -----------------------------------


def latest_entries(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Latest recorded version of each entry, optionally only some columns
    (selected before the dedup, so the scan and the shuffle stay narrow)."""
    log = read_log(spark, tables_dir)
    if columns:
        rest = [c for c in columns if c not in ("BroadcastLogID", "LogEntryTs")]
        log = log.select("BroadcastLogID", "LogEntryTs", *rest)
    return latest_per_key(log, ["BroadcastLogID"], "LogEntryTs")


def similar_titles(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of programme titles that differ by a few characters, apart from
    case and outer spaces, with the entries of each: likely misspellings."""
    title = F.lower(F.trim("ProgramTitle"))
    titles = latest_entries(spark, tables_dir, "ProgramTitle").groupBy(title.alias("title")).agg(F.count("*").alias("entries"))
    titles = titles.where("title != ''")
    pairs = similar_pairs(titles, "title", max_edits)
    for side in "ab":
        entries = titles.select(F.col("title").alias(f"title_{side}"), F.col("entries").alias(f"entries_{side}"))
        pairs = pairs.join(entries.hint("merge"), f"title_{side}")  # there can be as many titles as entries
    return pairs.select("title_a", "title_b", "edits", "entries_a", "entries_b")


def schedule_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between each entry's end and the next entry's start on the
    same service and day (negative for an overlap).

    Successors are found within ten-minute slots of StartTime (its first
    four characters, which sort with it) and carried across slots, so even
    a service-day holding much of the log is split over many tasks.
    """
    latest = latest_entries(spark, tables_dir, "LogServiceID", "LogDate", "StartTime", "EndTime").withColumn(
        "_slot", F.substring("StartTime", 1, 4)
    )
    nxt = bucketed_neighbour(
        latest, ["LogServiceID", "LogDate"], "_slot", ["StartTime", "BroadcastLogID"],
        ["BroadcastLogID", "StartTime"],
    )
    return nxt.where(F.col("next_BroadcastLogID").isNotNull()).select(
        "BroadcastLogID",
        "LogServiceID",
        "LogDate",
        F.col("next_BroadcastLogID").alias("next_log_id"),
        (clock_seconds("next_StartTime") - clock_seconds("EndTime")).alias("gap_seconds"),
    )


def overlapping_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of entries whose airtime overlaps on the same service and day."""
    latest = with_duration(
        latest_entries(spark, tables_dir, "LogServiceID", "LogDate", "StartTime", "Duration")
    ).where(_ds().isNotNull() & (_ds() != 0))
    spans = latest.select(
        "LogServiceID",
        "LogDate",
        clock_seconds("StartTime").alias("_start"),
        (clock_seconds("StartTime") + _ds()).alias("_end"),
    )
    return overlapping_pair_counts(spans, ["LogServiceID", "LogDate"], "_start", "_end")


def commercial_breaks(spark: SparkSession, tables_dir: str, slot_size: int = 64) -> DataFrame:
    """Commercial breaks (runs of consecutive commercial entries) per service
    and day. Runs are detected within slots of ``slot_size`` sequence numbers
    and joined across slots, so no service-day is ranked in one task."""
    latest = _with_class_code(
        spark,
        tables_dir,
        with_duration(
            latest_entries(spark, tables_dir, "LogServiceID", "LogDate", "SequenceNO", "ProgramClassID", "Duration")
        ),
    )
    flagged = latest.withColumn("_commercial", F.coalesce(is_commercial(), F.lit(False))).withColumn(
        "_slot", F.floor(F.col("SequenceNO") / slot_size)
    )
    runs = run_starts(flagged, ["LogServiceID", "LogDate"], "_slot", ["SequenceNO", "BroadcastLogID"], "_commercial")
    return runs.groupBy("LogServiceID", "LogDate").agg(
        F.sum("run_start").cast("bigint").alias("breaks"),
        F.count(F.when(F.col("_commercial"), 1)).alias("commercial_entries"),
        sum_or_zero(F.when(F.col("_commercial"), _ds())).alias("commercial_seconds"),
    )


def correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: entries, entries delivered again as corrections, the
    versions delivered, corrections whose duration differs from the first
    version's, and the largest such change in seconds.

    Each entry is summarised by one map-side-combined aggregate (its first
    and last version's duration by LogEntryTs, and its latest service), then
    entries are summed per service."""
    versions = read_log(spark, tables_dir).select(
        "BroadcastLogID", "LogEntryTs", "LogServiceID", duration_seconds("Duration").alias("duration_seconds")
    )
    per_entry = versions.groupBy("BroadcastLogID").agg(
        F.max_by("LogServiceID", "LogEntryTs").alias("LogServiceID"),
        F.count_distinct("LogEntryTs").alias("versions"),
        F.min_by("duration_seconds", "LogEntryTs").alias("first_seconds"),
        F.max_by("duration_seconds", "LogEntryTs").alias("last_seconds"),
    )
    change = F.abs(F.col("last_seconds") - F.col("first_seconds"))
    changed = (F.col("versions") > 1) & ~F.col("first_seconds").eqNullSafe(F.col("last_seconds"))
    return per_entry.groupBy("LogServiceID").agg(
        F.count("*").alias("entries"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("corrected_entries"),
        F.sum("versions").alias("versions"),
        F.count(F.when(changed, 1)).alias("changed_durations"),
        F.max(F.when(changed, change)).alias("max_change_seconds"),
    )


def title_duration_outliers(
    spark: SparkSession, tables_dir: str, factor: int = 3, min_entries: int = 3
) -> DataFrame:
    """Entries more than ``factor`` times longer or shorter than usual.

    Usual is the lower median of the durations that the same title has on the
    same service, over the latest version of each entry. Titles with fewer
    than ``min_entries`` entries on a service have no usual duration. The
    median is one aggregate that counts different durations, so a title that
    airs all day costs no more than one row per duration.
    """
    latest = with_duration(
        latest_entries(spark, tables_dir, "LogServiceID", "LogDate", "ProgramTitle", "Duration")
    ).where(_ds().isNotNull() & F.col("ProgramTitle").isNotNull())
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds)")
    usual = (
        latest.groupBy(F.col("LogServiceID").alias("_service"), F.col("ProgramTitle").alias("_title"))
        .agg(median.cast("int").alias("usual_seconds"), F.count("*").alias("entries"))
        .where(F.col("entries") >= min_entries)
    )
    same = F.col("LogServiceID").eqNullSafe(F.col("_service")) & (F.col("ProgramTitle") == F.col("_title"))
    seconds, expected = _ds().cast("bigint"), F.col("usual_seconds").cast("bigint")
    return (
        latest.join(usual, same)
        .where((seconds > expected * factor) | (seconds * factor < expected))
        .select(
            "BroadcastLogID", "LogServiceID", "LogDate", "ProgramTitle", "duration_seconds", "usual_seconds", "entries"
        )
    )


def duration_clock_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose Duration disagrees (mod one day) with EndTime - StartTime."""
    log = read_log(spark, tables_dir).select(
        "BroadcastLogID", "LogEntryTs", "Duration", "StartTime", "EndTime"
    ).distinct()
    clock = F.pmod(clock_seconds("EndTime") - clock_seconds("StartTime"), F.lit(86400))
    checked = log.withColumn("duration_seconds", duration_seconds("Duration")).withColumn("clock_seconds", clock)
    return checked.where(
        _ds().isNotNull() & (F.pmod(_ds(), F.lit(86400)) != F.col("clock_seconds"))
    ).select(*["BroadcastLogID", "LogEntryTs", "Duration", "StartTime", "EndTime", "duration_seconds", "clock_seconds"])

