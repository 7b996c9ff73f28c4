"""Parsing, set operations, sampling and traffic measures over web logs.

A raw line is ``host, logname, time, method, url, response, bytes`` joined
by tabs; each day's file starts with a header line. Lines that start with
``host`` and contain ``bytes`` are treated as headers wherever they occur.
"""
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import epoch_to_ntz, first_field, integer_token, tab_fields, truncate_ntz
from tessera.operators import keyed_poisson_sample, poisson_sample, sessions, top_k
from tessera.sources import load_table, read_text, write_split, write_text
from tessera.sources.storage import checkpoint_root

# Default days for the two-day jobs.
DEFAULT_DAY_A = "2022-05-01"
DEFAULT_DAY_B = "2022-05-02"
# Header token held by the host field of a header line.
HEADER_HOST = "host"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "web_log_lines", "line_id", "log_day", "line")


def is_header(line: str = "line") -> Column:
    c = F.col(line)
    return c.startswith("host") & c.contains("bytes")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed requests and rejected lines with a reason.

    Headers are dropped. A line is accepted with at least 7 fields and
    integer time and response (after trimming spaces). ``request_ts`` is the
    epoch time as a UTC wall-clock timestamp; ``bytes`` is NULL when it is
    ``-``, empty or not an integer. The host is kept as stored.
    """
    flagged = flag_lines(lines)
    return accepted_requests(flagged), rejected_lines(flagged)


def flag_lines(lines: DataFrame) -> DataFrame:
    """Data lines (headers dropped) with their parsed request columns and a
    ``reason`` that is NULL for accepted lines."""
    data = lines.where(~is_header()).withColumn("_f", tab_fields("line"))

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    time_s = integer_token(field(2))
    response = integer_token(field(5))
    reason = (
        F.when(F.size("_f") < 7, "too_few_fields")
        .when(time_s.isNull(), "bad_time")
        .when(response.isNull() | (response != response.try_cast("int")), "bad_response")
    )
    return data.select(
        "line_id",
        "log_day",
        "line",
        reason.alias("reason"),
        field(0).alias("host"),
        epoch_to_ntz(time_s).alias("request_ts"),
        F.trim(field(3)).alias("method"),
        F.trim(field(4)).alias("url"),
        response.try_cast("int").alias("response"),
        integer_token(field(6)).alias("bytes"),
    )


def accepted_requests(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNull()).select(
        "line_id", "log_day", "host", "request_ts", "method", "url", "response", "bytes"
    )


def rejected_lines(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNotNull()).select("line_id", "log_day", "line", "reason")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests of all days."""
    return parse_lines(_lines(spark, tables_dir))[0]


def web_log_parse(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load typed requests into the table ``output``, partitioned by log_day,
    and rejected lines with a reason into ``quarantine``; without paths, into
    new scratch folders."""
    flagged = flag_lines(_lines(spark, tables_dir))
    accepted = accepted_requests(flagged)
    return write_split(flagged, accepted, rejected_lines(flagged), output, quarantine, partition_by=["log_day"])


# --- two-day set operations and samples ---------------------------------------


def _day_lines(spark: SparkSession, tables_dir: str, day: str, text_path: str | None = None) -> DataFrame:
    """One day's lines, in column ``line``: from the lines table, or from
    that day's text file."""
    if text_path:
        return read_text(spark, text_path).select(F.col("value").alias("line"))
    return _lines(spark, tables_dir).where(F.col("log_day") == F.lit(day).cast("date")).select("line")


def _day_hosts(spark: SparkSession, tables_dir: str, day: str, text_path: str | None = None) -> DataFrame:
    return _day_lines(spark, tables_dir, day, text_path).select(first_field("line").alias("host"))


def common_hosts(
    spark: SparkSession,
    tables_dir: str,
    day_a: str = DEFAULT_DAY_A,
    day_b: str = DEFAULT_DAY_B,
    output: str | None = None,
    path_a: str | None = None,
    path_b: str | None = None,
) -> DataFrame:
    """Distinct hosts seen on both days, except the header token; with
    ``output`` written as a text folder, one host per line. ``path_a`` and
    ``path_b`` read the two days from their own text files."""
    both = _day_hosts(spark, tables_dir, day_a, path_a).intersect(_day_hosts(spark, tables_dir, day_b, path_b))
    result = both.where(F.col("host") != HEADER_HOST)
    if output:
        write_text(result, output)
    return result


def hosts_only_on_day(
    spark: SparkSession, tables_dir: str, day_a: str = DEFAULT_DAY_A, day_b: str = DEFAULT_DAY_B
) -> DataFrame:
    """Distinct hosts of day_a that never occur on day_b."""
    only = _day_hosts(spark, tables_dir, day_a).distinct().join(
        _day_hosts(spark, tables_dir, day_b).distinct(), "host", "left_anti"
    )
    return only.where(F.col("host") != HEADER_HOST)


def web_log_union(
    spark: SparkSession, tables_dir: str, day_a: str = DEFAULT_DAY_A, day_b: str = DEFAULT_DAY_B
) -> DataFrame:
    """All data lines of two days, with every repeat."""
    return _day_lines(spark, tables_dir, day_a).unionByName(_day_lines(spark, tables_dir, day_b)).where(~is_header())


def web_log_union_sample(
    spark: SparkSession,
    tables_dir: str,
    day_a: str = DEFAULT_DAY_A,
    day_b: str = DEFAULT_DAY_B,
    fraction: float = 0.1,
    seed: int | None = None,
    output: str | None = None,
    path_a: str | None = None,
    path_b: str | None = None,
) -> DataFrame:
    """Poisson sample with replacement of the two days' data lines; with
    ``output`` the sampled lines are written verbatim as text. ``path_a``
    and ``path_b`` read the two days from their own text files."""
    a = _day_lines(spark, tables_dir, day_a, path_a)
    b = _day_lines(spark, tables_dir, day_b, path_b)
    data = a.unionByName(b).where(~is_header())
    result = poisson_sample(data, fraction, seed)
    if output:
        write_text(result, output)
    return result


def web_log_keyed_sample(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """Sample with replacement whose draw depends only on (seed, line_id)."""
    data = _lines(spark, tables_dir).where(~is_header())
    return keyed_poisson_sample(data, ["line_id"], fraction, seed)


# --- traffic measures over accepted requests -----------------------------------


def hosts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests(spark, tables_dir).groupBy("log_day").agg(
        F.count("*").alias("requests"), F.count_distinct("host").alias("hosts")
    )


def top_hosts_by_bytes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    per_host = requests(spark, tables_dir).groupBy("host").agg(
        F.count("*").alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("total_bytes")
    )
    return top_k(per_host, k, F.desc("total_bytes"), F.asc("host"))


def response_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests(spark, tables_dir).groupBy("log_day", "response").agg(F.count("*").alias("requests"))


def requests_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per clock hour of the request's own time."""
    return (
        requests(spark, tables_dir)
        .groupBy(truncate_ntz("request_ts", 3600).alias("hour_start"))
        .agg(F.count("*").alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("total_bytes"))
    )


def host_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits per host, a visit ending after ``gap_seconds`` without requests."""
    s = sessions(requests(spark, tables_dir), "host", "request_ts", "line_id", gap_seconds=gap_seconds)
    return s.select("host", "session_start", "session_end", F.col("events").alias("requests"))


# Upper bounds of the session size bands (requests) and length bands (seconds).
SESSION_REQUEST_BANDS = ((1, "1"), (4, "2-4"), (9, "5-9"), (None, "10+"))
SESSION_LENGTH_BANDS = (
    (0, "0 min"),
    (299, "under 5 min"),
    (1799, "5-30 min"),
    (7199, "30-120 min"),
    (None, "120+ min"),
)


def _band(value: Column, bands) -> Column:
    out = None
    for upper, label in bands:
        if upper is None:
            return out.otherwise(F.lit(label)) if out is not None else F.lit(label)
        cond = value <= upper
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def session_length_distribution(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Number of host sessions (as in :func:`host_sessions`) per band of
    requests and band of length, with the requests they hold."""
    s = host_sessions(spark, tables_dir, gap_seconds)
    length = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    return s.groupBy(
        _band(F.col("requests"), SESSION_REQUEST_BANDS).alias("requests_band"),
        _band(length, SESSION_LENGTH_BANDS).alias("length_band"),
    ).agg(F.count("*").alias("sessions"), F.sum("requests").alias("requests"))


def host_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day: distinct hosts with accepted requests, how many of them
    have requests in the next day's log too, and that share. Both are NULL
    where there is no log of the next day."""
    days = requests(spark, tables_dir).select("host", "log_day").distinct()
    following = F.lead("log_day").over(Window.partitionBy("host").orderBy("log_day"))
    returns = (following == F.date_add("log_day", 1)).cast("bigint")
    per_day = days.withColumn("returns", F.coalesce(returns, F.lit(0))).groupBy("log_day").agg(
        F.count("*").alias("hosts"), F.sum("returns").alias("returning")
    )
    # One row per day from here on.
    has_next = F.lead("log_day").over(Window.orderBy("log_day")) == F.date_add("log_day", 1)
    return per_day.withColumn("returning", F.when(has_next, F.col("returning"))).withColumn(
        "return_rate", F.col("returning") / F.col("hosts")
    )


def error_rate_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each host's requests answered with a status of 400 or more."""
    return (
        requests(spark, tables_dir)
        .groupBy("host")
        .agg(F.count("*").alias("requests"), F.count(F.when(F.col("response") >= 400, 1)).alias("errors"))
        .withColumn("error_ratio", F.col("errors") / F.col("requests"))
    )


def top_urls(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    per_url = requests(spark, tables_dir).groupBy("url").agg(
        F.count("*").alias("requests"), F.count_distinct("host").alias("hosts")
    )
    return top_k(per_url, k, F.desc("requests"), F.asc("url"))


def distinct_hosts_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    return requests(spark, tables_dir).groupBy("log_day").agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("hosts")
    )


def bytes_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    with_bytes = requests(spark, tables_dir).where(F.col("bytes").isNotNull())
    return (
        with_bytes.groupBy("log_day")
        .agg(F.count("*").alias("responses"), F.percentile_approx("bytes", [0.5, 0.95], accuracy).alias("_q"))
        .select("log_day", "responses", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def host_traffic_anomalies(
    spark: SparkSession, tables_dir: str, threshold: float = 3.0, min_hours: int = 6
) -> DataFrame:
    """Hours in which a host's request count departs from its own usual
    hourly count by more than ``threshold`` robust deviations.

    The usual pattern of a host is the median of its active hours' counts;
    the spread is the median absolute deviation scaled to match a standard
    deviation (x1.4826), floored at 1 so that flat hosts are not flagged for
    a single extra request. Hosts with fewer than ``min_hours`` active hours
    are not judged. Medians come from ``percentile_approx``, so each host is
    summarised by a bounded sketch even when it is very hot.
    """
    # One row per (host, hour), used three times below: checkpointed so the
    # raw lines are parsed once.
    checkpoint_root(spark)
    hourly = (
        requests(spark, tables_dir)
        .groupBy("host", truncate_ntz("request_ts", 3600).alias("hour_start"))
        .agg(F.count("*").alias("requests"))
        .checkpoint()
    )
    centre = hourly.groupBy("host").agg(
        F.percentile_approx("requests", 0.5, 10000).alias("median_requests"), F.count("*").alias("active_hours")
    )
    dev = hourly.join(centre, "host").withColumn("_absdev", F.abs(F.col("requests") - F.col("median_requests")))
    spread = dev.groupBy("host").agg(F.percentile_approx("_absdev", 0.5, 10000).alias("_mad"))
    scored = (
        dev.join(spread, "host")
        .where(F.col("active_hours") >= min_hours)
        .withColumn("spread", F.greatest(F.col("_mad") * 1.4826, F.lit(1.0)))
        .withColumn("score", (F.col("requests") - F.col("median_requests")) / F.col("spread"))
    )
    return scored.where(F.abs("score") > threshold).select(
        "host", "hour_start", "requests", "median_requests", "spread", "score"
    )

