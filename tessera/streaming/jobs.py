"""Streaming aggregations and incremental loads.

Every job here takes ``state_dir`` (checkpoint, ledger and published
tables). Without it, a new folder under ``spark.checkpoint.dir`` is used.
Streaming jobs also take ``max_files_per_trigger``, which splits a large
backlog of input files into bounded micro-batches.
"""
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import LETTERS_AND_APOSTROPHE, epoch_seconds_ntz, epoch_to_ntz, words
from tessera.operators import sum_or_zero
from tessera.plans.broadcast.core import commercial_measures, read_dimension, read_log, star_join, with_duration
from tessera.plans.weblogs.jobs import accepted_requests, flag_lines, parse_lines, rejected_lines
from tessera.sources import load_table, scratch_dir, stream_table
from tessera.sources.storage import BatchLedger, VersionedTable, persisted
from tessera.streaming.keyed import KeyedTable


def publish_stream(
    result: DataFrame,
    state_dir: str,
    output_mode: str = "complete",
    trigger_available_now: bool = True,
) -> DataFrame:
    """Run a streaming query until the available input is consumed and return
    the published table.

    In ``complete`` mode each micro-batch publishes the full current result as
    a new version, so readers never find the table missing; in ``append`` mode each micro-batch's finalised
    rows go to their own ``batch=<id>`` folder. Either way a micro-batch that
    is retried after a failure (``foreachBatch`` runs at least once)
    replaces its own output instead of adding to it. Progress and state live
    under ``<state_dir>/checkpoint``, so running again with the same folder
    resumes instead of recounting.
    """
    table = f"{state_dir}/table"

    spark = result.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        if output_mode != "complete":
            batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
            return
        versions = VersionedTable(spark, table)
        if str(batch_id) not in versions.processed_batches():
            versions.commit(batch, str(batch_id))

    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    writer.start().awaitTermination()
    if output_mode == "complete":
        current = VersionedTable(spark, table).current()
        return spark.createDataFrame([], result.schema) if current is None else current
    # Every batch folder, read with the result's schema even if none holds rows yet.
    return spark.read.schema(result.schema).option("recursiveFileLookup", "true").parquet(table)


def _state(spark: SparkSession, state_dir: str | None, name: str) -> str:
    return state_dir.rstrip("/") if state_dir else scratch_dir(spark, name)


# --- streaming aggregations -----------------------------------------------------


def streaming_commercial_ratio(
    logs: DataFrame,
    identifiers: DataFrame,
    categories: DataFrame,
    classes: DataFrame,
) -> DataFrame:
    """The commercial-ratio plan over a streaming log and static dimensions
    (stream-static joins; no watermark, so no row is dropped as late)."""
    return commercial_measures(star_join(logs, identifiers, categories, classes), ["LogIdentifierID"])


def commercial_ratio_streaming(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Commercial ratio per channel, maintained over the log read as a stream."""
    state = _state(spark, state_dir, "commercial_ratio_streaming")
    result = streaming_commercial_ratio(
        stream_table(spark, tables_dir, "broadcast_logs", max_files_per_trigger),
        read_dimension(spark, tables_dir, "log_identifiers"),
        read_dimension(spark, tables_dir, "categories"),
        read_dimension(spark, tables_dir, "program_classes"),
    )
    return publish_stream(result, state)


def candy_totals_streaming(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Candy totals per (State, Color) over tallies read as a stream."""
    state = _state(spark, state_dir, "candy_totals_streaming")
    tallies = stream_table(spark, tables_dir, "candy_counts", max_files_per_trigger)
    result = tallies.groupBy("State", "Color").agg(F.sum("Count").alias("total"))
    return publish_stream(result, state)


def word_count_streaming(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Corpus word counts over book lines read as a stream."""
    state = _state(spark, state_dir, "word_count_streaming")
    lines = stream_table(spark, tables_dir, "book_lines", max_files_per_trigger)
    result = lines.select(F.explode(words("value", LETTERS_AND_APOSTROPHE)).alias("word")).groupBy("word").count()
    return publish_stream(result, state)


def event_time(ts: str) -> "F.Column":
    """A wall-clock (timestamp_ntz) column as an instant read in UTC, the
    type that watermarks and event-time windows work on."""
    return F.timestamp_seconds(epoch_seconds_ntz(ts))


def window_bound_ntz(bound: "F.Column") -> "F.Column":
    """An event-time window bound back as a UTC wall-clock timestamp."""
    return epoch_to_ntz(F.unix_seconds(bound))


def _request_windows(requests: DataFrame) -> DataFrame:
    w = F.window("_event", "10 minutes")
    return requests.groupBy(w.alias("w")).agg(
        F.count("*").alias("requests"), F.count(F.when(F.col("response") >= 400, 1)).alias("errors")
    )


def request_rate_stream(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests and errors per ten-minute window of request time, over the
    web log read as a stream; late lines still count in their own window."""
    state = _state(spark, state_dir, "request_rate_stream")
    accepted, _ = parse_lines(stream_table(spark, tables_dir, "web_log_lines", max_files_per_trigger))
    windows = _request_windows(accepted.withColumn("_event", event_time("request_ts")))
    result = windows.select(window_bound_ntz(F.col("w.start")).alias("window_start"), "requests", "errors")
    return publish_stream(result, state)


def request_rate_stream_watermarked(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "1 hour",
) -> DataFrame:
    """Requests per ten-minute window, emitted once the watermark (latest
    request time seen minus ``lateness``) passes the window's end; lines
    arriving after that are dropped, which bounds the state kept."""
    state = _state(spark, state_dir, "request_rate_stream_watermarked")
    accepted, _ = parse_lines(stream_table(spark, tables_dir, "web_log_lines", max_files_per_trigger))
    events = accepted.withColumn("_event", event_time("request_ts")).withWatermark("_event", lateness)
    windows = _request_windows(events)
    result = windows.select(
        window_bound_ntz(F.col("w.start")).alias("window_start"),
        window_bound_ntz(F.col("w.end")).alias("window_end"),
        "requests",
        "errors",
    )
    return publish_stream(result, state, output_mode="append")


def hourly_airtime_stream(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "2 hours",
) -> DataFrame:
    """Entries and airtime per service per hour of recording time
    (LogEntryTs), finalised once the watermark passes the hour; entries
    recorded later than ``lateness`` behind the newest one are dropped."""
    state = _state(spark, state_dir, "hourly_airtime_stream")
    logs = (
        with_duration(stream_table(spark, tables_dir, "broadcast_logs", max_files_per_trigger))
        .withColumn("_event", event_time("LogEntryTs"))
        .withWatermark("_event", lateness)
    )
    hourly = logs.groupBy("LogServiceID", F.window("_event", "1 hour").alias("w")).agg(
        F.count("*").alias("entries"), sum_or_zero(F.col("duration_seconds")).alias("duration_total")
    )
    result = hourly.select(
        "LogServiceID", window_bound_ntz(F.col("w.start")).alias("hour_start"), "entries", "duration_total"
    )
    return publish_stream(result, state, output_mode="append")


# --- incremental batch jobs --------------------------------------------------------


def _merge_deliveries(log: DataFrame, state: str, merge: Callable[[DataFrame, str], None]) -> None:
    """Call ``merge`` with each delivery of new files and its name. The stream's
    checkpoint remembers which files were delivered; a delivery that was
    merged but not yet remembered comes again under the same name."""
    (
        log.writeStream.option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(lambda rows, number: merge(rows, str(number)))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def commercial_ratio_incremental(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-channel commercial airtime kept up to date delivery by delivery.

    A delivery is whatever files of the log are new since the last run, with
    rows of any day. It is joined to the current dimensions, and its
    per-channel sums are added to a running-totals table, committed together
    with the delivery's number, so every delivered row counts exactly once
    through stops, restarts and replays. Ratios are derived from the totals.
    """
    state = _state(spark, state_dir, "commercial_ratio_incremental")
    dimensions = [read_dimension(spark, tables_dir, x) for x in ("log_identifiers", "categories", "program_classes")]

    def merge(rows: DataFrame, delivery: str) -> None:
        totals = VersionedTable(spark, f"{state}/totals")
        if delivery in totals.processed_batches():
            return
        partial = commercial_measures(star_join(rows, *dimensions), ["LogIdentifierID"]).drop("commercial_ratio")
        current = totals.current()
        merged = partial if current is None else current.drop("commercial_ratio").unionByName(partial)
        summed = merged.groupBy("LogIdentifierID").agg(
            F.sum("duration_commercial").alias("duration_commercial"), F.sum("duration_total").alias("duration_total")
        )
        ratio = F.try_divide(F.col("duration_commercial").cast("double"), F.col("duration_total"))
        totals.commit(summed.withColumn("commercial_ratio", F.coalesce(ratio, F.lit(0.0))), delivery)

    _merge_deliveries(stream_table(spark, tables_dir, "broadcast_logs", max_files_per_trigger), state, merge)
    current = VersionedTable(spark, f"{state}/totals").current()
    if current is None:
        return commercial_measures(star_join(read_log(spark, tables_dir).limit(0), *dimensions), ["LogIdentifierID"])
    return current.select("LogIdentifierID", "duration_commercial", "duration_total", "commercial_ratio")


def broadcast_log_upsert(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge delivered log rows into a table keyed by BroadcastLogID where
    the latest recorded version (largest LogEntryTs) wins.

    A delivery is whatever files of the log are new since the last run, with
    rows of any day. The table is stored by LogDate (see :class:`KeyedTable`),
    so a merge rewrites only the days its entries belong to. The result does
    not depend on how or in which order the rows arrive.
    """
    state = _state(spark, state_dir, "broadcast_log_upsert")
    table = KeyedTable(spark, f"{state}/table", ["BroadcastLogID"], "LogEntryTs", partition_of="LogDate")
    _merge_deliveries(stream_table(spark, tables_dir, "broadcast_logs", max_files_per_trigger), state, table.merge)
    log, current = read_log(spark, tables_dir), table.current()
    return log.limit(0) if current is None else current.select(*log.columns)


def first_answers(failures: DataFrame, successes: DataFrame, max_seconds: int) -> DataFrame:
    """``failures`` with ``answered``: the second of the first success for the
    same host and URL that is 1 to ``max_seconds`` seconds later, or NULL.

    Both have ``host``, ``url`` and ``time`` in whole seconds. Successes are
    gathered per slot of ``max_seconds``, which holds at most as many
    different seconds, and serve the failures of their own and the previous
    slot. So each failure meets one row, however busy its URL is.
    """
    slot = F.floor(F.col("time") / max_seconds)
    served = successes.select("host", "url", "time", F.explode(F.array(slot, slot - 1)).alias("slot"))
    served = served.groupBy("host", "url", "slot").agg(F.collect_set("time").alias("times"))
    later = F.filter("times", lambda t: (t > F.col("time")) & (t <= F.col("time") + max_seconds))
    found = failures.withColumn("slot", slot).join(served, ["host", "url", "slot"], "left")
    return found.withColumn("answered", F.array_min(later)).drop("slot", "times")


def retry_success_stream(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    max_seconds: int = 600,
) -> DataFrame:
    """For each failed request (response 400 or above), when the same host
    first got the same URL within ``max_seconds`` after it, if it did.

    The web log is read as a stream whose files come in order of ``log_day``.
    A request made neither on its log day nor the day before is misdated and
    left out, so after a day's lines none can come that is older than the day
    before. Failures that only older successes could answer are settled and
    written once. The other failures, and the successes that may still answer
    one, are carried to the next batch in a versioned table; all older
    requests are forgotten. The result holds both kinds of failures.
    """
    state = _state(spark, state_dir, "retry_success_stream")
    settled = f"{state}/settled"
    carried = "line_id bigint, host string, url string, response int, time bigint, answered bigint"

    def merge(lines: DataFrame, delivery: str) -> None:
        open_requests = VersionedTable(spark, f"{state}/open")
        if delivery in open_requests.processed_batches():
            return
        day = F.col("log_day")
        new = parse_lines(lines)[0].where(F.col("request_ts").cast("date").between(F.date_sub(day, 1), day))
        new = new.select("line_id", "host", "url", "response", epoch_seconds_ntz("request_ts").alias("time"))
        known = open_requests.current()
        known = spark.createDataFrame([], carried) if known is None else known
        rows = known.unionByName(new.withColumn("answered", F.lit(None).cast("bigint")))
        last_day = lines.agg(F.unix_date(F.max("log_day"))).first()[0]
        oldest = (last_day - 1) * 86400 if last_day is not None else 0  # of the requests still to come

        successes = rows.where("response < 400")
        failures = first_answers(rows.where("response >= 400").withColumnRenamed("answered", "before"), successes, max_seconds)
        failures = failures.withColumn("answered", F.least("before", "answered")).drop("before")
        with persisted(failures):
            final = F.col("time") + max_seconds < oldest
            failures.where(final).write.mode("overwrite").parquet(f"{settled}/batch={delivery}")
            needed = successes.where(F.col("time") > oldest)
            open_requests.commit(failures.where(~final).unionByName(needed), delivery)

    _merge_deliveries(stream_table(spark, tables_dir, "web_log_lines", max_files_per_trigger), state, merge)
    still_open = VersionedTable(spark, f"{state}/open").current()
    if still_open is None:
        failures = spark.createDataFrame([], carried)
    else:
        done = spark.read.schema(carried).option("recursiveFileLookup", "true").parquet(settled)
        failures = done.unionByName(still_open.where("response >= 400"))
    return failures.select(
        "line_id", "host", "url", "response", epoch_to_ntz("time").alias("failed_at"), epoch_to_ntz("answered").alias("recovered_at")
    )


def web_log_daily_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, days_per_delivery: int = 7
) -> DataFrame:
    """Load each day's web log once, resuming after stops.

    Day files are delivered ``days_per_delivery`` at a time. A delivery
    parses its new days, overwrites exactly those ``log_day`` partitions of
    the requests table and of the quarantine (dynamic partition overwrite),
    and only then records the days in the ledger. A day delivered again is
    skipped; a day interrupted mid-load is redone and its partition replaced,
    so no line is lost or doubled.
    """
    state = _state(spark, state_dir, "web_log_daily_ingest")
    ledger = BatchLedger(spark, state)
    lines = load_table(spark, tables_dir, "web_log_lines", "line_id", "log_day", "line")
    # The list of day files: one small row per day.
    days = [r["log_day"].isoformat() for r in lines.select("log_day").distinct().orderBy("log_day").collect()]
    done = ledger.done()
    pending = [d for d in days if d not in done]
    for i in range(0, len(pending), days_per_delivery):
        delivery = pending[i : i + days_per_delivery]
        rows = lines.where(F.col("log_day").isin([F.lit(d).cast("date") for d in delivery]))
        # Both outputs come from one parse of the delivery's lines.
        with persisted(flag_lines(rows)) as flagged:
            for df, name in ((accepted_requests(flagged), "requests"), (rejected_lines(flagged), "quarantine")):
                (
                    df.hint("rebalance", "log_day")
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("log_day")
                    .parquet(f"{state}/{name}")
                )
        ledger.record(*delivery)
    table = f"{state}/requests"
    loaded = spark.read.parquet(table) if days else parse_lines(lines.limit(0))[0]
    return loaded.select("line_id", "log_day", "host", "request_ts", "method", "url", "response", "bytes")


