"""Restarts and replays of the streaming and incremental jobs: a rerun with
the same state folder must not count anything twice."""
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tessera.plans.broadcast import jobs as broadcast
from tessera.plans.candy import jobs as candy
from tessera.plans.weblogs import jobs as weblogs
from tessera.sources.storage import VersionedTable
from tessera.streaming import jobs as streaming
from tessera.streaming.keyed import KeyedTable


def test_streaming_ratio_resumes_without_recounting(spark, sf0001, scratch):
    state = os.path.join(scratch, "ratio")
    first = streaming.commercial_ratio_streaming(spark, sf0001, state_dir=state).collect()
    again = streaming.commercial_ratio_streaming(spark, sf0001, state_dir=state).collect()
    batch = broadcast.commercial_ratio(spark, sf0001).collect()
    assert same_rows(first, batch)[0] and same_rows(again, batch)[0]


def test_streaming_totals_resume(spark, sf0001, scratch):
    state = os.path.join(scratch, "candy")
    streaming.candy_totals_streaming(spark, sf0001, state_dir=state)
    again = streaming.candy_totals_streaming(spark, sf0001, state_dir=state).collect()
    assert same_rows(again, candy.totals(candy._tallies(spark, sf0001)).collect())[0]


def deliver(spark, source, folder):
    """Put the log's rows into the table of ``folder`` as two files, both with
    rows of every month; yields after each."""
    for name in ("log_identifiers", "categories", "program_classes"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    log = spark.read.parquet(f"{source}/broadcast_logs.parquet")
    for part in (0, 1):
        rows = log.where(F.pmod(F.xxhash64("LogServiceID", "SequenceNO", "LogEntryTs"), F.lit(2)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/broadcast_logs.parquet")
        yield part


def test_incremental_ratio_counts_every_delivery_once(spark, sf0001, scratch):
    state = os.path.join(scratch, "incremental")
    for _ in deliver(spark, sf0001, scratch):
        for _ in range(2):  # the second run finds nothing new
            got = streaming.commercial_ratio_incremental(spark, scratch, state_dir=state).collect()
        assert same_rows(got, broadcast.commercial_ratio(spark, scratch).collect())[0]


def test_upsert_does_not_depend_on_deliveries(spark, sf0001, scratch):
    whole = streaming.broadcast_log_upsert(spark, sf0001, state_dir=os.path.join(scratch, "whole"))
    for _ in deliver(spark, sf0001, scratch):
        got = streaming.broadcast_log_upsert(spark, scratch, state_dir=os.path.join(scratch, "parts"))
    assert same_rows(got.collect(), whole.collect())[0]
    assert whole.count() == whole.select("BroadcastLogID").distinct().count()


def test_keyed_table_survives_a_stop_before_the_commit(spark, scratch, monkeypatch):
    rows = lambda *x: spark.createDataFrame(x, "id long, v long, day string")
    table = KeyedTable(spark, f"{scratch}/table", ["id"], "v", partition_of="day")
    table.merge(rows((1, 1, "a"), (2, 1, "a"), (3, 1, None)), "0")
    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(rows((1, 2, "b"), (4, 1, "b")), "1")
    assert sorted(r.id for r in table.current().collect()) == [1, 2, 3]
    for _ in range(2):
        table.merge(rows((1, 2, "b"), (4, 1, "b")), "1")
    assert sorted((r.id, r.v) for r in table.current().collect()) == [(1, 2), (2, 1), (3, 1), (4, 1)]


def test_streams_read_only_the_named_table(spark, scratch):
    one = spark.createDataFrame([("CA", "Red", 5)], "State string, Color string, Count int")
    one.write.parquet(f"{scratch}/candy_counts.parquet")
    one.write.parquet(f"{scratch}/candy_counts.parquet.bak")
    got = streaming.candy_totals_streaming(spark, scratch, state_dir=f"{scratch}/state").collect()
    assert [r[-1] for r in got] == [5]


def test_daily_ingest_loads_each_line_once(spark, sf0001, scratch):
    state = os.path.join(scratch, "ingest")
    streaming.web_log_daily_ingest(spark, sf0001, state_dir=state, days_per_delivery=20)
    again = streaming.web_log_daily_ingest(spark, sf0001, state_dir=state, days_per_delivery=20)
    parsed = weblogs.web_log_parse(spark, sf0001)
    assert same_rows(again.collect(), parsed.collect())[0]
    assert again.count() == again.select("line_id").distinct().count()


def test_watermarked_windows_are_a_subset(spark, sf0001, scratch):
    full = {r["window_start"]: r["requests"] for r in streaming.request_rate_stream(
        spark, sf0001, state_dir=os.path.join(scratch, "a")).collect()}
    final = streaming.request_rate_stream_watermarked(spark, sf0001, state_dir=os.path.join(scratch, "b")).collect()
    assert final and all(full[r["window_start"]] >= r["requests"] for r in final)
    hourly = streaming.hourly_airtime_stream(spark, sf0001, state_dir=os.path.join(scratch, "c")).collect()
    assert hourly and all(r["entries"] > 0 for r in hourly)


def test_stream_resumes_over_new_files(spark, sf0001, scratch):
    """Stop after part of the input, add a file, run again: every tally
    counts once, the old files are not read again."""
    from pyspark.sql import functions as F

    tables = os.path.join(scratch, "tables")
    table = os.path.join(tables, "candy_counts.parquet")
    tallies = spark.read.parquet(os.path.join(sf0001, "candy_counts.parquet"))
    parts = tallies.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts[:2]):
        part.write.mode("append").parquet(table)
    state = os.path.join(scratch, "state")
    first = streaming.candy_totals_streaming(spark, tables, state_dir=state).collect()
    assert same_rows(first, candy.totals(parts[0].unionByName(parts[1])).collect())[0]
    parts[2].write.mode("append").parquet(table)
    final = streaming.candy_totals_streaming(spark, tables, state_dir=state, max_files_per_trigger=1).collect()
    assert same_rows(final, candy.totals(tallies).collect())[0]
    assert sum(r["total"] or 0 for r in final) == tallies.agg(F.sum("Count")).first()[0]


def test_watermark_drops_lines_arriving_too_late(spark, scratch):
    """Made-up web log lines: a first file, then a second file holding one
    fresh line and one line four hours older than anything seen."""
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1)

    def line(ts):
        return f"h.example\t-\t{int((ts - epoch).total_seconds())}\tGET\t/a\t200\t1"

    base = dt.datetime(2022, 5, 1, 12)
    tables = os.path.join(scratch, "tables")
    table = os.path.join(tables, "web_log_lines.parquet")
    schema = "line_id long, log_day date, line string"
    first = [(i, base.date(), line(base + dt.timedelta(minutes=10 * i))) for i in range(12)]
    spark.createDataFrame(first, schema).write.parquet(table)
    state_w, state_a = os.path.join(scratch, "w"), os.path.join(scratch, "a")
    streaming.request_rate_stream_watermarked(spark, tables, state_dir=state_w, lateness="1 hour")
    streaming.request_rate_stream(spark, tables, state_dir=state_a)
    late = [(100, base.date(), line(base - dt.timedelta(hours=4))), (101, base.date(), line(base + dt.timedelta(hours=3)))]
    spark.createDataFrame(late, schema).write.mode("append").parquet(table)
    watermarked = streaming.request_rate_stream_watermarked(spark, tables, state_dir=state_w, lateness="1 hour")
    everything = streaming.request_rate_stream(spark, tables, state_dir=state_a)
    late_window = base - dt.timedelta(hours=4)
    assert late_window in {r["window_start"] for r in everything.collect()}
    assert late_window not in {r["window_start"] for r in watermarked.collect()}
    assert everything.agg({"requests": "sum"}).first()[0] == 14


def test_retries_are_found_across_deliveries(spark, scratch):
    """Made-up web log lines delivered day by day: an answer that is read with
    the next day, one read before its failure, a busy URL, and old requests."""
    import datetime as dt
    import random

    pick, day0 = random.Random(3), dt.datetime(2022, 5, 1)
    rows = []

    def add(day, seconds, host, url, response):
        at = 1651363200 + 86400 * day + seconds
        rows.append((len(rows), (day0 + dt.timedelta(days=day)).date(), f"{host}\t-\t{at}\tGET\t{url}\t{response}\t1", at))

    add(0, 86300, "h", "/late", 500)
    add(1, 100, "h", "/late", 200)
    add(1, -300, "h", "/early", 200)  # logged a day after the failure it answers
    add(0, 86000, "h", "/early", 404)
    add(2, -90000, "h", "/late", 200)  # misdated
    add(2, 50000, "h", "/never", 500)
    for day in range(4):
        for _ in range(400):
            add(day, pick.randrange(-3000, 86400), "busy", "/", pick.choice([200, 200, 500]))
    expected = {}
    dated = [(i, d, *x.split("\t"), t) for i, d, x, t in rows if x.split("\t")[1] == "-" and (t // 86400 - (d - dt.date(1970, 1, 1)).days) in (-1, 0)]
    for i, _, host, _, _, _, url, response, _, t in dated:
        if int(response) >= 400:
            answers = [x[-1] for x in dated if x[2] == host and x[6] == url and int(x[7]) < 400 and 0 < x[-1] - t <= 600]
            expected[i] = min(answers, default=None)
    table, state = f"{scratch}/web_log_lines.parquet", f"{scratch}/state"
    for day in range(4):
        new = [r[:3] for r in rows if r[1] == (day0 + dt.timedelta(days=day)).date()]
        spark.createDataFrame(new, "line_id long, log_day date, line string").coalesce(1).write.mode("append").parquet(table)
        for _ in range(2 if day == 3 else 1):  # the last run finds nothing new
            got = streaming.retry_success_stream(spark, scratch, state_dir=state).collect()
    seconds = lambda x: x and int((x - dt.datetime(1970, 1, 1)).total_seconds())
    assert len(got) == len(expected)
    assert {r.line_id: seconds(r.recovered_at) for r in got} == expected
    kept = VersionedTable(spark, f"{state}/open").current()
    assert kept.count() < 1000 and kept.agg(F.min("time")).first()[0] >= 1651363200 + 2 * 86400 - 600
