"""Jobs run on small tables built here, with odd rows, and checked against
brute-force versions written with pandas."""
import datetime as dt
import math
import os
import random

import pandas as pd
from tessera.plans.broadcast import jobs as broadcast
from tessera.plans.broadcast.core import LOG_SCHEMA
from tessera.plans.weblogs import jobs as weblogs
from tessera.streaming import jobs as streaming

EPOCH = dt.datetime(1970, 1, 1)


def _web_lines(seed: int) -> list[tuple]:
    """Made-up web log lines over three days: hot and quiet hosts, a burst,
    headers, a truncated line, a bad time, '-' and empty bytes, padding."""
    rng = random.Random(seed)
    rows, line_id = [], 0
    start = dt.datetime(2022, 5, 1)
    for day in range(3):
        log_day = (start + dt.timedelta(days=day)).date()
        line_id += 1
        rows.append((line_id, log_day, "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"))
        for i in range(400):
            host = rng.choice(["hot.example", "hot.example", "a.example", "B.example", "10.0.0.1"])
            t = start + dt.timedelta(days=day, seconds=rng.randint(0, 86399))
            epoch = int((t - EPOCH).total_seconds())
            size = rng.choice(["-", "", str(rng.randint(1, 5000)), f" {rng.randint(1, 50)} "])
            line_id += 1
            rows.append((line_id, log_day, f"{host}\t-\t{epoch}\tGET\t/p{rng.randint(0, 5)}\t{rng.choice([200, 404, 500])}\t{size}"))
    # A burst for one host in one hour, and broken lines.
    burst = int((dt.datetime(2022, 5, 2, 13, 5) - EPOCH).total_seconds())
    for i in range(30):
        line_id += 1
        rows.append((line_id, dt.date(2022, 5, 2), f"a.example\t-\t{burst + i}\tGET\t/x\t200\t10"))
    rows.append((line_id + 1, dt.date(2022, 5, 2), "a.example\t-\t17"))
    rows.append((line_id + 2, dt.date(2022, 5, 2), "a.example\t-\tnot-a-time\tGET\t/x\t200\t1"))
    return rows


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def lower_median(xs):
    return sorted(xs)[math.ceil(0.5 * len(xs)) - 1]


def test_traffic_anomalies_match_pandas(spark, scratch):
    rows = _web_lines(5)
    _write(spark, scratch, "web_log_lines", rows, "line_id long, log_day date, line string")
    got = {(r["host"], r["hour_start"]) for r in weblogs.host_traffic_anomalies(spark, scratch, min_hours=6).collect()}

    parsed = weblogs.web_log_parse(spark, scratch).select("host", "request_ts").toPandas()
    parsed["hour"] = parsed["request_ts"].dt.floor("h")
    hourly = parsed.groupby(["host", "hour"]).size().rename("n").reset_index()
    want = set()
    for host, g in hourly.groupby("host"):
        if len(g) < 6:
            continue
        med = lower_median(list(g["n"]))
        mad = lower_median([abs(x - med) for x in g["n"]])
        spread = max(mad * 1.4826, 1.0)
        for r in g.itertuples():
            if abs((r.n - med) / spread) > 3.0:
                want.add((host, r.hour.to_pydatetime()))
    assert got == want
    assert ("a.example", dt.datetime(2022, 5, 2, 13, 0)) in got


def test_duration_quantiles_within_rank_tolerance(spark, scratch):
    rng = random.Random(9)
    log = []
    for i in range(3000):
        cls = rng.choice([1, 2, 2, 2, 99, None])
        dur = rng.choice([None, "", "0x:10:00.0000000", f"00:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}.0000000"])
        ts = dt.datetime(2021, 9, 1, 12)
        log.append((i, 10, dt.date(2021, 9, 1), i, None, None, None, cls, "T", dur, "12:00:00", "12:00:30", None, ts))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    _write(spark, scratch, "broadcast_logs", log, schema)
    _write(spark, scratch, "program_classes", [(1, "COM ", "Ads", "Pub"), (2, "MOV", "Film", "Film")],
           "ProgramClassID int, ProgramClassCD string, EnglishDescription string, FrenchDescription string")
    got = {r["class_code"]: r for r in broadcast.duration_quantiles_approx(spark, scratch).collect()}
    codes = {1: "COM", 2: "MOV"}
    groups: dict = {}
    for row in log:
        d = row[9]
        value = int(d[0:2]) * 3600 + int(d[3:5]) * 60 + int(d[6:8]) if d and d[0:2].isdigit() else None
        groups.setdefault(codes.get(row[7]), []).append(value)
    for code, values in groups.items():
        vs = sorted(v for v in values if v is not None)
        r = got[code]
        assert r["entries"] == len(vs)
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"])):
            if not vs:
                assert q is None
                continue
            target = math.ceil(p * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert any(abs(k - target) <= 0.01 * len(vs) for k in ranks)


def test_hourly_stream_counts_entries(spark, scratch, sf0001):
    state = os.path.join(scratch, "hourly")
    got = streaming.hourly_airtime_stream(spark, sf0001, state_dir=state).collect()
    log = broadcast.read_log(spark, sf0001).toPandas()
    log["hour"] = pd.to_datetime(log["LogEntryTs"]).dt.floor("h")
    exact = log.groupby(["LogServiceID", "hour"]).size().to_dict()
    assert got
    for r in got:
        assert 0 < r["entries"] <= exact[(r["LogServiceID"], pd.Timestamp(r["hour_start"]))]


def _star_tables(spark, folder):
    """Made-up log and dimensions: a commercial and a film entry, a channel
    with only zero durations, one with only NULL or unreadable durations, a
    secondary identifier, an unknown class and a duplicated category key."""
    ts = dt.datetime(2021, 9, 1, 12)
    day = dt.date(2021, 9, 1)
    log = [
        (1, 7, day, 1, None, 1, None, 1, "Ad", "00:00:30.0000000", "10:00:00", "10:00:30", None, ts),
        (2, 7, day, 2, None, 2, None, 2, "Film", "00:01:30.0000000", "10:00:30", "10:02:00", None, ts),
        (3, 8, day, 1, None, None, None, 1, "Ad", "00:00:00.0000000", "11:00:00", "11:00:00", None, ts),
        (4, 9, day, 1, None, 1, None, 1, "Ad", None, "12:00:00", "12:00:30", None, ts),
        (5, 9, day, 2, None, 1, None, 99, "X", "0x:00:30.0000000", "12:00:30", "12:01:00", None, ts),
        (6, 5, day, 1, None, 1, None, 1, "Lost", "00:10:00.0000000", "09:00:00", "09:10:00", None, ts),
    ]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    _write(spark, folder, "broadcast_logs", log, schema)
    _write(spark, folder, "log_identifiers", [("SEVEN", 7, 1), ("EIGHT", 8, 1), ("NINE", 9, 1), ("FIVE", 5, 0)],
           "LogIdentifierID string, LogServiceID long, PrimaryFG int")
    _write(spark, folder, "categories", [(1, "001", "News", None), (2, "002", "Film", "F"), (2, "002", "Cinema", None)],
           "CategoryID int, CategoryCD string, EnglishDescription string, FrenchDescription string")
    _write(spark, folder, "program_classes", [(1, "COM  ", "Ads", "Pub"), (2, "MOV", "Film", "Film")],
           "ProgramClassID int, ProgramClassCD string, EnglishDescription string, FrenchDescription string")


def test_commercial_ratio_edge_cases(spark, scratch):
    _star_tables(spark, scratch)
    got = {r["LogIdentifierID"]: tuple(r)[1:] for r in broadcast.commercial_ratio(spark, scratch).collect()}
    # The film entry has two category rows, so it counts twice; channel FIVE is
    # only secondary, so its rows are lost.
    assert got == {"SEVEN": (30, 210, 30 / 210), "EIGHT": (0, 0, 0.0), "NINE": (0, 0, 0.0)}
    assert [r["LogIdentifierID"] for r in broadcast.commercial_ratio_drop_nulls(spark, scratch).collect()] == ["SEVEN"]
    lost = {r["LogServiceID"]: (r["lost_rows"], r["lost_seconds"]) for r in broadcast.unmatched_log_services(spark, scratch).collect()}
    assert lost == {5: (1, 600)}
    keys = {(r["dimension"], r["key_value"], r["copies"]) for r in broadcast.dimension_key_check(spark, scratch).collect()}
    assert keys == {("categories", 2, 2)}


def test_top_k_rows_come_in_order(spark, sf001):
    from tessera.plans.books import jobs as books

    rows = [(r["word"], r["count"]) for r in books.top_words(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    ratios = [tuple(r) for r in broadcast.top_commercial_channels(spark, sf001).collect()]
    assert ratios == sorted(ratios, key=lambda r: (-r[3], -r[2], r[0]))


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    from tessera.plans.numbers import jobs as numbers
    from tests.compare import same_rows

    jobs = [broadcast.commercial_ratio, broadcast.distinct_duration_seconds, broadcast.broadcast_log_profile,
            numbers.number_line_check, weblogs.web_log_parse]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = [job(spark, sf001).collect() for job in jobs]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [job(spark, sf001).collect() for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    for a, b in zip(on, off):
        assert same_rows(a, b)[0]
