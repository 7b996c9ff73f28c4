"""Job-level checks for queries without reference SQL (samples, estimates,
models, previews) and for the write steps of the jobs."""
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over, same_rows
from tessera.plans.books import jobs as books
from tessera.plans.broadcast import jobs as broadcast
from tessera.plans.numbers import jobs as numbers
from tessera.plans.weblogs import jobs as weblogs


def exact(sf001, sql):
    return dict(duckdb_over(sf001).execute(sql).fetchall())


def within_five_percent(estimate, exact) -> bool:
    return abs(estimate - exact) <= 0.05 * max(1, exact)


def test_distinct_estimates_within_five_percent(spark, sf001):
    titles = exact(sf001, "SELECT LogServiceID, COUNT(DISTINCT ProgramTitle) FROM broadcast_logs GROUP BY 1")
    for r in broadcast.distinct_titles_per_service_approx(spark, sf001).collect():
        assert within_five_percent(r["distinct_titles"], titles[r["LogServiceID"]])

    hosts = {r["log_day"]: r["hosts"] for r in weblogs.hosts_per_day(spark, sf001).collect()}
    for r in weblogs.distinct_hosts_approx(spark, sf001).collect():
        assert within_five_percent(r["hosts"], hosts[r["log_day"]])

    vocab = {r["book"]: r["count"] for r in books.word_count_per_book(spark, sf001).groupBy("book").count().collect()}
    for r in books.distinct_words_approx(spark, sf001).collect():
        assert within_five_percent(r["distinct_words"], vocab.get(r["book"], 0))


def _rank_ok(values, value, p):
    vs = sorted(values)
    n = len(vs)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(vs) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_approximate_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["log_day"]: r for r in weblogs.bytes_percentiles_approx(spark, sf001).collect()}
    data = weblogs.requests(spark, sf001).where(F.col("bytes").isNotNull()).groupBy("log_day").agg(
        F.collect_list("bytes").alias("b")
    )
    for r in data.collect():
        row = got[r["log_day"]]
        assert row["responses"] == len(r["b"])
        assert _rank_ok(r["b"], row["p50"], 0.5) and _rank_ok(r["b"], row["p95"], 0.95)


def test_union_sample_size_and_membership(spark, sf001):
    lines = weblogs._lines(spark, sf001)
    days = lines.where(F.col("log_day").isin([F.lit("2022-05-01").cast("date"), F.lit("2022-05-02").cast("date")]))
    kept = days.where(~weblogs.is_header())
    n = kept.count()
    sample = weblogs.web_log_union_sample(spark, sf001, seed=3).collect()
    allowed = {r["line"] for r in kept.collect()}
    assert all(r["line"] in allowed for r in sample)
    assert abs(len(sample) - 0.1 * n) <= 4 * math.sqrt(0.1 * n)


def test_keyed_sample_repeatable(spark, sf001):
    a = sorted(map(tuple, weblogs.web_log_keyed_sample(spark, sf001, seed=9).collect()))
    b = sorted(map(tuple, weblogs.web_log_keyed_sample(spark, sf001, seed=9).collect()))
    assert a == b and all(not (r[2].startswith("host") and "bytes" in r[2]) for r in a)


def test_preview_rows_come_from_the_log(spark, sf001):
    preview = broadcast.broadcast_log_preview(spark, sf001, n=5).collect()
    log = set(map(tuple, broadcast.read_log(spark, sf001).collect()))
    assert len(preview) == 5 and all(tuple(r) in log for r in preview)


def test_anomalies_are_far_from_the_median(spark, sf001):
    for r in weblogs.host_traffic_anomalies(spark, sf001).collect():
        assert abs(r["requests"] - r["median_requests"]) > 3 * r["spread"]


def test_commercial_ratio_written_as_csv(spark, sf001, scratch):
    out = os.path.join(scratch, "ratios")
    result = broadcast.commercial_ratio(spark, sf001, output=out, n_files=1)
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(files) == 1
    assert sum(1 for _ in open(files[0])) == result.count()


def test_ingest_writes_partitions_and_quarantine(spark, sf001, scratch):
    out, bad = os.path.join(scratch, "log"), os.path.join(scratch, "bad")
    accepted = broadcast.broadcast_log_ingest(spark, sf001, output=out, quarantine=bad)
    broadcast.broadcast_log_ingest(spark, sf001, output=out, quarantine=bad)  # a rerun replaces
    assert glob.glob(os.path.join(out, "LogDate=*"))
    total = broadcast.read_log(spark, sf001).count()
    rejected = spark.read.parquet(bad)
    assert spark.read.parquet(out).count() == accepted.count()
    assert accepted.count() + rejected.count() == total
    assert {r["reason"] for r in rejected.collect()} <= {"bad_duration"}


def test_sum_numbers_fails_on_a_bad_token(spark, scratch):
    path = os.path.join(scratch, "number_lines.parquet")
    # Made-up number lines: padded tokens, an empty field, then a bad token.
    spark.createDataFrame([(1, "  2\t\t  3"), (2, "x")], "line_id long, line string").write.parquet(path)
    with pytest.raises(Exception, match="not an integer token"):
        numbers.sum_numbers(spark, scratch).collect()


def _stage(df, path, fmt, **options):
    writer = df.write.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    getattr(writer, fmt)(path, **options)
    return path


def same(a, b) -> bool:
    ok, why = same_rows(a.collect(), b.collect())
    assert ok, why
    return ok
