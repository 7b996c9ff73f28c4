"""Values at the edge of what the number and text checks accept."""
import datetime

import pytest
from pyspark.errors import PySparkException

from tessera.functions import is_integer_token
from tessera.operators import describe_columns, exact_percentiles, overlapping_pair_counts
from tessera.plans.numbers import jobs as numbers
from tessera.plans.weblogs import jobs as weblogs


def test_an_integer_beyond_64_bits_fails_the_sum(spark, scratch):
    lines = spark.createDataFrame([(1, "5\t99999999999999999999"), (2, "7")], "line_id long, line string")
    lines.write.parquet(f"{scratch}/number_lines.parquet")
    with pytest.raises(PySparkException):
        numbers.sum_numbers(spark, scratch).collect()


def test_a_trailing_line_break_is_no_integer(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "x string")
    assert [r[0] for r in df.select(is_integer_token("x")).collect()] == [True, False, False]


def test_words_that_look_like_numbers_are_text(spark):
    df = spark.createDataFrame([("Nan",), ("inf",), ("4",), ("6",)], "title string")
    assert describe_columns(df).first()["mean"] == 5.0


def test_percentiles_over_a_range_wider_than_64_bits(spark):
    df = spark.createDataFrame([(-(2**63),), (1,), (2,), (3,), (2**63 - 1,)], "x long")
    row = exact_percentiles(df, ["x"], [0.5]).first()
    assert (row["min"], row["p50"], row["max"]) == (-(2**63), 2, 2**63 - 1)


def test_union_keeps_repeats_and_return_rate_needs_a_next_day(spark, scratch):
    line = lambda host, day: f"{host}\t-\t{1651363200 + 86400 * day}\tGET\t/a\t200\t5"
    day = lambda d: datetime.date(2022, 5, d)
    rows = [(1, day(1), line("a", 0)), (2, day(1), line("b", 0)), (3, day(2), line("a", 0)), (4, day(4), line("a", 3))]
    spark.createDataFrame(rows, "line_id long, log_day date, line string").write.parquet(f"{scratch}/web_log_lines.parquet")
    both = [r[0] for r in weblogs.web_log_union(spark, scratch, "2022-05-01", "2022-05-02").collect()]
    assert sorted(both) == sorted([line("a", 0), line("b", 0), line("a", 0)])
    rates = {r["log_day"].day: (r["hosts"], r["returning"], r["return_rate"]) for r in weblogs.host_return_rate(spark, scratch).collect()}
    assert rates == {1: (2, 1, 0.5), 2: (1, None, None), 4: (1, None, None)}


def test_intervals_without_start_or_group_are_counted(spark):
    df = spark.createDataFrame([(None, 1, 5), (None, 4, 6), (1, None, 3), (1, 2, None)], "g int, s int, e int")
    got = {r["g"]: (r["entries"], r["overlapping_pairs"]) for r in overlapping_pair_counts(df, ["g"], "s", "e").collect()}
    assert got == {None: (2, 1), 1: (2, 0)}
