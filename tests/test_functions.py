"""Edge cases of the column functions, on rows built here."""
import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    LETTERS,
    LETTERS_AND_APOSTROPHE,
    clock_seconds,
    duration_parts,
    duration_seconds,
    first_field,
    has_balanced_quotes,
    haversine_km,
    integer_token,
    leading_run,
    quoted_fields,
    safe_ratio,
    split_tokens,
    strip_quotes,
    words,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,seconds",
    [
        ("01:02:03.0000000", 3723),
        ("25:61:00", 93660),
        ("1:02:03", None),
        ("0x:15:00.0000000", None),
        ("", None),
        (None, None),
        ("00:00:00.0000000", 0),
    ],
)
def test_duration_seconds(spark, text, seconds):
    assert one(spark, text, duration_seconds("v")) == seconds


def test_duration_parts_of_short_hour(spark):
    h, m, s = duration_parts("v")
    row = spark.createDataFrame([("1:02:03",)], "v string").select(h, m, s).first()
    # '1:' is not an integer, '2:' neither, and '3' is.
    assert tuple(row) == (None, None, 3)


def test_clock_seconds(spark):
    assert one(spark, "23:59:59", clock_seconds("v")) == 86399


def test_duration_survives_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert one(spark, "0x:15:00", duration_seconds("v")) is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


LINE = "Hello, \"Quoted don't 'tis well-known café 42nd  a\tb élan"


def test_words_letters(spark):
    assert one(spark, LINE, words("v", LETTERS)) == ["hello", "don", "well", "caf", "a"]


def test_words_apostrophes(spark):
    assert one(spark, LINE, words("v", LETTERS_AND_APOSTROPHE)) == ["hello", "don't", "'tis", "well", "caf", "a"]


def test_words_equal_split_then_leading_run(spark):
    # Made-up lines with leading, trailing and repeated spaces, tabs,
    # capitals, accents, apostrophes and punctuation.
    lines = [
        "  The quick  brown\tfox's  ", "'''", "ÉCOLE été Été", "x", "", " ", "a-b c'd 'e", "İstanbul KELVIN",
        "don't  stop", "\"quoted\" words, here.",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, v string")
    for letters in (LETTERS, LETTERS_AND_APOSTROPHE):
        fast = {r["id"]: r["w"] for r in df.select("id", words("v", letters).alias("w")).collect()}
        pieces = df.select("id", F.posexplode(split_tokens("v")).alias("pos", "piece"))
        runs = pieces.select("id", "pos", leading_run("piece", letters).alias("w")).where(F.col("w") != "")
        slow = {}
        for r in runs.orderBy("id", "pos").collect():
            slow.setdefault(r["id"], []).append(r["w"])
        for i in range(len(lines)):
            assert fast[i] == slow.get(i, []), lines[i]


def test_quoted_fields_keeps_quotes_and_empty_tail(spark):
    assert one(spark, '1,"a, b",c,', quoted_fields("v")) == ["1", '"a, b"', "c", ""]


def test_quoted_fields_wide_line(spark):
    line = ",".join(['"x,y"'] * 20000)
    fields = one(spark, line, quoted_fields("v"))
    assert len(fields) == 20000 and fields[0] == '"x,y"'


def test_unbalanced_quotes_detected(spark):
    assert one(spark, '1,"a,b', has_balanced_quotes("v")) is False
    assert one(spark, '1,"a",b', has_balanced_quotes("v")) is True


def test_strip_quotes(spark):
    assert one(spark, '"abc"', strip_quotes("v")) == "abc"
    assert one(spark, '"', strip_quotes("v")) == '"'
    assert one(spark, "abc", strip_quotes("v")) == "abc"


def test_first_field(spark):
    assert one(spark, "h1\tx\ty", first_field("v")) == "h1"
    assert one(spark, "no tabs", first_field("v")) == "no tabs"


@pytest.mark.parametrize("token,value", [("  2", 2), (" 28 ", 28), ("-7", -7), ("", None), ("x", None), ("1.5", None), ("   ", None)])
def test_integer_token(spark, token, value):
    assert one(spark, token, integer_token("v")) == value


def test_safe_ratio(spark):
    df = spark.createDataFrame([(30, 120), (0, 0), (None, None)], "a bigint, b bigint")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [0.25, 0.0, 0.0]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 179.5, 10.0, -179.5)], "a double, b double, c double, d double")
    d = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert abs(d[0] - 111.19492664) < 1e-6
    assert d[1] < 120
