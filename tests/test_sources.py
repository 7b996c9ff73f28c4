"""Round trips through the file sources and sinks, in fresh folders."""
import glob
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera.sources import (
    AIRPORT_SCHEMA,
    read_csv_inferred,
    read_csv_with_schema,
    read_delimited,
    read_text,
    read_text_glob,
    write_csv,
    write_json,
    write_text,
)


def part_text(path: str, pattern: str = "part-*") -> str:
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(path, pattern))))


def test_csv_sink_bytes_and_fail_if_exists(spark, scratch):
    out = os.path.join(scratch, "csv")
    df = spark.createDataFrame([(" a ", None, "")], "x string, y string, z string")
    write_csv(df, out, n_files=1)
    assert part_text(out) == 'a,,""\n'
    with pytest.raises(AnalysisException):
        write_csv(df, out)


def test_json_sink_omits_nulls_and_keeps_spaces(spark, scratch):
    out = os.path.join(scratch, "json")
    write_json(spark.createDataFrame([(" a ", None)], "Name string, City string"), out, n_files=1)
    assert [json.loads(line) for line in part_text(out).splitlines()] == [{"Name": " a "}]


def test_text_sink_writes_verbatim(spark, scratch):
    out = os.path.join(scratch, "out.csv")
    write_text(spark.createDataFrame([('"A", "B"',), ("x\ty",)], "value string"), out, n_files=1)
    assert part_text(out).splitlines() == ['"A", "B"', "x\ty"]


def test_coalesced_sink_caps_files(spark, scratch):
    out = os.path.join(scratch, "capped")
    write_csv(spark.range(100).repartition(6), out, n_files=2)
    assert len(glob.glob(os.path.join(out, "part-*"))) <= 2
    out2 = os.path.join(scratch, "uncapped")
    write_csv(spark.range(100).repartition(6), out2, n_files=0)
    assert len(glob.glob(os.path.join(out2, "part-*"))) == 6


def test_csv_inferred_round_trip(spark, scratch):
    path = os.path.join(scratch, "counts.csv")
    with open(path, "w") as f:
        f.write("State,Color,Count\nTX,Red,20\nWA,Yellow,93\nCA,,\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"State": "string", "Color": "string", "Count": "int"}
    assert df.where(F.col("State") == "CA").first()["Count"] is None


def test_headerless_schema_csv_is_permissive(spark, scratch):
    path = os.path.join(scratch, "airports.dat")
    with open(path, "w") as f:
        # Made-up airport rows: a doubled quote, an extra field, a short row, a bad number.
        f.write('1,"Big ""Hub"", Intl","Town","Land","BHI","ABCD",1.5,2.5,30,"E","Zone/One",extra\n')
        f.write('2,"Short","Town"\n')
        f.write('zz,"Bad","Town","Land",\\N,"WXYZ",x,2,3,"N","Zone/Two"\n')
    rows = read_csv_with_schema(spark, path, AIRPORT_SCHEMA).orderBy("Id").collect()
    by_name = {r["Name"]: r for r in rows}
    assert by_name['Big "Hub", Intl']["Timezone_Olson"] == "Zone/One"
    assert by_name["Short"]["Country"] is None
    assert by_name["Bad"]["Id"] is None and by_name["Bad"]["Latitude"] is None


def test_delimited_keeps_durations_as_text(spark, scratch):
    path = os.path.join(scratch, "log.csv")
    with open(path, "w") as f:
        f.write("BroadcastLogID|LogDate|Duration\n1|2021-09-01|01:02:03.0000000\n")
    df = read_delimited(spark, path, sep="|")
    assert dict(df.dtypes)["Duration"] == "string"
    declared = read_delimited(spark, path, sep="|", schema="BroadcastLogID long, LogDate date, Duration string")
    assert declared.first()["Duration"] == "01:02:03.0000000"


def test_text_scan_keeps_blank_lines_and_glob(spark, scratch):
    for name, body in (("a.txt", "one\n\ntwo\n"), ("b.txt", "three\n"), ("c.md", "skip\n")):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body)
    assert [r["value"] for r in read_text(spark, os.path.join(scratch, "a.txt")).collect()] == ["one", "", "two"]
    assert read_text_glob(spark, os.path.join(scratch, "*.txt")).count() == 4


def test_star_schema_from_delimited_files(spark, scratch):
    from tessera.plans.broadcast.core import LOG_SCHEMA, commercial_measures, star_join
    from tessera.sources import read_delimited_tables

    # Made-up pipe-delimited log and dimensions.
    files = {
        "log": "BroadcastLogID|LogServiceID|LogDate|SequenceNO|AudienceTargetAgeID|CategoryID|ClosedCaptionID|"
               "ProgramClassID|ProgramTitle|Duration|StartTime|EndTime|ProductionNO|LogEntryTs\n"
               "1|7|2021-09-01|1||1||1|News|00:00:30.0000000|10:00:00|10:00:30||2021-09-01 11:00:00\n"
               "2|7|2021-09-01|2||1||2|Film|00:01:30.0000000|10:00:30|10:02:00||2021-09-01 11:00:00\n",
        "ids": "LogIdentifierID|LogServiceID|PrimaryFG\nCHAN|7|1\n",
        "cats": "CategoryID|CategoryCD|EnglishDescription\n1|010|General\n",
        "classes": "ProgramClassID|ProgramClassCD|EnglishDescription\n1|COM |Commercial\n2|MOV|Movie\n",
    }
    paths = {}
    for name, body in files.items():
        paths[name] = os.path.join(scratch, name + ".csv")
        with open(paths[name], "w") as f:
            f.write(body)
    t = read_delimited_tables(spark, paths, schemas={"log": LOG_SCHEMA})
    assert dict(t["cats"].dtypes)["CategoryCD"] == "int"  # inference turns the code 010 into 10
    ratio = commercial_measures(star_join(t["log"], t["ids"], t["cats"], t["classes"]), ["LogIdentifierID"]).first()
    assert (ratio["duration_commercial"], ratio["duration_total"], ratio["commercial_ratio"]) == (30, 120, 0.25)
