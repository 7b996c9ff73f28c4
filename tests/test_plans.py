"""Physical plans: no Python evaluation or cartesian products, filters and
column pruning reach the scans, and dimensions are broadcast."""
import pytest


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts_dimensions(spark, sf0001):
    from tessera.plans.broadcast import jobs as broadcast

    plan = plan_of(broadcast.commercial_ratio(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_flagship_scans_only_needed_log_columns(spark, sf0001):
    from tessera.plans.broadcast import jobs as broadcast

    plan = plan_of(broadcast.commercial_ratio(spark, sf0001))
    assert "ReadSchema: struct<LogServiceID:bigint,CategoryID:int,ProgramClassID:int,Duration:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1  # the final aggregate's shuffle only


def test_latest_version_dedup_reads_only_needed_columns(spark, sf0001):
    from tessera.plans.broadcast import jobs as broadcast

    plan = plan_of(broadcast.latest_entries(spark, sf0001, "LogServiceID", "LogDate", "StartTime", "EndTime"))
    assert "FileScan parquet" in plan
    for unused in ("ProgramTitle", "ProductionNO", "Duration", "SequenceNO", "CategoryID"):
        assert unused not in plan


def test_star_join_falls_back_when_a_dimension_is_too_large(spark, sf0001, monkeypatch):
    from tests.compare import same_rows
    from tessera.operators import joins
    from tessera.plans.broadcast import jobs as broadcast

    expected = broadcast.commercial_ratio(spark, sf0001).collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # With a one-row limit no dimension passes the size check, and with
    # automatic broadcasting off Spark must shuffle both sides.
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins.bounded_broadcasts, "__kwdefaults__", {"max_rows": 1})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = broadcast.commercial_ratio(spark, sf0001)
        plan = plan_of(df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert same_rows(df.collect(), expected)[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
