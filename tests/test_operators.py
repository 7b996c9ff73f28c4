"""Operators checked against brute-force versions on rows built here."""
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators import (
    exact_percentiles,
    keyed_poisson_sample,
    nearest_neighbours,
    overlapping_pair_counts,
    pairs_within,
    poisson_cdf,
    rollup_with_level,
    sessions,
    top_k_per_group,
    describe_columns,
)
from tessera.functions import haversine_km


def test_top_k_per_group_matches_full_ranking(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 9)}", f"t{i}", rng.randint(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, title string, v int")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("title")], 3, spread=8)
    got = sorted((r["g"], r["rank"], r["title"], r["v"]) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["g", "title", "v"]).sort_values(["g", "v", "title"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    want = sorted((r.g, r.rank, r.title, r.v) for r in pdf[pdf["rank"] <= 3].itertuples())
    assert got == want


def test_sessions_match_sequential_scan(spark):
    rng = random.Random(5)
    base = pd.Timestamp("2022-05-01")
    rows = []
    for i in range(2500):
        host = "hot" if rng.random() < 0.5 else f"h{rng.randint(0, 20)}"
        rows.append((host, (base + pd.Timedelta(seconds=rng.randint(0, 3 * 86400))).to_pydatetime(), i))
    # Repeated timestamps and gaps of exactly the limit.
    rows += [("edge", base.to_pydatetime(), 10_001), ("edge", base.to_pydatetime(), 10_002),
             ("edge", (base + pd.Timedelta(seconds=1800)).to_pydatetime(), 10_003),
             ("edge", (base + pd.Timedelta(seconds=3601)).to_pydatetime(), 10_004)]
    df = spark.createDataFrame(rows, "host string, ts timestamp_ntz, id long")
    got = sorted(
        (r["host"], r["session_start"], r["session_end"], r["events"])
        for r in sessions(df, "host", "ts", "id", gap_seconds=1800, bucket_seconds=3600).collect()
    )
    want = []
    for host, g in pd.DataFrame(rows, columns=["host", "ts", "id"]).sort_values(["ts", "id"]).groupby("host"):
        start = prev = None
        n = 0
        for ts in g["ts"]:
            if prev is not None and (ts - prev).total_seconds() > 1800:
                want.append((host, start.to_pydatetime(), prev.to_pydatetime(), n))
                start, n = None, 0
            start = ts if start is None else start
            prev, n = ts, n + 1
        want.append((host, start.to_pydatetime(), prev.to_pydatetime(), n))
    assert got == sorted(want)


def test_overlapping_pairs_match_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        s = rng.randint(0, 500)
        rows.append((rng.randint(0, 3), i, s, s + rng.choice([1, 5, 30, 90])))
    rows += [(9, 1000, 10, 20), (9, 1001, 20, 30), (9, 1002, 10, 20)]  # touching and identical spans
    df = spark.createDataFrame(rows, "g int, id int, s int, e int")
    got = {r["g"]: (r["entries"], r["overlapping_pairs"]) for r in overlapping_pair_counts(df, ["g"], "s", "e").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        spans = [r for r in rows if r[0] == g]
        pairs = sum(1 for i, a in enumerate(spans) for b in spans[i + 1:] if a[2] < b[3] and b[2] < a[3])
        want[g] = (len(spans), pairs)
    assert got == want


def test_exact_percentiles_match_definition(spark):
    rng = random.Random(11)
    values = [rng.choice([None, rng.randint(-50, 50), 10**12 + rng.randint(0, 5)]) for _ in range(997)]
    df = spark.createDataFrame([(v, v if v is None or v < 10**9 else None, None) for v in values], "a long, b long, c long")
    got = {r["column"]: tuple(r)[1:] for r in exact_percentiles(df, ["a", "b", "c"], [0.1, 0.9]).collect()}

    def definition(col):
        vs = sorted(v for v in col if v is not None)
        if not vs:
            return (None, None, None, None)

        def pick(p):
            return vs[max(1, math.ceil(p * len(vs) - 1e-12)) - 1]

        return (vs[0], pick(0.1), pick(0.9), vs[-1])

    assert got["a"] == definition(values)
    assert got["b"] == definition([v if v is None or v < 10**9 else None for v in values])
    assert got["c"] == (None, None, None, None)


def test_percentiles_of_one_to_ten(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "v int")
    row = exact_percentiles(df, ["v"], [0.1, 0.9]).first()
    assert (row["min"], row["p10"], row["p90"], row["max"]) == (1, 1, 9, 10)


def test_percentiles_of_many_unique_values_with_outliers(spark):
    ids, n = F.col("id"), 60_000
    top = 2**63 - 1
    df = spark.range(n).repartition(5).select(
        ids.alias("plain"),
        F.when(ids == 5, top).when(ids == 6, -top - 1).otherwise(ids).alias("outlier"),
        (ids + (2**62 + 1)).alias("close"),  # doubles cannot tell these apart
        F.when(ids % 3 == 0, 7).otherwise(ids * ids).alias("heavy"),
    )
    names, shares = df.columns, [0.0001, 0.1, 0.333, 0.5, 0.9, 1]
    got = {r["column"]: list(r)[2:-1] for r in exact_percentiles(df, names, shares).collect()}
    for name, values in zip(names, zip(*df.collect())):
        values = sorted(values)
        assert got[name] == [values[math.ceil(round(p * n, 6)) - 1] for p in shares], name


def test_describe_columns(spark):
    df = spark.createDataFrame([(i, str(i), f"x{i}") for i in range(1, 11)], "n int, s string, t string")
    rows = {r["column"]: r for r in describe_columns(df).collect()}
    assert rows["n"]["mean"] == 5.5 and rows["n"]["min"] == "1" and rows["n"]["max"] == "10"
    assert rows["s"]["mean"] == 5.5 and rows["s"]["max"] == "9"
    assert rows["t"]["mean"] is None and rows["t"]["count"] == 10


def test_keyed_sample_does_not_depend_on_partitioning(spark):
    df = spark.range(20000).withColumn("line", F.lit("same text"))
    one = sorted(r["id"] for r in keyed_poisson_sample(df.coalesce(1), ["id"], 0.1, 42).collect())
    many = sorted(r["id"] for r in keyed_poisson_sample(df.repartition(7), ["id"], 0.1, 42).collect())
    assert one == many
    assert len(one) != len(set(one))  # some rows drawn more than once
    n, f = 20000, 0.1
    assert abs(len(one) - f * n) <= 4 * math.sqrt(f * n)
    other = sorted(r["id"] for r in keyed_poisson_sample(df, ["id"], 0.1, 43).collect())
    assert other != one


def test_poisson_cdf():
    cdf = poisson_cdf(0.1)
    assert abs(cdf[0] - math.exp(-0.1)) < 1e-15 and cdf[-1] > 1 - 1e-15


def test_rollup_levels(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", None, 2), ("b", "y", None)], "k1 string, k2 string, v int")
    rolled = rollup_with_level(df, ["k1", "k2"], F.sum("v").alias("s")).select("k1", "k2", "level", "s")
    got = sorted(map(tuple, rolled.collect()), key=str)
    assert ("a", None, 0, 2) in got and ("a", None, 1, 3) in got and (None, None, 2, 3) in got and ("b", None, 1, None) in got


def _points(spark, rng, n):
    pts = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(n)]
    # Poles, the date line and duplicates of one location.
    pts += [(n, 89.99, 10.0), (n + 1, 89.98, -170.0), (n + 2, -10.0, 179.99), (n + 3, -10.0, -179.99),
            (n + 4, 0.0, 0.0), (n + 5, 0.0, 0.0)]
    return pts, spark.createDataFrame(pts, "id long, lat double, lon double")


def test_nearest_neighbours_match_brute_force(spark):
    pts, df = _points(spark, random.Random(13), 300)
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in nearest_neighbours(df).collect()}
    cross = df.alias("a").join(df.alias("b"), F.col("a.id") != F.col("b.id")).select(
        F.col("a.id").alias("id"), F.col("b.id").alias("other"),
        haversine_km("a.lat", "a.lon", "b.lat", "b.lon").alias("d"),
    )
    want = {}
    for r in cross.collect():
        best = want.get(r["id"])
        if best is None or (r["d"], r["other"]) < (best[1], best[0]):
            want[r["id"]] = (r["other"], r["d"])
    assert set(got) == set(want)
    for i in want:
        assert got[i][0] == want[i][0] and math.isclose(got[i][1], want[i][1], abs_tol=1e-9)


def test_pairs_within_match_brute_force(spark):
    pts, df = _points(spark, random.Random(17), 2000)
    got = {(r["id"], r["other_id"]) for r in pairs_within(df, 300.0).collect()}
    cross = df.alias("a").join(df.alias("b"), F.col("a.id") != F.col("b.id")).select(
        F.col("a.id").alias("id"), F.col("b.id").alias("other"),
        haversine_km("a.lat", "a.lon", "b.lat", "b.lon").alias("d"),
    )
    want = {(r["id"], r["other"]) for r in cross.where(F.col("d") <= 300.0).collect()}
    assert got == want and len(want) > 0


def _meridian(spark, n):
    """Points a hundredth of a degree apart, in a table of known small size."""
    return spark.range(n).select("id", (F.col("id") / 100).alias("lat"), F.lit(5.0).alias("lon"))


def test_pairs_within_broadcasts_no_side(spark):
    # Each point asks many cells, so the asks can be far larger than the points.
    pairs = pairs_within(_meridian(spark, 300), 1.2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == 2 * 299


def test_nearest_neighbours_broadcast_no_asks(spark, monkeypatch):
    plans = []

    def noted(*args, **kwargs):
        pairs = pairs_within(*args, **kwargs)
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return pairs

    monkeypatch.setattr("tessera.operators.spatial.pairs_within", noted)
    found = nearest_neighbours(_meridian(spark, 300), (1.0, 1.2)).collect()
    assert len(found) == 300 and {abs(r.id - r.nearest_id) for r in found} == {1}
    assert len(plans) == 2 and not any("Broadcast" in p for p in plans)


def test_nearest_neighbours_broadcast_no_settled_points(spark, monkeypatch):
    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    assert nearest_neighbours(_meridian(spark, 300), (1.0, 1.2)).count() == 300
    assert any("LeftAnti" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_points_at_a_pole_ask_few_cells(spark):
    # All longitudes meet here, so a grid of degrees would ask all its columns.
    poles = spark.createDataFrame([(1, 90.0, 10.0), (2, 90.0, -170.0), (3, -90.0, 0.0)], "id long, lat double, lon double")
    assert {(r.id, r.other_id) for r in pairs_within(poles, 0.001).collect()} == {(1, 2), (2, 1)}


def _sequence_rows(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        g = "hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}"
        o = rng.randint(0, 2000)
        rows.append((g, o, i, rng.randint(-3, 3), rng.random() < 0.5))
    return rows


def test_bucketed_neighbours_match_plain_windows(spark):
    from tessera.operators import bucketed_neighbour

    rows = _sequence_rows(19)
    df = spark.createDataFrame(rows, "g string, o int, id int, v int, f boolean").withColumn(
        "b", F.floor(F.col("o") / 97)
    )
    for direction in ("next", "prev"):
        got = bucketed_neighbour(df, ["g"], "b", ["o", "id"], ["id", "f"], direction=direction)
        got = {r["id"]: (r[f"{direction}_id"], r[f"{direction}_f"]) for r in got.collect()}
        pdf = pd.DataFrame(rows, columns=["g", "o", "id", "v", "f"]).sort_values(["g", "o", "id"])
        step = -1 if direction == "next" else 1
        pdf["n_id"] = pdf.groupby("g")["id"].shift(step)
        pdf["n_f"] = pdf.groupby("g")["f"].shift(step)
        want = {r.id: (None if pd.isna(r.n_id) else int(r.n_id), None if pd.isna(r.n_f) else bool(r.n_f))
                for r in pdf.itertuples()}
        assert got == want


def test_bucketed_prefix_sum_matches_running_sum(spark):
    from tessera.operators import bucketed_prefix_sum

    rows = _sequence_rows(23)
    df = spark.createDataFrame(rows, "g string, o int, id int, v int, f boolean").withColumn(
        "b", F.floor(F.col("o") / 50)
    )
    got = {r["id"]: r["run"] for r in bucketed_prefix_sum(df, ["g"], "b", ["o", "id"], "v", "run").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "o", "id", "v", "f"]).sort_values(["g", "o", "id"])
    pdf["run"] = pdf.groupby("g")["v"].cumsum()
    assert got == dict(zip(pdf["id"], pdf["run"]))


def test_text_reads_as_number_only_when_whole(spark):
    from tessera.operators.profiling import number_or_null

    values = ["12", " 3.5 ", "-1e3", ".5", "inf", "1d", "12:00:00", "P0070322", "", None, "1,000", "0x1F", "1e999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(number_or_null(F.col("v"))).collect()]
    assert got[:5] == [12.0, 3.5, -1000.0, 0.5, None]
    assert got[5:] == [None] * 8
