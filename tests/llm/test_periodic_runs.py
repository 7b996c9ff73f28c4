import random
import re

from tessera.llm.periodic_runs import periodic_runs


def brute_force(words, least):
    """All runs: for each period, the longest stretches that keep it."""
    n, runs = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j - i + q >= least:
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, length, q) for (s, length), q in runs.items()), key=lambda r: (r[0], r[2]))


def check(spark, rows, least=12):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int").repartition(2)
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words, least)
        gone = {k for s, length, q in runs for k in range(s + q, s + length)}
        want.append((i, len(words), runs, " ".join(x for k, x in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs(docs, least).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_random_texts_over_few_words(spark):
    pick = random.Random(3)
    rows = []
    for i in range(250):
        words = pick.choices(["a", "b", "é"][: 1 + i % 3], k=pick.randrange(60))
        part = pick.choices(["a", "b", "c", "d"], k=pick.randrange(1, 9))
        rows.append((i, "\t ".join(words[: len(words) // 2] + part * pick.randrange(6) + words[len(words) // 2 :])))
    check(spark, rows)
    check(spark, rows, least=2)


def test_periodic_words_and_long_periods(spark):
    pick = random.Random(4)
    part = [f"w{pick.randrange(40)}" for _ in range(90)]
    check(spark, [(0, "x " * 300), (1, " ".join(part * 3 + part[:17])), (2, " ".join(part + ["x"] + part * 2)), (3, "a b c " * 50 + "a b c d " * 50)])


def test_odd_rows(spark):
    same = "one two " * 6
    check(spark, [(None, same), (None, None), (1, ""), (1, " \n"), (2, same), (2, same), (3, "one"), (4, "one two " * 5 + "one")])
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_no_run_crosses_from_one_text_to_the_next(spark):
    docs = spark.createDataFrame([(i, "a b a b a") for i in range(20)], "doc_id long, text string").coalesce(1)
    assert all(r.runs == [] for r in periodic_runs(docs).collect())
