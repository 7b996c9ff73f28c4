import random
import re

from tessera.llm.repeated_windows import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, ws in words:
        i = float("inf") if i is None else i
        for k in range(len(ws) - size + 1):
            key = tuple(ws[k : k + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, ws in words:
        covered = set()
        for k in range(len(ws) - size + 1):
            if first[tuple(ws[k : k + size])] < (float("inf") if i is None else i):
                covered.update(range(k, k + size))
        out.append((i, len(ws), len(covered), " ".join(x for k, x in enumerate(ws) if k not in covered)))
    return out


def check(spark, rows, size):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string").repartition(3)
    got = remove_repeated_windows(docs, size).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(rows, size), key=key)


def test_random_texts_with_shared_passages(spark):
    pick = random.Random(1)
    vocabulary = ["a", "b", "été", "dあ", "e,", " f"]
    shared = [" ".join(pick.choices(vocabulary, k=12)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [" ".join(pick.choices(vocabulary, k=pick.randrange(20))) for _ in range(4)]
        parts += pick.sample(shared, 2)
        pick.shuffle(parts)
        rows.append((i * 7 % 61, pick.choice(["\n", "  ", "\t \x0b"]).join(parts)))
    check(spark, rows, 5)


def test_odd_rows(spark):
    long_text = " ".join(f"w{i % 97}" for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (9, long_text), (5, long_text), (5, long_text), (None, long_text), (None, "x y z x y z x y z"), (7, "x" * 3_000_000 + " y z q"), (8, "x" * 3_000_000 + " y z q")]
    check(spark, rows, 3)


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
