import random
from collections import Counter

import pyarrow as pa

from tessera.llm import blocks, repeated_bytes
from tessera.llm.repeated_bytes import remove_repeated_bytes


def brute_force(rows, size):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(x[i : i + size] for x in data for i in range(len(x) - size + 1))
    out = []
    for (key, _), x in zip(rows, data, strict=True):
        gone = [False] * len(x)
        for i in range(len(x) - size + 1):
            if seen[x[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(x), sum(gone), spans, bytes(c for c, g in zip(x, gone, strict=True) if not g)))
    return out


def test_random_texts_and_odd_rows(spark):
    pick = random.Random(9)
    shared = ["".join(pick.choices("abé漢 ", k=30)) for _ in range(5)]
    rows = [(i, "".join(pick.choices("abcdef", k=pick.randrange(40))) + pick.choice(shared) + "".join(pick.choices("xyz", k=9))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "q" * 21), (93, "r" * 5000), (94, "short"), (None, rows[0][1]), (5, rows[5][1]), (95, shared[0]), (96, shared[0])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, kept long").repartition(3)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    got = sorted(map(tuple, remove_repeated_bytes(docs, 20).collect()), key=key)
    assert [(*r[:4], bytes(r[4])) for r in got] == sorted(brute_force(rows, 20), key=key)


def test_a_very_frequent_line_between_different_texts(spark):
    pick = random.Random(4)
    text = lambda: "".join(pick.choices("abcd", k=14))
    rows = [(i, text() + "one common line" + text()) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, remove_repeated_bytes(docs, 20).collect()))
    assert [(*r[:4], bytes(r[4])) for r in got] == brute_force(rows, 20)


def test_only_one_of_several_copies_is_compared():
    text = "".join(random.Random(2).choices("abcdefgh", k=3000)).encode()
    row = lambda key: {"block": [key], "doc_id": [[key]], "size": [[len(text)]], "text": [blocks.squeeze(text)]}
    copies = [blocks.Block(pa.table(row(key))) for key in (7, 3, 5)]
    asked = [dict(repeated_bytes._seeds(block, 200, 1))[0] for block in copies]
    told = [{0: body} for body in repeated_bytes._counted(asked)]
    sent = [list(repeated_bytes._transforms(block, said, 200, 1)) for block, said in zip(copies, told, strict=True)]
    assert list(map(len, sent)) == [0, 1, 0]


def test_repeats_within_one_text_and_between_copies(spark):
    pick = random.Random(6)
    text = "".join(pick.choices("abcd", k=120))
    rows = [(1, "ab" * 40), (2, "x" * 21), (3, text), (4, text), (5, text[:50] + "-" + text[50:]), (6, text[30:70]), (7, "abcdefghijk" * 5), (8, "uvw" * 6 + "uv")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, remove_repeated_bytes(docs, 20).collect()))
    assert [(*r[:4], bytes(r[4])) for r in got] == brute_force(rows, 20)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
