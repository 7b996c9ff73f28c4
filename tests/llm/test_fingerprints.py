import random

from pyspark.sql import functions as F

from tessera.llm.fingerprints import anchors, edited_fingerprints


def by_hand(rows):
    """The edited texts, from rows with different ids."""
    order = sorted((r for r in rows if r[0] is not None), reverse=True)
    follows = {a[0]: b[1] or "" for a, b in zip(order, order[1:] + order[:1], strict=True)}
    out = {}
    for key, text in rows:
        text = text or ""
        cut = len(text) // 3
        out[key] = text[: len(text) - cut] + follows.get(key, "")[:cut]
    return out


def test_edited_texts_and_likeness(spark):
    pick = random.Random(2)
    rows = [(i * 13 % 401, " ".join(f"é{pick.randrange(900)}" for _ in range(pick.randrange(60, 300)))) for i in range(80)]
    rows += [(500, None), (501, ""), (502, "ab"), (503, "漢字" * 400), (504, "w " * 50_000), (None, "no id here"), (505, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, next string").repartition(4)
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    assert {k: r.edited for k, r in got.items()} == by_hand(rows)
    assert all(r.n_chars == len(t or "") for (k, t) in rows for r in [got[k]])
    assert got[505].fingerprint == got[rows[0][0]].fingerprint
    assert got[500].fingerprint == got[501].fingerprint
    for key, _ in rows[:80]:
        assert 0.3 < got[key].near_edited < 0.8
        assert got[key].near_next < 0.05 or key == 0
    assert got[503].near_edited > 0.3


def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    words = [f"w{i * i % 997}" for i in range(200)]
    df = spark.createDataFrame([(" ".join(words),), (" ".join(["x"] * 7 + words + ["y"] * 9),)], "text string")
    plain, shifted = ({(a.at, a.code) for a in r[0]} for r in df.select(anchors(F.col("text"))).collect())
    assert len(plain) > 20
    assert {(at + 7, code) for at, code in plain} <= shifted


def test_every_text_has_an_anchor(spark):
    rows = [(i, " ".join(f"{i}x{j}" for j in range(i % 14))) for i in range(300)]
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.fingerprint and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_edited_short_texts_keep_an_anchor(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randrange(1, 13)))
    rows = [(i, " ".join(word() for _ in range(1 + i % 80))) for i in range(320)]
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in got if r.near_edited == 0] == []
    assert sum(r.near_next for r in got) / len(got) < 0.02


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "b b b"), (1, "a a a"), (0, "zzz zzz"), (0, "zzz zzz")]
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.edited) for r in got) == [(0, "zzz za "), (0, "zzz za "), (1, "a a z"), (1, "b b z")]
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
