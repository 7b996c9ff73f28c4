import random

import numpy as np

from tessera.llm.quality import QualityModel, _Dense, _lesson, train

DOCS = "doc_id long, text string, lang string, source string, score double"


def made_up(n, seed):
    """Invented documents: good ones, shouting junk, and plain ones that hold
    one of three words standing in for insults."""
    pick = random.Random(seed)
    words = [f"word{i}" for i in range(400)]
    docs, labels = [], []
    for i in range(n):
        text, kind = pick.choices(words, k=pick.randrange(30, 200)), pick.random()
        if kind < 0.15:
            text = [x.upper() + "!!" for x in text]
        elif kind < 0.3:
            text[pick.randrange(len(text))] = pick.choice(["insulta", "insultb,", "Insultc"])
        docs.append((i, " ".join(text), "en", pick.choice(["a", "b", None]), 0.0))
        labels.append((i, int(kind >= 0.15), int(0.15 <= kind < 0.3)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = made_up(3000, 1)
    docs = spark.createDataFrame(docs, DOCS)
    model = train(docs, spark.createDataFrame(labels[:2000], "doc_id long, quality int, toxic int"), max_labelled=1500)
    kept = {r.doc_id: r.kept for r in model.score(docs).collect()}
    held_out = labels[2000:]
    assert len(kept) == 3000
    assert sum(kept[i] == (q == 1 and t == 0) for i, q, t in held_out) > 0.97 * len(held_out)
    accepted = model.accepted(docs)
    assert accepted.schema == docs.schema
    assert {r.doc_id for r in accepted.collect()} == {i for i, k in kept.items() if k}


def test_odd_rows(spark):
    docs, labels = made_up(600, 2)
    docs += [(None, "word1 word2", None, None, None), (700, None, None, "a", 1.0), (701, "", "en", "a", 1.0), (5, docs[5][1], "en", "a", 1.0), (702, "w " * 300_000, "en", "a", 0.0)]
    labels += [(3, 0, None), (None, 0, 0), (5, 0, 0), (9999, 1, 0)]
    docs = spark.createDataFrame(docs, DOCS)
    model = train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = model.score(docs).collect()
    assert len(rows) == 605
    assert all(0 <= r.score <= 1 for r in rows)


def test_without_labels_or_documents_everything_is_kept(spark):
    docs = spark.createDataFrame(made_up(5, 3)[0], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert all(r.kept for r in train(docs, none).score(docs).collect())
    empty = docs.limit(0)
    assert train(empty, none).score(empty).collect() == []
    assert QualityModel().accepted(empty).collect() == []


def test_lesson_is_an_upper_bound():
    pick = np.random.default_rng(4)
    x, label, use = pick.exponential(size=(50, 6)), pick.random(50) > 0.5, pick.random(50) > 0.3

    def loss(weight):
        score = x @ weight[:-1] + weight[-1]
        return (np.logaddexp(0, np.where(label, -score, score)) * use).sum()

    for _ in range(200):
        at, step = pick.normal(size=7) * pick.choice([0.1, 1, 5]), pick.normal(size=7) * pick.choice([0.001, 1, 10])
        lesson = _lesson(at)
        lesson.add(_Dense(x), label, use)
        assert lesson.n == use.sum()
        assert loss(at + step) <= loss(at) + lesson.slope @ step + lesson.curve @ step**2 / 2 + 1e-6


def test_a_rare_kind_teaches_at_every_size(spark):
    # Invented insults from a source without labels: the text gives them away, so the page view learns the source.
    docs, labels = made_up(1500, 6)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    probe = (-1, docs[0][1].lower().replace("!!", ""), "en", "new", 0.0)

    def page_score(plain, insults):
        pick = random.Random(7)
        text = lambda *more: " ".join([*pick.choices([f"word{i}" for i in range(400)], k=100), *more])
        others = [(10_000 + i, text(), "en", "a", 0.0) for i in range(plain)]
        others += [(50_000 + i, text("insulta", "insultb", "insultc"), "en", "new", 0.0) for i in range(insults)]
        model = train(spark.createDataFrame(docs + others, DOCS), labels)
        return model.score(spark.createDataFrame([probe], DOCS)).first().page_score

    unknown, small, large = page_score(600, 0), page_score(600, 30), page_score(6000, 300)
    assert max(small, large) < unknown - 0.1
    assert abs(small - large) < 0.1
