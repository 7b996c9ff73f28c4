import os
from collections import Counter

import corpus_pipeline


def test_stages_on_a_small_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema == docs.schema, name
        docs = spark.createDataFrame(after.toArrow())
    assert 0 < docs.select("doc_id").distinct().count() < before
    written = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert written.count() == docs.count()


def test_near_copies_go_from_a_similarity_of_080(spark):
    words = [f"w{i}" for i in range(110)]
    # Two replaced words leave 96 of 116 different shingles in common: 0.83.
    edited = [f"x{i}" if i in (30, 70) else w for i, w in enumerate(words)]
    # Three leave 91 of 121: 0.75.
    other = [f"y{i}" if i in (20, 50, 90) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def words(letter, n=60):
    return " ".join(f"{letter}{i}" for i in range(n))


def test_near_copies_are_judged_by_their_texts_whatever_their_id(spark):
    rows = [(1, words("a")), (2, words("b")), (2, words("b")), (2, words("c")), (2, words("a")), (3, words("c")), (4, None), (4, None), (None, words("a")), (None, words("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.schema == docs.schema
    assert Counter(map(tuple, kept.collect())) == Counter(rows[i] for i in (0, 1, 3, 6, 9))


def test_leaks_go_and_clean_texts_stay_whatever_their_id(spark, scratch):
    item = "the quick river runs past every old mill while the miller counts his sacks of flour"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, words("a")), (1, f"{words('b', 300)} {item}"), (1, words("c", 400)), (None, item), (None, words("d")), (2, None), (3, f"{item} {words('a')}"), (4, words("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert Counter(map(tuple, kept.collect())) == Counter(rows[i] for i in (0, 2, 4, 5, 7))


def test_mix_meets_its_target_whatever_the_ids(spark):
    rows = [(i, words("a", 100), "x") for i in (1, 1, 2, 3)] + [(None, words("b", 100), "x"), (None, words("b", 100), "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = corpus_pipeline.mix(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in taken) == 900 and {tuple(r) for r in taken} == set(rows[:-1])


def test_an_empty_corpus_passes_through_all_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
