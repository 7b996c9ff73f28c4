import random

from tessera.llm.decontamination import find_benchmark_texts

ITEMS = [
    (1, "Anna buys 12 apples at the market, gives Ben 5 of them, and then Anna walks 3 km home with the rest of the apples."),
    (2, "the quick river runs past every old mill while the miller counts his sacks of flour and sleeps"),
    (3, "too short"),
    (4, None),
    (None, "an item without an id is never looked for at all in any of the documents"),
]


def noise(pick, n):
    return " ".join(f"{pick.choice('abcdefgh')}{pick.choice(['la', 'mo', 'ri'])}{pick.choice(['s', 't', 'x'])}" for _ in range(n))


def test_copies_and_reparameterised_questions(spark):
    pick = random.Random(6)
    swapped = ITEMS[0][1].replace("Anna", "Carla").replace("Ben", "Dirk").replace("12", "31").replace("5", "7").replace("km", "miles")
    mixed = ITEMS[0][1].replace("Anna buys", "Carla buys").replace("then Anna", "then Edith").replace("Ben", "Carla").replace("12", "5,5")
    docs = [
        (10, f"{noise(pick, 50)} {ITEMS[0][1]} {noise(pick, 40)}"),
        (11, f"{noise(pick, 500)}. {swapped} {noise(pick, 40)}"),
        (12, f"{noise(pick, 5)} {ITEMS[1][1]} {ITEMS[1][1]}"),
        (13, noise(pick, 3000)),
        (14, None),
        (15, ""),
        (None, ITEMS[1][1]),
        (16, ITEMS[4][1]),
        (17, " ".join(ITEMS[0][1].split()[:9])),
        (18, ITEMS[1][1].upper()),
        (19, ITEMS[1][1]),
        (19, ITEMS[1][1]),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, doc_id long")
    got = {(r.doc_id, r.item_id): r.changed for r in find_benchmark_texts(docs, items).collect()}
    assert got == {(10, 1): False, (11, 1): True, (12, 2): False, (18, 2): False, (19, 2): False}
    unsure = find_benchmark_texts(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), items, least_consistent=0).collect()
    assert unsure[0].consistent < 1


def found(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in find_benchmark_texts(docs, items).collect()}


def test_each_occurrence_is_judged_by_itself(spark):
    pick = random.Random(3)
    item = ITEMS[0][1]
    one = item.replace("12", "31").replace("5", "7").replace("3 km", "8 km").replace("Anna", "Carla").replace("Ben", "Dirk")
    two = item.replace("12", "44").replace("5", "9").replace("3 km", "6 km").replace("Anna", "Edith").replace("Ben", "Frank")
    longer = lambda text: text.replace("at the market", "at the old market")
    clauses = "Anna has 3 red apples in the bag and Ben has 5 red apples in the bag"
    texts = [f"{item} {noise(pick, 30)} {one}", f"{one} {two}", f"{longer(one)} {noise(pick, 9)} {longer(two)}", clauses]
    assert found(spark, texts, [item, clauses]) == {(0, 0): False, (1, 0): True, (2, 0): True, (3, 1): False}


def test_copies_in_any_case(spark):
    item = "Anna met Ben in Paris. Then Carla asked Dirk for 12 apples. Edith and Frank walked 3 km to Rome with Greta."
    assert found(spark, [item.lower(), item.upper(), item.title(), item], [item]) == dict.fromkeys([(i, 0) for i in range(4)], False)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_texts(docs, items).collect() == []
    assert find_benchmark_texts(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []


def test_rows_that_share_an_id_are_searched_one_by_one(spark):
    pick = random.Random(9)
    docs = [(1, noise(pick, 700)), (1, f"{noise(pick, 300)} {ITEMS[1][1]}"), (2, noise(pick, 50)), (2, noise(pick, 50))]
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_benchmark_texts(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id, r.share, r.changed) for r in found] == [(1, 2, 1.0, False)]
