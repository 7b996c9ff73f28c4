import random
import re

from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, percent, size):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, p in enumerate(sets):
        for j in range(i):
            if p and 100 * len(p & sets[j]) >= percent * len(p | sets[j]):
                group[root(i)] = root(j)
    names = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            names[root(i)] = min(names.get(root(i), key), key)
    return [(key, len(sets[i]), names.get(root(i)), key == names.get(root(i))) for i, (key, _) in enumerate(rows)]


def check(spark, rows, percent=85, size=5):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component long").repartition(4)
    got = near_duplicates(docs, percent, size).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(rows, percent, size), key=key)


def edited(pick, words, n):
    words = list(words)
    for _ in range(n):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return words


def test_families_of_edited_copies_and_a_common_passage(spark):
    pick = random.Random(3)
    passage = [f"common{i}" for i in range(60)]
    texts = []
    for family in range(6):
        source = [f"f{family}w{pick.randrange(300)}" for _ in range(pick.choice([8, 40, 150, 400]))]
        texts += [edited(pick, source, pick.randrange(6)) for _ in range(12)]
        chain = source
        for _ in range(6):
            chain = edited(pick, chain, 1)
            texts.append(chain)
    texts += [passage + [f"own{i}x{j}" for j in range(60)] for i in range(20)]
    pick.shuffle(texts)
    check(spark, [(i * 5 % 997, " ".join(t).title() if i % 3 else "\n".join(t)) for i, t in enumerate(texts)])
    check(spark, [(i, " ".join(t)) for i, t in enumerate(texts)], percent=60, size=3)


def test_odd_rows(spark):
    long_text = " ".join(f"w{i % 9973}" for i in range(100_000))
    rows = [(5, None), (6, ""), (7, " \t"), (8, "a b"), (3, "A  B"), (4, "b a"), (1, long_text), (2, long_text + " end"), (9, long_text), (9, long_text)]
    check(spark, rows)


def test_rows_without_an_id_join_groups(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "d"), (None, None)], "doc_id long, text string")
    got = near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == ["(4, 4, True)", "(None, 4, False)", "(None, None, True)", "(None, None, True)"]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 800), (800, 900), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {800: 800, 900: 800}
