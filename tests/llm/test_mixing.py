import math
import random
import re

from tessera.llm.mixing import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fill(sizes, weights, wanted, epochs):
    """Reshare what capped sources leave over until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while free:
        left = wanted - sum(target.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = [s for s in free if shares[s] >= sizes[s] * epochs]
        if not full:
            target |= shares
            break
        for s in full:
            target[s] = sizes[s] * epochs
            free.discard(s)
    return target


def check(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, s, 9) for i, t, s in rows], "doc_id long, text string, source string, target long")
    got = mix_sources(docs, **options).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len(WORD.findall(t or ""))
    want = fill(sizes, options.get("weights", (5, 2, 1)), 1.5 * sum(sizes.values()), 2)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert math.isclose(r.target, want[r.source], abs_tol=1e-6), r
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    return got, taken, want


def test_targets_are_met_to_the_word_and_reruns_agree(spark):
    pick = random.Random(5)
    names = [None, "", "a", "B", "é", "src10", "src9", "\U0001f600", "￮"]
    rows = [(i, " ".join(["w"] * pick.randrange(40)), pick.choice(names + ["a"] * 8)) for i in range(400)]
    got, taken, want = check(spark, rows)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    again, _, _ = check(spark, rows[::-1])
    assert sorted(map(str, got)) == sorted(map(str, again))
    whole, taken, want = check(spark, rows, whole=True)
    assert all(r.taken == 0 or r.taken % r.size == 0 for r in whole)
    assert all(abs(taken[s] - want[s]) <= 20.5 for s in want)


def test_odd_rows(spark):
    check(spark, [(1, None, "a"), (None, "x y", "a"), (None, "x y", "a"), (2, " \t", None), (3, "w " * 200_000, "b")])
    check(spark, [(1, None, None), (2, "", "x")])
    check(spark, [])
