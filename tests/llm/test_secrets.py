import random
from collections import Counter

from tessera.llm import secrets


def made_up(pick, letters, n):
    return "".join(pick.choices(letters, k=n))


def test_pattern_spans():
    # Credentials here are made up for the test.
    text = 'é "Api_Key": "abcdefgh-1234" x token = short; password: token = abcdefghijklmnop\nAKIA0123456789ABCD AKIA0 ſecret=abcdefghijklmn 0123456789abcdef01G'
    found = [(text[i:j], secrets.KINDS[k]) for i, k, j in sorted(secrets.pattern_spans(text))]
    assert found == [
        ('Api_Key": "abcdefgh-1234', "assign"),
        ("AKIA0123456789ABCD", "access"),
        ("0123456789abcdef01", "hex"),
    ]


def test_learnt_formats_find_bare_credentials(spark):
    # Keys of one invented format: after a password sign they teach it, alone they must be found.
    pick = random.Random(8)
    key = lambda: made_up(pick, "abcdefgh", 4) + "-" + made_up(pick, "0123456789", 6) + "-" + made_up(pick, "ABCDEF", 4)
    words = lambda: " ".join(made_up(pick, "abcdefghij", pick.randrange(3, 18)) for _ in range(40))
    rows = [(i, f"{words()} password={key()} {words()}") for i in range(200)]
    rows += [(i, f"{words()} {key()} {words()}") for i in range(200, 230)] + [(i, words()) for i in range(230, 300)]
    rows += [(300, None), (301, ""), (None, key()), (301, "x" * 500_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, spans long")
    got = secrets.find_secrets(docs, secrets.learn_formats(docs)).collect()
    assert len(got) == len(rows)
    learnt = {r.doc_id for r in got if any(s.kind.startswith("like-") for s in r.spans)}
    assert learnt >= set(range(200, 230)) | {None}
    assert len(learnt - set(range(200, 230)) - {None}) <= 3
    assert all([s.kind for s in r.spans][:1] == ["assign"] for r in got if r.doc_id is not None and r.doc_id < 200)


def test_formats_whose_keys_all_differ_in_shape(spark):
    # Made-up keys of two formats: few shapes that recur, and many that do not.
    pick = random.Random(5)
    common = lambda i: "0" * (12 + i % 30)
    key = lambda: "_" + made_up(pick, "abcdefABCDEF234567", 20) + "_"
    word = lambda: made_up(pick, "abcdefghij", pick.randrange(12, 18))
    rows = [(i, f"{word()} password={common(i)} {word()} {word()}") for i in range(300)]
    rows += [(i, f"{word()} password={key()} {word()} {word()}") for i in range(300, 600)]
    rows += [(i, f"{word()} {key()} {word()}") for i in range(600, 610)]
    rows += [(i, f"{word()} /{made_up(pick, 'abAB01', 14)}/") for i in range(610, 700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secrets.learn_formats(docs, max_examples=30)
    learnt = {r.doc_id for r in secrets.find_secrets(docs, formats).collect() if any(s.kind == "like-assign" for s in r.spans)}
    assert learnt == set(range(600, 610))
    ordinary = [secrets.shape(token) for i, text in rows[610:] for token in text.split()]
    assert all(formats.ordinary.score(symbols) > float("-inf") for symbols in ordinary)


def test_automaton_generalises_lengths():
    learnt = secrets.infer(Counter({"a" * n: int(5000 * 0.8**n) for n in range(1, 30)}))
    assert len(learnt.moves) < 6
    assert learnt.score("a" * 20) > learnt.score("0" * 20) == float("-inf")


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(docs, secrets.learn_formats(docs)).collect() == []
