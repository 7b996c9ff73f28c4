import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tessera.llm.length_histogram import length_histogram
from tessera.llm.tokens import WordEncoder


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


# Made up for the tests, with marks and capitals that a tokenizer may join or drop.
TEXTS = [None, "", " \n", "a", "It's 12.5% of\tthe\x0bcafé", "a b a b <|endoftext|>x", "(A) Café; <|ENDOFTEXT|> f(x)[i]=J̌_y-'S it'S.ve, 'tis", "J̌ ǰ Ẹ̀.́a a≠b $<|endoftext|>.", "x\x1cy\x85z\xa0q　w", "İstanbul ΑΣ é ́x", "word " * 9000, "word " * 9000]


def test_words_encode_like_whole_texts(tokenizer):
    import pyarrow as pa

    ids, bounds = WordEncoder(tokenizer).encode(pa.array(TEXTS))
    whole = Tokenizer.from_file(tokenizer)
    for text, i, j in zip(TEXTS, bounds[:-1], bounds[1:], strict=True):
        assert ids[i:j].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_known_words_are_not_encoded_again():
    import pyarrow as pa

    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(pa.array(["the end of a café , . ( )"]))
    encoder.tokenizer = encoder.model = None
    ids, bounds = encoder.encode(pa.array(["The END, of", None, "(a) Café"]))
    assert bounds.tolist() == [0, 4, 4, len(ids)]


def test_histogram(spark, tokenizer):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, length long").repartition(2)
    whole = Tokenizer.from_file(tokenizer)
    lengths = [len(whole.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    want = []
    for n, count in Counter(lengths).items():
        longer = [x for x in lengths if x >= n]
        want.append((n, count, n * count, len(longer), sum(longer), sum(min(x, n) for x in lengths), sum(x <= n for x in lengths) / len(lengths)))
    assert sorted(map(tuple, length_histogram(docs, tokenizer).collect())) == sorted(want)
    assert length_histogram(docs.limit(0), tokenizer).collect() == []
