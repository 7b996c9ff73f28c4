import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_codec
from tessera.llm.token_files import read_tokens, write_tokens


@pytest.mark.parametrize(("n", "top"), [(0, 9), (1, 1), (300, 2), (900, 2**29), (token_codec.BLOCK_IDS + 1, 49408)])
def test_blocks_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    ids[: n // 2] = np.resize(ids[:7], n // 2)
    assert np.array_equal(token_codec.decode(token_codec.encode(ids)), ids)


def test_repetition_is_cheap_and_damage_is_found():
    blocks = token_codec.encode(np.resize(np.arange(50, dtype=np.uint32) * 900, 8000))
    assert sum(map(len, blocks)) < 2000
    broken = bytearray(blocks[0])
    broken[40] ^= 1
    with pytest.raises(ValueError):
        token_codec.decode([bytes(broken)])
    with pytest.raises(ValueError):
        token_codec.encode(np.array([2**29]))


def test_common_ids_are_known_and_memory_is_bounded():
    # In random order, so that only which ids are common can be known: 6 bits each.
    ids = np.random.default_rng(3).integers(33_000, 33_064, 5_000_000, np.uint32)
    tracemalloc.start()
    blocks = token_codec.encode(ids)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(map(len, blocks)) * 8 < 6.4 * len(ids)
    assert peak < 2.5 * ids.nbytes
    assert np.array_equal(token_codec.decode(blocks), ids)


def test_documents_round_trip_in_order(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choices(["It's", "a", "café,", "12%", "# x", "\n"], k=pick.randrange(60)))) for i in range(150)]
    rows += [(None, "no id"), (500, None), (501, ""), (502, "long " * 40_000), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start long").repartition(5)
    write_tokens(docs, f"{scratch}/tokens", file, end_id=2)
    got = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    whole, at = Tokenizer.from_file(file), 0
    for r, (key, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (key, at, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)


def test_empty_table(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", file, end_id=2)
    assert read_tokens(spark, f"{scratch}/none").collect() == []
