import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.token_alignment import align_tokenizers, common_ends

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_the_merge_find_all_common_values(piece):
    pick = random.Random(piece)
    for _ in range(200):
        a, b = (np.array(sorted(pick.sample(range(30), pick.randrange(25))), np.int64) for _ in range(2))
        at_a, at_b = common_ends(a, b, piece)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def whole_texts(texts):
    """Each text encoded as a whole; its groups by a plain walk over the ends."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        if b"".join(map(piece, ids_b)) != (" " + text if text else "").encode():
            ids_a, ids_b = [], []
        ends, at = {}, 0
        for k, i in enumerate(ids_b):
            at += len(piece(i))
            ends[at] = k
        groups, last_a, last_b, size = [], 0, 0, 0
        for k, i in enumerate(ids_a):
            size += len(raw_token(a, i))
            if size in ends:
                j = ends[size]
                groups.append((ids_a[last_a : k + 1], ids_b[last_b : j + 1]))
                last_a, last_b = k + 1, j + 1
        assert not ids_a or (last_a, last_b) == (len(ids_a), len(ids_b))
        counts.update((x[-1], y[-1]) for x, y in groups)
        rows.append((len(ids_a), len(ids_b), groups))
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    out = []
    for n_a, n_b, groups in rows:
        links = [(x[-1], y[-1]) for x, y in groups]
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(counts[p] == top[p[1]] for p in links), sum(counts[p] for p in links), listed))
    return out


def raw_token(tokenizer, i):
    """A token's bytes, by the published character table of byte-level BPE."""
    keep = list(range(33, 127)) + list(range(161, 173)) + list(range(174, 256))
    rest = [x for x in range(256) if x not in keep]
    table = {chr(x): x for x in keep} | {chr(256 + k): x for k, x in enumerate(rest)}
    return bytes(table[c] for c in tokenizer.id_to_token(i))


# Made-up texts: white space of all kinds, special tokens' strings, characters that either side cuts into bytes.
TEXTS = [
    None, "", " ", "  ", "a", "It's 12.5% of\tthe  café \n\nand don't", " leading and trailing ", "x▁y same words", "same words",
    "<s>a</s> <|endoftext|> <0x41> <unk>", "日本語のテキスト 🙂🙃 é́ x", "a b　c \u0085 d\x1ce \x1f f", "same words", "internationalisation " * 20,
    "a \x00 b", "\r\n x", "tab\t tab", "ﬁ ½ İ",
]


def test_alignment_equals_that_of_whole_texts(spark):
    docs = spark.createDataFrame([(k if k else None, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    got = {(r.doc_id or 0): tuple(r)[1:] for r in align_tokenizers(docs, *FILES).collect()}
    want = whole_texts(TEXTS)
    assert len(got) == len(TEXTS)
    for k, row in enumerate(want):
        assert got[k] == row, TEXTS[k]


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
