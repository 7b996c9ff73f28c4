"""Queries whose digests are checked against plain Python over a small corpus."""
import hashlib
import os
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import queries


def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    return folder, {r.doc_id: r.text or "" for r in rows}


def test_secret_spans(spark):
    folder, texts = corpus(spark)
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in queries.secret_spans(spark, folder).collect():
        text = texts[r.doc_id]
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(f"{kind}:{i}:{j}" for i, _, kind, j in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_token_output(spark):
    folder, texts = corpus(spark)
    whole, at = Tokenizer.from_file(queries.tokenizer_file()), 0
    for r in queries.token_output(spark, folder).orderBy("doc_id").collect():
        ids = whole.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
