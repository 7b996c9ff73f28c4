"""Corpora written as token ids.

A token table holds *segments* of documents in ascending ``doc_id`` order.
Each segment has the ids of its documents end to end, as the compressed
blocks of :mod:`tessera.llm.token_codec`, and how many belong to each. Parquet
carries the blocks, so that writes commit as a whole and any store that Spark
reaches will do.
"""
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import token_codec as codec
from tessera.llm import words as w
from tessera.llm.tokens import word_encoder

SEGMENT_BYTES = 8 << 20  # of text
FILE_BYTES = 32 << 20  # of text in one file, about
ENCODED_BYTES = 1 << 20  # of text encoded at once

_SCHEMA = "file bigint, segment bigint, doc_id array<bigint>, size array<bigint>, block array<binary>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to it, and write the ids to a new
    folder ``path``.

    Documents are in ascending order of ``doc_id``, NULL first, then of text.
    A NULL text is empty: its document has only the end id. Other columns are
    not written. ``tokenizer`` is a file of the tokenizers library that every
    executor can read; it adds no special tokens.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for n, batch in enumerate(w.slices(batches, 1, SEGMENT_BYTES)):
            pieces, size = [], []
            for part in w.slices([batch], 1, ENCODED_BYTES):
                ids, bounds = encoder.encode(part.column(1))
                pieces.append(np.insert(ids, bounds[1:], np.uint32(end_id)))
                size.append(np.diff(bounds) + 1)
            row = {
                "file": TaskContext.get().partitionId(),
                "segment": n,
                "doc_id": batch.column(0).to_pylist(),
                "size": np.concatenate(size).tolist(),
                "block": codec.encode(np.concatenate(pieces)),
            }
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("file", pa.int64()), ("segment", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("size", pa.list_(pa.int64())), ("block", pa.list_(pa.binary()))]
            ))

    files = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(int(files), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(rows, _SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: ``doc_id``, ``start`` (how many ids
    all documents before it have), ``n_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers. A damaged block fails the read."""
    table = spark.read.parquet(path)
    # One row per segment, and one per file to carry sums between files.
    sizes = table.select("file", "segment", F.aggregate("size", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"))
    files = sizes.groupBy("file").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(files, "file").select(
        "file", "segment", (F.col("file_start") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("start")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, docs, size, blocks = (batch.column(k)[i] for k in range(4))
                ids = codec.decode(blocks.as_py()).astype("<u4", copy=False)
                size = np.array(size.as_py(), np.int64)
                cuts = np.concatenate([[0], np.cumsum(size)])
                body = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids)])
                found = pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(cuts[:-1] + start.as_py()), pa.array(size), body.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                yield from w.slices([found], 3)

    return (
        table.join(starts, ["file", "segment"])
        .select("start", "doc_id", "size", "block")
        .mapInArrow(rows, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )
