"""Documents packed into blocks, and blocks that ask questions of segments.

Searching all documents for repeats needs every occurrence of a hash to meet
the others. Here a block of documents groups its hashes by *segment* (a
range of the hash space) and asks each segment one compact question; the
segment sees what all blocks asked and answers each of them. Volume follows
the input, no task holds more than one segment or one block, and a hash that
is in a third of all documents reaches its segment once per block.

The packed blocks are shuffled once by their id and the shuffle is reused by
every step that reads them, so they must come from a deterministic plan such
as a scan of files.
"""
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20

BLOCK_SCHEMA = "block bigint, doc_id array<bigint>, size array<bigint>, text binary"
QUESTION_SCHEMA = "segment bigint, block bigint, body binary"
ANSWER_SCHEMA = "block bigint, segment bigint, body binary"

_BLOCK = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("size", pa.list_(pa.int64())), ("text", pa.binary())]
)
_ZSTD = pa.Codec("zstd", 1)


def squeeze(data: bytes) -> bytes:
    """Compress, with the length in front."""
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def unsqueeze(body: bytes) -> bytes:
    return _ZSTD.decompress(body[8:], int.from_bytes(body[:8], "little"), asbytes=True)


def pack(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows of ``doc_id`` and ``text`` packed into blocks of compressed text.

    A NULL text is empty. A document is never cut: one larger than a block
    has a block of its own.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        ids, sizes, texts, held = [], [], [], 0

        def block():
            body = squeeze(b"".join(texts))
            return pa.RecordBatch.from_pylist(
                [{"block": task << 32 | n, "doc_id": ids, "size": sizes, "text": body}], schema=_BLOCK
            )

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_buffer()
                text = b"" if text is None else text.to_pybytes()
                if ids and held + len(text) > block_bytes:
                    yield block()
                    ids, sizes, texts, held, n = [], [], [], 0, n + 1
                ids.append(key)
                sizes.append(len(text))
                texts.append(text)
                held += len(text)
        if ids:
            yield block()

    packed = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(rows, BLOCK_SCHEMA)
    return packed.repartition("block")


class Block:
    """One packed block, as arrays. A NULL doc_id ranks above all others."""

    def __init__(self, row: pa.Table):
        self.key = row["block"][0].as_py()
        self.doc_id = row["doc_id"].chunk(0).flatten()
        self.rank = self.doc_id.fill_null(2**63 - 1).to_numpy(zero_copy_only=False)
        size = row["size"].chunk(0).flatten().to_numpy(zero_copy_only=False)
        self.bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        self.data = np.frombuffer(unsqueeze(row["text"][0].as_py()), np.uint8)


def ask(blocks: DataFrame, question: Callable[[Block], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """Each block's questions: ``question`` yields (segment, body)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(pa.Table.from_batches([batch.slice(i, 1)]))
                yield from _questions(block.key, question(block)).to_batches()

    return blocks.mapInArrow(rows, QUESTION_SCHEMA)


def ask_again(
    blocks: DataFrame, answers: DataFrame, question: Callable[[Block, dict[int, bytes]], Iterator[tuple[int, bytes]]]
) -> DataFrame:
    """Each block's next questions, given its answers by segment."""
    return conclude(blocks, answers, lambda b, told: _questions(b.key, question(b, told)), QUESTION_SCHEMA)


def _questions(key: int, asked: Iterator[tuple[int, bytes]]) -> pa.Table:
    asked = list(asked)
    return pa.table(
        {
            "segment": pa.array([s for s, _ in asked], pa.int64()),
            "block": pa.array([key] * len(asked), pa.int64()),
            "body": pa.array([b for _, b in asked], pa.binary()),
        }
    ).combine_chunks()


def answer(questions: DataFrame, reply: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """``reply`` gets what all blocks asked one segment and returns as many
    answers, in the same order."""

    def rows(asked: pa.Table) -> pa.Table:
        asked = asked.combine_chunks()
        return pa.table(
            {
                "block": asked["block"],
                "segment": asked["segment"],
                "body": pa.array(reply(asked["body"].to_pylist()), pa.binary()),
            }
        )

    return questions.groupBy("segment").applyInArrow(rows, ANSWER_SCHEMA)


def conclude(
    blocks: DataFrame, answers: DataFrame, result: Callable[[Block, dict[int, bytes]], pa.Table], schema: str
) -> DataFrame:
    """The rows that ``result`` makes of each block and its answers."""

    def rows(block: pa.Table, told: pa.Table) -> pa.Table:
        return result(Block(block.combine_chunks()), dict(zip(told["segment"].to_pylist(), told["body"].to_pylist(), strict=True)))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rows, schema)
