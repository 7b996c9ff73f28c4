"""How the tokens of two tokenizers line up over a corpus.

Both cut the same bytes, so the ends of their tokens are two ascending lists
of offsets. An offset in both lists ends a *group*: the tokens of either side
since the last one cover the same bytes. The lists are merged by *merge
path*: binary searches along diagonals divide the merge into pieces of equal
work that need nothing of each other. Each piece emits the ends that its parts
of the lists have in common; an end whose two entries fall to different pieces
is stitched on from their first and last entries.

Neither tokenizer joins text across a single space between two words, so
a slice of documents is cut there and each different word is encoded and
aligned once. How often an id pair is linked is counted over the whole corpus
in Spark, from each slice's counts.
"""
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import words as w
from tessera.llm.blocks import squeeze, unsqueeze
from tessera.llm.tokens import load_tokenizer
from tessera.sources.storage import scratch_dir

SLICE_BYTES = 2 << 20  # of text in a row of words and links; a longer text has its own
PIECE = 1 << 15  # tokens of both sides in one piece of the merge

# Encoding a text equals encoding these parts, each after its own space.
_WORDS = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

# After an id in the list of groups: another of its side, the other side, another group, another word.
_AFTER = (",", "|", ";", "\n")

_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
# A slice's arrays are compressed; only its pairs are for Spark to read.
_SLICE = pa.schema(
    [
        ("slice", pa.int64()),
        ("doc_id", pa.list_(pa.int64())),
        ("size", pa.binary()),  # words of each document
        ("word", pa.binary()),  # of all documents, in order
        ("n_a", pa.binary()),  # of each different word, as are the next three
        ("n_b", pa.binary()),
        ("n_links", pa.binary()),
        ("groups", pa.binary()),  # as lines
        ("link", pa.binary()),  # the pair of each link of each different word
        ("pair", pa.list_(_PAIR)),  # the different pairs, and their links in this slice
    ]
)
_SLICE_DDL = (
    "slice bigint, doc_id array<bigint>, size binary, word binary, n_a binary, n_b binary, n_links binary, groups binary, "
    "link binary, pair array<struct<a:int,b:int,n:bigint>>"
)
_RESULT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def align_tokenizers(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """Align the tokens of every text under two tokenizers, A and B.

    A is a byte-level file of the tokenizers library, B a model of the
    sentencepiece library that marks spaces and falls back to bytes; every
    executor can read both. Texts are encoded after one space, which B adds by
    itself, and without special tokens: their strings are plain text.

    ``groups`` lists the groups in order, ids joined by commas and A's before
    B's: ``a1,a2|b1;a3|b2,b3``. The last tokens of a group are *linked*.
    ``count_sum`` adds up, over a text's links, how often the corpus links the
    same two ids; ``n_best`` counts the links whose B id is linked with no A
    id more often.

    A NULL or empty text, or one whose bytes a tokenizer changes, has no
    tokens: zeros and an empty string. Each row counts and gives a row, also
    where a ``doc_id`` is NULL or repeats; other columns are left out.
    """
    spark = docs.sparkSession

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, piece_model)
        for n, batch in enumerate(w.slices(batches, 1, SLICE_BYTES)):
            row = {"slice": TaskContext.get().partitionId() << 32 | n, "doc_id": batch.column(0)}
            for name, value in aligner.slice(batch.column(1).to_pylist()).items():
                row[name] = value if name == "pair" else squeeze(value if name == "groups" else value.astype(np.int32).tobytes())
            lists = [pa.array([row[f.name]], f.type) for f in _SLICE]
            yield pa.RecordBatch.from_arrays(lists, schema=_SLICE)

    # Written once, as the plan below reads it twice and encoding is costly.
    path = scratch_dir(spark, "alignment")
    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, _SLICE_DDL)
    found.write.option("parquet.block.row.count.limit", 8).parquet(path)
    slices, again = (spark.read.schema(_SLICE_DDL).parquet(path) for _ in range(2))

    linked = slices.select("slice", F.posexplode("pair").alias("at", "pair")).select("slice", "at", "pair.*")
    counts = linked.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # At most one row per A id meets in a window.
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    told = linked.join(counts, ["a", "b"]).select("slice", "at", "count", "best")
    return again.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(_documents, _RESULT)


def _documents(row: pa.Table, told: pa.Table) -> pa.Table:
    """A slice's documents, given the corpus-wide counts of its pairs."""
    read = lambda name: unsqueeze(row[name][0].as_py())
    size, word, n_a, n_b, n_links, link = (np.frombuffer(read(x), np.int32) for x in ("size", "word", "n_a", "n_b", "n_links", "link"))
    count, best = np.zeros((2, told.num_rows), np.int64)
    count[told["at"].to_numpy()] = told["count"].to_numpy()
    best[told["at"].to_numpy()] = told["best"].to_numpy()
    cuts = lambda sizes: np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    links, texts = cuts(n_links), cuts(size)
    by_word = lambda of_pair: np.diff(cuts(of_pair[link])[links])
    total = lambda of_word: np.diff(cuts(of_word[word])[texts])
    groups = np.array(read("groups").decode().split("\n"), object)[word]
    return pa.table(
        {
            "doc_id": row["doc_id"].combine_chunks().flatten(),
            "n_a": total(n_a),
            "n_b": total(n_b),
            "n_groups": total(n_links),
            "n_links": total(n_links),
            "n_best": total(by_word(best)),
            "count_sum": total(by_word(count)),
            "groups": pa.array([";".join(groups[i:j]) for i, j in zip(texts[:-1], texts[1:], strict=True)], pa.string()),
        }
    )


class Aligner:
    """Encodes and aligns the words of slices of texts."""

    def __init__(self, byte_level: str, piece_model: str):
        self.a = load_tokenizer(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        chars = _byte_chars()
        names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        # Special tokens never occur, so their names need no decoding.
        self.a_bytes = [bytes(map(chars.get, x)) if set(x) <= chars.keys() else x.encode() for x in names]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        # Every id as text with what may follow it; B's ids come after A's.
        names = [str(i) for side in (self.a_bytes, self.b_bytes) for i in range(len(side))]
        self.listed = [x + after for x in names for after in _AFTER]
        self.a_size, self.b_size = (np.array([len(x) for x in side], np.int64) for side in (self.a_bytes, self.b_bytes))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        byte = _BYTE_PIECE.fullmatch(piece) if self.b.is_byte(i) else None
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def slice(self, texts: list[str | None]) -> dict:
        """The words of some texts, and what each different word aligns to."""
        index: defaultdict[str, int] = defaultdict(count().__next__)
        split = [list(map(index.__getitem__, _WORDS.split(x))) if x else [] for x in texts]
        words = list(index)
        ids_a = [x.ids for x in self.a.encode_batch_fast([" " + x for x in words], add_special_tokens=False)]
        ids_b = self.b.encode(words, num_threads=1) if words else []
        changed = self._changed(words, ids_a, ids_b)
        if changed:
            split = [[] if changed.intersection(x) else x for x in split]
            for k in changed:
                ids_a[k] = ids_b[k] = []

        (n_a, a), (n_b, b) = _flat(ids_a), _flat(ids_b)
        # All words end to end: both sides end together where a word does.
        at_a, at_b = common_ends(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]))
        n_links = np.diff(np.concatenate([[0], np.searchsorted(at_a, np.cumsum(n_a))]))
        size, word = _flat(split)
        pair, link = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
        times = np.repeat(np.bincount(word, minlength=len(words)), n_links)
        n = np.bincount(link, times, len(pair)).astype(np.int64)
        columns = [pa.array(x, t) for x, t in ((pair >> 32, pa.int32()), (pair & 0xFFFFFFFF, pa.int32()), (n, pa.int64()))]
        return {
            "size": size,
            "word": word,
            "n_a": n_a,
            "n_b": n_b,
            "n_links": n_links,
            "groups": self._lines(a, b, at_a, at_b, n_links),
            "link": link,
            "pair": pa.StructArray.from_arrays(columns, fields=list(_PAIR)),
        }

    def _changed(self, words: list[str], ids_a: list[list[int]], ids_b: list[list[int]]) -> set[int]:
        """The words whose bytes, after a space, are not those of their tokens."""
        sides = ((ids_a, self.a_bytes), (ids_b, self.b_bytes))
        raw = "".join([" " + x for x in words]).encode()
        if all(b"".join(map(known.__getitem__, chain.from_iterable(ids))) == raw for ids, known in sides):
            return set()
        spelt = lambda ids, known: b"".join([known[i] for i in ids])
        return {k for k, x in enumerate(words) if any(spelt(ids[k], known) != b" " + x.encode() for ids, known in sides)}

    def _lines(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, n_links: np.ndarray) -> bytes:
        """The groups of each word, in lines."""
        last = np.full(len(at_b), _AFTER.index(";"))
        last[np.cumsum(n_links)[n_links > 0] - 1] = _AFTER.index("\n")
        a, b = a * len(_AFTER), (b + len(self.a_bytes)) * len(_AFTER)
        a[at_a] += _AFTER.index("|")
        b[at_b] += last
        # A's ids of a group stand before B's.
        group_a, group_b = np.searchsorted(at_a, np.arange(len(a))), np.searchsorted(at_b, np.arange(len(b)))
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.concatenate([[0], at_b + 1])[group_a]] = a
        out[np.arange(len(b)) + at_a[group_b] + 1] = b
        lines = "".join(map(self.listed.__getitem__, out.tolist()))
        if (n_links == 0).any():  # words of changed texts have an empty line
            given = iter(lines.split("\n"))
            lines = "\n".join([next(given) if n else "" for n in n_links.tolist()]) + "\n"
        return lines.encode()


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of some lists, and all their values."""
    size = np.fromiter(map(len, lists), np.int64, len(lists))
    return size, np.fromiter(chain.from_iterable(lists), np.int64, size.sum())


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where two strictly ascending arrays hold the same values."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    i = path_splits(a, b, diagonals)
    j = diagonals - i
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i1, i2, j1, j2 in zip(i[:-1], i[1:], j[:-1], j[1:], strict=True):
        if i1 and j1 < j2 and a[i1 - 1] == b[j1]:  # its other half ended the piece before
            found_a.append([i1 - 1])
            found_b.append([j1])
        mine, other = a[i1:i2], b[j1:j2]
        if len(mine) and len(other):
            near = np.minimum(np.searchsorted(other, mine), len(other) - 1)
            same = np.flatnonzero(other[near] == mine)
            found_a.append(i1 + same)
            found_b.append(j1 + near[same])
    return np.concatenate(found_a), np.concatenate(found_b)


def path_splits(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` values of the merge come from ``a``, for
    each diagonal ``d``; of equal values, that of ``a`` is first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        ahead = np.zeros(len(diagonals), bool)
        ahead[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    return low


def _byte_chars() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where Latin-1 prints it, else the next one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printed]
    return {chr(x): x for x in printed} | {chr(0x100 + k): x for k, x in enumerate(others)}


@lru_cache(maxsize=1)
def _aligner(byte_level: str, piece_model: str) -> Aligner:
    """Loaded once per worker process."""
    return Aligner(byte_level, piece_model)
