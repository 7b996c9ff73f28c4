"""Remove long byte strings that occur more than once.

Equal strings hold the same *seeds* (short inner strings), so also the same
smallest one by hash. The text is cut into *fragments*, each the strings that
follow one another with one smallest seed. Seeds and whole fragments are
counted first. Each range of seeds, a *segment*, then receives the fragments
around seeds that occur again from all blocks of documents. Of fragments that
are copies of each other, only one is sent: every string of a copy occurs
again, and one copy is enough to find those strings elsewhere.

A block sends its fragments as a Burrows-Wheeler transform: its suffixes are
sorted once, where they are. With it go the places of those rows that begin a
whole string, so that the answer comes in the order of the text. A segment
merges these transforms without sorting suffixes anew. It names each row's
first bytes, then refines the interleave of all blocks' rows by the name of
the row that continues each, up to the length asked for. Every block's rows
are in order already, so each pass merges sorted runs. Rows with equal names
at the end share a prefix of that length: a repeated interval.
"""
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks as b
from tessera.llm import words as w

SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

# Text of one block; every byte of it takes some 100 bytes of memory.
BLOCK_BYTES = 2 << 20
# Text per segment, on average, if all of it repeats.
SEGMENT_BYTES = 4 << 20
# Seeds that occur more often are told apart by a second seed of the string.
OFTEN = 1 << 12


def remove_repeated_bytes(docs: DataFrame, size: int = 200) -> DataFrame:
    """Drop every byte covered by a string of ``size`` bytes that also starts
    anywhere else, in the same document or another. Strings are those of the
    input and never cross documents; overlapping ones count.

    Returns, for each row of ``docs``, ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the
    remaining bytes, which may cut a character. A NULL text is empty. Each row
    is a document, also where a ``doc_id`` repeats or is NULL. Other columns
    are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // SEGMENT_BYTES
    packed = b.pack(docs, BLOCK_BYTES)
    seeds = b.answer(b.ask(packed, lambda block: _seeds(block, size, parts)), _counted)
    shards = b.ask_again(packed, seeds, lambda block, told: _transforms(block, told, size, parts))
    merged = b.answer(shards, lambda bodies: _merge(bodies, size)).withColumn("segment", -1 - F.col("segment"))
    return b.conclude(packed, seeds.unionByName(merged), lambda block, told: _kept(block, told, size, parts), SCHEMA)


def _in_cache(f: Callable[[np.ndarray], np.ndarray], values: np.ndarray, width: int) -> np.ndarray:
    """``f``, which makes one value of every ``width`` consecutive ones,
    applied to pieces that fit a processor's cache."""
    step = 1 << 15
    starts = range(0, max(1, len(values) - width + 1), step)
    return np.concatenate([f(values[i : i + step + width - 1]) for i in starts])


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class _Fragments:
    """The fragments of a block, in the order of the text.

    ``at`` holds where strings start and ``key`` their smallest seeds; a
    fragment begins at ``first`` and has ``n`` strings. ``like`` is the first
    fragment with the same text, ``one`` lists these first ones, and ``seed``
    points into the different ``seeds``.
    """

    def __init__(self, block: b.Block, size: int, parts: int):
        seed = max(1, size // 4)
        self.width = size - seed + 1  # seeds of a string
        self.hashes = _in_cache(lambda data: w.windows(w._CODES[0][data], seed), block.data, seed)
        self.at = w.inside(block.bounds, size)
        self.key = _in_cache(lambda hashes: _slide(hashes, self.width, np.minimum), self.hashes, self.width)[self.at]
        self.begin, self.n = _runs(self.at, self.key)
        self.first = self.at[self.begin]
        self.raw, self.ends = block.data.tobytes(), self.first + self.n + size - 1
        # Only fragments that begin and end alike can have the same text.
        sides = w.mix(self.hashes[self.first] ^ w.mix(self.hashes[self.ends - seed]))
        _, which, count = np.unique(sides, return_inverse=True, return_counts=True)
        alike = np.flatnonzero(count[which] > 1)
        piece = _pieces(self.raw, self.first[alike], self.ends[alike])[0]
        self.like = np.arange(len(self.n))
        self.like[alike] = alike[np.unique(piece, return_index=True)[1][piece]]
        self.one = np.flatnonzero(self.like == np.arange(len(self.n)))
        self.seeds, self.seed = np.unique(self.key[self.begin], return_inverse=True)
        self.seed_groups = _grouped(w.mix(self.seeds), parts)
        self.one_groups = _grouped(sides[self.one], parts)


def _pieces(raw: bytes, first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, dict[bytes, int]]:
    """Number the different slices of a text as they appear."""
    known: dict[bytes, int] = {}
    piece = [known.setdefault(raw[i:j], len(known)) for i, j in zip(first.tolist(), ends.tolist(), strict=True)]
    return np.array(piece, np.int64), known


def _grouped(hashes: np.ndarray, parts: int) -> dict[int, np.ndarray]:
    """The indices of the hashes that belong to each segment."""
    part = hashes % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    return {int(part[mine[0]]): mine for mine in np.split(order, cuts) if len(mine)}


def _seeds(block: b.Block, size: int, parts: int) -> Iterator[tuple[int, bytes]]:
    """Every seed that is the smallest of some string and every different
    fragment, with their counts here."""
    f = _Fragments(block, size, parts)
    if not len(f.at):
        return
    # A string occurs twice in one fragment only if the seed also starts
    # before the last string does.
    early = f.hashes[f.at] == f.key
    early[f.begin + f.n - 1] = False
    count = np.bincount(f.seed, 1 + np.logical_or.reduceat(early, f.begin)).astype("<u4")
    twice = np.bincount(f.like)[f.one] > 1
    digests = [hashlib.blake2b(f.raw[i:j], digest_size=16).digest() for i, j in zip(f.first[f.one].tolist(), f.ends[f.one].tolist(), strict=True)]
    digests = np.frombuffer(b"".join(digests), "V16")
    none = np.zeros(0, np.int64)
    for k in f.seed_groups.keys() | f.one_groups.keys():
        seeds, pieces = f.seed_groups.get(k, none), f.one_groups.get(k, none)
        head = np.array([block.key, len(seeds), len(pieces)], "<i8")
        yield k, b.squeeze(b"".join(x.tobytes() for x in (head, f.seeds[seeds], digests[pieces], count[seeds], twice[pieces])))


def _counted(asked: list[bytes]) -> list[bytes]:
    """Tell each block which of its seeds occur again (1) or do often (2),
    and which of its fragments are copied (1) and which it shall send (2)."""
    bodies = [b.unsqueeze(x) for x in asked]
    heads = np.array([np.frombuffer(x, "<i8", 3) for x in bodies])
    # The first block sends, in whatever order the questions come.
    order = np.argsort(heads[:, 0])
    seeds, digests, count, twice = [], [], [], []
    for i in order:
        _, n, m = heads[i].tolist()
        seeds.append(np.frombuffer(bodies[i], np.uint64, n, 24))
        digests.append(np.frombuffer(bodies[i], "S16", m, 24 + 8 * n))
        count.append(np.frombuffer(bodies[i], "<u4", n, 24 + 8 * n + 16 * m))
        twice.append(np.frombuffer(bodies[i], bool, m, 24 + 12 * n + 16 * m))
    which = np.unique(np.concatenate(seeds), return_inverse=True)[1]
    total = np.bincount(which, np.concatenate(count))[which]
    often = (total > 1).astype(np.uint8) + (total > OFTEN)
    _, sends, which = np.unique(np.concatenate(digests), return_index=True, return_inverse=True)
    copied = (np.bincount(which, 1 + np.concatenate(twice))[which] > 1).astype(np.uint8)
    copied[sends] += 2
    told = [b""] * len(asked)
    edges = np.cumsum(heads[order, 1:], axis=0)[:-1]
    for i, x, y in zip(order, np.split(often, edges[:, 0]), np.split(copied, edges[:, 1]), strict=True):
        told[i] = b.squeeze(x.tobytes() + y.tobytes())
    return told


def _expand(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for ``n`` values each."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


class _Shard:
    """The different fragments that one block has for one segment.

    ``at`` and ``n`` tell where the strings of each occurrence start in the
    block, and ``piece`` which fragment it is.
    """

    def __init__(self, raw: bytes, at: np.ndarray, n: np.ndarray, size: int):
        self.piece, known = _pieces(raw, at, at + n + size - 1)
        self.at, self.n = at, n
        length = np.fromiter(map(len, known), np.int64, len(known))
        self.strings = length - size + 1  # of each fragment
        self.first = np.cumsum(self.strings) - self.strings
        self.known, self.size = known, size

    def transform(self) -> bytes:
        """The byte before each sorted suffix, which of them begin a whole
        string, and which string of the text that is."""
        text = np.frombuffer(b"".join(self.known), np.uint8)
        turned = lambda x, k: np.roll(x, -k)
        rows = _names(text, turned, self.size)[1]
        number = np.full(len(text), -1, np.int32)
        total = self.strings.sum()
        number[_expand(self.first + np.arange(len(self.first)) * (self.size - 1), self.strings)] = np.arange(total)
        number = number[rows]
        starts = number >= 0
        return b.squeeze(
            len(text).to_bytes(4, "little") + text[rows - 1].tobytes() + np.packbits(starts).tobytes() + number[starts].astype(_place(total)).tobytes()
        )

    def repeated(self, told: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where strings start in the block, and which of them occur again."""
        again = np.unpackbits(np.frombuffer(b.unsqueeze(told), np.uint8), count=self.strings.sum()).astype(bool)
        twice = np.bincount(self.piece)[self.piece] > 1
        return _expand(self.at, self.n), again[_expand(self.first[self.piece], self.n)] | np.repeat(twice, self.n)


def _place(n: int) -> str:
    """The type that numbers ``n`` strings."""
    return "<u2" if n <= 1 << 16 else "<u4"


def _names(first: np.ndarray, later: Callable[[np.ndarray, int], np.ndarray], size: int, kind: str | None = None, wanted: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
    """Number all suffixes in the order of their first ``size`` bytes; equal
    ones share a number. Returns the numbers and that order, of the ``wanted``
    suffixes only.

    ``later(x, k)`` is what ``x`` says of the suffix that starts k bytes
    later. Each pass joins the names of as many neighbouring prefixes as fit
    into 64 bits.
    """
    names, depth, bits = first, 1, 8
    while True:
        keys, reach, used = names.astype(np.uint64), depth, bits
        while reach < size and used + bits <= 64:
            more, length, room = (keys, reach, used) if 2 * used <= 64 and 2 * reach <= size else (names, depth, bits)
            at = min(reach, size - length)
            keys = keys << np.uint64(room) | later(more, at)
            reach, used = at + length, used + room
        if reach == size:
            keys = keys[wanted]
        order = np.argsort(keys, kind=kind)
        keys = keys[order]
        number = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        names, depth, bits = np.empty(len(order), np.uint32), reach, max(1, int(number[-1]).bit_length())
        names[order] = number
        if depth == size:
            return names, order


def _told(f: _Fragments, told: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What segments say of each seed and of the first of equal fragments."""
    seeds, pieces = np.zeros(len(f.seeds), np.uint8), np.zeros(len(f.n), np.uint8)
    none = np.zeros(0, np.int64)
    for k, body in told.items():
        if k >= 0:
            said, mine = np.frombuffer(b.unsqueeze(body), np.uint8), f.seed_groups.get(k, none)
            seeds[mine] = said[: len(mine)]
            pieces[f.one[f.one_groups.get(k, none)]] = said[len(mine) :]
    return seeds, pieces


def _shards(f: _Fragments, seeds: np.ndarray, pieces: np.ndarray, size: int, parts: int) -> Iterator[tuple[int, _Shard]]:
    """The fragments to send around seeds that occur again, by segment."""
    sent = (pieces > 1) & (seeds[f.seed] > 0)
    at = _expand(f.first[sent], f.n[sent])
    key = np.repeat(f.key[f.begin[sent]], f.n[sent])
    split = np.repeat(seeds[f.seed[sent]] > 1, f.n[sent])
    if split.any():
        second = _slide(f.hashes, f.width, np.maximum)[at[split]]
        key[split] = w.mix(key[split] ^ w.mix(second))
    begin, n = _runs(at, key)
    for segment, mine in _grouped(w.mix(key[begin]), parts).items():
        yield segment, _Shard(f.raw, at[begin[mine]], n[mine], size)


def _runs(at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the runs of adjacent positions with one key."""
    begin = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (key[1:] != key[:-1]))[: len(at)])
    return begin, np.diff(np.append(begin, len(at)))


def _transforms(block: b.Block, told: dict[int, bytes], size: int, parts: int) -> Iterator[tuple[int, bytes]]:
    f = _Fragments(block, size, parts)
    for segment, shard in _shards(f, *_told(f, told), size, parts):
        yield segment, shard.transform()


def _merge(asked: list[bytes], size: int) -> list[bytes]:
    """Merge the transforms of all blocks; tell each which of its
    whole strings another place has too."""
    before, starts, ahead, places, n = [], [], [], [], 0
    for body in map(b.unsqueeze, asked):
        rows = int.from_bytes(body[:4], "little")
        before.append(np.frombuffer(body, np.uint8, rows, 4))
        marks = (rows + 7) // 8
        starts.append(np.unpackbits(np.frombuffer(body, np.uint8, marks, 4 + rows), count=rows))
        places.append(np.frombuffer(body, _place(np.count_nonzero(starts[-1])), offset=4 + rows + marks))
        # The rows in order of the byte before them: the i-th of these is
        # the suffix that follows the first byte of row i.
        ahead.append(np.argsort(before[-1], kind="stable").astype(np.int32) + np.int32(n))
        n += rows
    jumps = [np.concatenate(ahead)]  # 1, 2, 4, ... bytes ahead
    while 1 << len(jumps) < size:
        jumps.append(jumps[-1][jumps[-1]])

    def later(x: np.ndarray, k: int) -> np.ndarray:
        for i, jump in enumerate(jumps):
            if k >> i & 1:
                x = x[jump]
        return x

    wanted = np.flatnonzero(np.concatenate(starts))
    names = _names(np.concatenate(before)[jumps[0]], later, size, "stable", wanted)[0]
    again = np.bincount(names)[names] > 1
    told = []
    for place, mine in zip(places, np.split(again, np.cumsum([len(x) for x in places])[:-1]), strict=True):
        in_text = np.empty(len(mine), bool)
        in_text[place] = mine
        told.append(b.squeeze(np.packbits(in_text).tobytes()))
    return told


def _kept(block: b.Block, told: dict[int, bytes], size: int, parts: int) -> pa.Table:
    n = len(block.data)
    edge = np.zeros(n + 1, np.int32)
    f = _Fragments(block, size, parts)
    seeds, pieces = _told(f, told)
    copied = pieces[f.like] & 1 > 0
    edge[f.first[copied]] += 1
    edge[f.ends[copied]] -= 1
    for segment, shard in _shards(f, seeds, pieces, size, parts):
        at, again = shard.repeated(told[-1 - segment])
        edge[at[again]] += 1
        edge[at[again] + size] -= 1
    removed = np.cumsum(edge)[:n] > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    starts = block.bounds[:-1][np.diff(block.bounds) > 0]
    begins[starts] = removed[starts]
    total = lambda mark: np.diff(np.concatenate([[0], np.cumsum(mark)])[block.bounds])
    kept = [block.data[i:j][~removed[i:j]].tobytes() for i, j in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
    return pa.table(
        {
            "doc_id": block.doc_id,
            "n_bytes": pa.array(np.diff(block.bounds)),
            "n_removed": pa.array(total(removed)),
            "n_spans": pa.array(total(begins)),
            "kept": pa.array(kept, pa.binary()),
        }
    )
