"""Remove word windows that an earlier document already has.

Two passes. The first merges partial count-min sketches of all windows: a
cell counts every window that falls into it, so it can only overestimate and
no repeated window is lost. The second groups exactly, by a 128-bit hash, the
windows whose every cell was hit at least twice, and finds the smallest
document of each.
"""
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks as b
from tessera.llm import words as w

SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"

# Cells of one segment of a sketch row: what one task merges.
SEGMENT_CELLS = 1 << 24
# Independent rows of the sketch.
DEPTH = 2
# Cells per window in each row; a fourth of the unrepeated windows share a
# cell in one row, a sixteenth in both.
SPARSITY = 4
# Windows of one segment in the exact pass, on average over all windows.
SEGMENT_WINDOWS = 1 << 21


def remove_repeated_windows(docs: DataFrame, size: int = 50) -> DataFrame:
    """Drop every word covered by a window of ``size`` words that also starts
    in a document with a smaller ``doc_id``; windows are those of the input.

    Returns, for each row of ``docs``, ``doc_id``, the words it had, the
    words removed, and ``text``: the kept words, joined by one space.

    A NULL or empty text, or one shorter than a window, keeps its words. Rows
    that share a ``doc_id`` never remove one another's words. A NULL
    ``doc_id`` ranks above all others. Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(1, -(-total // 6 * SPARSITY // SEGMENT_CELLS))  # segments per sketch row; words have some six bytes
    parts = max(1, total // 6 // SEGMENT_WINDOWS)

    packed = b.pack(docs)
    sketch = b.answer(b.ask(packed, lambda block: _cells(_Windows(block, size), cells)), _merge)
    exact = b.answer(b.ask_again(packed, sketch, lambda block, told: _suspects(_Windows(block, size), told, cells, parts)), _earliest)
    return b.conclude(packed, exact, lambda block, told: _kept(_Windows(block, size), told), SCHEMA)


class _Windows:
    """The words of a block and the hashes of its windows."""

    def __init__(self, block: b.Block, size: int):
        self.block, self.size = block, size
        self.starts, self.ends, self.bounds = w.spans(block.data, block.bounds)
        self.codes = w.hashes(block.data, self.starts, self.ends)
        self.at = w.inside(self.bounds, size)
        self.hash = w.windows(self.codes, size)[self.at] if len(self.at) else np.zeros(0, np.uint64)

    def second(self, at: np.ndarray) -> np.ndarray:
        """An independent hash of the windows at some word positions."""
        codes = w.hashes(self.block.data, self.starts, self.ends, lane=1)
        return w.windows(codes, self.size, lane=1)[at]

    def rank(self, at: np.ndarray) -> np.ndarray:
        return self.block.rank[np.searchsorted(self.bounds, at, "right") - 1]


def _row(hashes: np.ndarray, row: int, segments: int) -> np.ndarray:
    """The sketch cells of some windows in one row."""
    hashes = hashes if row == 0 else w.mix(hashes + np.uint64(row))
    return (hashes >> np.uint64(20)) % np.uint64(segments * SEGMENT_CELLS)


def _planes(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _from_planes(body: bytes, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(body, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def _split(ordered: np.ndarray, width: int, segments: int) -> Iterator[tuple[int, slice]]:
    """Slices of ascending numbers by segment of ``width``; none is empty."""
    edges = np.searchsorted(ordered, np.arange(segments + 1, dtype=np.uint64) * np.uint64(width))
    edges[-1] = len(ordered)
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), slice(int(edges[k]), int(edges[k + 1]))


def _cells(win: _Windows, segments: int) -> Iterator[tuple[int, bytes]]:
    """The block's own part of the sketch, by segment: the cells hit, and
    which of them more than once."""
    for row in range(DEPTH):
        cells = np.sort(_row(win.hash, row, segments))
        first = np.ones(len(cells), bool)
        first[1:] = cells[1:] != cells[:-1]
        at = np.flatnonzero(first)
        again = np.diff(np.append(at, len(cells))) > 1
        cells = cells[at]
        for k, part in _split(cells, SEGMENT_CELLS, segments):
            near = (cells[part] - np.uint64(k * SEGMENT_CELLS)).astype(np.uint32)
            steps = np.diff(near, prepend=np.uint32(0))
            yield row * segments + k, b.squeeze(_planes(steps) + np.packbits(again[part]).tobytes())


def _merge(asked: list[bytes]) -> list[bytes]:
    """Add up the partial sketches of a segment; tell each block which of
    its cells hold two windows or more."""
    count = np.zeros(SEGMENT_CELLS, np.uint8)

    def read(body: bytes) -> tuple[np.ndarray, np.ndarray]:
        body = b.unsqueeze(body)
        n = len(body) * 8 // 33  # four bytes and a bit for each cell
        return np.cumsum(_from_planes(body[: 4 * n], np.uint32), dtype=np.int64), np.unpackbits(np.frombuffer(body[4 * n :], np.uint8), count=n)

    for body in asked:
        cells, again = read(body)
        count[cells] = np.minimum(count[cells] + 1 + again, 2)
    return [np.packbits(count[read(body)[0]] > 1).tobytes() for body in asked]


def estimated_repeated(hashes: np.ndarray, told: dict[int, bytes], segments: int) -> np.ndarray:
    """Which windows have no cell to themselves in any row of the sketch."""
    suspect = np.ones(len(hashes), bool)
    for row in range(DEPTH):
        cells = _row(hashes, row, segments)
        own = np.unique(cells)
        hit = np.concatenate(
            [np.zeros(0, np.uint8)]
            + [
                np.unpackbits(np.frombuffer(told[row * segments + k], np.uint8), count=part.stop - part.start)
                for k, part in _split(own, SEGMENT_CELLS, segments)
            ]
        )
        suspect &= hit[np.searchsorted(own, cells)] > 0
    return suspect


def _suspects(win: _Windows, told: dict[int, bytes], segments: int, parts: int) -> Iterator[tuple[int, bytes]]:
    """The windows estimated repeated, each once, with the block's smallest
    document that has it."""
    suspect = estimated_repeated(win.hash, told, segments)
    at, hashes = win.at[suspect], win.hash[suspect]
    if not len(at):
        return
    rank = win.rank(at)
    order = np.lexsort((rank, hashes))
    order = order[np.append(True, hashes[order][1:] != hashes[order][:-1])]
    hashes, rank, second = hashes[order], rank[order], win.second(at[order])
    width = -(-(2**64) // parts)
    edges = np.array([min(k * width, 2**64 - 1) for k in range(1, parts)], np.uint64)
    edges = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]]).astype(np.int64)
    for k in np.flatnonzero(np.diff(edges)):
        part = slice(edges[k], edges[k + 1])
        yield int(k), b.squeeze(b"".join(map(_planes, (hashes[part], second[part], rank[part]))))


def _earliest(asked: list[bytes]) -> list[bytes]:
    """Tell each block which of its windows a smaller document elsewhere has."""
    sizes, columns = [], [[], [], []]
    for body in map(b.unsqueeze, asked):
        n = len(body) // 24
        sizes.append(n)
        for i, kind in enumerate((np.uint64, np.uint64, np.int64)):
            columns[i].append(_from_planes(body[8 * n * i : 8 * n * (i + 1)], kind))
    first, second, rank = map(np.concatenate, columns)
    order = np.lexsort((rank, second, first))
    a, c = first[order], second[order]
    new = np.append(True, (a[1:] != a[:-1]) | (c[1:] != c[:-1]))
    smallest = rank[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = np.empty(len(order), bool)
    repeated[order] = smallest < rank[order]
    edges = np.cumsum(sizes)[:-1]
    return [b.squeeze(h[r].tobytes()) for h, r in zip(np.split(first, edges), np.split(repeated, edges), strict=True)]


def _kept(win: _Windows, told: dict[int, bytes]) -> pa.Table:
    """Remove the covered words of a block's documents."""
    block, n = win.block, len(win.starts)
    elsewhere = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(b.unsqueeze(x), np.uint64) for x in told.values()]))
    repeated = np.zeros(len(win.hash), bool)
    if len(elsewhere):
        near = np.minimum(np.searchsorted(elsewhere, win.hash), len(elsewhere) - 1)
        repeated = elsewhere[near] == win.hash
    # And those that a smaller document of this block has.
    rank = win.rank(win.at)
    order = np.lexsort((rank, win.hash))
    if len(order):
        new = np.append(True, np.diff(win.hash[order]) != 0)
        repeated[order] |= rank[order][np.flatnonzero(new)][np.cumsum(new) - 1] < rank[order]
    edge = np.zeros(n + 1, np.int64)
    edge[: n - win.size + 1][win.at[repeated]] += 1
    edge[win.size :][win.at[repeated]] -= 1
    keep = np.cumsum(edge)[:n] == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[win.bounds]
    return pa.table(
        {
            "doc_id": block.doc_id,
            "n_words": pa.array(np.diff(win.bounds)),
            "n_removed": pa.array(np.diff(win.bounds) - np.diff(kept)),
            "text": joined(block.data, win.starts[keep], win.ends[keep], kept),
        }
    )


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of some words joined by one space; ``bounds`` cut the words."""
    size = ends - starts + 1
    place = np.concatenate([[0], np.cumsum(size)])
    take = np.arange(place[-1]) + np.repeat(starts - place[:-1], size)
    out = np.append(data, np.uint8(0))[take]
    out[place[1:] - 1] = 0x20
    out = out.tobytes()
    cuts = place[bounds]
    return pa.array([out[i : max(i, j - 1)] for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()).cast(pa.string())
