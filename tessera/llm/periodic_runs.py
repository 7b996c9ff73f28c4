"""Runs of words that repeat with a period, by an enhanced suffix array.

A *run* is a stretch of words equal to those one period later, which no
neighbouring word extends. Its last square (a part followed by itself) is
*branching*: the suffixes at both halves agree for exactly one period. Such
pairs part at one boundary of the suffix array, where the common prefix is the
period. So for each boundary the suffixes of its smaller side look one period
ahead and back, and ask the inverse array whether that suffix lies on the
other side. Every square found is then rotated to the left as far as it goes,
which gives its whole run.

Each text has a suffix array of its own. Those of a slice of texts lie in the
same arrays and are sorted together, so short texts cost no calls of their own.
"""
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import words as w
from tessera.llm.repeated_windows import joined

SLICE_BYTES = 1 << 20  # of text sorted at once; a longer text is a slice
_PROBES = 1 << 20  # suffixes that look ahead and back at once

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Every document's runs and its words without the repetitions.

    ``runs`` lists each run of at least ``least`` words and two periods by its
    first word, counted from 0, its length and its smallest period, ascending.
    ``text`` has the words that remain, joined by one space, when each run
    keeps only its first period; a word goes if any run drops it.

    Words are separated by ASCII white space and compared byte by byte. A NULL
    or empty text has no words. Each row gives a row, also where a ``doc_id``
    is NULL or repeats; columns other than ``doc_id`` and ``text`` are left out.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, 1, SLICE_BYTES):
            data, bounds = w.packed(batch.column(1))
            starts, ends, cuts = w.spans(data, bounds)
            start, length, period = find_runs(w.hashes(data, starts, ends), cuts, least)
            edge = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            keep = np.cumsum(edge)[:-1] == 0
            of = np.searchsorted(start, cuts)
            first = np.repeat(cuts[:-1], np.diff(of))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first, length, period)], fields=list(_RUN))
            text = joined(data, starts[keep], ends[keep], np.concatenate([[0], np.cumsum(keep)])[cuts])
            columns = [batch.column(0), pa.array(np.diff(cuts)), pa.ListArray.from_arrays(pa.array(of, pa.int32()), runs), text]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, _SCHEMA)


def find_runs(codes: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in texts of word
    ``codes``, cut by ``bounds``; sorted by start, then period."""
    if not len(codes):
        return (np.zeros(0, np.int64),) * 3
    order, place, levels = suffix_array(codes, bounds)
    shared = common_prefixes(order, levels)
    square, period = branching_squares(order, place, shared)
    # Rotate each square to the left while the word one period later is equal.
    text_start = bounds[np.searchsorted(bounds, square, "right") - 1]
    more = np.zeros(len(square), np.int64)
    for size, rank in reversed(levels):
        at = square - more - size
        fits = at >= text_start
        at = np.maximum(at, 0)
        more += size * (fits & (rank[at] == rank[at + period]))
    start, length = square - more, 2 * period + more
    long = length >= least
    start, length, period = start[long], length[long], period[long]
    # Two periods of a run are a period too: the smallest one tells.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def suffix_array(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffixes of each text in order, the inverse of that order, and the
    ranks of all suffixes by their first 1, 2, 4... words.

    Suffixes of different texts never share a rank, and neither do two that
    end before the number of words. Each level sorts only suffixes still tied.
    """
    n = len(codes)
    text = w.owner(bounds)
    end = bounds[text + 1]
    _, word = np.unique(codes, return_inverse=True)
    key = text * (int(word.max()) + 1) + word
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = _group_starts(key[order])
    size, levels = 1, []
    while True:
        levels.append((size, np.append(rank, -1).astype(np.int32 if n < 2**31 else np.int64)))
        here = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = here[1:] == here[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            place = np.empty(n, np.int64)
            place[order] = np.arange(n)
            return order, place, levels
        suffix = order[at]
        later = suffix + size
        second = np.where(later < end[suffix], rank[np.minimum(later, n - 1)] + 1, 0)
        key = here[at] * (n + 1) + second
        by = np.argsort(key, kind="stable")
        order[at] = suffix[by]
        key = key[by]
        new = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[order[at]] = at[np.flatnonzero(new)][np.cumsum(new) - 1]
        size *= 2


def _group_starts(key: np.ndarray) -> np.ndarray:
    """For sorted keys, the first position with the same key."""
    new = np.append(True, key[1:] != key[:-1])
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def common_prefixes(order: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """How many words each suffix shares with the one before it in order."""
    shared = np.zeros(len(order), np.int64)
    first = levels[0][1]
    k = np.flatnonzero(first[order[1:]] == first[order[:-1]]) + 1
    a, b, more = order[k - 1], order[k], np.zeros(len(k), np.int64)
    for size, rank in reversed(levels):
        more += size * (rank[a + more] == rank[b + more])
    shared[k] = more
    return shared


def branching_squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and period of every square whose halves begin suffixes that
    agree for exactly the period."""
    left, right = _intervals(shared)
    k = np.flatnonzero(shared)
    left, right, depth = left[k], right[k], shared[k]
    smaller = k - left <= right - k
    low, high = np.where(smaller, left, k), np.where(smaller, k, right)
    other_low, other_high = np.where(smaller, k, left), np.where(smaller, right, k)
    size = high - low
    total = np.concatenate([[0], np.cumsum(size)])
    n, i = len(order), 0
    squares, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while i < len(k):
        j = max(i + 1, int(np.searchsorted(total, total[i] + _PROBES, "right")) - 1)
        of = np.repeat(np.arange(i, j), size[i:j])
        suffix = order[np.arange(total[i], total[j]) - total[of] + low[of]]
        d = depth[of]
        for half, begins in ((suffix + d, suffix), (suffix - d, suffix - d)):
            there = (half >= 0) & (half < n)
            at = place[np.where(there, half, 0)]
            there &= (at >= other_low[of]) & (at < other_high[of])
            squares.append(begins[there])
            periods.append(d[there])
        i = j
    return np.concatenate(squares), np.concatenate(periods)


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary with a common prefix, the widest stretch of suffixes
    around it that share as much; among equal boundaries the first is the
    outermost."""
    left, right = np.zeros(len(shared), np.int64), np.zeros(len(shared), np.int64)
    at = np.flatnonzero(shared)
    lefts, rights = [0] * len(at), [0] * len(at)
    open_: list[tuple[int, int]] = []  # depth and index, ascending in depth
    before = -1
    for i, (k, depth) in enumerate(zip(at.tolist(), shared[at].tolist(), strict=True)):
        if k != before + 1:  # a boundary without a common prefix lies between
            for _, j in open_:
                rights[j] = before + 1
            open_.clear()
            edge = k - 1
        while open_ and open_[-1][0] > depth:
            rights[open_.pop()[1]] = k
        lefts[i] = int(at[open_[-1][1]]) if open_ else edge
        open_.append((depth, i))
        before = k
    for _, j in open_:
        rights[j] = before + 1
    left[at], right[at] = lefts, rights
    return left, right
