"""A context-mixing coder for token ids.

Ids are coded in blocks that share nothing: each carries its own counts and
checksums, so any block can be read, or found damaged, alone. A block is cut
into lanes that are coded side by side, one NumPy step for all of them, and
learn from each other.

In every step three predictions are mixed into one distribution. Order 2
names the id that last followed the two previous ids, order 1 the one that
last followed the previous id, and order 0 knows how often the block has each
id. How much each deserves depends on how often the two named ids have held,
and is counted over the block before it is coded. The mixed distribution
drives an asymmetric numeral system (rANS), which codes backwards so that
reading goes forwards.
"""
import zlib

import numpy as np

BLOCK_IDS = 1 << 20

_LANES, _STEPS = 2048, 512  # most lanes of a block, and the steps that are worth another lane
_MAGIC = b"TI2"
_HEADER = 19  # magic, ids, size of the counts, crc32 of the ids as little-endian uint32, crc32 of what follows
_ORDER_0 = 20  # bits of the order 0 distribution; a block has no more ids
_WEIGHT = 12  # bits of a prediction's weight
_TWO_BITS = 18  # of a place in the order 2 table
_STATES = 128  # how often both named ids have held, 3 bits each, and whether they are the same
_HELD = np.array([1, 2, 3, 4, 5, 6, 7, 7, 0], np.uint32)  # after one more time; last: after another id
_DENSE = 1 << 22  # ids below are counted by place
_WORD = np.uint64(32)
_U32 = np.uint32


def _pair(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The place of two ids in the order 2 table."""
    return (last * _U32(0x9E3779B1) + before * _U32(0x85EBCA77)) * _U32(0xC2B2AE3D) >> _U32(32 - _TWO_BITS)


def _state(two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """How far the entries of both tables are to be trusted."""
    return (two & _U32(7)) << _U32(3) | one & _U32(7) | ((two ^ one) < 8).astype(_U32) << _U32(6)


def _learn(table: np.ndarray, at: np.ndarray, got: np.ndarray, entry: np.ndarray) -> None:
    """Name the ids that came, each shifted by the 3 bits that count how often
    it has held. Where lanes meet in a place, the last one stays."""
    table[at] = entry + _HELD[np.minimum(got - entry, _U32(8))]


def _lanes(n: int) -> tuple[int, int]:
    """How many lanes ``n`` ids have, and how many ids a lane."""
    lanes = min(_LANES, -(-n // _STEPS))
    return lanes, -(-n // lanes)


def _edges(count: np.ndarray) -> np.ndarray:
    """Where each id's part of the order 0 distribution starts, and its end."""
    total = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
    return ((total << _ORDER_0) // total[-1]).astype(np.uint64)


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their first bytes first, which deflates well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ids below 2**29 into equal blocks of at most ``BLOCK_IDS``."""
    ids = np.ascontiguousarray(ids, "<u4")
    if len(ids) and ids.max() >> 29:
        raise ValueError("token ids must be below 2**29")
    return [_encode(x) for x in np.array_split(ids, -(-len(ids) // BLOCK_IDS))] if len(ids) else []


def _encode(ids: np.ndarray) -> bytes:
    if ids.max() < _DENSE:
        count = np.bincount(ids)
        names = np.flatnonzero(count)
        count, rank = count[names], np.zeros(len(count), _U32)
        rank[names] = np.arange(len(names))
        rank = rank[ids]
    else:
        names, rank, count = np.unique(ids, return_inverse=True, return_counts=True)
    lanes, steps = _lanes(len(ids))
    rows = np.zeros(lanes * steps, _U32)
    rows[: len(ids)] = rank
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)

    one, two = np.zeros(len(names), _U32), np.zeros(1 << _TWO_BITS, _U32)
    last = before = np.zeros(lanes, _U32)
    cases = np.empty(rows.shape, np.uint16)  # the state, and which prediction names the id
    for row, case in zip(rows, cases, strict=True):
        pair, entry = _pair(last, before), row << _U32(3)
        of_one, of_two = one[last], two[pair]
        order = np.where(of_two - entry < 8, _U32(0), np.where(of_one - entry < 8, _U32(1), _U32(2)))
        case[:] = _state(of_two, of_one) * _U32(3) + order
        _learn(one, last, of_one, entry)
        _learn(two, pair, of_two, entry)
        last, before = row, last

    # Every prediction keeps some weight in every state.
    seen = np.bincount(cases.ravel(), minlength=3 * _STATES).reshape(-1, 3) + 0.02
    weight = np.cumsum(seen, axis=1) / seen.sum(1, keepdims=True) * ((1 << _WEIGHT) - 3)
    edge = np.zeros((_STATES, 4), np.uint64)
    edge[:, 1:] = weight.round() + [1, 2, 3]
    starts, shares = edge[:, :3].ravel() << np.uint64(_ORDER_0), np.diff(edge, axis=1).ravel()
    sizes = shares << np.uint64(_ORDER_0)
    plain = np.arange(3 * _STATES) % 3 == 2
    edge0 = _edges(count)
    size0 = np.diff(edge0)

    x, out = np.full(lanes, 1 << 32, np.uint64), []
    for row, case in zip(rows[::-1], cases[::-1], strict=True):
        start, size = starts[case], sizes[case]
        by_count = np.flatnonzero(plain[case])
        share, part = shares[case[by_count]], row[by_count]
        start[by_count] += share * edge0[part]
        size[by_count] = share * size0[part]
        full = np.flatnonzero(x >> _WORD >= size)
        out.append(x[full].astype("<u4"))
        x[full] >>= _WORD
        x += start + x // size * ((np.uint64(1) << _WORD) - size)
    counts = zlib.compress(_planes(np.concatenate([edge[:, 1:3].ravel(), np.diff(names, prepend=0), count])), 6)
    body = b"".join([counts, x.astype("<u8").tobytes(), *(w.tobytes() for w in reversed(out))])
    return _MAGIC + b"".join(n.to_bytes(4, "little") for n in (len(ids), len(counts), zlib.crc32(ids), zlib.crc32(body))) + body


def decode(blocks: list[bytes]) -> np.ndarray:
    """The ids of some blocks, in order; a damaged block raises ValueError."""
    return np.concatenate([np.zeros(0, np.uint32), *map(_decode, blocks)])


def _decode(block: bytes) -> np.ndarray:
    if block[:3] != _MAGIC or len(block) < _HEADER:
        raise ValueError("not a block of token ids")
    n, n_counts, crc, crc_body = np.frombuffer(block, "<u4", 4, 3).tolist()
    body = memoryview(block)[_HEADER:]
    if zlib.crc32(body) != crc_body:
        raise ValueError("a block of token ids is damaged")
    counts = np.frombuffer(zlib.decompress(body[:n_counts]), np.uint8).reshape(4, -1).T
    counts = np.ascontiguousarray(counts).view("<u4").ravel()
    edge, (names, count) = counts[: 2 * _STATES].reshape(-1, 2), counts[2 * _STATES :].reshape(2, -1)
    names, edge0 = np.cumsum(names, dtype=_U32), _edges(count)
    size0 = np.diff(edge0)
    at0 = np.repeat(np.arange(len(names), dtype=_U32), size0.astype(np.int64))
    to_two, to_one = np.ascontiguousarray(edge.T)

    lanes, steps = _lanes(n)
    x = np.frombuffer(body, "<u8", lanes, n_counts).astype(np.uint64)
    words, at = np.frombuffer(body[n_counts + 8 * lanes :], "<u4"), 0
    one, two = np.zeros(len(names), _U32), np.zeros(1 << _TWO_BITS, _U32)
    rows = np.empty((steps, lanes), _U32)
    last = before = np.zeros(lanes, _U32)
    for row in rows:
        pair = _pair(last, before)
        of_one, of_two = one[last], two[pair]
        state = _state(of_two, of_one)
        end_two, end_one = to_two[state], to_one[state]
        place = x.astype(_U32)
        weight = place >> _U32(_ORDER_0)
        by_two = weight < end_two
        row[:] = np.where(by_two, of_two, of_one) >> _U32(3)
        start = np.where(by_two, _U32(0), end_two)
        size = (np.where(by_two, end_two, end_one) - start).astype(np.uint64) << np.uint64(_ORDER_0)
        place -= start << _U32(_ORDER_0)
        plain = np.flatnonzero(weight >= end_one)
        if len(plain):
            end = end_one[plain]
            share = _U32(1 << _WEIGHT) - end
            inside = place[plain] - (end - start[plain] << _U32(_ORDER_0))
            found = at0[inside // share]
            row[plain] = found
            size[plain] = size0[found] * share
            place[plain] = inside - share * edge0[found].astype(_U32)
        x = size * (x >> _WORD) + place
        low = np.flatnonzero(x >> _WORD == 0)
        x[low] = x[low] << _WORD | words[at : at + len(low)]
        at += len(low)
        entry = row << _U32(3)
        _learn(one, last, of_one, entry)
        _learn(two, pair, of_two, entry)
        last, before = row, last
    ids = names[rows.T.ravel()[:n]]
    if zlib.crc32(np.ascontiguousarray(ids, "<u4")) != crc:
        raise ValueError("a block of token ids is damaged")
    return ids
