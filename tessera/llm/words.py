"""Words of packed UTF-8 texts and their hashes, as NumPy arrays.

A word is a run of bytes other than the space and the control characters
0x09 to 0x0D. Several texts lie end to end in one byte array, cut by
``bounds``; no word or window of words crosses from one text to the next.
"""
import hashlib

import numpy as np
import pyarrow as pa

GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True

# Bytes or words hashed at once; bounds the 64-bit scratch arrays.
PIECE = 1 << 20
_ODD = np.array([0x9E3779B97F4A7C17, 0xC2B2AE3D27D4EB53], np.uint64)
_CODES = np.random.default_rng(7).integers(1, 2**64 - 1, (2, 256), np.uint64, endpoint=True)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    return np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


_POWERS = [_powers(int(b), PIECE + 1) for b in _ODD]
_INVERSES = [_powers(pow(int(b), -1, 2**64), PIECE + 1) for b in _ODD]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def packed(texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string or binary column, without copying them,
    and the bounds of each text in them. NULL texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the bounds of each text's words.
    ``gap`` tells which bytes separate words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    word = ~gap[data]
    cut = np.zeros(len(data) + 1, bool)  # a text starts or ends here
    cut[bounds] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | cut[1:-1]
    ends = word
    ends[:-1] &= ~word[1:] | cut[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; the two lanes are independent."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + PIECE, "right"))
        if j <= i:  # one very long word
            digest = hashlib.blake2b(data[first : ends[i]].tobytes(), digest_size=8, salt=bytes([lane]))
            out[i] = int.from_bytes(digest.digest(), "little")
            i += 1
            continue
        codes = _CODES[lane][data[first : ends[j - 1]]]
        codes *= _POWERS[lane][: len(codes)]
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=total[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((total[b] - total[a]) * _INVERSES[lane][a] + (b - a).astype(np.uint64))
        i = j
    return out


def windows(codes: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive codes, by first position.

    Windows also run from one text into the next; :func:`inside` tells
    which do not.
    """
    n = len(codes) - size + 1
    out = np.empty(max(n, 0), np.uint64)
    step = PIECE - size
    for i in range(0, n, step):
        part = codes[i : i + step + size - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[lane][: len(part)], out=total[1:])
        here = total[size:] - total[:-size]
        out[i : i + step] = mix(here * _INVERSES[lane][: len(here)])
    return out


def inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """First positions of the windows that lie within one text, ascending."""
    n = np.diff(bounds) - size + 1
    n = np.maximum(n, 0)
    skipped = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    return np.arange(n.sum()) + skipped


def owner(bounds: np.ndarray) -> np.ndarray:
    """The index of the text that holds each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def slices(batches, column: int, size: int = 4 << 20):
    """Cut record batches so that one column holds about ``size`` bytes of
    text in each; a longer text stays whole."""
    for batch in batches:
        _, bounds = packed(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
