"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

Encoding costs far more than anything around it, and most words of a corpus
recur. So texts are cut at ASCII white space and between letters and marks,
each new piece is encoded once, and the ids are put together again. That
equals encoding the whole texts for tokenizers that drop white space and never
join across these cuts, which :class:`WordEncoder` checks on a probe text.
"""
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm import words as w

PROBE = "It's  a\tprobe,\n\n(with 12.5% of) Ünïcode\r\n\x0b\x0cand don't--stop 日本語 text … Why?! f(x)[y]=_z-$a/b; It's, 'tis \"end\".###"

# Pieces of at most 16 bytes are remembered for as long as a worker lives,
# until their ids fill the store.
_SLOT_BITS = 20
_STORE = 1 << 22

_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# What follows the first 0 to 8 bytes of a word: a byte that UTF-8 never has.
_FILL = np.array([(2**64 - 1) >> 8 * n << 8 * n for n in range(8)] + [0], np.uint64)


def load_tokenizer(file: str) -> Tokenizer:
    """A tokenizer that encodes in the calling thread: Spark runs a task on
    every core already, and each further thread would keep memory of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(file)


def _keys(data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first 16 bytes of each piece, as two numbers."""
    padded = np.append(data, np.full(16, 255, np.uint8))
    eight = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return eight[starts] | _FILL[np.minimum(size, 8)], eight[starts + 8] | _FILL[np.clip(size - 8, 0, 8)]


class WordEncoder:
    """Encodes slices of texts with one tokenizer."""

    def __init__(self, file: str):
        self.tokenizer = load_tokenizer(file)
        self.model = self.tokenizer.model
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # Marks of added tokens stay in one piece with them, apostrophes with endings like 's.
        added = "\n".join(x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        self.added = added.encode().split(b"\n") if added else []
        self.mark = np.isin(np.arange(256), [ord(x) for x in string.punctuation if x not in added + "'"])
        upper, lower = string.ascii_uppercase, string.ascii_lowercase
        # Whether capitals make no difference, and whether words of small letters go to the model as they are.
        self.folds = normal is not None and normal.normalize_str(upper) == lower
        self.direct = (
            (normal is None or normal.normalize_str(lower) == lower)
            and cut is not None
            and [x for x, _ in cut.pre_tokenize_str(lower)] == [lower]
            and not any(x.isalpha() for x in added.split("\n"))
            and self._ids([lower])[0] == [x.id for x in self.model.tokenize(lower)]
        )
        raw = PROBE.encode()
        starts, ends, _ = self._pieces(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        parts = self._ids([raw[i:j].decode() for i, j in zip(starts, ends, strict=True)])
        self.by_word = self._ids([PROBE])[0] == sum(parts, [])
        # Of each remembered piece its bytes, where its ids are stored, and how many.
        self.known = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self.store, self.stored = np.empty(_STORE, np.uint32), 0

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every piece, and the bounds of each text's pieces."""
        letter, mark = _LETTER[data], self.mark[data]
        cuts = np.flatnonzero(letter[1:] & mark[:-1] | mark[1:] & letter[:-1]) + 1
        starts, ends, _ = w.spans(data, np.append(bounds, cuts))
        return starts, ends, np.searchsorted(starts, bounds)

    def _folded(self, data: np.ndarray) -> np.ndarray:
        """The texts in small letters, where that changes no ids."""
        # A letter before other than ASCII may be one with what follows.
        small = np.where(np.append(data[1:], 0) < 128, _LOWER[data], data)
        raw, after = data.tobytes(), small.tobytes()
        return small if all(raw.count(x) == after.count(x) for x in self.added) else data

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece_ids(self, pieces: list[bytes]) -> list[list[int]]:
        direct = [self.direct and x.isalpha() and x.islower() for x in pieces]
        others = iter(self._ids([x.decode() for x, simple in zip(pieces, direct, strict=True) if not simple]))
        return [
            [t.id for t in self.model.tokenize(x.decode())] if simple else next(others)
            for x, simple in zip(pieces, direct, strict=True)
        ]

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of an Arrow column, and each text's bounds in
        them. NULL texts are empty."""
        if not self.by_word:
            ids = self._ids([x or "" for x in texts.to_pylist()])
            return np.array(sum(ids, []), np.uint32), np.cumsum([0, *map(len, ids)])
        data, bounds = w.packed(texts)
        if self.folds and len(data):
            data = self._folded(data)
        starts, ends, cuts = self._pieces(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        size = ends - starts
        first, second = _keys(data, starts, size)
        slot = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - _SLOT_BITS)
        found, store = self.known[slot], self.store
        new = np.flatnonzero((found[:, 0] != first) | (found[:, 1] != second) | (size > 16))
        if len(new):
            raw, number = data.tobytes(), {}
            which = [number.setdefault(raw[i:j], len(number)) for i, j in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            ids = self._piece_ids(list(number))
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((x for piece in ids for x in piece), np.uint32, n.sum())
            place = self.stored + np.cumsum(n) - n
            found[new] = np.stack([first[new], second[new], place[which], n[which]], axis=1, dtype=np.uint64, casting="unsafe")
            if self.stored + len(flat) <= _STORE:
                self.store[self.stored : self.stored + len(flat)] = flat
                self.stored += len(flat)
                short = new[size[new] <= 16]
                self.known[slot[short]] = found[short]
            else:
                store = np.append(self.store[: self.stored], flat)
                self.known[:], self.stored = 0, 0
        place, n = found[:, 2].astype(np.int64), found[:, 3].astype(np.int64)
        end = np.cumsum(n)
        return store[np.arange(end[-1]) + np.repeat(place - end + n, n)], np.append(0, end)[cuts]


@lru_cache(maxsize=2)
def word_encoder(file: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return WordEncoder(file)


def token_counts(texts: pa.Array, file: str) -> np.ndarray:
    """How many ids each text has."""
    return np.diff(word_encoder(file).encode(texts)[1])
