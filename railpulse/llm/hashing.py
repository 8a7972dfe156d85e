"""Vectorised hashing of words and word shingles over Arrow text columns.

Texts are read as UTF-8 bytes. Words are maximal runs of bytes other than the
six ASCII white-space characters, with A-Z lower-cased. All words of a batch
are hashed at once from running sums, so the cost per word is a few
nanoseconds and nothing is kept per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = U64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so distinct stays distinct."""
    x = x ^ (x >> U64(32))
    x = x * _MIX
    x = x ^ (x >> U64(32))
    x = x * _MIX
    return x ^ (x >> U64(32))


#: A random 64-bit value for each byte, from a fixed rule so that every process agrees.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * U64(_BASE))[_LOWER]


@cache
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and inverse powers modulo 2**64, ``2**log_size + 1`` of each."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full((1 << log_size) + 1, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """Text bytes with A-Z in lower case."""
    return _LOWER[raw]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts and ends; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of some texts in order: text number, hash, byte range, and words of each text."""

    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    _sums: np.ndarray
    _inverse: np.ndarray

    def beginnings(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and hash of the first bytes of each longer word, unlike any whole word's hash."""
        longer = np.flatnonzero(self.ends - self.starts > n_bytes)
        starts = self.starts[longer]
        value = (self._sums[starts + n_bytes] - self._sums[starts]) * self._inverse[starts]
        return self.text[longer], mix(value + U64(n_bytes))

    def endings(self, n_bytes: int) -> np.ndarray:
        """The hash of each word's last bytes, or of the whole word if it is shorter."""
        starts = np.maximum(self.ends - n_bytes, self.starts)
        return mix((self._sums[self.ends] - self._sums[starts]) * self._inverse[starts])


def words_of(raw: np.ndarray, bounds: np.ndarray, of_words: np.ndarray | None = None) -> Words:
    """The words of texts given as bytes; ``of_words`` marks the bytes that belong to words, if not all but white space."""
    n = len(raw)
    solid = np.zeros(n + 2, dtype=bool)
    solid[1:-1] = ~_IS_SPACE[raw] if of_words is None else of_words
    opens = np.zeros(n + 1, dtype=bool)
    opens[bounds] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | opens[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | opens[1:])) + 1
    powers, inverse = _powers(max(20, n.bit_length()))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text = np.searchsorted(bounds, starts, side="right") - 1
    return Words(text, hashes, np.bincount(text, minlength=len(bounds) - 1), starts, ends, sums, inverse)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Words of successive row ranges of at most ``limit`` bytes, or of one longer text."""
    raw, bounds = text_bytes(texts)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        own = bounds[first : last + 1]
        yield first, last, words_of(raw[own[0] : own[-1]], own - own[0])
        first = last


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words, and the bounds of each text's runs.

    A text of fewer words has one run, all its words; a text without words has none.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first_word = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(bounds[-1]) - bounds[text] + first_word[text]
    length = np.minimum(counts, size)[text]
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    total = length.astype(np.uint64)
    for i in range(size):
        total = total * U64(_BASE) + np.where(i < length, padded[at + i], U64(0))
    return mix(total), bounds
