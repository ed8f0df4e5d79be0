"""Words, shingles and hashes of many texts at once, on the bytes of Arrow string columns.

Tasks that compare texts need a hash per word or per few words, not the words
themselves.  Here a slice of texts is one byte array: a table says which bytes
belong to words, and running sums of a polynomial give every word's hash
without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Every byte of a character beyond ASCII is at least 0x80 in UTF-8.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF), (0x41, 0x5A))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, factor & _MASK, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` takes the hash of any span of ``data``."""
    _Powers.reach(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _Powers.up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``[start, end)``; equal spans have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts] + (ends - starts).astype(np.uint64))


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and the offsets of its texts in them."""
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], offset_type)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column without nulls into slices of about ``SLICE_BYTES``, never inside a text.

    Yields the first row, the bytes, and the offsets of the texts in them.
    """
    data, offsets = string_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        yield low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts: byte spans, hashes, and the first word of each text (and the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``word_bytes`` in every text; hashes ignore the case of A-Z."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    starting = inside[1:-1] & ~inside[:-2]
    ending = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starting[edges] = inside[1:-1][edges]
    ending[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    hashes = span_hashes(running_sums(LOWER[data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words in each text, and the first run of each text (and the end).

    A text with fewer words has one run, all of it; a text without words none.
    """
    counts = words.counts
    runs = np.where(counts > 0, np.maximum(counts - size, 0) + 1, 0)
    firsts = np.append(0, np.cumsum(runs))
    at = np.arange(firsts[-1]) + np.repeat(words.firsts[:-1] - firsts[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    out = padded[at]
    for k in range(1, size):
        out = np.where(length > k, mix(out * np.uint64(_BASE) + padded[at + k]), out)
    return out, firsts


def hash_words(text: str, word_bytes: np.ndarray = NOT_SPACE) -> np.ndarray:
    """Hashes of one text's words."""
    data = np.frombuffer(text.encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), word_bytes).hashes
