"""Token ids of whole text columns, by tokenizer files of the ``tokenizers`` library.

The tokenizers used here never join text across the start of a run of white
space, nor across an ASCII letter or digit and a sign behind it, so a text's
ids are those of the pieces between such places in a row.  Most pieces of a
corpus occur over and over.  They are found and hashed on the bytes of the Arrow
column, and only pieces not seen before go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from demandcast.llm.words import byte_set, running_sums, span_hashes, string_bytes, text_slices

SLICE_BYTES = 1_000_000
LEARNED_AT_ONCE = 2_000
PIECES_KEPT = 1_000_000
LONGEST_KEPT = 64

_BLANK = byte_set((0x20, 0x20), (0x09, 0x0D))
_CONTROL = byte_set((0x1C, 0x1F))
_LETTER_OR_DIGIT = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
_SIGN = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
# White space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_WIDE_BLANKS = [chr(code).encode() for code in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE_LEADS = byte_set(*{(blank[0], blank[0]) for blank in _WIDE_BLANKS})


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at every text that is not empty, at white space after anything else,
    and at a sign after a letter or digit."""
    blank = _BLANK[data]
    closed = np.empty(len(data) + 1, bool)
    closed[0] = True
    closed[1:] = blank | _CONTROL[data]
    for lead in np.flatnonzero(_WIDE_LEADS[data]).tolist():
        if data[lead : lead + 2].tobytes() in _WIDE_BLANKS:
            closed[lead + 2] = True
        elif data[lead : lead + 3].tobytes() in _WIDE_BLANKS:
            closed[lead + 3] = True
    starting = blank & ~closed[:-1]
    starting[1:] |= _SIGN[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]
    starting[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starting)


class Encoder:
    """Encodes text columns, remembering what pieces encode to.

    Pieces are known by 64-bit hashes.  Past ``PIECES_KEPT`` the half that
    went unused longest is forgotten, so memory stays bounded and common
    words stay known; pieces over ``LONGEST_KEPT`` bytes are never kept.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._slices = 0
        self._hashes = np.empty(0, np.uint64)
        self._starts, self._lengths, self._used = (np.empty(0, np.int64) for _ in range(3))
        self._ids = np.empty(0, self.id_type)

    def _take(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The remembered ids at the given places, in a row."""
        ends = np.cumsum(lengths)
        return self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def _keep(self, kept: np.ndarray) -> None:
        """Forget all pieces but the numbered ones."""
        ids = self._take(self._starts[kept], self._lengths[kept])
        self._hashes, self._lengths, self._used = self._hashes[kept], self._lengths[kept], self._used[kept]
        self._starts, self._ids = np.cumsum(self._lengths) - self._lengths, ids

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode pieces not known yet; ``hashes`` ascend."""
        found, lengths = [self._ids], []
        for low in range(0, len(pieces), LEARNED_AT_ONCE):
            batch = self.tokenizer.encode_batch_fast(pieces[low : low + LEARNED_AT_ONCE], add_special_tokens=False)
            ids = [encoding.ids for encoding in batch]
            lengths += map(len, ids)
            found.append(np.fromiter(chain.from_iterable(ids), self.id_type))
        lengths = np.array(lengths)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, len(self._ids) + np.cumsum(lengths) - lengths)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._used = np.insert(self._used, at, self._slices)
        self._ids = np.concatenate(found)

    def _slice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces in a row, and how many each has."""
        self._slices += 1
        hashes, first, piece = np.unique(
            span_hashes(running_sums(data), starts, ends), return_index=True, return_inverse=True
        )
        at = np.minimum(np.searchsorted(self._hashes, hashes), max(len(self._hashes) - 1, 0))
        new = self._hashes[at] != hashes if len(self._hashes) else np.ones(len(hashes), bool)
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(hashes[new], [data[low:high].tobytes().decode() for low, high in spans])
            at = np.searchsorted(self._hashes, hashes)
        self._used[at] = self._slices
        lengths = self._lengths[at][piece]
        ids = self._take(self._starts[at][piece], lengths)
        long = (ends - starts)[first] > LONGEST_KEPT
        if long.any() or len(self._hashes) > PIECES_KEPT:
            kept = np.ones(len(self._hashes), bool)
            kept[at[long]] = False
            if len(self._hashes) > PIECES_KEPT:
                kept[np.argsort(self._used, kind="stable")[: len(kept) // 2]] = False
            self._keep(np.flatnonzero(kept))
        return ids, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's end; texts without characters have none.

        ``texts`` is a string column without nulls.  A text longer than a
        slice is cut between pieces, so no text needs many times its size.
        """
        data, offsets = string_bytes(texts)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        found, lengths = [np.empty(0, self.id_type)], [np.empty(0, np.int64)]
        low = 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(ends, starts[low] + SLICE_BYTES, "right")))
            base = starts[low]
            ids, counts = self._slice(data[base : ends[high - 1]], starts[low:high] - base, ends[low:high] - base)
            found.append(ids)
            lengths.append(counts)
            low = high
        sums = np.append(0, np.cumsum(np.concatenate(lengths)))
        return np.concatenate(found), sums[np.searchsorted(starts, offsets[1:])]

    def encode_each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of one text after the other; memory is bounded by a slice of texts, not by the column."""
        for first, _, offsets in text_slices(texts):
            ids, ends = self.encode(texts.slice(first, len(offsets) - 1))
            for low, high in zip(np.append(0, ends).tolist(), ends.tolist()):
                yield ids[low:high]


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """The worker process's encoder, which keeps what it has learned from one task to the next.

    It uses one thread: every core already runs a task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
