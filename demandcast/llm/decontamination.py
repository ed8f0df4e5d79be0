"""Find benchmark items inside documents.

Every passage of an item's size that could hold one gets a fingerprint: one bit
for each of 64 votes among its words (SimHash).  A passage with a phrase reworded
still differs from the item in few bits.  Fingerprints are cut into seven blocks;
two that differ in at most ``RADIUS`` bits differ in at most one bit of some
block, so looking up each block finds all of them.  Around each find, every
passage of the item's length is compared exactly, by its weighted five-word shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.numbering import NUMBER, with_row_numbers
from demandcast.llm.words import ALPHANUMERIC, Words, hash_words, shingles, split_words, text_slices
from demandcast.operators.joins import join_small

SHINGLE_WORDS = 5
ITEMS_AT_ONCE = 20_000
RADIUS = 13
# First bit of each block of a fingerprint.  Two blocks with two wrong bits each, seven times, would be 14 wrong bits.
BLOCKS = np.array([0, 10, 19, 28, 37, 46, 55], np.uint64)
BLOCK_BITS = np.array([10, 9, 9, 9, 9, 9, 9], np.uint64)
WINDOWS_AT_ONCE = 4096


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first, first + 1, ...`` of each range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each run of words ``[start, end)``: a bit is set if it is in most of the run's word hashes.

    Neither starts nor ends may descend, so that words which runs share are read once.
    """
    new = np.maximum(starts, np.append(0, ends[:-1]))
    bits = np.unpackbits(hashes[_ranges(new, ends - new)].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    last, lengths = np.cumsum(ends - new), ends - starts
    most = 2 * (sums[last] - sums[last - lengths]) > lengths[:, None]
    return np.packbits(most, axis=1).view(np.uint64)[:, 0]


def _block_keys(marks: np.ndarray, block: int, group: int | np.ndarray) -> np.ndarray:
    """One number for the group of window sizes, the block's place and its bits."""
    bits = (marks >> BLOCKS[block]) & np.uint64((1 << int(BLOCK_BITS[block])) - 1)
    return ((group * len(BLOCKS) + block) << 10) + bits.astype(np.int64)


def window_sizes(longest: int) -> np.ndarray:
    """Sizes of windows: every one at first, then in steps of a twentieth, so that long items need few."""
    sizes = [1]
    while sizes[-1] < longest:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 21 // 20))
    return np.array(sizes)


@dataclass(frozen=True)
class ItemIndex:
    """Items whose shingles have ``size`` words, and their fingerprints by block."""

    size: int
    # Distinct shingles of all items.
    tokens: np.ndarray
    # By item: its place in the benchmark, its number of shingles, its fingerprint.
    items: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    # By item: its distinct tokens, sorted, and how often it has each.
    weights: list[tuple[np.ndarray, np.ndarray]]
    # By group of items: shingles in its windows, and how many of them must be known for a passage to be similar.
    windows: np.ndarray
    needed: np.ndarray
    # Block keys within one bit of an item's own, sorted, and the item of each.
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, size: int, items: list[int], hashed: list[np.ndarray], threshold: float) -> ItemIndex:
        own = []
        for hashes in hashed:
            none = np.zeros(len(hashes), np.int64)
            own.append(shingles(Words(none, none, hashes, np.array([0, len(hashes)])), size)[0])
        tokens, at = np.unique(np.concatenate(own), return_inverse=True)
        lengths = np.array([len(found) for found in own])
        weights = [np.unique(found, return_counts=True) for found in np.split(at, np.cumsum(lengths)[:-1])]
        sizes = window_sizes(int(lengths.max()))
        used, group = np.unique(np.searchsorted(sizes, lengths, "right") - 1, return_inverse=True)
        windows = sizes[used]
        # The small allowance keeps rounding from asking for one more than the threshold does.
        least = np.ceil(threshold * lengths - 1e-9).astype(np.int64) - (lengths - windows[group])
        needed = np.full(len(windows), np.iinfo(np.int64).max)
        np.minimum.at(needed, group, np.maximum(1, least))
        firsts = np.cumsum([0] + [len(hashes) for hashes in hashed[:-1]])
        marks = fingerprints(np.concatenate(hashed), firsts, firsts + windows[group] + size - 1)
        keys = []
        for block, bits in enumerate(BLOCK_BITS):
            exact = _block_keys(marks, block, group)
            keys += [exact] + [exact ^ (1 << bit) for bit in range(int(bits))]
        owners = np.tile(np.arange(len(items)), len(keys))
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        return cls(size, tokens, np.array(items), lengths, marks, weights, windows, needed, keys[order], owners[order])

    def near(self, marks: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a window and an item of the group whose fingerprints differ in at most ``RADIUS`` bits."""
        windows, items = [], []
        for block in range(len(BLOCKS)):
            keys = _block_keys(marks, block, group)
            first = np.searchsorted(self.keys, keys)
            sizes = np.searchsorted(self.keys, keys, "right") - first
            window, item = np.repeat(np.arange(len(marks)), sizes), self.owners[_ranges(first, sizes)]
            close = np.bitwise_count(marks[window] ^ self.marks[item]) <= RADIUS
            windows.append(window[close])
            items.append(item[close])
        return np.concatenate(windows), np.concatenate(items)

    def _candidates(self, words: Words, known: np.ndarray, rows_first: np.ndarray) -> np.ndarray:
        """Rows ``(text, item, first shingle)`` of windows whose fingerprint is near an item's."""
        before = np.append(0, np.cumsum(known))
        place = np.flatnonzero(known)
        row = np.searchsorted(rows_first, place, "right") - 1
        earlier = np.append(-1, place[:-1])
        found = [np.empty((3, 0), np.int64)]
        for group, (length, needed) in enumerate(zip(self.windows, self.needed)):
            # A window that may hold an item has enough known shingles, so the first of them stands near its start.
            enough = before[np.minimum(place + length, rows_first[row + 1])] - before[place] >= needed
            first = place[enough]
            same = earlier[enough] >= rows_first[row[enough]]
            low = np.maximum(first - (length - needed), np.where(same, earlier[enough] + 1, first - length))
            starts, rows = _ranges(low, first + 1 - low), np.repeat(row[enough], first + 1 - low)
            # Windows that begin before their text, or end after it, are cut there.
            begin, end = np.maximum(starts, rows_first[rows]), np.minimum(starts + length, rows_first[rows + 1])
            full = before[end] - before[begin] >= needed
            rows, begin, end = rows[full], begin[full], end[full]
            shift = words.firsts[rows] - rows_first[rows]
            for at in range(0, len(rows), WINDOWS_AT_ONCE):
                part = slice(at, at + WINDOWS_AT_ONCE)
                marks = fingerprints(words.hashes, (begin + shift)[part], (end + shift)[part] + self.size - 1)
                window, item = self.near(marks, group)
                found.append(np.stack([rows[part][window], item, begin[part][window]]))
        return np.concatenate(found, axis=1)

    def search(self, words: Words, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """Text, item, first word and similarity of the most similar passage, for each text and item that reach the threshold."""
        hashes, rows_first = shingles(words, self.size)
        at = np.minimum(np.searchsorted(self.tokens, hashes), len(self.tokens) - 1)
        known = self.tokens[at] == hashes
        row, item, place = self._candidates(words, known, rows_first)
        low = np.maximum(place - self.lengths[item] + 1, rows_first[row])
        high = np.minimum(place + 2 * self.lengths[item], rows_first[row + 1])
        order = np.lexsort((high, low, item, row))
        row, item, low, high = row[order], item[order], low[order], high[order]
        # Overlapping stretches of one text and item are searched as one.
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
        starts = np.flatnonzero(new)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for first, last in zip(starts, np.append(starts[1:], len(row)) - 1):
            key, begin, end = (int(row[first]), int(item[first])), int(low[first]), int(high[last])
            tokens = np.where(known[begin:end], at[begin:end], -1)
            text = (int(rows_first[key[0]]) - begin, int(rows_first[key[0] + 1]) - begin)
            score, start = most_similar(tokens, text, *self.weights[key[1]], int(self.lengths[key[1]]))
            if score >= threshold:
                found = (score, -(start - text[0]))
                best[key] = max(best.get(key, found), found)
        for (text, item), (score, start) in best.items():
            yield text, int(self.items[item]), -start, score


def most_similar(
    tokens: np.ndarray, text: tuple[int, int], own: np.ndarray, counts: np.ndarray, length: int
) -> tuple[float, int]:
    """Weighted Jaccard similarity and start of the most similar passage, the first of equals.

    ``tokens`` is a stretch of a text that begins and ends at ``text``, counted
    from the stretch; ``own`` are the item's distinct tokens, ``counts`` how
    often it has each, ``length`` times in all.  Passages are as long as the item, or
    shorter where the text begins or ends.
    """
    at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
    place = np.flatnonzero(own[at] == tokens)
    at = at[place]
    # A passage that begins at or before an earlier token of the same kind may have enough of them already.
    since = place - length + 1
    order = np.argsort(at, kind="stable")
    sorted_at, nth = at[order], np.arange(len(at))
    earlier = nth - counts[sorted_at]
    full = (earlier >= 0) & (sorted_at[earlier] == sorted_at)
    since[order[full]] = np.maximum(since[order[full]], place[order[earlier[full]]] + 1)
    # Passages may begin up to ``length - 1`` places before the stretch.
    shift = length - 1
    change = np.bincount(since + shift, minlength=len(tokens) + length + 1)
    change = change - np.bincount(place + 1 + shift, minlength=len(change))
    shared = np.cumsum(change)[:-1]
    starts = np.arange(len(shared)) - shift
    sizes = np.maximum(np.minimum(starts + length, text[1]) - np.maximum(starts, text[0]), 0)
    scores = shared / (length + sizes - shared)
    best = int(np.argmax(scores))
    return float(scores[best]), max(int(starts[best]), text[0])


def _find(docs: DataFrame, items: list[tuple[int, str]], threshold: float) -> DataFrame:
    ids = [item_id for item_id, _ in items]
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for n, (_, text) in enumerate(items):
        hashes = hash_words(text.lower(), ALPHANUMERIC)
        if len(hashes):
            by_size.setdefault(min(len(hashes), SHINGLE_WORDS), []).append((n, hashes))
    indexes = [ItemIndex.build(size, *map(list, zip(*own)), threshold) for size, own in by_size.items()]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows = batch.column("doc_id").to_pylist(), []
            for low, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets, ALPHANUMERIC)
                found = sorted(match for index in indexes for match in index.search(words, threshold))
                rows += [(names[low + row], ids[item], at, score) for row, item, at, score in found]
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "first_word", "similarity"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, item_id long, first_word long, similarity double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, item_id, first_word, similarity``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  One
    row per document and item, at the most similar passage (the first of
    equals) of as many words as the item has, or fewer where the document
    begins or ends; case and punctuation do not count.  A passage is compared if its
    fingerprint is within ``RADIUS`` bits of the item's: true of every unedited one, and of
    nearly all that just reach the default threshold.  Null texts and items
    without words match nothing.  The benchmark is sent to the tasks in blocks of
    about ``ITEMS_AT_ONCE`` items, each of which passes over all documents.
    """
    blocks = max(1, math.ceil(benchmark.count() / ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text")
        own = _find(docs, [(i, text) for i, text in part.collect() if text], threshold)
        found = own if found is None else found.unionByName(own)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, whether or not their ids are distinct or known."""
    rows, _ = with_row_numbers(docs)
    leaks = find_leaks(rows.select(F.col(NUMBER).alias("doc_id"), "text"), benchmark, threshold)
    leaked = leaks.select(F.col("doc_id").alias(NUMBER)).distinct()
    return join_small(rows, leaked, NUMBER, "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
