"""Remove passages that already occurred, byte by byte, across all documents.

Positions are ranked by the bytes that follow them, first a short prefix and
then, for positions whose rank is shared, past the threshold length, as in
suffix sorting by prefix doubling.  Ranks are hashes, which Spark sorts and
groups; a position whose rank is unique cannot start a repeat and drops out.

Ranking every byte would move many times the input, so only anchors are
ranked first.  The anchor of a window of threshold length is the prefix in it
with the smallest hash; equal windows have equal anchors in the same place,
and neighbouring windows mostly share theirs, so one row stands for a run of
some dozens of windows.  Runs that are equal as a whole are settled at once.
Only where runs share an anchor but differ, at the edges of repeats, are
their windows ranked one by one.

Copies inside a slice of texts are settled where they are read.  A passage
that a large share of all documents hold so sends one row per slice to its
group, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.numbering import NUMBER, with_row_numbers
from demandcast.llm.words import mix, running_sums, span_hashes, text_slices
from demandcast.session import checkpointed

MIN_BYTES = 100
PREFIX_BYTES = 44
# Spans of 16 bytes each, so at most 32 MB.
BROADCAST_SPANS = 2_000_000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with a common anchor, in each text of a slice.

    Returns, per run, the text, its first window, the number of windows, and
    the hashes of the anchor and of all bytes that the windows cover.
    """
    empty = np.empty(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    sums = running_sums(data)
    at = np.arange(len(data) - prefix + 1)
    place_bits = np.uint64(int(len(data)).bit_length())
    ranks = span_hashes(sums, at, at + prefix)
    least = _sliding_minimum(ranks >> place_bits << place_bits | at.astype(np.uint64), length - prefix + 1)
    anchor = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    # Windows must end inside their text; those of one text with one anchor form a run.
    whole = np.zeros(len(anchor), bool)
    for begin, end in zip(offsets, offsets[1:]):
        whole[begin : max(begin, end - length + 1)] = True
    first = whole.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= (anchor[1:] != anchor[:-1]) | ~whole[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    texts = np.searchsorted(offsets, starts, "right") - 1
    return texts, starts - offsets[texts], ends - starts, ranks[anchor[starts]], span_hashes(sums, starts, ends + length - 1)


def settle_copies(
    doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, names: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of windows whose name also comes earlier in the same slice.

    Neighbouring ones become one row.  Returns the rows that are left, their
    numbers of windows, and which of them are such repeats.
    """
    order = np.lexsort((starts, doc_ids, names))
    repeat = np.zeros(len(names), bool)
    repeat[order[1:]] = names[order[1:]] == names[order[:-1]]
    goes_on = repeat[1:] & repeat[:-1] & (doc_ids[1:] == doc_ids[:-1]) & (starts[1:] == starts[:-1] + sizes[:-1])
    rows = np.flatnonzero(np.append(True, ~goes_on)[: len(names)])
    return rows, np.add.reduceat(sizes, rows) if len(rows) else sizes, repeat[rows]


def _scattered(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A group of its own for every settled row, so that they spread over all tasks."""
    return mix(mix(doc_ids.astype(np.uint64)) + starts.astype(np.uint64))


def _beyond_two_names(anchors: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Runs that two others of the slice, with the same anchor and other names, can stand for."""
    order = np.lexsort((names, anchors))
    ordered = anchors[order]
    beyond = np.zeros(len(anchors), bool)
    beyond[order[2:]] = ordered[2:] == ordered[:-2]
    return beyond


def _merged(spans: DataFrame) -> DataFrame:
    """Unite touching spans ``doc_id, begin, end``: ``doc_id, spans``, the bounds of each as one packed row."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bounds = None, []
        for batch in batches:
            done: dict[str, list] = {"doc_id": [], "spans": []}
            for doc_id, begin, end in zip(*(column.to_pylist() for column in batch.columns)):
                if doc_id != current:
                    if bounds:
                        done["doc_id"].append(current)
                        done["spans"].append(np.array(bounds, "<i8").tobytes())
                    current, bounds = doc_id, []
                if bounds and begin <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += [begin, end]
            if done["doc_id"]:
                yield pa.RecordBatch.from_pydict(done)
        if bounds:
            yield pa.RecordBatch.from_pydict({"doc_id": [current], "spans": [np.array(bounds, "<i8").tobytes()]})

    return (
        spans.repartition("doc_id").sortWithinPartitions("doc_id", "begin").mapInArrow(merge, "doc_id long, spans binary")
    )


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join packed spans to their texts; they are broadcast only if they are few in all."""
    n = spans.agg(F.sum(F.octet_length("spans") / 16)).first()[0] or 0
    return texts.join(F.broadcast(spans) if n <= BROADCAST_SPANS else spans, "doc_id", how)


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES, prefix: int = PREFIX_BYTES) -> DataFrame:
    """Bytes covered by a ``length``-byte string that also starts earlier: ``doc_id, spans``.

    Earlier means in a document with a smaller ``doc_id``, or further to the
    front of the same one.  ``docs`` has ``doc_id, text`` without nulls.
    ``spans`` packs the begin and end of each maximal span as 8-byte integers.
    """

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for low, data, offsets in text_slices(batch.column("text")):
                texts, starts, sizes, anchors, names = window_runs(data, offsets, length, prefix)
                rows, sizes, repeat = settle_copies(ids[low + texts], starts, sizes, names)
                doc_ids, starts, anchors, names = ids[low + texts[rows]], starts[rows], anchors[rows], names[rows]
                groups = np.where(repeat, _scattered(doc_ids, starts), anchors)
                differ = _beyond_two_names(groups, names)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids),
                        pa.array(starts),
                        pa.array(sizes.astype(np.int32)),
                        pa.array(np.where(differ, names, groups).view(np.int64)),
                        pa.array(names.view(np.int64)),
                        pa.array(repeat),
                        pa.array(differ),
                    ],
                    ["doc_id", "begin", "windows", "group", "name", "repeat", "differ"],
                )

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            edges = batch.column("spans").to_pylist()
            for low, data, offsets in text_slices(batch.column("text")):
                sums = running_sums(data)
                at, owner = [], []
                for n, begin in enumerate(offsets[:-1]):
                    for a, b in np.frombuffer(edges[low + n], "<i8").reshape(-1, 2):
                        at.append(np.arange(begin + a, begin + b))
                        owner.append(np.full(b - a, n))
                at, owner = np.concatenate(at), np.concatenate(owner)
                names, doc_ids, starts = span_hashes(sums, at, at + length), ids[low + owner], at - offsets[owner]
                rows, sizes, repeat = settle_copies(doc_ids, starts, np.ones(len(at), np.int64), names)
                doc_ids, starts = doc_ids[rows], starts[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids),
                        pa.array(starts),
                        pa.array(sizes.astype(np.int32)),
                        pa.array(np.where(repeat, _scattered(doc_ids, starts), names[rows]).view(np.int64)),
                        pa.array(repeat),
                    ],
                    ["doc_id", "begin", "windows", "name", "repeat"],
                )

    end = F.col("begin") + F.col("windows")
    by_group = Window.partitionBy("group")
    by_name = Window.partitionBy("group", "name").orderBy("doc_id", "begin")
    ranked = (
        docs.mapInArrow(runs, "doc_id long, begin long, windows int, group long, name long, repeat boolean, differ boolean")
        .withColumn("differ", F.col("differ") | (F.min("name").over(by_group) != F.max("name").over(by_group)))
        .withColumn("sharing", F.count(F.lit(1)).over(by_group))
        .where("repeat or differ or sharing > 1")
        .withColumn("repeat", F.col("repeat") | (F.row_number().over(by_name) > 1))
        .where("repeat or differ")
        .select("doc_id", "begin", "windows", "repeat")
    )
    ranked = checkpointed(ranked)
    equal_runs = ranked.where("repeat").select("doc_id", "begin", (end + length - 1).alias("end"))
    edges = checkpointed(_merged(ranked.where("not repeat").select("doc_id", "begin", end.alias("end"))))
    single = (
        _with_spans(docs, edges, "inner")
        .mapInArrow(windows, "doc_id long, begin long, windows int, name long, repeat boolean")
        .withColumn("first", F.row_number().over(Window.partitionBy("name").orderBy("doc_id", "begin")) == 1)
        .where("repeat or not first")
        .select("doc_id", "begin", (end + length - 1).alias("end"))
    )
    return checkpointed(_merged(equal_runs.union(single)))


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Cut repeated passages out: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts count as UTF-8 bytes, a null text as none; ``kept`` holds the bytes
    that remain, as binary, since a cut may fall inside a character.  The
    first occurrence of a passage stays, and passages are judged on the input.
    Rows that share a ``doc_id`` are documents of their own, so of a repeated
    row one copy stays whole; rows without an id come after all others.
    """
    rows, _ = with_row_numbers(docs.select("doc_id", "text"))
    texts = rows.select(
        F.col(NUMBER).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("name")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, bytes]] = []
            for text, packed in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                bounds = np.frombuffer(packed or b"", "<i8").reshape(-1, 2).tolist()
                kept, at = [], 0
                for begin, end in bounds:
                    kept.append(text[at:begin])
                    at = end
                kept.append(text[at:])
                rest = b"".join(kept)
                rows.append((len(text), len(text) - len(rest), len(bounds), rest))
            n_bytes, n_removed, n_spans, rest = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("name"),
                    *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)),
                    pa.array(rest, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return _with_spans(texts, repeated_spans(texts.drop("name"), length), "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
