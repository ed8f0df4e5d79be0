"""Packing of documents into training sequences of one size, with next to no padding.

Every partition packs its documents as they come, in bounded memory: it keeps
a fixed number of windows open, puts each piece into the window that it fills
best, and when none has room, tops up the fullest with the piece's head and
emits it.  What is open at the end is merged, inside each partition first and
then over groups of partitions, so that one sequence of the whole corpus may
stay short.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.encoding import encoder_for

SEQUENCES_AT_ONCE = 256
MERGED_AT_ONCE = 64
_PIECE = pa.struct([(name, pa.int64()) for name in ("key", "start", "length", "offset", "doc_tokens")])
_SCHEMA = pa.schema(
    [("sequence_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE)), ("full", pa.bool_())]
)
_COLUMNS = (
    "sequence_id long, ids binary, "
    "pieces array<struct<key:long,start:long,length:long,offset:long,doc_tokens:long>>, full boolean"
)


@dataclass(frozen=True)
class Piece:
    """Ids of a document from ``start`` on; ``doc_tokens`` counts all that the document has."""

    key: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[:at], self.ids[at:]
        return Piece(self.key, self.start, head, self.doc_tokens), Piece(self.key, self.start + at, tail, self.doc_tokens)


@dataclass
class Window:
    """A sequence being filled."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def put(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece.ids)


def pack(pieces: Iterable[Piece], size: int, n_open: int) -> Iterator[Window]:
    """Full windows as they are emitted, then at most one with room left."""
    open_windows: list[Window] = []

    def room(window: Window) -> int:
        return window.room

    for piece in pieces:
        while len(piece.ids) >= size:
            head, piece = piece.cut(size)
            yield Window(0, [head])
        while len(piece.ids):
            best = bisect_left(open_windows, len(piece.ids), key=room)
            if best < len(open_windows):
                window = open_windows.pop(best)
            elif len(open_windows) < n_open:
                window = Window(size)
            else:
                window = open_windows.pop(0)
            head, piece = piece.cut(window.room)
            window.put(head)
            if window.room:
                insort(open_windows, window, key=room)
            else:
                yield window
    yield from merge(open_windows)


def merge(windows: list[Window]) -> Iterator[Window]:
    """Fill the fullest windows from the emptiest; only the last one yielded may have room left."""
    windows = sorted(windows, key=lambda window: window.room)
    while windows:
        window = windows.pop(0)
        while window.room and windows:
            piece = windows[-1].pieces.pop()
            head, tail = piece.cut(window.room)
            window.put(head)
            if len(tail.ids):
                windows[-1].pieces.append(tail)
            elif not windows[-1].pieces:
                windows.pop()
        yield window


def _rows(windows: Iterable[Window], first_id: int) -> Iterator[pa.RecordBatch]:
    """Windows as record batches; ``first_id`` numbers them."""

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, _SCHEMA)

    rows: list[dict] = []
    for number, window in enumerate(windows):
        pieces, offset = [], 0
        for piece in window.pieces:
            length = len(piece.ids)
            pieces.append(
                {"key": piece.key, "start": piece.start, "length": length, "offset": offset, "doc_tokens": piece.doc_tokens}
            )
            offset += length
        ids = np.concatenate([piece.ids for piece in window.pieces]).astype("<u4").tobytes()
        rows.append({"sequence_id": first_id + number, "ids": ids, "pieces": pieces, "full": window.room == 0})
        if len(rows) == SEQUENCES_AT_ONCE:
            yield batch(rows)
            rows = []
    yield batch(rows)


def _stored_window(ids: bytes, pieces: list[dict], size: int) -> Window:
    values = np.frombuffer(ids, "<u4")
    found = [
        Piece(p["key"], p["start"], values[p["offset"] : p["offset"] + p["length"]], p["doc_tokens"]) for p in pieces
    ]
    return Window(size - len(values), found)


def pack_documents(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    key: str = "doc_id",
    end_id: int = 1,
    size: int = 2048,
    open_windows: int = 64,
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack the ids into sequences of ``size``.

    Writes the sequences as Parquet to ``folder`` and returns them as read
    back: ``sequence_id``, ``ids`` (little-endian unsigned 32-bit) and
    ``pieces``, which says where each run of a document's ids lies.  Every
    sequence is full but at most one.  Null and empty texts consist of
    ``end_id``; rows with equal or null keys are packed like any others, and
    an empty table gives no sequence.

    A partition hands on one open window at most.  These are merged
    ``MERGED_AT_ONCE`` at a time in as many rounds as it takes, so no task
    sees more than a few hundred kilobytes of them.
    """
    spark = docs.sparkSession

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_path)
        end = np.array([end_id], np.uint32)

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for name, ids in zip(batch.column("key").to_pylist(), encoder.encode_each(batch.column("text"))):
                    yield Piece(name, 0, np.concatenate([ids, end]), len(ids) + 1)

        yield from _rows(pack(pieces(), size, open_windows), TaskContext.get().partitionId() << 32)

    def merge_partition(first_task: int):
        def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [row for batch in batches for row in batch.to_pylist()]
            windows = [_stored_window(row["ids"], row["pieces"], size) for row in sorted(rows, key=lambda row: row["sequence_id"])]
            yield from _rows(merge(windows), (first_task + TaskContext.get().partitionId()) << 32)

        return merged

    def written(rows: DataFrame, merge_round: int) -> DataFrame:
        path = f"{folder}/merge_round={merge_round}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(_COLUMNS).parquet(path).where("not full")

    texts = docs.select(F.col(key).cast("long").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    left = written(texts.mapInArrow(pack_partition, _COLUMNS), 0)
    merge_round, tasks, n_left = 0, 1 << 20, left.count()
    while n_left > 1:
        merge_round += 1
        groups = -(-n_left // MERGED_AT_ONCE)
        left = written(left.repartition(groups).mapInArrow(merge_partition(tasks), _COLUMNS), merge_round)
        tasks, n_left = tasks + groups, left.count()
    stored = spark.read.schema(_COLUMNS + ", merge_round int").parquet(folder)
    return stored.where(F.col("full") | (F.col("merge_round") == merge_round)).select("sequence_id", "ids", "pieces")


def piece_digests(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per piece of packed sequences, with a checksum of its ids.

    ``<key>, start, length, ids_crc32, doc_tokens, sequence_id, offset``;
    the checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def digest(piece):
        ids = F.substr("ids", (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int"))
        return F.struct(*[piece[name] for name in ("key", "start", "length", "offset", "doc_tokens")], F.crc32(ids).alias("ids_crc32"))

    rows = packed.select("sequence_id", F.explode(F.transform("pieces", digest)).alias("piece"))
    return rows.select(
        F.col("piece.key").alias(key),
        "piece.start",
        "piece.length",
        "piece.ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )
