"""Token ids of documents as length-delimited binary records.

A shard is a sequence of records framed as

    length of the data     8 bytes
    masked CRC-32 of those 4 bytes
    data                   key flag (1), bytes per id (1), key (8), ids
    masked CRC-32 of it    4 bytes

all little-endian.  Beside it lies an index file with the 8-byte offset of
every record and the end of the last, so a trainer can read records in any
order without scanning.  The mask keeps a checksum of data that itself holds
checksums from degenerating.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.encoding import encoder_for
from demandcast.llm.storage import new_file, open_file

MASK = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray) -> bytes:
    """One framed record; ``ids`` are unsigned 16- or 32-bit integers."""
    data = struct.pack("<BBq", key is not None, ids.itemsize, key or 0) + ids.tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def read_frame(source) -> tuple[int | None, np.ndarray] | None:
    """The next record of a binary stream, or None at its end; raises on damaged data."""
    head = source.read(12)
    if not head:
        return None
    length, check = struct.unpack("<QI", head)
    if check != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    data = source.read(length)
    if source.read(4) != struct.pack("<I", masked_crc(data)):
        raise ValueError("damaged record data")
    has_key, width, key = struct.unpack_from("<BBq", data)
    return (key if has_key else None), np.frombuffer(data, f"<u{width}", offset=10)


MANIFEST = "shard int, n_records long, n_tokens long"


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id", end_id: int = 2, in_order: bool = True
) -> DataFrame:
    """Encode every whole text and write shards to ``folder``; returns their manifest, read back.

    ``docs`` has an integer ``key`` and ``text``.  Null and empty texts give a
    record with only ``end_id``; equal keys keep a record each.  A special
    token's string inside a text is encoded as ordinary text.  With
    ``in_order`` the shards and the records inside them ascend by key (null
    first); without it, rows stay as they come, which keeps a mixture's
    shuffled order.  The manifest lists ``shard, n_records, n_tokens``.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    if in_order:
        rows = rows.repartitionByRange("key").sortWithinPartitions("key")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, encoder = TaskContext.get().partitionId(), encoder_for(tokenizer_path)
        end = np.array([end_id], encoder.id_type)
        offsets, n_tokens = [0], 0
        with new_file(folder, f"tokens-{shard:05d}.rec") as out:
            for batch in batches:
                for name, ids in zip(batch.column("key").to_pylist(), encoder.encode_each(batch.column("text"))):
                    record = frame(name, np.concatenate([ids, end]))
                    out.write(record)
                    offsets.append(offsets[-1] + len(record))
                    n_tokens += len(ids) + 1
        with new_file(folder, f"tokens-{shard:05d}.idx") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        summary = {"shard": [shard], "n_records": [len(offsets) - 1], "n_tokens": [n_tokens]}
        yield pa.RecordBatch.from_pydict(summary, pa.schema({"shard": pa.int32(), "n_records": pa.int64(), "n_tokens": pa.int64()}))

    rows.mapInArrow(write, MANIFEST).write.mode("overwrite").parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_shard(folder: str, shard: int, order: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Keys and ids of a shard's records, front to back or in the given ``order`` by way of the index."""
    with open_file(folder, f"tokens-{shard:05d}.rec") as source:
        if order is None:
            while record := read_frame(source):
                yield record
        else:
            with open_file(folder, f"tokens-{shard:05d}.idx") as index:
                offsets = np.frombuffer(index.read(), "<u8")
            for n in order:
                source.seek(int(offsets[n]))
                yield read_frame(source)


def record_digests(spark: SparkSession, manifest: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Read all shards back: ``<key>, start, n_tokens, ids_crc32`` per record.

    ``start`` counts the ids of all records before it, over all shards.  The
    checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.where("n_records > 0").select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, start in zip(batch["shard"], batch["start"]):
                rows = []
                for name, ids in read_shard(folder, shard):
                    rows.append((name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                out = pd.DataFrame(rows, columns=[key, "start", "n_tokens", "ids_crc32"])
                yield out.astype({key: "Int64"})

    return shards.repartition(max(1, manifest.count()), "shard").mapInPandas(
        read, f"{key} long, start long, n_tokens long, ids_crc32 long"
    )
