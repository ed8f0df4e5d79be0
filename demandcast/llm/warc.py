"""Web archives in which equal payloads are stored once.

Only headers are compared: pages are grouped by the digest of their payload,
the newest page of a group keeps it, and the others become revisit records
that refer to it.  Archives are written with fresh headers for the new
arrangement, each record a gzip member of its own, as archive tools expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.storage import new_file, open_file
from demandcast.operators.joins import join_small

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``payload_bytes, sha1, original_id, original_url`` to ``pages`` (``page_id, url, html``).

    The original is the page with the largest ``page_id`` of those with an
    equal payload; pages without a twin, and payloads under ``min_bytes``,
    have none.  A null page has an empty payload.  Groups are combined before
    the shuffle, so a payload that a third of all pages share is no burden;
    html moves only when there are too many repeated payloads to broadcast.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    headers = pages.withColumn("payload_bytes", F.octet_length(payload).cast("long")).withColumn("sha1", F.sha1(payload))
    repeated = (
        headers.where(F.col("payload_bytes") >= min_bytes)
        .groupBy(F.col("sha1").alias("_sha1"))
        .agg(F.count(F.lit(1)).alias("_pages"), F.max(F.struct("page_id", "url")).alias("_original"))
        .where("_pages > 1")
        .select("_sha1", F.col("_original.page_id").alias("original_id"), F.col("_original.url").alias("original_url"))
    )
    return join_small(headers, repeated, F.col("sha1") == F.col("_sha1"), "left").drop("_sha1")


def _header_value(text) -> str:
    """Text that is safe in a header line: white space, controls and non-ASCII characters percent-encoded."""
    return quote(str(text), safe="%/:=&?~#+!$,;'@()*[]")


def record(page_id, url, html, sha1: str, original_id, original_url, date: str) -> bytes:
    """One gzip member: a response record, or a revisit record when ``original_id`` is another page."""
    payload = (html or "").encode()
    revisit = original_id is not None and original_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _header_value("urn:unknown" if url is None else url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": RECORD_ID.format(original_id), "WARC-Refers-To-Date": date}
        if original_url is not None:
            fields["WARC-Refers-To-Target-URI"] = _header_value(original_url)
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, one at a time."""
    with gzip.GzipFile(fileobj=source) as unpacked, io.BufferedReader(unpacked, 1 << 20) as stream:
        while version := stream.readline():
            if version != b"WARC/1.1\r\n":
                raise ValueError(f"no record starts with {version[:20]!r}")
            fields = {}
            while (line := stream.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[name] = value
            block = stream.read(int(fields["Content-Length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError("a record does not end where its length says")
            yield fields, block


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in ``folder``; returns their list, ``archive, n_records``, read back.

    Every page has one record.  ``date`` is the capture time to state; it is
    a parameter so that a rerun writes the same bytes.
    """

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, count = f"pages-{TaskContext.get().partitionId():05d}.warc.gz", 0
        whole = lambda value: None if pd.isna(value) else int(value)
        with new_file(folder, name) as out:
            for batch in batches:
                for page_id, url, html, sha1, original_id, original_url in batch.itertuples(index=False):
                    out.write(record(whole(page_id), url, html, sha1, whole(original_id), original_url, date))
                    count += 1
        yield pd.DataFrame({"archive": [name], "n_records": [count]})

    rows = resolve_revisits(pages.select("page_id", "url", "html"), min_bytes)
    # Ids travel as text: a missing one would turn a batch's whole column into floating point.
    rows = rows.select(
        F.col("page_id").cast("string"), "url", "html", "sha1", F.col("original_id").cast("string"), "original_url"
    )
    rows.mapInPandas(write, "archive string, n_records long").write.mode("overwrite").parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def archive_records(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives back: ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per record.

    Stored payloads are checked against their digest.
    """
    number = lambda record_id: None if record_id in (None, RECORD_ID.format(None)) else int(record_id[10:-1])

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (name for batch in batches for name in batch["archive"]):
            rows = []
            with open_file(folder, name) as source:
                for fields, block in read_records(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload in {name}")
                    rows.append((number(fields["WARC-Record-ID"]), size, digest, kind, number(fields.get("WARC-Refers-To"))))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return (
        archives.where("n_records > 0")
        .repartition(max(1, archives.count()), "archive")
        .mapInPandas(
            read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
        )
    )
