"""Jobs over the tables ``documents``, ``pages`` and ``benchmark`` of one source folder.

Each takes ``(spark, source_dir)`` and returns one row per input row with
counts and digests, so that results can be compared between runs without
moving the texts themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import (
    decontamination,
    extraction,
    licenses,
    mixing,
    packing,
    quality,
    repeats,
    similarity_join,
    token_records,
    warc,
)
from demandcast.session import job_dir, read_table


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run's files, under the shared folder that all executors reach."""
    return f"{job_dir(spark, job)}/{uuid.uuid4().hex}"


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file, by default the byte-level BPE, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base measures and the keep-or-reject verdict of every document."""
    judged = quality.clean_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    names = [f"quality.{name}" for name in judged.schema["quality"].dataType.names if name != "clean_text"]
    return judged.select("doc_id", *names)


def mixture_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the default mixture takes of every document."""
    return mixing.document_mixture(read_table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.page_texts(read_table(spark, source_dir, "pages"))


def token_record_digests(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all documents in ascending id order, then digest the records read back from the files."""
    tokenizer_path = tokenizer_path or default_tokenizer()
    folder = new_folder(spark, "token_records")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    manifest = token_records.write_records(docs, folder, tokenizer_path)
    return token_records.record_digests(spark, manifest, folder)


def packed_pieces(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into training sequences, then list the pieces read back from them."""
    tokenizer_path = tokenizer_path or default_tokenizer("word_bpe_49k.json")
    docs = read_table(spark, source_dir, "documents")
    return packing.piece_digests(packing.pack_documents(docs, new_folder(spark, "packed"), tokenizer_path))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to deduplicated web archives, then list the records read back from them."""
    folder = new_folder(spark, "web_archives")
    return warc.archive_records(warc.write_archives(read_table(spark, source_dir, "pages"), folder), folder)


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents")).drop("matches")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    return decontamination.find_leaks(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )


def duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similarity_join.near_duplicates(read_table(spark, source_dir, "documents"))


def repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    cut = repeats.remove_repeats(read_table(spark, source_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
