"""Corpus pipeline: from raw documents to token records ready for training.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm import decontamination, mixing, quality, similarity_join, token_records
from demandcast.llm.queries import default_tokenizer, new_folder
from demandcast.session import job_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove bad lines and the documents that fail the quality rules."""
    return quality.clean_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similarity_join.one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that contain an item of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target weight."""
    return mixing.mixed_documents(docs)


def write_token_records(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the mixture as token records, in its shuffled order; returns what the files hold per record."""
    folder = new_folder(spark, "corpus_tokens")
    manifest = token_records.write_records(docs, folder, default_tokenizer(), in_order=False)
    return token_records.record_digests(spark, manifest, folder)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token records", write_token_records),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns what the last one returns, read back."""
    docs = read_table(spark, source_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{job_dir(spark, 'corpus_pipeline', source_dir=source_dir)}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
