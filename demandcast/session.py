"""Where jobs read their tables and keep what they write.

Jobs never invent machine-local scratch space: outputs that the caller does
not place explicitly go under the cluster-wide folder the session names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "demandcast"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured as the session's checkpoint directory."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def source_key(source_dir: str) -> str:
    """Short stable name of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None, source_dir: str | None = None) -> str:
    """Output folder of one job: ``out_dir`` when given, else one under the shared folder.

    With ``source_dir`` the default folder is kept apart per input folder.
    """
    if out_dir:
        return out_dir.rstrip("/")
    folder = f"{shared_dir(spark)}/{PACKAGE_FOLDER}/{job}"
    return f"{folder}/{source_key(source_dir)}" if source_dir else folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder, lineage cut.

    Uses the session's ``spark.checkpoint.dir`` also when it was set after
    the Spark context started.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
