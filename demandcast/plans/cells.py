"""Member-table jobs: reads and writes on the versioned cell table.

Each function takes ``(spark, source_dir)``, reads ``member_cells`` (and
``member_puts`` where writes are applied) and returns a DataFrame.  Jobs
that change the table write the result as a new snapshot and return it as
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from demandcast.operators import cells
from demandcast.session import job_dir, read_table
from demandcast.sinks.tables import replace_slice

# Cells fetched for each put member: (family, qualifier).
MEMBER_LOOKUP_COLUMNS = [("address", "province"), ("info", "birthday")]


def _snapshot(df, spark: SparkSession, source_dir: str, snapshot: str, out_dir=None):
    return replace_slice(df, job_dir(spark, "member_cells", out_dir, source_dir), {"snapshot": snapshot})


def cell_upsert(spark: SparkSession, source_dir: str, snapshot: str = "puts_applied", out_dir=None):
    """Apply the batch of puts; write the updated table as a new snapshot."""
    updated = cells.cell_upsert(read_table(spark, source_dir, "member_cells"), read_table(spark, source_dir, "member_puts"))
    return _snapshot(updated, spark, source_dir, snapshot, out_dir)


def cell_get(spark: SparkSession, source_dir: str):
    """Current province and birthday of every member that the puts touch."""
    return cells.cell_get(
        read_table(spark, source_dir, "member_cells"),
        read_table(spark, source_dir, "member_puts"),
        MEMBER_LOOKUP_COLUMNS,
    )


def cell_prefix_scan(
    spark: SparkSession,
    source_dir: str,
    prefix: str = "0000",
    families: tuple[str, ...] = ("info",),
    columns: tuple[tuple[str, str], ...] = (("address", "country"),),
):
    """Newest cells under a row-key prefix: whole families plus single columns."""
    return cells.cell_prefix_scan(read_table(spark, source_dir, "member_cells"), prefix, list(families), list(columns))


def cell_qualifiers(spark: SparkSession, source_dir: str, family: str = "address"):
    """Each row's sorted column names in one family."""
    return cells.cell_qualifiers(read_table(spark, source_dir, "member_cells"), family)


def cell_retain_versions(spark: SparkSession, source_dir: str, n: int = 3, out_dir=None):
    """Keep each cell's newest n versions; write the pruned table as a new snapshot."""
    pruned = cells.cell_retain_versions(read_table(spark, source_dir, "member_cells"), n)
    return _snapshot(pruned, spark, source_dir, f"newest_{n}_versions", out_dir)


def cell_drop_family(spark: SparkSession, source_dir: str, family: str = "contact", out_dir=None):
    """Remove one column family; write the result as a new snapshot."""
    kept = cells.cell_drop_family(read_table(spark, source_dir, "member_cells"), family)
    return _snapshot(kept, spark, source_dir, f"without_{family}", out_dir)


def cell_snapshot_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = dt.datetime(2015, 12, 31, 23, 59, 59)):
    """The member table as it stood at a past time."""
    return cells.cell_snapshot_as_of(read_table(spark, source_dir, "member_cells"), at)


def cell_row_view(spark: SparkSession, source_dir: str):
    """Each member row as a map of column name to current value."""
    return cells.cell_row_view(read_table(spark, source_dir, "member_cells"))


def cell_change_history(spark: SparkSession, source_dir: str):
    """Audit trail of the member table: every change of a value, with the value before and after."""
    return cells.cell_change_history(read_table(spark, source_dir, "member_cells"))
