"""Versioned wide-column cells kept as a long table.

A member table is stored as ``(row_key, family, qualifier, version_ts, seq,
value)``: one row per version of a cell, a cell being (row_key, family,
qualifier).  A cell's newest version has the largest ``version_ts``, ties
broken by the larger ``seq``.  Reads see newest versions; writes add
versions and the newest wins, whatever order they arrive in.

Newest-version selection is an aggregate (the maximum of ``(version_ts,
seq, value)``), so it combines map-side: however many versions one hot cell
or row holds, each task ships at most one row per cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import ntz_literal
from demandcast.session import checkpointed

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["version_ts", "seq", "value"]


def newest_versions(cells: DataFrame) -> DataFrame:
    """One row per cell: its newest version, with all six columns."""
    newest = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("version_ts", "seq", "value")).alias("_v"))
    return newest.select(*CELL_KEY, "_v.version_ts", "_v.seq", "_v.value")


def cell_upsert(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts: each cell's newest version among stored cells and puts.

    A put older than the stored version loses; untouched cells stay; puts
    for new rows or columns add cells.  Applying the same puts twice, or in
    any split into batches, gives the same table.
    """
    return newest_versions(cells.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS)))


def cell_get(cells: DataFrame, keys: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """For each row key, the current value of each named ``(family, qualifier)`` column.

    Output columns are named after the qualifiers; a missing cell is null.
    Only versions of the wanted rows reach the search for the newest one.
    """
    keys = keys.select("row_key").distinct()
    wanted = F.lit(False)
    for family, qualifier in columns:
        wanted = wanted | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    current = newest_versions(cells.where(wanted).join(keys, "row_key", "left_semi"))
    pivoted = current.groupBy("row_key").agg(
        *[
            F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value"))).alias(
                qualifier
            )
            for family, qualifier in columns
        ]
    )
    return keys.join(pivoted, "row_key", "left")


def cell_prefix_scan(
    cells: DataFrame, prefix: str, families: list[str], columns: list[tuple[str, str]]
) -> DataFrame:
    """Newest versions of cells whose row key starts with ``prefix`` and that belong to
    one of ``families`` or are one of the ``(family, qualifier)`` columns."""
    selected = F.col("family").isin(*families) if families else F.lit(False)
    for family, qualifier in columns:
        selected = selected | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return newest_versions(cells.where(F.col("row_key").startswith(prefix) & selected))


def cell_qualifiers(cells: DataFrame, family: str) -> DataFrame:
    """Per row key, the sorted distinct qualifiers it has in ``family`` (empty if none).

    The set is built map-side, so a row contributes each qualifier once per
    task however many versions it holds; the list is bounded by the row's
    width, not by its history.
    """
    in_family = F.when(F.col("family") == family, F.col("qualifier"))
    return cells.groupBy("row_key").agg(F.array_sort(F.collect_set(in_family)).alias("qualifiers"))


def cell_retain_versions(cells: DataFrame, n: int) -> DataFrame:
    """Keep each cell's newest ``n`` distinct versions.

    Exact repeats share ``(version_ts, seq)`` and so a dense rank; the rank
    filter is cut per task before the shuffle, and the final de-duplication
    reuses the per-cell partitioning.
    """
    order = Window.partitionBy(*CELL_KEY).orderBy(F.col("version_ts").desc(), F.col("seq").desc())
    ranked = cells.select(*CELL_COLUMNS).withColumn("_rank", F.dense_rank().over(order))
    return ranked.where(F.col("_rank") <= n).drop("_rank").distinct()


def cell_drop_family(cells: DataFrame, family: str) -> DataFrame:
    """Every row whose family is not exactly ``family``, repeats kept."""
    return cells.where(~F.col("family").eqNullSafe(family))


def cell_snapshot_as_of(cells: DataFrame, at: dt.datetime) -> DataFrame:
    """The table as it stood at ``at``: each cell's newest version written at or before it."""
    return newest_versions(cells.where(F.col("version_ts") <= ntz_literal(at)))


def cell_row_view(cells: DataFrame) -> DataFrame:
    """Each row as one map from ``family:qualifier`` to the cell's current value.

    Newest versions are taken per map key, so two cells whose names join to
    the same key (family ``a:b`` with qualifier ``c``, family ``a`` with
    qualifier ``b:c``) give one entry, the newer one, instead of a
    duplicate-key error.  Versions are reduced before the map is built, so a
    row's map is bounded by its width, not by its history.
    """
    key = F.concat_ws(":", "family", "qualifier").alias("key")
    newest = cells.groupBy("row_key", key).agg(F.max(F.struct("version_ts", "seq", "value")).alias("_v"))
    entry = F.struct(F.col("key"), F.col("_v.value").alias("value"))
    return newest.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


def _changes(versions: DataFrame, group: list[str]) -> DataFrame:
    """Versions with the value before, in time order within each group, and whether they are the group's first."""
    in_order = Window.partitionBy(*group).orderBy("version_ts", "seq", "value")
    return versions.withColumns(
        {"_before": F.lag("value").over(in_order), "_first": F.row_number().over(in_order) == 1}
    )


def cell_change_history(cells: DataFrame, long_history: int = 1_000_000) -> DataFrame:
    """Every change of a cell's value: the version that made it, the value before and the new one.

    A cell's first version counts as a change from null.  Writes that repeat
    the current value, and repeated rows, give no row.  Versions are ordered by
    time, ties by ``seq``.

    Cells with more than ``long_history`` versions are sorted into ranges that
    several tasks share; each range's first version is then compared with the
    last one before it.  All other cells take one shuffle.
    """
    cells = cells.select(*CELL_COLUMNS)
    long_cells = checkpointed(cells.groupBy(*CELL_KEY).count().where(F.col("count") > long_history).drop("count"))
    # At most one in ``long_history`` rows starts such a cell.
    n_long = long_cells.count()
    found = _changes(cells if n_long == 0 else cells.join(long_cells, CELL_KEY, "left_anti"), CELL_KEY)
    if n_long:
        ranges = cells.join(long_cells, CELL_KEY, "left_semi").repartitionByRange(*CELL_KEY, "version_ts", "seq", "value")
        compared = _changes(checkpointed(ranges.withColumn("_range", F.spark_partition_id())), ["_range", *CELL_KEY])
        # One row per range and cell in it; ranges and long cells are both few.
        newest = F.max(F.struct("version_ts", "seq", "value"))["value"]
        lasts = compared.groupBy("_range", *CELL_KEY).agg(newest.alias("_last"))
        by_range = Window.partitionBy(*CELL_KEY).orderBy("_range")
        lasts = lasts.select("_range", *CELL_KEY, F.lag("_last").over(by_range).alias("_carried"), F.row_number().over(by_range).alias("_n"))
        compared = compared.join(lasts, ["_range", *CELL_KEY])
        carried = F.col("_first") & (F.col("_n") > 1)
        found = found.unionByName(
            compared.withColumns(
                {"_before": F.when(carried, F.col("_carried")).otherwise(F.col("_before")), "_first": F.col("_first") & ~carried}
            ).select(*found.columns)
        )
    return found.where(F.col("_first") | ~F.col("value").eqNullSafe(F.col("_before"))).select(
        *CELL_KEY, "version_ts", "seq", F.col("_before").alias("old_value"), F.col("value").alias("new_value")
    )
