"""Generic projections, predicates and ordered top-k over one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_where(df: DataFrame, columns: list[str | Column] | None = None, predicate: str | Column | None = None) -> DataFrame:
    """Rows satisfying ``predicate`` (all rows without one), projected to ``columns`` (all without).

    Both are plain Catalyst expressions, so the predicate is pushed into the
    scan and unused columns are never read.
    """
    filtered = df if predicate is None else df.where(predicate)
    if not columns:
        return filtered
    return filtered.select(*[F.expr(c) if isinstance(c, str) else c for c in columns])


def order_limit(df: DataFrame, order: list[Column], limit: int | None = None, position: str | None = None) -> DataFrame:
    """Rows in ``order``, cut to the first ``limit`` and optionally numbered from 1.

    With a limit the sort plans as a per-task top-k followed by one small
    merge, never a full sort; numbering is then done on the ``limit`` rows.
    Without a limit the result is a total order by range partitioning.
    """
    ordered = df.orderBy(*order)
    if limit is not None:
        ordered = ordered.limit(limit)
    if position is None:
        return ordered
    if limit is None:
        raise ValueError("numbering rows needs a limit; use ordered exports for whole tables")
    return ordered.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
