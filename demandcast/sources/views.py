"""Naming a DataFrame's columns and making it queryable by name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def named_view(df: DataFrame, view_name: str, column_names: list[str]) -> DataFrame:
    """Register ``df`` under ``view_name`` with its columns renamed, in order.

    Registering a name again replaces its data.  Returns the view's rows.
    """
    df.toDF(*column_names).createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
