"""Headerless delimited text output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.text import TAB, join_fields


def to_lines(
    df: DataFrame,
    separator: str = TAB,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """One text line per row: fields in column order, nulls as ``null``, nothing quoted."""
    fields = []
    for field in df.schema.fields:
        column = F.col(field.name)
        if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            column = F.date_format(column, timestamp_format)
        elif field.dataType.typeName() == "date":
            column = F.date_format(column, date_format)
        fields.append(column)
    return df.select(join_fields(fields, separator).alias("line"))


def write_delimited(df: DataFrame, path: str, separator: str = TAB, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Replace ``path`` with the rows as headerless delimited text, written in parallel.

    Returns the written lines as read back (column ``line``).
    """
    to_lines(df, separator, date_format=date_format).write.mode("overwrite").text(path, lineSep="\n")
    return df.sparkSession.read.text(path, lineSep="\n").select(F.col("value").alias("line"))
