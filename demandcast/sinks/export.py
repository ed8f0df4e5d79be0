"""Single-file, totally ordered exports of small result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_single_file(df: DataFrame, keys: list[str], path: str, row_number: str = "row_no") -> DataFrame:
    """Write ``df`` sorted by ``keys`` as one Parquet file numbered 1..n, replacing ``path``.

    Meant for bounded result tables such as a final forecast (segments x
    months): one file means one writing task.  Within a single partition the
    monotonically increasing id is the row's position, so numbering needs no
    extra pass.  Returns the rows as read back.
    """
    single = df.repartition(1).sortWithinPartitions(*keys)
    numbered = single.withColumn(row_number, F.monotonically_increasing_id() + 1)
    numbered.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
