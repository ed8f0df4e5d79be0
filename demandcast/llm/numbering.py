"""One number per row for operators that tell rows apart by their id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import checkpointed

NUMBER = "_row_number"


def with_row_numbers(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, bool]:
    """``docs`` with a distinct number per row that ascends with ``key``, and whether that is the key itself.

    It is, as long as no key is null or occurs twice.  Otherwise rows are
    numbered in the order of their keys, null last, and saved, so that a row
    keeps its number however often it is read.
    """
    own = F.col(key).cast("long")
    repeated = docs.groupBy(own.alias("key")).count().where("count > 1 or key is null")
    if repeated.isEmpty():
        return docs.withColumn(NUMBER, own), True
    order = [own.asc_nulls_last(), F.xxhash64(*[F.col(f"`{name}`") for name in docs.columns])]
    placed = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpointed(placed.withColumn(NUMBER, F.monotonically_increasing_id())), False
