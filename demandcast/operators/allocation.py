"""Attach keyword volumes to segments and divide shared keywords between them.

A keyword name can sit under several segments.  In a month where it does,
its volume is split in proportion to each segment's exclusive volume over
the whole window (its weight), so that summing segments does not count one
search several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.numeric import ratio, truncate_to_long
from demandcast.operators.joins import join_small

KEYWORD_MONTH = ["keyword", "month"]
VOLUME = ("volume",)


def tag_volumes(monthly: DataFrame, paths: DataFrame, volumes: tuple[str, ...] = VOLUME) -> DataFrame:
    """Monthly keyword volumes on every taxonomy path of their keyword id.

    The keyword name is the feed's spelling.  The result is a multiset: one
    row per (path, monthly row) match.  The paths come from the taxonomy, not
    the feeds; once counted small they are broadcast, so the monthly sums
    flow to the next step without being shuffled by keyword id.  ``volumes``
    names the columns of ``monthly`` to keep, here and in the next step.
    """
    lookup = paths.select("keyword_id", "segment", "subsegment")
    return join_small(monthly, lookup, "keyword_id", "inner").select(
        "segment", "subsegment", "keyword", "month", *volumes
    )


def segment_keyword_max(tagged: DataFrame, volumes: tuple[str, ...] = VOLUME) -> DataFrame:
    """One row per (segment, keyword, month) holding the largest volume, or the largest of each of ``volumes``.

    Rows are hash-partitioned by (keyword, month) once; the aggregate here and
    the multiplicity window that follows reuse that partitioning instead of
    shuffling again.  Tagged rows are already monthly sums, so no
    (keyword, month) group is large, however hot the raw keyword is.
    """
    return (
        tagged.repartition(*KEYWORD_MONTH)
        .groupBy("segment", "keyword", "month")
        .agg(*[F.max(name).alias(name) for name in volumes])
    )


def keyword_multiplicity(collapsed: DataFrame) -> DataFrame:
    """Add ``segments``: how many segments hold the keyword name in that month."""
    return collapsed.withColumn("segments", F.count(F.lit(1)).over(Window.partitionBy(*KEYWORD_MONTH)))


def split_shared_exclusive(counted: DataFrame) -> DataFrame:
    """Flag rows as shared (several segments that month) or exclusive."""
    return counted.select(
        "segment", "keyword", "month", "volume", (F.col("segments") > 1).alias("shared")
    )


def exclusive_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col("shared")).select("segment", "keyword", "month", "volume")


def shared_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("shared")).select("segment", "keyword", "month", "volume")


def segment_weights(exclusive: DataFrame) -> DataFrame:
    """Each segment's exclusive volume summed over the whole window."""
    return exclusive.groupBy("segment").agg(F.sum("volume").alias("weight"))


def attach_weights(shared: DataFrame, weights: DataFrame, segment_bound: int | None = None) -> DataFrame:
    """Shared rows with their segment's weight; weightless segments drop out, one without a name does not.

    ``weights`` has one row per segment, so at most ``segment_bound`` rows
    when the segments have been counted; it is broadcast once its size is
    proven, so ``shared`` is not shuffled by segment.
    """
    return join_small(shared, weights, ["segment"], "inner", row_bound=segment_bound, null_safe=True).select(
        "segment", "keyword", "month", "volume", "weight"
    )


def allocate_shared(weighted: DataFrame) -> DataFrame:
    """``allocated = trunc(weight / total_weight * volume)``, 0 when the total is 0.

    The division happens first, in double precision, so weight 1 of 49 on a
    volume of 49 allocates 0.  Remainders are not redistributed.
    """
    total = F.sum("weight").over(Window.partitionBy(*KEYWORD_MONTH))
    with_total = weighted.withColumn("total_weight", total)
    allocated = truncate_to_long(ratio(F.col("weight"), F.col("total_weight")) * F.col("volume"))
    return with_total.withColumn("allocated", allocated)


def recombine_volumes(exclusive: DataFrame, allocated: DataFrame) -> DataFrame:
    """Exclusive rows plus the allocated shares of shared rows, as one table."""
    return exclusive.select("segment", "keyword", "month", "volume").unionByName(
        allocated.select("segment", "keyword", "month", F.col("allocated").alias("volume"))
    )


def segment_monthly(recombined: DataFrame) -> DataFrame:
    """One volume series per segment: sums per (segment, month) that occur."""
    return recombined.groupBy("segment", "month").agg(F.sum("volume").alias("volume"))
