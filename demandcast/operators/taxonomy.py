"""Category taxonomy: level slices, reporting names and flattened paths.

The taxonomy is an adjacency list: a child's ``parent_code`` equals its
parent's ``code``.  Codes are text and match only exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import ForecastConfig
from demandcast.operators.joins import join_small


def taxonomy_levels(taxonomy: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Rows of the three tree levels, labelled segment, subsegment or keyword."""
    level = F.col("level")
    level_name = (
        F.when(level == config.segment_level, "segment")
        .when(level == config.subsegment_level, "subsegment")
        .when(level == config.keyword_level, "keyword")
    )
    return (
        taxonomy.where(level.isin(config.segment_level, config.subsegment_level, config.keyword_level))
        .select("id", level_name.alias("level_name"), "parent_code", "name", "code")
    )


def rename_segments(
    taxonomy: DataFrame, renames: DataFrame, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Segment rows with their reporting name; names without a rule pass through."""
    segments = taxonomy.where(F.col("level") == config.segment_level).select("id", "code", "name")
    rules = renames.select(F.col("from_name"), F.col("to_name"))
    named = join_small(segments, rules, on=segments["name"] == rules["from_name"], how="left")
    return named.select("id", "code", "name", F.coalesce("to_name", "name").alias("segment"))


def flatten_taxonomy(
    taxonomy: DataFrame, renames: DataFrame, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """One row per segment -> subsegment -> keyword path.

    Inner joins on exact codes: orphans and childless nodes give no path,
    and nodes sharing a code give every combination.
    """
    segments = rename_segments(taxonomy, renames, config).select(
        "segment", F.col("id").alias("segment_id"), F.col("code").alias("segment_code")
    )
    subsegments = taxonomy.where(F.col("level") == config.subsegment_level).select(
        F.col("name").alias("subsegment"),
        F.col("id").alias("subsegment_id"),
        F.col("parent_code").alias("sub_parent"),
        F.col("code").alias("subsegment_code"),
    )
    keywords = taxonomy.where(F.col("level") == config.keyword_level).select(
        F.col("id").alias("keyword_id"),
        F.col("name").alias("leaf_name"),
        F.col("parent_code").alias("leaf_parent"),
    )
    upper = segments.join(subsegments, F.col("segment_code") == F.col("sub_parent"), "inner")
    paths = upper.join(keywords, F.col("subsegment_code") == F.col("leaf_parent"), "inner")
    return paths.select("segment", "segment_id", "subsegment", "subsegment_id", "keyword_id", "leaf_name")
