"""The forecast's input tables as folders of headerless tab-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.sources.delimited import delimited_scan, read_lines, typed_fields

FEED_SCHEMA = (
    "id bigint, keyword_id bigint, keyword string, observed_at timestamp_ntz, volume bigint, "
    "created_at string, modified_at string"
)
# Columns of each table, in file order.
TEXT_TABLES = {
    "taxonomy": "id bigint, status int, sort int, level int, parent_code string, name string, value string, "
    "added_at bigint, added_ip string, code string",
    "segment_renames": "from_name string, to_name string",
    "volume_feed_old": FEED_SCHEMA,
    "volume_feed_new": FEED_SCHEMA,
}


def read_text_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>``: fields trimmed and typed, lines with another number of fields dropped."""
    schema = StructType.fromDDL(TEXT_TABLES[name])
    lines = read_lines(spark, f"{source_dir.rstrip('/')}/{name}")
    return typed_fields(delimited_scan(lines, schema.names, keep=()), schema)
