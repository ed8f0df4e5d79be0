"""Small input tables built inside tests, with the production schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("keyword_id", LongType()),
        StructField("keyword", StringType()),
        StructField("observed_at", TimestampNTZType()),
        StructField("volume", LongType()),
        StructField("created_at", StringType()),
        StructField("modified_at", StringType()),
    ]
)

TAXONOMY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("status", IntegerType()),
        StructField("sort", IntegerType()),
        StructField("level", IntegerType()),
        StructField("parent_code", StringType()),
        StructField("name", StringType()),
        StructField("value", StringType()),
        StructField("added_at", LongType()),
        StructField("added_ip", StringType()),
        StructField("code", StringType()),
    ]
)

RENAMES_SCHEMA = StructType([StructField("from_name", StringType()), StructField("to_name", StringType())])

CELL_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("version_ts", TimestampNTZType()),
        StructField("seq", LongType()),
        StructField("value", StringType()),
    ]
)

LINES_SCHEMA = StructType(
    [StructField("file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def feed(spark, rows):
    """Rows of (id, keyword_id, keyword, observed_at text, volume); audit times equal observed_at."""
    full = []
    for row in rows:
        if len(row) == 7:
            full.append(row)
            continue
        ident, keyword_id, keyword, observed, volume = row
        stamp = day(observed) if observed else None
        audit = f"{observed} 00:00:00.0" if observed and len(observed) == 10 else observed
        full.append((ident, keyword_id, keyword, stamp, volume, audit, audit))
    return spark.createDataFrame(full, FEED_SCHEMA)


def taxonomy(spark, rows):
    """Rows of (id, level, parent_code, name, code)."""
    return spark.createDataFrame(
        [(i, 1, 0, level, parent, name, None, None, None, code) for i, level, parent, name, code in rows],
        TAXONOMY_SCHEMA,
    )


def renames(spark, pairs):
    return spark.createDataFrame(pairs, RENAMES_SCHEMA)


def cells(spark, rows):
    return spark.createDataFrame([(k, f, q, day(t), s, v) for k, f, q, t, s, v in rows], CELL_SCHEMA)


def lines(spark, texts, file="dump.tsv"):
    return spark.createDataFrame([(file, i + 1, text) for i, text in enumerate(texts)], LINES_SCHEMA)
