"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "taxonomy",
    "segment_renames",
    "volume_feed_old",
    "volume_feed_new",
    "feed_dump_lines",
    "member_cells",
    "member_puts",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df, sql: str, source_dir: str, ordered: bool = False) -> int:
    """Assert equal columns and equal rows (as a multiset unless ``ordered``); return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, source_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = [tuple(_norm(v) for v in r) for r in s_rows]
    right = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert left == right
    else:
        missing = Counter(right) - Counter(left)
        extra = Counter(left) - Counter(right)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
    return len(left)
