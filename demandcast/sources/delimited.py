"""Delimited feed text: field splitting, trimming, profiling and typed loading.

Lines are split at every separator and the empty pieces at the end are
dropped before the fields are counted, so a line whose last field is empty
is one field short while extra separators after a full line are harmless.
Each field is trimmed of characters at or below U+0020.  Nothing here is a
row-at-a-time Python function: every step is a native column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from demandcast.functions.dates import parse_datetime_text
from demandcast.functions.text import TAB, field_count, split_fields, trim_low

# Field names of a volume feed line, in file order.
FEED_FIELDS = ["id", "keyword_id", "keyword", "observed_at", "volume", "created_at", "modified_at"]

# A 64-bit integer as text: optional minus sign, ASCII digits only.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+$"

NULL_TEXT = "null"

# Columns that locate a raw line; a lines table may carry both, one or none.
LINE_KEYS = ("file", "line_no")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files, with the file each came from."""
    return spark.read.text(path, lineSep="\n").select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def field_count_profile(lines: DataFrame, separator: str = TAB) -> DataFrame:
    """Number of lines per field count."""
    return lines.groupBy(field_count(F.col("line"), separator).alias("field_count")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def _with_fields(lines: DataFrame, separator: str) -> DataFrame:
    return lines.withColumn("_fields", split_fields(F.col("line"), separator))


def delimited_scan(
    lines: DataFrame, names: list[str] = FEED_FIELDS, separator: str = TAB, keep: tuple[str, ...] = ("file", "line_no")
) -> DataFrame:
    """Lines with exactly ``len(names)`` fields, as trimmed text columns named ``names``."""
    parsed = _with_fields(lines, separator).where(F.size("_fields") == len(names))
    fields = [trim_low(F.get(F.col("_fields"), i)).alias(name) for i, name in enumerate(names)]
    return parsed.select(*keep, *fields)


def trim_columns(df: DataFrame) -> DataFrame:
    """Every string column trimmed of characters at or below U+0020; other columns as they are."""
    return df.select(
        *[
            trim_low(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def typed_fields(fields: DataFrame, schema: StructType, null_text: str = NULL_TEXT) -> DataFrame:
    """Text fields (as from :func:`delimited_scan`) converted to ``schema``'s types.

    The text ``null`` becomes null; values that do not convert become null
    rather than failing the job.  Timestamps use the ``yyyy-MM-dd HH:mm:ss``
    text form.
    """
    columns = []
    for field in schema.fields:
        text = F.when(F.col(field.name) != null_text, F.col(field.name))
        if field.dataType.typeName() == "string":
            columns.append(text.alias(field.name))
        elif field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            columns.append(parse_datetime_text(text).cast(field.dataType).alias(field.name))
        else:
            columns.append(text.try_cast(field.dataType).alias(field.name))
    return fields.select(*columns)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))


def _nullable(text: Column) -> Column:
    return F.when(text != NULL_TEXT, text)


def classify_feed_lines(lines: DataFrame, separator: str = TAB) -> DataFrame:
    """Every line with its typed feed fields and, when it is bad, the first reason why.

    Reasons, in order: ``field_count`` (not seven fields), ``bad_id`` (id or
    keyword id not a 64-bit integer), ``bad_volume`` (volume not one, the
    text ``null`` included), ``bad_date`` (observed time neither ``null``
    nor a real ``yyyy-MM-dd HH:mm:ss[.f]``).  The text ``null`` types to null.
    """
    fields = _with_fields(lines, separator)
    count_ok = F.size("_fields") == len(FEED_FIELDS)
    # Out-of-range positions read as null, so short lines never raise under ANSI mode.
    text = {name: trim_low(F.get(F.col("_fields"), i)) for i, name in enumerate(FEED_FIELDS)}
    typed, bad_field = _typed_feed_fields(text)
    return fields.select(
        *[c for c in LINE_KEYS if c in lines.columns],
        "line",
        F.when(~count_ok, "field_count").otherwise(bad_field).alias("reason"),
        *[F.when(count_ok, column).alias(name) for name, column in typed.items()],
    )


def _typed_feed_fields(text: dict[str, Column]) -> tuple[dict[str, Column], Column]:
    """A feed line's trimmed text fields as typed columns, and the first reason why one is bad."""
    typed = {
        "id": _integer(text["id"]),
        "keyword_id": _integer(text["keyword_id"]),
        "keyword": _nullable(text["keyword"]),
        "observed_at": parse_datetime_text(_nullable(text["observed_at"])),
        "volume": _integer(text["volume"]),
        "created_at": _nullable(text["created_at"]),
        "modified_at": _nullable(text["modified_at"]),
    }
    date_ok = (text["observed_at"] == NULL_TEXT) | typed["observed_at"].isNotNull()
    reason = (
        F.when(typed["id"].isNull() | typed["keyword_id"].isNull(), "bad_id")
        .when(typed["volume"].isNull(), "bad_volume")
        .when(~date_ok, "bad_date")
    )
    return typed, reason


def _rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, as a generator rather than a filter.

    A filter on a computed column is pushed below the projection that
    computes it, re-evaluating the whole classification inside the filter;
    a generator keeps the classification computed once per line.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def valid_feed_rows(classified: DataFrame) -> DataFrame:
    """Typed feed rows of the good lines."""
    return _rows_where(classified, F.col("reason").isNull(), FEED_FIELDS)


def merged_feed_lines(lines: DataFrame, separator: str = TAB) -> DataFrame:
    """Typed rows of the good lines; lines equal in all trimmed fields count once, wherever they stand."""
    text = delimited_scan(lines, FEED_FIELDS, separator, keep=()).distinct()
    typed, bad_field = _typed_feed_fields({name: F.col(name) for name in FEED_FIELDS})
    judged = text.select(bad_field.alias("reason"), *[column.alias(name) for name, column in typed.items()])
    return valid_feed_rows(judged)


def written_rows(lines: DataFrame, schema: StructType, date_format: str = "yyyy-MM-dd", separator: str = TAB) -> DataFrame:
    """Rows of a table that was written as delimited text, one line each: fields typed, none trimmed.

    Fields are counted from the line's end, so a first field may hold separators.
    """
    parts, n = F.split("line", f"\\Q{separator}\\E", -1), len(schema)
    columns = []
    for place, field in enumerate(schema.fields):
        text = F.element_at("_parts", place - n)
        if place == 0:
            text = F.array_join(F.slice("_parts", 1, F.size("_parts") - n + 1), separator)
        text = F.when(text != NULL_TEXT, text)
        if field.dataType.typeName() == "date":
            columns.append(F.to_date(text, date_format).alias(field.name))
        else:
            columns.append(text.cast(field.dataType).alias(field.name))
    return lines.select(parts.alias("_parts")).select(*columns)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Bad lines with their reason and raw text (and their file and line number when known)."""
    keys = [c for c in LINE_KEYS if c in classified.columns]
    return _rows_where(classified, F.col("reason").isNotNull(), [*keys, "reason", "line"])
