"""Reference SQL (DuckDB dialect) for the ingestion jobs at their default parameters."""

from demandcast.plans.calendar_sql import DATETIME_TEXT_REGEX

# Lines split at tabs after dropping trailing tabs; a line of only tabs has no fields.
_SPLIT_LINES = """
split_lines AS (
    SELECT file, line_no, line,
           CASE WHEN line <> '' AND regexp_replace(line, '\\t+$', '') = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS parts
    FROM feed_dump_lines
)
"""


def trim_sql(expression: str) -> str:
    return f"regexp_replace({expression}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_FIELDS = ["id", "keyword_id", "keyword", "observed_at", "volume", "created_at", "modified_at"]

DELIMITED_FEED_FIELDS_SQL = (
    "WITH "
    + _SPLIT_LINES
    + "SELECT file, line_no, "
    + ", ".join(f"{trim_sql(f'parts[{i + 1}]')} AS {name}" for i, name in enumerate(_FIELDS))
    + " FROM split_lines WHERE len(parts) = 7"
)

FIELD_COUNT_PROFILE_SQL = (
    "WITH " + _SPLIT_LINES + "SELECT CAST(len(parts) AS INTEGER) AS field_count, count(*) AS lines "
    "FROM split_lines GROUP BY ALL"
)

TRIMMED_TAXONOMY_SQL = f"""
SELECT id, status, sort, level, {trim_sql('parent_code')} AS parent_code, {trim_sql('name')} AS name,
       {trim_sql('value')} AS value, added_at, {trim_sql('added_ip')} AS added_ip, {trim_sql('code')} AS code
FROM taxonomy
"""

SOURCE_NAMED_NEW_FEED_SQL = """
SELECT id, keyword_id AS type_id, keyword AS type_name, observed_at AS gmt_target, volume AS search_count,
       created_at AS gmt_created, modified_at AS gmt_modified
FROM volume_feed_new
"""

NEW_FEED_TEXT_LINES_SQL = """
SELECT concat_ws(chr(9),
    coalesce(CAST(id AS VARCHAR), 'null'), coalesce(CAST(keyword_id AS VARCHAR), 'null'),
    coalesce(keyword, 'null'), coalesce(strftime(observed_at, '%Y-%m-%d %H:%M:%S'), 'null'),
    coalesce(CAST(volume AS VARCHAR), 'null'), coalesce(created_at, 'null'), coalesce(modified_at, 'null')
) AS line
FROM volume_feed_new
"""

_INTEGER = "'^-?[0-9]+$'"

TYPED_LINES_CTES = (
    _SPLIT_LINES
    + """,
trimmed AS (
    SELECT file, line_no, line, len(parts) AS n, """
    + ", ".join(f"{trim_sql(f'parts[{i + 1}]')} AS t_{name}" for i, name in enumerate(_FIELDS))
    + f"""
    FROM split_lines
),
classified AS (
    SELECT *,
        CASE WHEN n <> 7 THEN 'field_count'
             WHEN NOT (regexp_matches(t_id, {_INTEGER}) AND TRY_CAST(t_id AS BIGINT) IS NOT NULL)
               OR NOT (regexp_matches(t_keyword_id, {_INTEGER}) AND TRY_CAST(t_keyword_id AS BIGINT) IS NOT NULL)
               THEN 'bad_id'
             WHEN NOT (regexp_matches(t_volume, {_INTEGER}) AND TRY_CAST(t_volume AS BIGINT) IS NOT NULL)
               THEN 'bad_volume'
             WHEN NOT (t_observed_at = 'null' OR (regexp_matches(t_observed_at, {DATETIME_TEXT_REGEX})
                       AND TRY_CAST(t_observed_at AS TIMESTAMP) IS NOT NULL))
               THEN 'bad_date'
        END AS reason
    FROM trimmed
),
valid_rows AS (
    SELECT CAST(t_id AS BIGINT) AS id, CAST(t_keyword_id AS BIGINT) AS keyword_id,
           nullif(t_keyword, 'null') AS keyword,
           TRY_CAST(nullif(t_observed_at, 'null') AS TIMESTAMP) AS observed_at,
           CAST(t_volume AS BIGINT) AS volume,
           nullif(t_created_at, 'null') AS created_at, nullif(t_modified_at, 'null') AS modified_at
    FROM classified WHERE reason IS NULL
)
"""
)

QUARANTINED_FEED_LINES_SQL = "WITH " + TYPED_LINES_CTES + """
SELECT file, line_no, reason, line FROM classified WHERE reason IS NOT NULL
"""

TEXT_FEED_KEYWORD_MONTHLY_SQL = "WITH " + TYPED_LINES_CTES + """
SELECT keyword_id, keyword, CAST(date_trunc('month', observed_at) AS DATE) AS month,
       CAST(sum(volume) AS BIGINT) AS volume
FROM valid_rows
WHERE observed_at >= TIMESTAMP '2011-02-01 00:00:00' AND observed_at < TIMESTAMP '2016-03-01 00:00:00'
GROUP BY ALL
"""

BIG_NEW_FEED_CAPTURES_SQL = """
SELECT keyword_id, keyword, observed_at, volume FROM volume_feed_new WHERE volume > 1000000
"""

TOP_100_NEW_FEED_CAPTURES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY volume DESC, id ASC, modified_at ASC NULLS FIRST) AS INTEGER) AS position
FROM volume_feed_new
ORDER BY volume DESC, id ASC, modified_at ASC NULLS FIRST
LIMIT 100
"""

OLD_FEED_SNAPSHOT_SQL = """
SELECT *, DATE '2016-03-15' AS snapshot_date FROM volume_feed_old
WHERE observed_at < TIMESTAMP '2015-06-01 00:00:00'
"""
