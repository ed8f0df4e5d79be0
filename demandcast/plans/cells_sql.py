"""Reference SQL (DuckDB dialect) for the member-table jobs at their default parameters."""

_NEWEST = """
newest AS (
    SELECT row_key, family, qualifier, version_ts, seq, value
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_key, family, qualifier ORDER BY version_ts DESC, seq DESC) AS position
        FROM {source}
    ) WHERE position = 1
)
"""

UPSERTED_CELLS_SQL = (
    "WITH all_rows AS (SELECT * FROM member_cells UNION ALL SELECT * FROM member_puts), "
    + _NEWEST.format(source="all_rows")
    + "SELECT * FROM newest"
)

MEMBER_PROVINCE_BIRTHDAY_SQL = (
    "WITH " + _NEWEST.format(source="member_cells") + """
SELECT k.row_key,
       max(CASE WHEN n.family = 'address' AND n.qualifier = 'province' THEN n.value END) AS province,
       max(CASE WHEN n.family = 'info' AND n.qualifier = 'birthday' THEN n.value END) AS birthday
FROM (SELECT DISTINCT row_key FROM member_puts) k
LEFT JOIN newest n ON n.row_key = k.row_key
GROUP BY k.row_key
"""
)

PREFIX_SCAN_CELLS_SQL = (
    "WITH " + _NEWEST.format(source="member_cells") + """
SELECT * FROM newest
WHERE starts_with(row_key, '0000')
  AND (family = 'info' OR (family = 'address' AND qualifier = 'country'))
"""
)

ADDRESS_QUALIFIERS_SQL = """
SELECT row_key,
       coalesce(list_sort(list_distinct(list(qualifier) FILTER (WHERE family = 'address'))),
                CAST([] AS VARCHAR[])) AS qualifiers
FROM member_cells GROUP BY row_key
"""

NEWEST_THREE_VERSIONS_SQL = """
SELECT DISTINCT row_key, family, qualifier, version_ts, seq, value
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY row_key, family, qualifier ORDER BY version_ts DESC, seq DESC) AS position
    FROM member_cells
) WHERE position <= 3
"""

CELLS_WITHOUT_CONTACT_SQL = "SELECT * FROM member_cells WHERE family IS DISTINCT FROM 'contact'"

CELLS_AS_OF_END_2015_SQL = (
    "WITH before_t AS (SELECT * FROM member_cells WHERE version_ts <= TIMESTAMP '2015-12-31 23:59:59'), "
    + _NEWEST.format(source="before_t")
    + "SELECT * FROM newest"
)

CURRENT_ROW_MAPS_SQL = (
    "WITH " + _NEWEST.format(source="member_cells") + """
SELECT row_key, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := value))) AS cells
FROM newest GROUP BY row_key
"""
)

CELL_CHANGES_SQL = """
WITH versions AS (SELECT DISTINCT * FROM member_cells),
compared AS (
    SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ts, seq) AS old_value,
           row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ts, seq) AS position
    FROM versions
)
SELECT row_key, family, qualifier, version_ts, seq, old_value, value AS new_value
FROM compared WHERE position = 1 OR value <> old_value
"""
