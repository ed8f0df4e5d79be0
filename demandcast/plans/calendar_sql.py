"""Reference SQL (DuckDB dialect) for the calendar enrichment jobs."""

from demandcast.plans.forecast_sql import FORECAST_CTES

LOOKBACK_DATES_SQL = """
SELECT id,
       CAST(observed_at AS DATE) AS day,
       CAST(observed_at AS DATE) - 1 AS day_before,
       CAST(CAST(observed_at AS DATE) - INTERVAL 1 MONTH AS DATE) AS month_before,
       CAST(CAST(observed_at AS DATE) - INTERVAL 12 MONTH AS DATE) AS year_before
FROM volume_feed_new
"""

PERIOD_BOUNDS_SQL = """
SELECT id,
       CAST(observed_at AS DATE) AS day,
       CAST(date_trunc('week', observed_at) AS DATE) - 7 AS week_start,
       CAST(date_trunc('week', observed_at) AS DATE) - 1 AS week_end,
       CAST(date_trunc('month', observed_at) AS DATE) - 1 AS prev_month_end,
       CAST(day(last_day(observed_at)) AS INTEGER) AS days_in_month,
       CAST(date_trunc('quarter', observed_at) AS DATE) AS quarter_start
FROM volume_feed_new
"""

# yyyy-MM-dd HH:mm:ss with an optional fraction, hours 00 to 23.
DATETIME_TEXT_REGEX = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$'"

PARSED_AUDIT_TIMES_SQL = f"""
WITH parsed AS (
    SELECT id,
           CASE WHEN regexp_matches(created_at, {DATETIME_TEXT_REGEX}) THEN TRY_CAST(created_at AS TIMESTAMP) END AS created,
           CASE WHEN regexp_matches(modified_at, {DATETIME_TEXT_REGEX}) THEN TRY_CAST(modified_at AS TIMESTAMP) END AS modified
    FROM volume_feed_old
)
SELECT id, created, modified, strftime(created, '%Y-%m-%d %H:%M:%S') AS created_text FROM parsed
"""

DECODED_ADDED_TIMES_SQL = """
SELECT id, epoch_ms(added_at) AS added_ts, CAST(epoch_ms(added_at) AS DATE) AS added_day,
       strftime(epoch_ms(added_at), '%Y-%m-%d %H:%M:%S') AS added_text
FROM taxonomy
"""

FIRST_LOOSE_DATES_SQL = r"""
SELECT file, line_no,
       regexp_extract(line, '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}', 0) AS first_date,
       regexp_extract(line, '[0-9]{4}[/-][0-9]{1,2}', 0) AS first_year_month
FROM feed_dump_lines
"""

ROUNDED_SEASON_RATIOS_SQL = FORECAST_CTES + """
SELECT segment, month_of_year, season_ratio,
       CAST(round(CAST(CAST(season_ratio AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS season_ratio_2dp
FROM season
"""

STAMPED_FINAL_FORECAST_SQL = FORECAST_CTES + """
SELECT *, DATE '2016-03-15' AS run_date, 2016 AS run_year, 3 AS run_month, 15 AS run_day,
       '201603/15' AS run_dir
FROM final
"""
