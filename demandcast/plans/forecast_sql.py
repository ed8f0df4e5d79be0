"""Reference SQL (DuckDB dialect) for each forecast stage, at the default parameters.

Each constant states what one stage of :mod:`demandcast.plans.forecast`
returns for as-of 2016-03-15 (window 2011-02-01 to before 2016-03-01,
import cut 2015-06-01, forecast window 12, horizon 6), over views named
after the input tables.  The tests run them in DuckDB and compare results
with the Spark jobs.  DuckDB rounds when casting doubles to integers and
widens integer sums, hence the explicit ``trunc`` and ``CAST``.
"""

FORECAST_CTES_TEMPLATE = """
WITH merged AS (
    SELECT DISTINCT id, keyword_id, keyword, observed_at, volume, created_at, modified_at
    FROM (
        SELECT id, keyword_id, keyword, observed_at, volume, created_at, modified_at
        FROM volume_feed_old WHERE observed_at < TIMESTAMP '2015-06-01 00:00:00'
        UNION ALL
        SELECT id, keyword_id, keyword, observed_at, volume, created_at, modified_at
        FROM volume_feed_new
    )
),
window_rows AS (
    SELECT * FROM merged
    WHERE observed_at >= TIMESTAMP '{window_start} 00:00:00' AND observed_at < TIMESTAMP '{window_end} 00:00:00'
),
keyword_monthly AS (
    SELECT keyword_id, keyword, CAST(date_trunc('month', observed_at) AS DATE) AS month,
           CAST(sum(volume) AS BIGINT) AS volume
    FROM window_rows GROUP BY ALL
),
segments AS (
    SELECT t.id AS segment_id, t.code, t.name, coalesce(r.to_name, t.name) AS segment
    FROM taxonomy t LEFT JOIN segment_renames r ON t.name = r.from_name
    WHERE t.level = 47
),
paths AS (
    SELECT s.segment, s.segment_id, b.name AS subsegment, b.id AS subsegment_id,
           k.id AS keyword_id, k.name AS leaf_name
    FROM segments s
    JOIN taxonomy b ON b.level = 48 AND b.parent_code = s.code
    JOIN taxonomy k ON k.level = 49 AND k.parent_code = b.code
),
tagged AS (
    SELECT p.segment, p.subsegment, m.keyword, m.month, m.volume
    FROM keyword_monthly m JOIN paths p ON m.keyword_id = p.keyword_id
),
collapsed AS (
    SELECT segment, keyword, month, max(volume) AS volume FROM tagged GROUP BY ALL
),
counted AS (
    SELECT segment, keyword, month, volume,
           count(*) OVER (PARTITION BY keyword, month) AS segments
    FROM collapsed
),
flagged AS (
    SELECT segment, keyword, month, volume, segments > 1 AS shared FROM counted
),
exclusive AS (SELECT segment, keyword, month, volume FROM flagged WHERE NOT shared),
shared AS (SELECT segment, keyword, month, volume FROM flagged WHERE shared),
weights AS (
    SELECT segment, CAST(sum(volume) AS BIGINT) AS weight FROM exclusive GROUP BY segment
),
weighted AS (
    SELECT s.segment, s.keyword, s.month, s.volume, w.weight
    FROM shared s JOIN weights w ON s.segment IS NOT DISTINCT FROM w.segment
),
totals AS (
    SELECT *, CAST(sum(weight) OVER (PARTITION BY keyword, month) AS BIGINT) AS total_weight
    FROM weighted
),
allocated AS (
    SELECT segment, keyword, month, volume, weight, total_weight,
           CASE WHEN total_weight = 0 THEN 0
                ELSE CAST(trunc(CAST(weight AS DOUBLE) / total_weight * volume) AS BIGINT) END AS allocated
    FROM totals
),
recombined AS (
    SELECT segment, keyword, month, volume FROM exclusive
    UNION ALL
    SELECT segment, keyword, month, allocated AS volume FROM allocated
),
series AS (
    SELECT segment, month, CAST(sum(volume) AS BIGINT) AS volume FROM recombined GROUP BY ALL
),
by_month_of_year AS (
    SELECT segment, CAST(month(month) AS INTEGER) AS month_of_year,
           CAST(sum(volume) AS BIGINT) // count(*) AS month_avg
    FROM series GROUP BY ALL
),
index_avg AS (
    SELECT segment, month_of_year, month_avg,
           CAST(sum(month_avg) OVER (PARTITION BY segment) AS BIGINT)
               // count(*) OVER (PARTITION BY segment) AS segment_avg
    FROM by_month_of_year
),
season AS (
    SELECT segment, month_of_year, month_avg, segment_avg,
           CASE WHEN segment_avg = 0 THEN NULL ELSE CAST(month_avg AS DOUBLE) / segment_avg END AS season_ratio
    FROM index_avg
),
trend AS (
    SELECT s.segment, s.month, s.volume, i.season_ratio,
           CASE WHEN i.season_ratio IS NULL OR i.season_ratio = 0 THEN 0
                ELSE CAST(trunc(s.volume / i.season_ratio) AS BIGINT) END AS trend,
           'actual' AS flag
    FROM series s LEFT JOIN season i
      ON s.segment IS NOT DISTINCT FROM i.segment AND CAST(month(s.month) AS INTEGER) = i.month_of_year
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY segment ORDER BY month DESC) AS position FROM trend
),
histories AS (
    SELECT segment, max(month) AS last_month, list(trend ORDER BY month) AS xs
    FROM ranked WHERE position <= 12 GROUP BY segment
),
recurrence AS (
    SELECT * FROM (WITH RECURSIVE steps(segment, last_month, xs, step) AS (
        SELECT segment, last_month, xs, 0 FROM histories
        UNION ALL
        SELECT segment, last_month,
               list_append(xs, CAST(CAST(list_sum(xs[greatest(len(xs) - 11, 1):]) AS BIGINT)
                                    // least(len(xs), 12) AS BIGINT)),
               step + 1
        FROM steps WHERE step < 6
    ) SELECT * FROM steps)
),
forecasts AS (
    SELECT segment, CAST(last_month + to_months(step) AS DATE) AS month,
           xs[len(xs)] AS trend, 'forecast' AS flag
    FROM recurrence WHERE step >= 1
),
timeline AS (
    SELECT segment, month, trend, flag FROM trend
    UNION ALL
    SELECT segment, month, trend, flag FROM forecasts
),
final AS (
    SELECT t.segment, t.month, t.trend, coalesce(i.season_ratio, 1.0) AS season_ratio,
           CAST(trunc(t.trend * coalesce(i.season_ratio, 1.0)) AS BIGINT) AS volume, t.flag
    FROM timeline t LEFT JOIN season i
      ON t.segment IS NOT DISTINCT FROM i.segment AND CAST(month(t.month) AS INTEGER) = i.month_of_year
)
"""

# The forecast stages for a 61-month window [window_start, window_end).
FORECAST_CTES = FORECAST_CTES_TEMPLATE.format(window_start="2011-02-01", window_end="2016-03-01")

MERGED_FEED_SQL = FORECAST_CTES + "SELECT * FROM merged"
TRAILING_WINDOW_ROWS_SQL = FORECAST_CTES + "SELECT * FROM window_rows"
KEYWORD_MONTHLY_VOLUME_SQL = FORECAST_CTES + "SELECT * FROM keyword_monthly"
TAXONOMY_LEVELS_SQL = """
SELECT id,
       CASE level WHEN 47 THEN 'segment' WHEN 48 THEN 'subsegment' ELSE 'keyword' END AS level_name,
       parent_code, name, code
FROM taxonomy WHERE level IN (47, 48, 49)
"""
SEGMENT_REPORTING_NAMES_SQL = FORECAST_CTES + "SELECT segment_id AS id, code, name, segment FROM segments"
TAXONOMY_PATHS_SQL = FORECAST_CTES + "SELECT * FROM paths"
TAGGED_VOLUMES_SQL = FORECAST_CTES + "SELECT * FROM tagged"
SEGMENT_KEYWORD_MAX_SQL = FORECAST_CTES + "SELECT * FROM collapsed"
KEYWORD_MULTIPLICITY_SQL = FORECAST_CTES + "SELECT * FROM counted"
SHARED_EXCLUSIVE_FLAGS_SQL = FORECAST_CTES + "SELECT * FROM flagged"
SEGMENT_WEIGHTS_SQL = FORECAST_CTES + "SELECT * FROM weights"
WEIGHTED_SHARED_ROWS_SQL = FORECAST_CTES + "SELECT * FROM weighted"
ALLOCATED_SHARES_SQL = FORECAST_CTES + "SELECT * FROM allocated"
RECOMBINED_VOLUMES_SQL = FORECAST_CTES + "SELECT * FROM recombined"
SEGMENT_SERIES_SQL = FORECAST_CTES + "SELECT * FROM series"
SEASONAL_INDEX_SQL = FORECAST_CTES + "SELECT * FROM season"
TREND_SQL = FORECAST_CTES + "SELECT * FROM trend"
LAST_TWELVE_TREND_ROWS_SQL = (
    FORECAST_CTES + "SELECT segment, month, volume, season_ratio, trend, flag FROM ranked WHERE position <= 12"
)
NEXT_MONTH_FORECAST_SQL = FORECAST_CTES + """
SELECT segment, CAST(max(month) + INTERVAL 1 MONTH AS DATE) AS month,
       CAST(sum(trend) AS BIGINT) // count(*) AS trend, 'forecast' AS flag
FROM ranked WHERE position <= 12 GROUP BY segment
"""
RECURSIVE_FORECAST_SQL = FORECAST_CTES + "SELECT * FROM forecasts"
TREND_TIMELINE_SQL = FORECAST_CTES + "SELECT * FROM timeline"
FINAL_FORECAST_SQL = FORECAST_CTES + "SELECT * FROM final"
ORDERED_FINAL_FORECAST_SQL = FORECAST_CTES + """
SELECT *, row_number() OVER (ORDER BY segment COLLATE "C", month) AS row_no FROM final
"""
BACKTEST_CTES = """
, numbered AS (
    SELECT segment, month, trend,
           row_number() OVER (PARTITION BY segment ORDER BY month DESC) AS position,
           count(*) OVER (PARTITION BY segment) AS n
    FROM trend
),
held_history AS (
    SELECT segment, list(trend ORDER BY month) AS xs
    FROM numbered WHERE n >= 7 AND position > 6 AND position <= 18 GROUP BY segment
),
held_forecasts AS (
    SELECT * FROM (WITH RECURSIVE steps(segment, xs, step) AS (
        SELECT segment, xs, 0 FROM held_history
        UNION ALL
        SELECT segment,
               list_append(xs, CAST(CAST(list_sum(xs[greatest(len(xs) - 11, 1):]) AS BIGINT)
                                    // least(len(xs), 12) AS BIGINT)),
               step + 1
        FROM steps WHERE step < 6
    ) SELECT segment, step, xs[len(xs)] AS forecast FROM steps WHERE step >= 1)
),
held_actuals AS (
    SELECT segment, 7 - position AS step, trend AS actual FROM numbered WHERE n >= 7 AND position <= 6
)
"""

BACKTEST_SELECT = """
SELECT f.segment,
       avg(CAST(abs(f.forecast - a.actual) AS DOUBLE)) AS mean_abs_error,
       avg(CASE WHEN a.actual <> 0 THEN CAST(abs(f.forecast - a.actual) AS DOUBLE) / abs(a.actual) END)
           AS mean_abs_pct_error
FROM held_forecasts f JOIN held_actuals a ON f.segment IS NOT DISTINCT FROM a.segment AND f.step = a.step
GROUP BY f.segment
"""

BACKTEST_ERRORS_SQL = FORECAST_CTES + BACKTEST_CTES + BACKTEST_SELECT

FORECAST_BANDS_SQL = FORECAST_CTES + BACKTEST_CTES + ", backtest AS (" + BACKTEST_SELECT + """)
SELECT f.segment, f.month, f.volume,
       CASE WHEN b.mean_abs_error IS NOT NULL
            THEN greatest(f.volume - CAST(trunc(b.mean_abs_error * f.season_ratio) AS BIGINT), 0) END AS lower,
       f.volume + CAST(trunc(b.mean_abs_error * f.season_ratio) AS BIGINT) AS upper
FROM final f LEFT JOIN backtest b ON f.segment IS NOT DISTINCT FROM b.segment
WHERE f.flag = 'forecast'
"""
