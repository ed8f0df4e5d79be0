"""Reference SQL (DuckDB dialect) for the report jobs at their default parameters.

The approximate reports have no entry: their answers may differ from the
exact counts within the stated error, which the tests check instead.
"""

from demandcast.plans.calendar_sql import DATETIME_TEXT_REGEX
from demandcast.plans.forecast_sql import FORECAST_CTES

LATE_ARRIVALS_PER_MONTH_SQL = FORECAST_CTES + f"""
, timed AS (
    SELECT observed_at, volume,
           CASE WHEN regexp_matches(created_at, {DATETIME_TEXT_REGEX}) THEN TRY_CAST(created_at AS TIMESTAMP) END AS created
    FROM merged
)
SELECT CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE created > observed_at + INTERVAL 30 DAY) AS late_rows,
       CAST(coalesce(sum(volume) FILTER (WHERE created > observed_at + INTERVAL 30 DAY), 0) AS BIGINT) AS late_volume
FROM timed WHERE observed_at IS NOT NULL AND created IS NOT NULL
GROUP BY ALL
"""

FEED_RECONCILIATION_SQL = FORECAST_CTES + """
, old_cut AS (SELECT * FROM volume_feed_old WHERE observed_at < TIMESTAMP '2015-06-01 00:00:00'),
tagged_rows AS (
    SELECT CAST(date_trunc('month', observed_at) AS DATE) AS month, volume, 'old' AS source FROM old_cut
    UNION ALL
    SELECT CAST(date_trunc('month', observed_at) AS DATE), volume, 'new' FROM volume_feed_new WHERE observed_at IS NOT NULL
    UNION ALL
    SELECT CAST(date_trunc('month', observed_at) AS DATE), volume, 'merged' FROM merged WHERE observed_at IS NOT NULL
),
both_feeds AS (
    SELECT CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS both_rows
    FROM (SELECT id, keyword_id, keyword, observed_at, volume, created_at, modified_at FROM old_cut
          INTERSECT
          SELECT id, keyword_id, keyword, observed_at, volume, created_at, modified_at FROM volume_feed_new)
    WHERE observed_at IS NOT NULL GROUP BY ALL
),
source_totals AS (
    SELECT month,
           count(*) FILTER (WHERE source = 'old') AS old_rows,
           count(*) FILTER (WHERE source = 'new') AS new_rows,
           count(*) FILTER (WHERE source = 'merged') AS merged_rows,
           CAST(coalesce(sum(volume) FILTER (WHERE source = 'old'), 0) AS BIGINT) AS old_volume,
           CAST(coalesce(sum(volume) FILTER (WHERE source = 'new'), 0) AS BIGINT) AS new_volume,
           CAST(coalesce(sum(volume) FILTER (WHERE source = 'merged'), 0) AS BIGINT) AS merged_volume
    FROM tagged_rows GROUP BY month
)
SELECT t.month, old_rows, new_rows, merged_rows, coalesce(b.both_rows, 0) AS both_rows,
       old_volume, new_volume, merged_volume
FROM source_totals t LEFT JOIN both_feeds b ON t.month = b.month
"""

FEED_DUPLICATES_SQL = """
WITH labelled AS (
    SELECT 'old' AS feed, * FROM volume_feed_old UNION ALL SELECT 'new', * FROM volume_feed_new
),
tuples AS (
    SELECT feed, id, count(*) AS copies FROM labelled
    GROUP BY feed, id, keyword_id, keyword, observed_at, volume, created_at, modified_at
),
per_id AS (SELECT feed, id, sum(copies) AS rows, count(*) AS variants FROM tuples GROUP BY feed, id)
SELECT feed, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, CAST(coalesce(sum(variants), 0) AS BIGINT) AS distinct_rows,
       count(id) AS ids, count(*) FILTER (WHERE id IS NOT NULL AND variants >= 2) AS ids_with_variants
FROM (VALUES ('old'), ('new')) AS feeds(feed) LEFT JOIN per_id USING (feed) GROUP BY feed
"""

SEGMENT_YOY_GROWTH_SQL = FORECAST_CTES + """
SELECT s.segment, s.month, s.volume, p.volume AS prev_year_volume,
       CASE WHEN p.volume IS NULL OR p.volume = 0 THEN NULL
            ELSE CAST(s.volume AS DOUBLE) / p.volume - 1 END AS growth
FROM series s LEFT JOIN series p
  ON s.segment IS NOT DISTINCT FROM p.segment AND CAST(p.month + INTERVAL 12 MONTH AS DATE) = s.month
"""

SEGMENT_SHARE_OF_SEARCH_SQL = FORECAST_CTES + """
SELECT segment, month, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(volume AS DOUBLE) / sum(volume) OVER (PARTITION BY month) END AS share
FROM series
"""

SEGMENT_TOP_TEN_KEYWORDS_SQL = FORECAST_CTES + """
SELECT segment, CAST(position AS INTEGER) AS rank, keyword, total_volume FROM (
    SELECT segment, keyword, total_volume,
           row_number() OVER (PARTITION BY segment ORDER BY total_volume DESC, keyword) AS position
    FROM (SELECT segment, keyword, CAST(sum(volume) AS BIGINT) AS total_volume FROM recombined GROUP BY ALL)
) WHERE position <= 10
"""

SEGMENT_MONTH_GAPS_SQL = FORECAST_CTES + """
, spans AS (SELECT segment, min(month) AS first_month, max(month) AS last_month FROM series GROUP BY segment)
SELECT s.segment, CAST(m.month AS DATE) AS month
FROM spans s, LATERAL (SELECT unnest(generate_series(CAST(s.first_month AS TIMESTAMP),
                                                      CAST(s.last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS month) m
WHERE NOT EXISTS (SELECT 1 FROM series x WHERE x.segment IS NOT DISTINCT FROM s.segment AND x.month = CAST(m.month AS DATE))
"""

ORPHAN_KEYWORD_VOLUME_SQL = FORECAST_CTES + """
SELECT * FROM keyword_monthly m WHERE NOT EXISTS (SELECT 1 FROM paths p WHERE p.keyword_id = m.keyword_id)
"""

TAXONOMY_INTEGRITY_SQL = """
WITH seg AS (SELECT * FROM taxonomy WHERE level = 47),
     sub AS (SELECT * FROM taxonomy WHERE level = 48),
     kw AS (SELECT * FROM taxonomy WHERE level = 49),
     reaching_sub AS (SELECT * FROM sub WHERE parent_code IN (SELECT code FROM seg WHERE code IS NOT NULL))
SELECT id, 'orphan' AS issue, level FROM sub
WHERE parent_code IS NULL OR parent_code NOT IN (SELECT code FROM seg WHERE code IS NOT NULL)
UNION ALL
SELECT id, 'orphan', level FROM kw
WHERE parent_code IS NULL OR parent_code NOT IN (SELECT code FROM sub WHERE code IS NOT NULL)
UNION ALL
SELECT id, 'childless', level FROM seg
WHERE code IS NULL OR code NOT IN (SELECT parent_code FROM sub WHERE parent_code IS NOT NULL)
UNION ALL
SELECT id, 'childless', level FROM sub
WHERE code IS NULL OR code NOT IN (SELECT parent_code FROM kw WHERE parent_code IS NOT NULL)
UNION ALL
SELECT id, 'cut_off', level FROM kw
WHERE parent_code IN (SELECT code FROM sub WHERE code IS NOT NULL)
  AND parent_code NOT IN (SELECT code FROM reaching_sub WHERE code IS NOT NULL)
"""

ALLOCATION_LOSS_SQL = FORECAST_CTES + """
, s AS (SELECT month, count(*) AS shared_rows, CAST(sum(volume) AS BIGINT) AS shared_volume FROM shared GROUP BY month),
k AS (SELECT month, CAST(sum(volume) AS BIGINT) AS kept_volume FROM weighted GROUP BY month),
a AS (SELECT month, CAST(sum(allocated) AS BIGINT) AS allocated_volume FROM allocated GROUP BY month)
SELECT s.month, s.shared_rows, s.shared_volume, coalesce(k.kept_volume, 0) AS kept_volume,
       coalesce(a.allocated_volume, 0) AS allocated_volume
FROM s LEFT JOIN k ON s.month = k.month LEFT JOIN a ON s.month = a.month
"""

KEYWORD_SHARING_HISTORY_SQL = FORECAST_CTES + """
, per_month AS (SELECT keyword, month, max(segments) AS segments FROM counted GROUP BY ALL)
SELECT keyword, count(*) FILTER (WHERE segments > 1) AS months_shared,
       count(*) FILTER (WHERE segments = 1) AS months_exclusive, max(segments) AS max_segments
FROM per_month GROUP BY keyword
"""

KEYWORD_SPELLING_VARIANTS_SQL = FORECAST_CTES + """
SELECT keyword_id, list_sort(list_distinct(list(keyword))) AS spellings, count(*) AS rows
FROM merged GROUP BY keyword_id HAVING count(DISTINCT keyword) >= 2
"""

SUBSEGMENT_MONTHLY_SQL = FORECAST_CTES + """
SELECT segment, subsegment, month, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS keywords
FROM tagged GROUP BY ALL
"""

SEASONALITY_STRENGTH_SQL = FORECAST_CTES + """
, known AS (SELECT * FROM season WHERE season_ratio IS NOT NULL),
ranked_months AS (
    SELECT segment, month_of_year, season_ratio,
           row_number() OVER (PARTITION BY segment ORDER BY season_ratio DESC, month_of_year) AS from_top,
           row_number() OVER (PARTITION BY segment ORDER BY season_ratio, month_of_year) AS from_bottom
    FROM known
)
SELECT p.segment, p.month_of_year AS peak_month, p.season_ratio AS peak_ratio,
       t.month_of_year AS trough_month, t.season_ratio AS trough_ratio,
       p.season_ratio - t.season_ratio AS amplitude
FROM ranked_months p JOIN ranked_months t ON p.segment IS NOT DISTINCT FROM t.segment AND t.from_bottom = 1
WHERE p.from_top = 1
"""

SUBSEGMENT_SHARE_SQL = FORECAST_CTES + """
, rollup AS (SELECT segment, subsegment, month, CAST(sum(volume) AS BIGINT) AS volume FROM tagged GROUP BY ALL)
SELECT segment, subsegment, month, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY segment, month) = 0 THEN NULL
            ELSE CAST(volume AS DOUBLE) / sum(volume) OVER (PARTITION BY segment, month) END AS share
FROM rollup
"""

KEYWORD_CAPTURE_GAPS_SQL = FORECAST_CTES + """
, spans AS (
    SELECT keyword_id, keyword, min(month) AS first_month, max(month) AS last_month
    FROM keyword_monthly GROUP BY ALL
)
SELECT s.keyword_id, s.keyword, CAST(m.month AS DATE) AS month
FROM spans s, LATERAL (SELECT unnest(generate_series(CAST(s.first_month AS TIMESTAMP),
                                                      CAST(s.last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS month) m
WHERE NOT EXISTS (
    SELECT 1 FROM keyword_monthly k
    WHERE k.keyword_id IS NOT DISTINCT FROM s.keyword_id AND k.keyword IS NOT DISTINCT FROM s.keyword AND k.month = CAST(m.month AS DATE)
)
"""

KEYWORD_FORECAST_SQL = FORECAST_CTES + """
, keyword_series AS (
    SELECT segment, keyword, month, volume,
           count(*) OVER (PARTITION BY segment, keyword) AS months,
           rank() OVER (PARTITION BY segment, keyword ORDER BY month DESC) AS position
    FROM recombined
),
keyword_histories AS (
    SELECT segment, keyword, max(month) AS last_month, list(volume ORDER BY month) AS xs
    FROM keyword_series WHERE months >= 12 AND position <= 12 GROUP BY segment, keyword
),
keyword_steps AS (
    SELECT * FROM (WITH RECURSIVE steps(segment, keyword, last_month, xs, step) AS (
        SELECT segment, keyword, last_month, xs, 0 FROM keyword_histories
        UNION ALL
        SELECT segment, keyword, last_month,
               list_append(xs, CAST(CAST(list_sum(xs[greatest(len(xs) - 11, 1):]) AS BIGINT)
                                    // least(len(xs), 12) AS BIGINT)),
               step + 1
        FROM steps WHERE step < 6
    ) SELECT * FROM steps)
)
SELECT segment, keyword, CAST(last_month + to_months(step) AS DATE) AS month,
       xs[len(xs)] AS volume, 'forecast' AS flag
FROM keyword_steps WHERE step >= 1
"""

RISING_KEYWORDS_SQL = FORECAST_CTES + """
, gains AS (
    SELECT segment, keyword,
           CAST(coalesce(sum(volume) FILTER (WHERE month < DATE '2015-03-01'), 0) AS BIGINT) AS earlier_volume,
           CAST(coalesce(sum(volume) FILTER (WHERE month >= DATE '2015-03-01'), 0) AS BIGINT) AS recent_volume
    FROM recombined WHERE month >= DATE '2014-03-01' GROUP BY segment, keyword
),
rising AS (
    SELECT segment, keyword, earlier_volume, recent_volume, recent_volume - earlier_volume AS gain
    FROM gains WHERE recent_volume > earlier_volume
)
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY gain DESC, keyword) AS INTEGER) AS rank,
       keyword, earlier_volume, recent_volume, gain
FROM rising
QUALIFY rank <= 10
"""
