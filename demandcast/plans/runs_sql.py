"""Reference SQL (DuckDB dialect) for the run-level jobs at their default parameters."""

from demandcast.plans.forecast_sql import FORECAST_CTES, FORECAST_CTES_TEMPLATE
from demandcast.plans.ingest_sql import TRIMMED_TAXONOMY_SQL, TYPED_LINES_CTES

PUBLISHED_ROW_COUNTS_SQL = FORECAST_CTES + """
SELECT 'deseasonalize' AS stage, count(*) AS rows FROM trend
UNION ALL SELECT 'demand_forecast', count(*) FROM final
UNION ALL SELECT 'tag_volumes', count(*) FROM tagged
UNION ALL SELECT 'segment_keyword_max', count(*) FROM collapsed
UNION ALL SELECT 'exclusive_rows', count(*) FROM exclusive
UNION ALL SELECT 'shared_rows', count(*) FROM shared
UNION ALL SELECT 'segment_weights', count(*) FROM weights
UNION ALL SELECT 'attach_weights', count(*) FROM weighted
UNION ALL SELECT 'allocate_shared', count(*) FROM allocated
UNION ALL SELECT 'recombine_volumes', count(*) FROM recombined
UNION ALL SELECT 'segment_monthly', count(*) FROM series
UNION ALL SELECT 'seasonal_index', count(*) FROM season
UNION ALL SELECT 'trend_timeline', count(*) FROM timeline
"""

NIGHTLY_PUBLISHED_FORECAST_SQL = FORECAST_CTES + """
SELECT *, DATE '2016-03-15' AS run_date, CAST(1458000000 AS BIGINT) AS run_ts FROM final
"""

_PREVIOUS_RUN = FORECAST_CTES_TEMPLATE.format(window_start="2011-01-01", window_end="2016-02-01")
_CURRENT_RUN = FORECAST_CTES_TEMPLATE.format(window_start="2011-02-01", window_end="2016-03-01")

RUN_COMPARISON_SQL = f"""
SELECT coalesce(p.segment, c.segment) AS segment, coalesce(p.month, c.month) AS month,
       p.volume AS volume_prev, p.flag AS flag_prev, c.volume AS volume_curr, c.flag AS flag_curr,
       c.volume - p.volume AS change
FROM ({_PREVIOUS_RUN} SELECT * FROM final) p
FULL OUTER JOIN ({_CURRENT_RUN} SELECT * FROM final) c ON p.segment IS NOT DISTINCT FROM c.segment AND p.month = c.month
"""

_MERGED_LINES = """
WITH text_rows AS (
    SELECT DISTINCT t_id, t_keyword_id, t_keyword, t_observed_at, t_volume, t_created_at, t_modified_at
    FROM (WITH """ + TYPED_LINES_CTES + """ SELECT * FROM classified WHERE reason IS NULL)
),
text_taxonomy AS (""" + TRIMMED_TAXONOMY_SQL + """),
merged AS (
    SELECT CAST(t_id AS BIGINT) AS id, CAST(t_keyword_id AS BIGINT) AS keyword_id, nullif(t_keyword, 'null') AS keyword,
           TRY_CAST(nullif(t_observed_at, 'null') AS TIMESTAMP) AS observed_at, CAST(t_volume AS BIGINT) AS volume
    FROM text_rows
),
window_rows AS ("""

# The forecast's stages with the good text lines as merged feed and the taxonomy as loaded from text.
TEXT_FORECAST_SQL = (
    _MERGED_LINES
    + FORECAST_CTES.split("window_rows AS (", 1)[1].replace("FROM taxonomy", "FROM text_taxonomy").replace("JOIN taxonomy", "JOIN text_taxonomy")
    + "SELECT * FROM final"
)
