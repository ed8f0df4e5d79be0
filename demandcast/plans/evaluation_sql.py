"""Reference SQL (DuckDB dialect) for the jobs of :mod:`demandcast.plans.evaluation`, at the default parameters."""

from demandcast.plans.forecast_sql import BACKTEST_CTES, BACKTEST_SELECT, FORECAST_CTES, FORECAST_CTES_TEMPLATE

# Each as-of month with the start of its window of 61 months.
_AS_OF_MONTHS = [(f"{n // 12}-{n % 12 + 1:02d}-01", f"{(n - 61) // 12}-{(n - 61) % 12 + 1:02d}-01") for n in range(2015 * 12 + 3, 2016 * 12 + 3)]

ACCURACY_TREND_SQL = " UNION ALL ".join(
    f"SELECT DATE '{end}' AS as_of_month, * FROM ("
    + FORECAST_CTES_TEMPLATE.format(window_start=start, window_end=end)
    + BACKTEST_CTES
    + BACKTEST_SELECT
    + ")"
    for end, start in _AS_OF_MONTHS
)

_NEWEST_CTES = FORECAST_CTES.replace(
    "window_rows AS (\n    SELECT * FROM merged",
    """timed AS (
    SELECT *, CASE WHEN regexp_full_match(modified_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?')
                   THEN TRY_CAST(modified_at AS TIMESTAMP) END AS modified
    FROM merged
),
newest AS (
    SELECT * FROM timed t
    WHERE NOT EXISTS (
        SELECT 1 FROM timed o WHERE o.id = t.id AND o.modified IS NOT NULL AND (t.modified IS NULL OR o.modified > t.modified)
    )
),
window_rows AS (
    SELECT * FROM newest""",
)

REVISION_IMPACT_SQL = f"""
WITH everything AS ({FORECAST_CTES} SELECT * FROM final),
current_only AS ({_NEWEST_CTES} SELECT * FROM final)
SELECT coalesce(a.segment, n.segment) AS segment, coalesce(a.month, n.month) AS month,
       a.volume AS volume_all, a.flag AS flag_all, n.volume AS volume_newest, n.flag AS flag_newest,
       n.volume - a.volume AS change
FROM everything a FULL JOIN current_only n ON a.segment IS NOT DISTINCT FROM n.segment AND a.month = n.month
"""
