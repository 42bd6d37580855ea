"""DuckDB reference SQL for the summer season queries."""

from roadflow.plans.study_sql import (
    ROUTE_PANEL,
    ROUTE_SERIES,
    VOLUME_SUMS,
    WATCHLIST_PANEL,
    round_half_even,
)

_SUMMER_FILTER = "year = 2022 AND month BETWEEN 6 AND 8"
_MONTH_ABBREVIATION = "['jun', 'jul', 'aug'][month - 5]"
_STRICT_MEAN = "if(count(mdt) = count(*), avg(mdt), NULL)"

ROUTE_SUMMERS = f"""
SELECT area, point_id, {_STRICT_MEAN} AS mean_mdt, count(index) AS n_months
FROM ({ROUTE_PANEL}) WHERE {_SUMMER_FILTER} GROUP BY ALL
"""

BUSIEST_POINT_SEASON = f"""
SELECT area AS route_name, point_id, mean_mdt, n_months FROM ({ROUTE_SUMMERS}) WHERE n_months = 3
QUALIFY rank() OVER (PARTITION BY area ORDER BY mean_mdt DESC NULLS LAST) = 1
"""

_BUSIEST_PANEL = (
    f"FROM ({ROUTE_PANEL}) SEMI JOIN ({BUSIEST_POINT_SEASON}) USING (point_id)"
)


def _season_months_sql(panel_query: str) -> str:
    return f"""
    SELECT area, point_id, point_label, {_MONTH_ABBREVIATION} AS months, mdt,
        {round_half_even('index_total_p', 1)} AS index
    FROM ({panel_query}) WHERE {_SUMMER_FILTER}
    """


def _season_totals_sql(panel_query: str) -> str:
    pct_change = "100 * (calculation_volume - base_volume) / nullif(base_volume, 0)"
    return f"""
    SELECT area, point_id, point_label, 'jun-aug' AS months,
        {round_half_even('mean_mdt', 0)}::BIGINT AS mdt, {round_half_even(pct_change, 1)} AS index
    FROM (
        SELECT area, point_id, point_label, {_STRICT_MEAN} AS mean_mdt, {VOLUME_SUMS}
        FROM ({panel_query}) WHERE {_SUMMER_FILTER} GROUP BY ALL)
    """


BUSIEST_SEASON_MONTHS = _season_months_sql(_BUSIEST_PANEL)
BUSIEST_SEASON_TOTALS = _season_totals_sql(_BUSIEST_PANEL)
WATCHLIST_SEASON_MONTHS = _season_months_sql(WATCHLIST_PANEL)
WATCHLIST_SEASON_TOTALS = _season_totals_sql(WATCHLIST_PANEL)

SEASON_SHEET = f"""
SELECT
    row_number() OVER (
        ORDER BY block, area, point_id, list_position(['jun', 'jul', 'aug'], months)) AS position,
    if(block <= 2, 'Nasjonal turistveg', 'Annen ferieveg') AS area_type,
    * EXCLUDE (block)
FROM (
    SELECT 1 AS block, * FROM ({BUSIEST_SEASON_MONTHS})
    UNION ALL SELECT 2, * FROM ({BUSIEST_SEASON_TOTALS})
    UNION ALL SELECT 3, * FROM ({WATCHLIST_SEASON_MONTHS})
    UNION ALL SELECT 4, * FROM ({WATCHLIST_SEASON_TOTALS}))
"""

SEASON_MDT_EXTRACT = f"""
SELECT route_name AS Turistveg, point_label AS Veg_og_punkt, year AS Ar,
    {_MONTH_ABBREVIATION} AS Maned, mdt AS MDT
FROM ({ROUTE_SERIES}) WHERE year IN (2021, 2022) AND month BETWEEN 6 AND 8
"""
