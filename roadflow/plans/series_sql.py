"""DuckDB reference SQL for the series queries."""

from roadflow.plans.study_sql import (
    ROUTE_INDICES,
    ROUTE_PANEL,
    ROUTE_SERIES,
    SEASON_INDICES,
    WATCHLIST_MEMBERS,
    WATCHLIST_PANEL,
    WATCHLIST_SERIES,
)

ROUTE_MONTHLY_SERIES = f"""
SELECT route_name, point_id, point_label, year, make_date(2000, month, 1) AS month_date, mdt
FROM ({ROUTE_SERIES})
"""

WATCHLIST_MONTHLY_SERIES = f"""
SELECT point_id, point_label, area, year, make_date(2000, month, 1) AS month_date, mdt
FROM ({WATCHLIST_SERIES})
"""

ROUTE_POINT_INDICES = ROUTE_INDICES

WATCHLIST_POINT_INDICES = f"""
SELECT point_id, year, month, index_total_p AS index, base_volume, calculation_volume
FROM ({SEASON_INDICES}) JOIN ({WATCHLIST_MEMBERS}) USING (point_id) WHERE year >= 2020
"""

_PANEL_COLUMNS = """area, point_id, point_label, year, month,
    mdt, index, base_volume, calculation_volume"""

POINT_MONTH_PANEL = f"""
SELECT 'route' AS roster, {_PANEL_COLUMNS} FROM ({ROUTE_PANEL})
UNION ALL
SELECT 'watchlist', {_PANEL_COLUMNS} FROM ({WATCHLIST_PANEL})
"""

MONTHLY_SERIES_WIDE = f"""
SELECT route_name, point_id, name, road, year,
    max(mdt) FILTER (month = 1) AS januar, max(mdt) FILTER (month = 2) AS februar,
    max(mdt) FILTER (month = 3) AS mars, max(mdt) FILTER (month = 4) AS april,
    max(mdt) FILTER (month = 5) AS mai, max(mdt) FILTER (month = 6) AS juni,
    max(mdt) FILTER (month = 7) AS juli, max(mdt) FILTER (month = 8) AS august
FROM ({ROUTE_SERIES}) GROUP BY ALL
"""
