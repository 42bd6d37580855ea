"""DuckDB reference SQL for the July comparisons."""

from roadflow.plans.study_sql import ROUTE_PANEL, WATCHLIST_PANEL

YEAR_PIVOT_COLUMNS = """
    max(mdt) FILTER (year = 2021) AS mdt_2021, max(index) FILTER (year = 2021) AS index_2021,
    max(mdt) FILTER (year = 2022) AS mdt_2022, max(index) FILTER (year = 2022) AS index_2022"""
JULY_COMPARISON_FILTER = "year IN (2021, 2022) AND month = 7"

BUSIEST_POINT_MONTH = f"""
SELECT route_name, route_id, point_id, point_label, mdt,
    index_total, index_total_p, base_volume, calculation_volume
FROM ({ROUTE_PANEL}) WHERE year = 2022 AND month = 7 AND index IS NOT NULL
QUALIFY rank() OVER (PARTITION BY route_name ORDER BY mdt DESC NULLS LAST) = 1
"""

BUSIEST_POINT_COMPARISON = f"""
SELECT route_name, point_id, point_label, {YEAR_PIVOT_COLUMNS}
FROM ({ROUTE_PANEL}) SEMI JOIN ({BUSIEST_POINT_MONTH}) USING (point_id)
WHERE {JULY_COMPARISON_FILTER} GROUP BY ALL
"""

WATCHLIST_COMPARISON = f"""
SELECT point_id, point_label, area, {YEAR_PIVOT_COLUMNS}
FROM ({WATCHLIST_PANEL}) WHERE {JULY_COMPARISON_FILTER} GROUP BY ALL
"""

BUSIEST_POINT_BY_YEAR = f"""
WITH julys AS (SELECT * FROM ({ROUTE_PANEL}) WHERE month = 7),
winners AS (
    SELECT * FROM julys WHERE index IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY year, route_name ORDER BY mdt DESC NULLS LAST) = 1)
SELECT w.year, w.route_name, w.point_id, w.point_label, w.mdt, w.index,
    p.mdt AS previous_mdt, p.index AS previous_index, e.point_id IS NOT NULL AS won_previous
FROM winners w
LEFT JOIN julys p ON p.point_id = w.point_id AND p.year = w.year - 1
LEFT JOIN winners e ON e.point_id = w.point_id AND e.year = w.year - 1
"""

PINNED_POINTS = f"""
WITH winners AS ({BUSIEST_POINT_MONTH})
SELECT * EXCLUDE (route_id, index_total), false AS pinned FROM winners
UNION ALL
SELECT route_name, point_id, point_label, mdt, NULL, NULL, NULL, true
FROM ({ROUTE_PANEL}) SEMI JOIN point_pins USING (point_id) ANTI JOIN winners USING (point_id)
WHERE year = 2022 AND month = 7
"""
