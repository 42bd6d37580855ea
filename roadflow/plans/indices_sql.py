"""DuckDB reference SQL for the index queries."""

from roadflow.plans.study_sql import (
    ALL_POINTS,
    ASSIGNMENTS,
    INDEX_PERIOD,
    SUMMER_INDEX_FILTER,
    ROUTE_INDICES,
    SEASON_INDICES,
    VOLUME_SUMS,
    round_half_even,
    index,
    latest_indices_sql,
    volume_ratio_sql,
    total,
)

_INDICES = f"""{INDEX_PERIOD} AS index_period, {index('month = 6')} AS juni,
    {index('month = 7')} AS juli, {index('month = 8')} AS august, {index()} AS summer"""

ROUTE_INDEX_TABLE = f"""
SELECT route_id, route_name, {_INDICES}
FROM ({ROUTE_INDICES}) LEFT JOIN routes USING (route_id) GROUP BY route_id, route_name, year
"""

NETWORK_INDEX_TABLE = f"SELECT {_INDICES} FROM ({ROUTE_INDICES}) GROUP BY year"

ROUTE_MONTH_INDEX = f"SELECT * EXCLUDE (route_name, summer) FROM ({ROUTE_INDEX_TABLE})"
ROUTE_SEASON_INDEX = f"SELECT route_id, index_period, summer FROM ({ROUTE_INDEX_TABLE})"
NETWORK_MONTH_INDEX = f"SELECT * EXCLUDE (summer) FROM ({NETWORK_INDEX_TABLE})"
NETWORK_SEASON_INDEX = f"SELECT index_period, summer FROM ({NETWORK_INDEX_TABLE})"

_LEVEL_MEASURES = f"count(*) AS n_rows, {VOLUME_SUMS}, {volume_ratio_sql()} AS index_i, {index()} AS index_p"

INDEX_ALL_LEVELS = f"""
WITH i AS ({ROUTE_INDICES})
SELECT 'route_month' AS level, route_id, year, month, {_LEVEL_MEASURES}
FROM i GROUP BY route_id, year, month
UNION ALL
SELECT 'route_season', route_id, year, NULL, {_LEVEL_MEASURES} FROM i GROUP BY route_id, year
UNION ALL
SELECT 'network_month', NULL, year, month, {_LEVEL_MEASURES} FROM i GROUP BY year, month
UNION ALL
SELECT 'network_season', NULL, year, NULL, {_LEVEL_MEASURES} FROM i GROUP BY year
"""

# Round to 10 decimals first, so floating-point error in the product cannot hide a rounding tie.
CHAINED_INDEX = f"""
WITH factors AS (
    SELECT point_id, route_id, year, {volume_ratio_sql()} AS factor FROM ({ROUTE_INDICES}) GROUP BY ALL),
chained AS (
    SELECT point_id, route_id, round(100 * (product(factor ORDER BY year) - 1), 10) AS change
    FROM factors GROUP BY ALL HAVING count(factor) = 4)
SELECT point_id, route_id, {round_half_even('change', 1)} AS index FROM chained
"""

ROUTE_CHAINED_INDEX = f"""
WITH RECURSIVE factors AS (
    SELECT route_id, year, {volume_ratio_sql()} AS factor FROM ({ROUTE_INDICES}) GROUP BY ALL),
chains AS (
    SELECT route_id, year - 1 AS from_year, year AS to_year, factor FROM factors
    UNION ALL
    SELECT c.route_id, c.from_year, f.year, c.factor * f.factor
    FROM chains c JOIN factors f ON f.route_id = c.route_id AND f.year = c.to_year + 1)
SELECT route_id, from_year, to_year, 100 * (factor - 1) AS index
FROM chains WHERE factor IS NOT NULL
"""

POINT_INDEX_CONTRIBUTIONS = f"""
WITH own AS (SELECT point_id, year, route_id, {VOLUME_SUMS} FROM ({ROUTE_INDICES}) GROUP BY ALL)
SELECT *,
    100 * (calculation_volume - base_volume) / nullif(sum(base_volume) OVER w, 0) AS contribution,
    ((sum(calculation_volume) OVER w - calculation_volume)
        / nullif(sum(base_volume) OVER w - base_volume, 0) - 1) * 100 AS index_without
FROM own WINDOW w AS (PARTITION BY route_id, year)
"""

MATCHED_PANEL_INDEX = f"""
WITH marked AS (
    SELECT *, count(base_volume + calculation_volume) OVER (PARTITION BY point_id) = 12 AS complete
    FROM ({ROUTE_INDICES}))
SELECT route_id, year, count(DISTINCT point_id) AS n_points,
    count(DISTINCT point_id) FILTER (complete) AS n_matched,
    {index()} AS summer, {index('complete')} AS summer_matched
FROM marked GROUP BY ALL
"""

COUNTY_INDEX_TABLE = f"""
SELECT county_name, on_route, year, count(DISTINCT point_id) AS n_points, {index()} AS summer
FROM ({SEASON_INDICES}) JOIN ({ALL_POINTS}) USING (point_id) GROUP BY ALL
"""

_WEEKDAY = "day_type = 'WEEKDAY'"
_WEEKEND = "day_type = 'WEEKEND'"

DAY_TYPE_INDEX = f"""
SELECT route_id, year, {index(_WEEKDAY)} AS weekday_index, {index(_WEEKEND)} AS weekend_index,
    {total('calculation_volume', _WEEKEND)} / nullif({total('calculation_volume')}, 0)
        AS weekend_share
FROM ({latest_indices_sql()}) JOIN ({ASSIGNMENTS}) USING (point_id)
WHERE {SUMMER_INDEX_FILTER} AND period = 'month' AND ({_WEEKDAY} OR {_WEEKEND})
GROUP BY ALL
"""
