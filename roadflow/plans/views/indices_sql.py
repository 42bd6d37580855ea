"""DuckDB reference SQL for the index views."""

from roadflow.plans.indices_sql import ROUTE_INDEX_TABLE
from roadflow.plans.study_sql import (
    ASSIGNMENTS,
    INDEX_PERIOD,
    MONTHLY_INDICES,
    ROUTE_INDICES,
    SEASON_INDICES,
    VOLUME_SUMS,
    round_half_even,
    index,
    latest_indices_sql,
    volume_ratio_sql,
)

ALL_ROUTE_INDICES = f"""
FROM ({latest_indices_sql('year BETWEEN 2019 AND 2022')}) SEMI JOIN ({ASSIGNMENTS}) USING (point_id)
"""

SAVED_MONTHLY_INDICES = MONTHLY_INDICES
SUMMER_INDICES = SEASON_INDICES
SUPPLIED_INDICES = f"FROM ({ROUTE_INDICES}) WHERE index_total_p IS NOT NULL"

ROUNDED_INDICES = f"""
SELECT point_id, year, month, index_total_p, {round_half_even('index_total_p', 1)} AS rounded
FROM ({MONTHLY_INDICES})
"""

INDEX_PERIODS = f"""
SELECT point_id, {INDEX_PERIOD} AS index_period, count(*) AS n_months
FROM ({MONTHLY_INDICES}) GROUP BY point_id, year
"""

POINT_INDICES_BY_MONTH = f"""
SELECT point_id, year, max(index_total_p) FILTER (month = 6) AS juni,
    max(index_total_p) FILTER (month = 7) AS juli, max(index_total_p) FILTER (month = 8) AS august
FROM ({ROUTE_INDICES}) GROUP BY ALL
"""

POINT_SUMMER_INDICES = f"""
SELECT point_id, year, route_id, {VOLUME_SUMS}, {volume_ratio_sql()} AS index_i, {index()} AS index_p
FROM ({ROUTE_INDICES}) GROUP BY point_id, year, route_id
"""

ROUTE_MONTH_VOLUMES = f"""
SELECT route_id, year, month, count(*) AS n_rows, {VOLUME_SUMS} FROM ({ROUTE_INDICES}) GROUP BY ALL
"""

ROUTE_INDICES_BY_ID = f"SELECT * EXCLUDE (route_name) FROM ({ROUTE_INDEX_TABLE})"
