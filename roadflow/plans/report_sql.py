"""DuckDB reference SQL for the report queries."""

from roadflow.plans.catalog_sql import ROUTE_CATALOG, ROUTE_POINTS
from roadflow.plans.comparisons_sql import (
    BUSIEST_POINT_COMPARISON,
    WATCHLIST_COMPARISON,
)
from roadflow.plans.indices_sql import NETWORK_INDEX_TABLE, ROUTE_INDEX_TABLE
from roadflow.plans.series_sql import ROUTE_MONTHLY_SERIES, WATCHLIST_MONTHLY_SERIES
from roadflow.plans.study_sql import (
    round_half_even,
    format_index_sql,
    format_mdt_sql,
    nan_to_null,
)

REPORT_SUMMARY = (
    "SELECT count(*) AS n_routes, '5. september, 2022' AS updated FROM routes"
)

ROUTE_OVERVIEW = f"""
SELECT row_number() OVER (ORDER BY route_name, counties, roads, length_km, n_points) AS position,
    route_name, counties, roads, length_km,
    {round_half_even('length_km', 0)}::BIGINT::VARCHAR AS length_text, n_points
FROM (
    SELECT DISTINCT route_name, counties, roads, {nan_to_null('length_m')} / 1000 AS length_km, n_points
    FROM ({ROUTE_POINTS}))
"""


def _build_bar_chart_sql(series_query: str) -> str:
    return f"""
    SELECT * REPLACE (year::VARCHAR AS year),
        min(month_date) OVER () AS min_month, max(month_date) OVER () AS max_month
    FROM ({series_query})
    """


ROUTE_SEASONAL_PROFILE = f"""
SELECT position, point_id, point_label, year, month_date, mdt, min_month, max_month
FROM ({_build_bar_chart_sql(ROUTE_MONTHLY_SERIES)}) JOIN ({ROUTE_CATALOG}) USING (route_name)
"""

WATCHLIST_SEASONAL_PROFILE = _build_bar_chart_sql(WATCHLIST_MONTHLY_SERIES)

OBSERVED_SERIES = f"""
SELECT * EXCLUDE (min_month, max_month) FROM ({ROUTE_SEASONAL_PROFILE}) WHERE mdt IS NOT NULL
"""

_PRINTED_INDICES = ", ".join(
    f"{format_index_sql(f'i.{column}')} AS {column}"
    for column in ("juni", "juli", "august", "summer")
)

ROUTE_INDEX_SLICE = f"""
SELECT position, i.route_id, index_period,
    'Endring i trafikkmengde (%) på Nasjonal turistveg ' || route_name || '.' AS caption,
    {_PRINTED_INDICES}
FROM ({ROUTE_INDEX_TABLE}) i JOIN ({ROUTE_CATALOG}) USING (route_name)
"""

PUBLICATION_INDEX_TABLES = f"""
SELECT table_name,
    row_number() OVER (
        PARTITION BY table_name ORDER BY route_name, route_id, index_period) AS position,
    route_name, index_period, {_PRINTED_INDICES}
FROM (
    SELECT 'routes' AS table_name, * FROM ({ROUTE_INDEX_TABLE})
    UNION ALL BY NAME
    SELECT 'network' AS table_name, * FROM ({NETWORK_INDEX_TABLE})) i
"""

PUBLICATION_POINT_TABLES = f"""
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY area, point_id) AS position,
    area, point_label,
    {format_mdt_sql('c.mdt_2021')} AS mdt_2021, {format_index_sql('c.index_2021')} AS index_2021,
    {format_mdt_sql('c.mdt_2022')} AS mdt_2022, {format_index_sql('c.index_2022')} AS index_2022
FROM (
    SELECT 'routes' AS table_name, route_name AS area, * FROM ({BUSIEST_POINT_COMPARISON})
    UNION ALL BY NAME
    SELECT 'watchlist' AS table_name, * FROM ({WATCHLIST_COMPARISON})) c
"""

PUBLICATION_TABLES = f"""
SELECT 'indices' AS topic, * FROM ({PUBLICATION_INDEX_TABLES})
UNION ALL BY NAME
SELECT 'points' AS topic, * FROM ({PUBLICATION_POINT_TABLES})
"""

BUILD_REPORT_TABLES = f"""
WITH bars AS ({ROUTE_SEASONAL_PROFILE}), slices AS ({ROUTE_INDEX_SLICE})
SELECT position, route_id, route_name,
    (SELECT count(DISTINCT point_label) FROM bars b WHERE b.position = c.position) AS n_panels,
    (SELECT count(mdt) FROM bars b WHERE b.position = c.position) AS n_bars,
    (SELECT count(*) FROM slices s WHERE s.position = c.position) AS n_index_rows
FROM ({ROUTE_CATALOG}) c
"""
