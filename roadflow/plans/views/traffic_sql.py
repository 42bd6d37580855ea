"""DuckDB SQL equivalents of the traffic views."""

from roadflow.plans import seasons_sql, study_sql
from roadflow.plans.comparisons_sql import JULY_COMPARISON_FILTER, YEAR_PIVOT_COLUMNS
from roadflow.plans.ingest_sql import INGEST_TRAFFIC_EXTRACTS
from roadflow.plans.series_sql import ROUTE_MONTHLY_SERIES
from roadflow.plans.study_sql import (
    ASSIGNMENTS,
    MONTH_NAMES,
    ROUTE_MEMBERS,
    ROUTE_SERIES,
    TRAFFIC,
    format_index_sql,
    format_mdt_sql,
)

_HISTORY_FILTER = "year BETWEEN 2018 AND 2022"

ALL_FETCHED_TRAFFIC = f"""
SELECT * FROM monthly_traffic
UNION ALL BY NAME
SELECT * EXCLUDE (status) FROM ({INGEST_TRAFFIC_EXTRACTS}) WHERE status = 'ok'
"""

ROUTE_TRAFFIC = f"FROM ({TRAFFIC}) SEMI JOIN ({ASSIGNMENTS}) USING (point_id) WHERE {_HISTORY_FILTER}"
COVERED_TRAFFIC = study_sql.COVERED_TRAFFIC
RECENT_SUMMER_TRAFFIC = (
    f"FROM ({TRAFFIC}) WHERE year IN (2021, 2022) AND month IN (6, 7, 8)"
)

LABELLED_TRAFFIC = f"""
SELECT point_label, point_id, year, month, mdt
FROM ({ROUTE_MEMBERS}) LEFT JOIN (FROM ({COVERED_TRAFFIC}) WHERE {_HISTORY_FILTER}) USING (point_id)
"""

TRAFFIC_GRID = f"SELECT point_id, year, month, mdt FROM ({ROUTE_SERIES})"
ROUTE_PANEL = f"SELECT point_id, year, month, mdt, index FROM ({study_sql.ROUTE_PANEL})"

MONTH_AXIS = f"""
SELECT min(month_date) AS min_month, max(month_date) AS max_month FROM ({ROUTE_MONTHLY_SERIES})
"""

MONTHLY_VEHICLES = f"""
SELECT point_id, year, month, mdt,
    day(last_day(make_date(year, month, 1)))::INT AS n_days, n_days * mdt AS n_vehicles
FROM ({TRAFFIC})
"""

TRAFFIC_DATES = f"""
SELECT point_id, make_date(year, month, 1) AS month_start, make_date(2000, month, 1) AS month_date
FROM ({TRAFFIC})
"""

TRAFFIC_MONTH_NAMES = f"""
SELECT point_id, year, month, {MONTH_NAMES}[month] AS month_name, month_name[:3] AS short_name
FROM ({TRAFFIC})
"""

CHART_LEGEND = f"SELECT year::VARCHAR AS year, count(mdt) n_bars FROM ({ROUTE_SERIES}) GROUP BY ALL"

RECORD_MONTHS = f"""
SELECT route_name AS area, point_id, year, month, mdt
FROM ({ROUTE_MEMBERS}) JOIN ({COVERED_TRAFFIC}) USING (point_id) WHERE {_HISTORY_FILTER}
QUALIFY rank() OVER (PARTITION BY route_name ORDER BY mdt DESC NULLS LAST) = 1
"""

ROUTE_COMPARISON = f"""
SELECT point_id, point_label, area, {YEAR_PIVOT_COLUMNS}
FROM ({study_sql.ROUTE_PANEL}) WHERE {JULY_COMPARISON_FILTER} GROUP BY ALL
"""

ROUTE_COMPARISON_BY_MEASURE = f"""
SELECT point_id, point_label, area, mdt_2021, mdt_2022, index_2021, index_2022
FROM ({ROUTE_COMPARISON})
"""

PRINTED_FIGURES = f"""
SELECT point_id, year, month, {format_mdt_sql('p.mdt')} AS mdt, {format_index_sql('p.index')} AS index
FROM ({ROUTE_PANEL}) p
"""

ROUTE_SUMMERS = seasons_sql.ROUTE_SUMMERS
COMPLETE_SUMMERS = f"FROM ({ROUTE_SUMMERS}) WHERE n_months = 3"

WATCHLIST_SHEET_ROWS = f"""
{seasons_sql.WATCHLIST_SEASON_MONTHS} UNION ALL {seasons_sql.WATCHLIST_SEASON_TOTALS}
"""
