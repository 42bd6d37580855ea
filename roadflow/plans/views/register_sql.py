"""DuckDB reference SQL for the register views."""

from roadflow.plans.catalog_sql import POINT_CATALOG, ROUTE_CATALOG, ROUTE_POINTS
from roadflow.plans.study_sql import (
    DEDUPLICATED_POINTS,
    MONTH_NAMES,
    NAME_ON_ROUTE,
    NAME_ON_WATCHLIST,
    REGISTER,
    ROAD,
    ROUTE_MEMBERS,
    TITLE_CASED_NAME,
)
from roadflow.plans.views.register import HOLIDAY_ROAD_POINTS

_START_TIME_COLUMN = "first_data_with_quality_metrics"

RAW_REGISTER = "SELECT * FROM points"
RAW_POINT_SPANS = "SELECT * FROM point_spans"

RAW_ROUTE_NETWORK = """
SELECT route_id, route_name, hex(routes.geometry) AS geometry FROM routes
UNION ALL BY NAME
SELECT * FROM route_links
"""

EXTENDED_WATCHLIST = f"""
WITH typed (point_id, area) AS (VALUES {", ".join(map(str, HOLIDAY_ROAD_POINTS))})
SELECT *, point_id IN (SELECT point_id FROM points) AS registered
FROM (FROM typed UNION ALL FROM watchlist ANTI JOIN typed USING (point_id))
"""

COUNTED_LISTINGS = f"SELECT point_id, * EXCLUDE (point_id) FROM ({DEDUPLICATED_POINTS})"
TITLE_CASED_NAMES = (
    f"SELECT source_order, name, {TITLE_CASED_NAME} AS title FROM points"
)

UNTAGGED_NAMES = f"""
SELECT point_id, name, {NAME_ON_ROUTE} AS name_on_route, {NAME_ON_WATCHLIST} AS name_on_watchlist
FROM ({REGISTER})
"""

POINT_ROADS = f"SELECT source_order, road_reference, {ROAD} AS road FROM points"
POINT_LABELS = f"SELECT point_id, road, name, point_label FROM ({ROUTE_MEMBERS})"

POINT_LOCATIONS = f"""
SELECT point_id AS id, name, county_name AS county, lon AS longitude, lat AS latitude
FROM ({REGISTER})
"""

POINT_DIRECTORY = f"""
SELECT * EXCLUDE (road_network_position, link_id, road_link_position) FROM ({POINT_CATALOG})
"""

EXPORTED_POINT_CATALOG = POINT_CATALOG
POINT_START_TIMES = f"SELECT point_id, {_START_TIME_COLUMN} FROM ({POINT_CATALOG})"

START_DATE_PARTS = f"""
SELECT point_id, year({_START_TIME_COLUMN})::INT AS year, month({_START_TIME_COLUMN})::INT AS month,
    day({_START_TIME_COLUMN})::INT AS day
FROM point_spans
"""

START_DATE_STAMPS = f"""
SELECT point_id, day || '. ' || {MONTH_NAMES}[month] || ', ' || year AS since
FROM ({START_DATE_PARTS})
"""

ROUTE_NAMES = "SELECT route_id, route_name FROM routes"
ROUTE_COUNT = "SELECT count(*) AS n_routes FROM routes"
ROUTE_NUMBERS = ROUTE_CATALOG
ROUTE_LENGTHS = (
    "SELECT DISTINCT route_id, length_m / 1000 AS length_km FROM route_links"
)

POINTS_ON_ROUTE_LINKS = f"""
SELECT point_id, link_id FROM ({DEDUPLICATED_POINTS}) WHERE link_id IN (SELECT link_id FROM route_links)
"""

POINT_ROUTE_CANDIDATES = f"""
SELECT point_id, link_id, route_id, count(*) AS n_segments, min(link_order) AS first_link_order
FROM ({DEDUPLICATED_POINTS}) JOIN route_links USING (link_id) GROUP BY ALL
"""

ROUTE_ROADS = f"SELECT DISTINCT route_id, road FROM ({ROUTE_MEMBERS})"
POINTS_PER_ROUTE = (
    f"SELECT route_id, count(*) AS n_points FROM ({ROUTE_MEMBERS}) GROUP BY ALL"
)
ROUTE_SUMMARIES = (
    f"SELECT DISTINCT route_id, n_points, roads, counties FROM ({ROUTE_POINTS})"
)

POINTS_WITH_ROUTE_SUMMARY = f"""
SELECT point_id, route_id, n_points, roads, counties FROM ({ROUTE_POINTS})
"""

SECTION_POINTS = f"""
SELECT position, route_name, point_id
FROM ({ROUTE_MEMBERS}) JOIN ({ROUTE_CATALOG}) USING (route_name)
"""

RELOADED_ROUTE_POINTS = ROUTE_POINTS
