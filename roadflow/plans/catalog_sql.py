"""DuckDB reference SQL for the catalog queries."""

from roadflow.plans.study_sql import (
    ASSIGNMENTS,
    DEDUPLICATED_POINTS,
    REGISTER,
    ROUTE_MEMBERS,
    WATCHLIST_MEMBERS,
)

_CATALOG_COLUMNS = """point_id, name, road, county_geono, county_name, municipality_name, lat, lon,
    road_network_position, link_id, road_link_position, first_data_with_quality_metrics,
    source_order"""

POINT_CATALOG = f"""
SELECT {_CATALOG_COLUMNS} FROM ({REGISTER}) LEFT JOIN point_spans USING (point_id)
"""

ROUTE_CATALOG = """
SELECT route_id, route_name, row_number() OVER (ORDER BY route_name, route_id) AS position
FROM routes
"""

SORT_BY_NAME = """
SELECT route_id, route_name,
    row_number() OVER (ORDER BY route_name COLLATE nb, route_id) AS position
FROM routes
"""

ROUTE_POINTS = f"""
WITH members AS (
    SELECT *,
        source_order = min(source_order) OVER (PARTITION BY route_id, road) AS new_road,
        source_order = min(source_order) OVER (PARTITION BY route_id, county_name) AS new_county
    FROM ({ROUTE_MEMBERS})),
summaries AS (
    SELECT route_id, count(*) AS n_points,
        string_agg(coalesce(road, 'NA'), ', ' ORDER BY source_order) FILTER (new_road) AS roads,
        string_agg(coalesce(county_name, 'NA'), ', ' ORDER BY source_order)
            FILTER (new_county) AS counties
    FROM members GROUP BY route_id)
SELECT {_CATALOG_COLUMNS}, route_id, route_name, length_m, point_label, n_points, roads, counties
FROM members JOIN summaries USING (route_id) LEFT JOIN point_spans USING (point_id)
"""

WATCHLIST_POINTS = WATCHLIST_MEMBERS

POINTS_ALONG_ROAD = f"""
WITH matched AS (
    SELECT *, regexp_extract(
        road_reference, '^[A-Za-z]+[0-9]+ [Ss]([0-9]+)[Dd]([0-9]+) [Mm]([0-9]+)', ['s', 'd', 'm']) p
    FROM ({ROUTE_MEMBERS})),
checked AS (
    SELECT *, if(greatest(len(p.s), len(p.d), len(p.m)) BETWEEN 1 AND 18, p, NULL) AS place
    FROM matched),
placed AS (
    SELECT point_id, route_id, road,
        place.s::BIGINT AS section, place.d::BIGINT AS subsection, place.m::BIGINT AS metre
    FROM checked)
SELECT *, row_number() OVER (
    PARTITION BY route_id ORDER BY road, section, subsection, metre, point_id) AS position
FROM placed
"""

SHARED_LINK_POINTS = f"""
SELECT point_id, route_id, link_id, count(*) AS n_segments, min(link_order) AS first_link_order,
    row_number() OVER (PARTITION BY point_id ORDER BY min(link_order)) = 1 AS assigned
FROM ({DEDUPLICATED_POINTS}) JOIN route_links USING (link_id)
GROUP BY point_id, route_id, link_id
QUALIFY count(*) OVER (PARTITION BY point_id) > 1
"""

ROUTE_MONITORING_COVERAGE = f"""
SELECT r.route_id, r.route_name,
    count(DISTINCT l.link_id) AS n_links,
    count(DISTINCT p.link_id) AS n_links_with_point,
    count(DISTINCT p.point_id) FILTER (a.route_id = r.route_id) AS n_points,
    count(DISTINCT p.point_id) FILTER (a.route_id <> r.route_id) AS n_points_elsewhere
FROM routes r
LEFT JOIN route_links l ON l.route_id = r.route_id
LEFT JOIN ({DEDUPLICATED_POINTS}) p ON p.link_id = l.link_id
LEFT JOIN ({ASSIGNMENTS}) a ON a.point_id = p.point_id
GROUP BY r.route_id, r.route_name
"""

CONNECTED_ROUTE_GROUPS = """
WITH RECURSIVE touching AS (
    SELECT DISTINCT a.route_id, b.route_id AS other
    FROM route_links a JOIN route_links b USING (link_id)),
reachable AS (
    SELECT route_id, other FROM touching
    UNION
    SELECT r.route_id, t.other FROM reachable r JOIN touching t ON t.route_id = r.other)
SELECT route_id, min(other) AS group_id, count(*) AS n_routes,
    (SELECT count(*) - 1 FROM touching t WHERE t.route_id = reachable.route_id) AS n_neighbours
FROM reachable GROUP BY route_id
"""
