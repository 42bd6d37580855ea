"""DuckDB SQL equivalents of the data quality checks."""

from roadflow.plans.study_sql import (
    ASSIGNMENTS,
    MONTHLY_INDICES,
    ROUTE_MEMBERS,
    TITLE_CASED_NAME,
    TRAFFIC,
    USABLE_TRAFFIC,
    WATCHLIST_MEMBERS,
    latest_indices_sql,
)

_UNKNOWN_POINT = "point_id NOT IN (SELECT point_id FROM points)"
_RULES = {
    "points": {
        "repeat": "source_order NOT IN (SELECT min(source_order) FROM points GROUP BY point_id)",
        "no_link": "link_id IS NULL",
        "no_name": "name IS NULL OR name = ''",
    },
    "route_links": {
        "unknown_route": "route_id NOT IN (SELECT route_id FROM routes)",
        "name_mismatch": """EXISTS (FROM routes r
            WHERE r.route_id = t.route_id AND r.route_name IS DISTINCT FROM t.route_name)""",
    },
    "monthly_traffic": {
        "unknown_point": _UNKNOWN_POINT,
        "bad_coverage": "coverage IS NULL OR isnan(coverage) OR coverage < 0 OR coverage > 100",
        "bad_mdt": "mdt IS NULL OR mdt < 0",
    },
    "point_indices": {
        "unknown_point": _UNKNOWN_POINT,
        "one_sided": "(base_volume IS NULL) <> (calculation_volume IS NULL)",
        "bad_slice": """coalesce(day_type, '') NOT IN ('ALL', 'WEEKDAY', 'WEEKEND')
            OR coalesce(period, '') NOT IN ('month', 'year_to_date')""",
    },
    "watchlist": {"unknown_point": _UNKNOWN_POINT},
}

INPUT_VALIDATION_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule,
        (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n_bad
    FROM {table} t WHERE {violation_predicate}
    """
    for table, rules in _RULES.items()
    for rule, violation_predicate in rules.items()
)

INDEX_CONSISTENCY_CHECK = f"""
SELECT point_id, year, month, day_type, period, index_total_p AS supplied,
    (calculation_volume / nullif(base_volume, 0) - 1) * 100 AS recomputed,
    CASE WHEN supplied IS NULL THEN 'no_index' WHEN recomputed IS NULL THEN 'no_volumes'
        ELSE 'differs' END AS issue
FROM ({latest_indices_sql()})
WHERE abs(supplied - recomputed) > 0.05::DOUBLE OR (supplied IS NULL) <> (recomputed IS NULL)
"""

TRAFFIC_OUTLIERS = f"""
SELECT point_id, year, month, mdt, median(mdt) OVER w AS usual_mdt, count(*) OVER w AS n_years,
    if(mdt > usual_mdt, 'high', 'low') AS direction
FROM ({USABLE_TRAFFIC}) WHERE mdt > 0 WINDOW w AS (PARTITION BY point_id, month)
QUALIFY n_years >= 4 AND (mdt > 2 * usual_mdt OR 2 * mdt < usual_mdt)
"""

INDEX_TRAFFIC_MISMATCH = f"""
SELECT point_id, year, month, mdt, previous_mdt, (mdt / previous_mdt - 1) * 100 AS mdt_change,
    index_total_p AS index
FROM ({USABLE_TRAFFIC})
NATURAL JOIN (SELECT point_id, year + 1 AS year, month, mdt AS previous_mdt FROM ({USABLE_TRAFFIC}))
JOIN ({MONTHLY_INDICES}) USING (point_id, year, month)
WHERE previous_mdt > 0 AND mdt >= 0 AND abs(mdt_change - index) > 10
"""

DUPLICATE_SERIES_POINTS = f"""
SELECT point_id, n_months, count(*) OVER w AS n_points, min(point_id) OVER w AS first_point_id
FROM (
    SELECT point_id, count(*) FILTER (mdt > 0) AS n_months,
        list([year, month, mdt] ORDER BY year, month) AS series
    FROM ({USABLE_TRAFFIC}) WHERE year BETWEEN 2018 AND 2022 GROUP BY point_id)
WHERE n_months >= 12 WINDOW w AS (PARTITION BY series) QUALIFY n_points > 1
"""

REGISTER_CONFLICTS = f"""
WITH listings AS (
    SELECT point_id, source_order, {TITLE_CASED_NAME} AS name,
        (SELECT arg_min(route_id, link_order) FROM route_links l WHERE l.link_id = p.link_id)
            AS route_id
    FROM points p)
SELECT *, first_value(name) OVER w AS counted_name, first_value(route_id) OVER w AS counted_route_id
FROM listings WINDOW w AS (PARTITION BY point_id ORDER BY source_order)
QUALIFY name IS DISTINCT FROM counted_name OR route_id IS DISTINCT FROM counted_route_id
"""

LABEL_COLLISIONS = f"""
SELECT *, count(*) OVER w AS n_points, min(point_id) OVER w AS first_point_id
FROM (
    SELECT 'route' AS roster, point_id, route_name AS area, point_label FROM ({ROUTE_MEMBERS})
    UNION ALL
    SELECT 'watchlist', point_id, area, point_label FROM ({WATCHLIST_MEMBERS}))
WINDOW w AS (PARTITION BY roster, area, point_label) QUALIFY n_points > 1
"""

_ROUTE_POINT_MONTHS = f"""
SELECT *, coalesce(coverage > 50 AND mdt IS NOT NULL, false) AS usable
FROM (
    SELECT *, (2018 + n // 12)::INT AS year, (1 + n % 12)::INT AS month,
        make_date(year, month, 1) AS first_day
    FROM (SELECT *, unnest(range(60)) AS n FROM ({ASSIGNMENTS})))
LEFT JOIN ({TRAFFIC}) USING (point_id, year, month)
"""

ROUTE_DATA_COMPLETENESS = f"""
WITH classes AS (
    SELECT *, CASE
        WHEN usable THEN 'usable'
        WHEN fetched_at IS NOT NULL THEN 'rejected'
        WHEN first_day < date_trunc('month', first_data_with_quality_metrics) THEN 'early'
        ELSE 'missing' END AS state
    FROM ({_ROUTE_POINT_MONTHS}) LEFT JOIN point_spans USING (point_id))
SELECT route_id, year, count(DISTINCT point_id) AS n_points,
    count(*) FILTER (state = 'usable') AS n_usable,
    count(*) FILTER (state = 'rejected') AS n_rejected,
    count(*) FILTER (state = 'early') AS n_not_started,
    count(*) FILTER (state = 'missing') AS n_missing
FROM classes GROUP BY ALL
"""


def _build_consecutive_months_sql(condition: str) -> str:
    return f"""
    SELECT point_id, route_id, min(first_day) AS first_month, max(first_day) AS last_month,
        count(*)::INT AS n_months, (count(*) FILTER (month IN (6, 7, 8)))::INT AS n_summer_months
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY point_id ORDER BY n) AS stretch
        FROM ({_ROUTE_POINT_MONTHS}) WHERE {condition})
    GROUP BY point_id, route_id, stretch
    """


SERIES_GAPS = _build_consecutive_months_sql("NOT usable")
ROAD_CLOSURES = _build_consecutive_months_sql("usable AND mdt = 0")


def _build_refetch_sql(source: str, table: str, first_route_year: int) -> str:
    return f"""
    SELECT '{source}' AS source, point_id, year::INT AS year,
        if(max(fetched_at) IS NULL, 'missing', 'provisional') AS reason,
        max(fetched_at) AS last_fetched_at
    FROM (
        SELECT point_id, unnest(range({first_route_year}, 2023)) AS year FROM ({ASSIGNMENTS})
        UNION
        SELECT point_id, unnest(range(2020, 2023)) FROM ({WATCHLIST_MEMBERS})) needs
    LEFT JOIN {table} USING (point_id, year)
    GROUP BY point_id, needs.year
    HAVING last_fetched_at IS NULL OR last_fetched_at < make_date(needs.year + 1, 1, 1)
    """


REFETCH_PLAN = f"""
{_build_refetch_sql('traffic', 'monthly_traffic', 2018)}
UNION ALL
{_build_refetch_sql('index', 'point_indices', 2019)}
"""
