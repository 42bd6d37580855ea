"""DuckDB SQL equivalents of the maintenance jobs."""

from roadflow.plans.ingest_sql import INGEST_INDEX_RESPONSES, INGEST_TRAFFIC_EXTRACTS
from roadflow.plans.study_sql import (
    ALL_DAY_MONTHLY_FILTER,
    ASSIGNMENTS,
    SUMMER_INDEX_FILTER,
    ROUTE_INDICES,
    TRAFFIC,
    index,
    latest_indices_sql,
    latest_traffic_sql,
    nan_to_null,
)

_PUBLISHED_FILTER = "fetched_at < TIMESTAMP '2022-10-01'"

MONTHLY_TRAFFIC_UPSERT = f"""
SELECT point_id, year, month, mdt, coverage, fetched_at, CASE
    WHEN was_stored THEN 'kept'
    WHEN bool_or(was_stored) OVER (PARTITION BY point_id, year, month) THEN 'updated'
    ELSE 'inserted' END AS action
FROM (
    SELECT *, true AS was_stored FROM ({TRAFFIC})
    UNION ALL BY NAME
    SELECT *, false AS was_stored FROM ({INGEST_TRAFFIC_EXTRACTS}) WHERE status = 'ok')
QUALIFY row_number() OVER (
    PARTITION BY point_id, year, month
    ORDER BY fetched_at DESC, was_stored DESC, extract_id DESC, line_no DESC) = 1
"""

POINT_INDEX_UPSERT = f"""
WITH held AS ({latest_indices_sql()}),
answers AS (SELECT * FROM ({INGEST_INDEX_RESPONSES}) WHERE status <> 'rejected'),
newest AS (
    SELECT * FROM answers QUALIFY rank() OVER (
        PARTITION BY point_id, year ORDER BY fetched_at DESC, response_id DESC) = 1),
applied AS (
    SELECT * FROM newest n WHERE NOT EXISTS (
        FROM held h
        WHERE h.point_id = n.point_id AND h.year = n.year AND h.fetched_at >= n.fetched_at))
SELECT *, false AS refreshed FROM held ANTI JOIN applied USING (point_id, year)
UNION ALL BY NAME
SELECT * EXCLUDE (response_id, entry_no, status), true AS refreshed FROM applied WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY point_id, year, month, day_type, period ORDER BY entry_no DESC) = 1
"""

REFRESH_ONE_YEAR = f"""
SELECT point_id, year, month, route_id, mdt, fetched_at
FROM ({latest_traffic_sql(f'year = 2022 OR {_PUBLISHED_FILTER}')}) JOIN ({ASSIGNMENTS}) USING (point_id)
WHERE year BETWEEN 2018 AND 2022 AND coverage > 50
"""

ROUTE_INDEX_REVISIONS = f"""
WITH published AS (
    SELECT * FROM ({latest_indices_sql(f'{ALL_DAY_MONTHLY_FILTER} AND {SUMMER_INDEX_FILTER} AND {_PUBLISHED_FILTER}')})
    JOIN ({ASSIGNMENTS}) USING (point_id)),
latest AS ({ROUTE_INDICES}),
moved AS (
    SELECT c.route_id, year, count(*) FILTER (p.route_id IS NULL) AS n_new,
        count(p.route_id) FILTER (p.base_volume IS DISTINCT FROM c.base_volume
            OR p.calculation_volume IS DISTINCT FROM c.calculation_volume) AS n_revised
    FROM latest c LEFT JOIN published p USING (point_id, year, month) GROUP BY ALL)
SELECT route_id, year, summer_published, summer_current, n_new, n_revised
FROM moved
NATURAL JOIN (SELECT route_id, year, {index()} AS summer_current FROM latest GROUP BY ALL)
NATURAL LEFT JOIN (SELECT route_id, year, {index()} AS summer_published FROM published GROUP BY ALL)
"""

TRAFFIC_REVISION_HISTORY = f"""
WITH fetches AS (
    SELECT DISTINCT * REPLACE ({nan_to_null('coverage')} AS coverage) FROM monthly_traffic),
marked AS (
    SELECT *, row_number() OVER w = 1 OR mdt IS DISTINCT FROM lag(mdt) OVER w
        OR coverage IS DISTINCT FROM lag(coverage) OVER w AS opens
    FROM fetches WINDOW w AS (PARTITION BY point_id, year, month ORDER BY fetched_at)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY point_id, year, month ORDER BY fetched_at)::BIGINT AS version_no
    FROM marked)
SELECT point_id, year, month, version_no, mdt, coverage, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY point_id, year, month ORDER BY version_no) AS valid_to,
    count(*) AS n_fetches
FROM numbered GROUP BY point_id, year, month, version_no, mdt, coverage
"""
