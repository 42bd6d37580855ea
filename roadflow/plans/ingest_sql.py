"""DuckDB SQL equivalents of the ingestion jobs."""

_FIELD_TEXTS = ", ".join(
    f"nullif(nullif(fields[list_position(names, '{name}')], ''), 'NA') AS {name}"
    for name in ("point_id", "year", "month", "mdt", "coverage")
)


def _malformed_predicate(column: str, sql_type: str, pattern: str = "-?[0-9]+") -> str:
    is_parsable = f"regexp_full_match({column}, '{pattern}') AND try_cast({column} AS {sql_type}) IS NOT NULL"
    return f"({column} IS NOT NULL AND NOT ({is_parsable}))"


INGEST_TRAFFIC_EXTRACTS = f"""
WITH split AS (SELECT *, string_split(line_text, ',') AS fields FROM traffic_extracts),
headers AS (SELECT extract_id, fields AS names FROM split WHERE line_no = 1),
texts AS (
    SELECT *, {_FIELD_TEXTS} FROM split LEFT JOIN headers USING (extract_id) WHERE line_no <> 1),
judged AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'field_count'
        WHEN {_malformed_predicate('year', 'INT')} OR {_malformed_predicate('month', 'INT')}
            OR {_malformed_predicate('mdt', 'BIGINT')}
            OR {_malformed_predicate('coverage', 'DOUBLE', '-?[0-9]+([.][0-9]+)?')} THEN 'bad_number'
        WHEN point_id IS NULL OR year IS NULL OR month IS NULL
            OR try_cast(month AS INT) NOT BETWEEN 1 AND 12 THEN 'bad_key'
        ELSE 'ok' END AS status
    FROM texts)
SELECT extract_id, line_no, fetched_at, status,
    if(status = 'ok', point_id, NULL) AS point_id,
    if(status = 'ok', year, NULL)::INT AS year,
    if(status = 'ok', month, NULL)::INT AS month,
    if(status = 'ok', mdt, NULL)::BIGINT AS mdt,
    if(status = 'ok', coverage, NULL)::DOUBLE AS coverage
FROM judged
"""

_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_ENTRY_FIELDS = {
    "month": ("INT", _JSON_INTEGER_TYPES),
    "day_type": ("VARCHAR", "'VARCHAR'"),
    "period": ("VARCHAR", "'VARCHAR'"),
    "index_total": ("DOUBLE", f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"),
    "index_total_p": ("DOUBLE", f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"),
    "base_volume": ("BIGINT", _JSON_INTEGER_TYPES),
    "calculation_volume": ("BIGINT", _JSON_INTEGER_TYPES),
}
_WELL_TYPED = " AND ".join(
    f"coalesce(json_type(entry, '{name}'), 'NULL') IN ('NULL', {json_types})"
    for name, (_, json_types) in _ENTRY_FIELDS.items()
)
_ENTRY_VALUES = ", ".join(
    f"try_cast(entry ->> '{name}' AS {sql_type}) AS {name}"
    for name, (sql_type, _) in _ENTRY_FIELDS.items()
)

INGEST_INDEX_RESPONSES = f"""
WITH bodies AS (
    SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON -> 'indices' AS indices
    FROM index_responses),
lists AS (SELECT *, if(json_type(indices) = 'ARRAY', indices -> '$[*]', NULL) AS list FROM bodies),
entries AS (
    SELECT response_id, entry_no, {_ENTRY_VALUES}, {_WELL_TYPED} AS well_typed
    FROM (SELECT *, unnest(list) AS entry, generate_subscripts(list, 1)::INT entry_no FROM lists)),
judged AS (
    SELECT *, CASE
        WHEN list IS NULL OR response_id IN (
            SELECT response_id FROM entries
            WHERE (well_typed AND month BETWEEN 1 AND 12) IS NOT TRUE) THEN 'rejected'
        WHEN len(list) = 0 THEN 'empty'
        ELSE 'ok' END AS status
    FROM lists)
SELECT j.response_id, coalesce(entry_no, 0) AS entry_no, status, point_id, year, fetched_at,
    {", ".join(_ENTRY_FIELDS)}
FROM judged j LEFT JOIN entries e ON e.response_id = j.response_id AND status = 'ok'
"""

LOAD_POINT_REGISTER = "SELECT * FROM points LEFT JOIN point_spans USING (point_id)"

INGEST_ROUTE_NETWORK = """
SELECT route_id, routes.route_id IS NOT NULL AS in_routes, route_name,
    octet_length(routes.geometry) AS geometry_bytes, sha256(routes.geometry) AS geometry_sha256,
    coalesce(n_link_rows, 0) AS n_link_rows, coalesce(n_links, 0) AS n_links
FROM routes FULL JOIN (
    SELECT route_id, count(*) AS n_link_rows, count(DISTINCT link_id) AS n_links
    FROM route_links GROUP BY route_id) USING (route_id)
"""
