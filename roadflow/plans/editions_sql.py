"""DuckDB reference SQL for the results of the yearly update and fetch history pruning."""

import re

from roadflow.plans import ingest_sql, maintenance_sql, preparation_sql, report_sql

_INDEX_COLUMNS = {
    "route_point_indices": "index_total_p",
    "busiest_point_comparison": "index_2022",
    "watchlist_comparison": "index_2022",
    "route_index_table": "summer",
    "network_index_table": "summer",
    "season_sheet": "index",
    "point_indices": "index_total_p",
}

_BAD_LINES = f"FROM ({ingest_sql.INGEST_TRAFFIC_EXTRACTS}) WHERE status <> 'ok'"
_REJECTED_RESPONSES = (
    f"FROM ({ingest_sql.INGEST_INDEX_RESPONSES}) WHERE status = 'rejected'"
)
_OUTPUTS = (
    *preparation_sql.OUTPUTS,
    ("report", "report_summary", report_sql.REPORT_SUMMARY, "NULL"),
    ("report", "route_overview", report_sql.ROUTE_OVERVIEW, "NULL"),
    ("report", "route_seasonal_profile", report_sql.ROUTE_SEASONAL_PROFILE, "mdt"),
    ("report", "route_index_slice", report_sql.ROUTE_INDEX_SLICE, "NULL"),
    ("report", "publication_index_tables", report_sql.PUBLICATION_INDEX_TABLES, "NULL"),
    ("report", "publication_point_tables", report_sql.PUBLICATION_POINT_TABLES, "NULL"),
    (
        "report",
        "watchlist_seasonal_profile",
        report_sql.WATCHLIST_SEASONAL_PROFILE,
        "mdt",
    ),
    ("merged", "monthly_traffic", "FROM monthly_traffic", "mdt"),
    ("merged", "point_indices", "FROM point_indices", "NULL"),
    ("quarantine", "traffic_extracts", _BAD_LINES, "NULL"),
    ("quarantine", "index_responses", _REJECTED_RESPONSES, "NULL"),
)

_TOTALS = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, '{name}' AS output_name, count(*) AS n_rows,
        sum({traffic_expr})::BIGINT AS mdt_sum,
        sum({_INDEX_COLUMNS.get(name, 'NULL')})::DOUBLE AS index_sum
    FROM ({query})
    """ for kind, name, query, traffic_expr in _OUTPUTS)
# Shift the years by one: the other queries target the 2022 edition, which compares 2021 with 2022.
_NEXT_YEAR_TOTALS = re.sub(
    r"(?<!\d)202[12](?!\d)", lambda match: str(int(match[0]) + 1), _TOTALS
)

PUBLISH_NEXT_EDITION = f"""
WITH merged_traffic AS MATERIALIZED ({maintenance_sql.MONTHLY_TRAFFIC_UPSERT}),
merged_indices AS MATERIALIZED ({maintenance_sql.POINT_INDEX_UPSERT})
FROM (
    WITH monthly_traffic AS (SELECT * EXCLUDE (action) FROM merged_traffic),
    point_indices AS (SELECT * EXCLUDE (refreshed) FROM merged_indices)
    {_NEXT_YEAR_TOTALS})
"""


def _build_prune_sql(source: str, table: str, key_cols: str, measure: str) -> str:
    latest_before_cut_offs = ", ".join(
        f"max(fetched_at) FILTER (fetched_at < TIMESTAMP '{year}-10-01') OVER figure"
        for year in (2020, 2021, 2022)
    )
    return f"""
    SELECT '{source}' AS source, point_id, year, count(*) AS n_before,
        count(*) FILTER (kept) AS n_kept, min(fetched_at) FILTER (kept) AS oldest_kept,
        coalesce(sum({measure}) FILTER (kept), 0)::BIGINT AS kept_sum
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {key_cols}, fetched_at) = 1
            AND fetched_at IN (max(fetched_at) OVER figure, {latest_before_cut_offs}) AS kept
        FROM {table} WINDOW figure AS (PARTITION BY {key_cols}))
    GROUP BY point_id, year
    """


_MONTH_KEYS = "point_id, year, month"
PRUNE_FETCH_HISTORY = " UNION ALL ".join(
    [
        _build_prune_sql("traffic", "monthly_traffic", _MONTH_KEYS, "mdt"),
        _build_prune_sql(
            "index",
            "point_indices",
            f"{_MONTH_KEYS}, day_type, period",
            "calculation_volume",
        ),
    ]
)
