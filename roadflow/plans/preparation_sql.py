"""DuckDB SQL equivalent of the preparation job's output summary."""

from roadflow.plans import (
    catalog_sql,
    comparisons_sql,
    indices_sql,
    seasons_sql,
    series_sql,
)

# (kind, name, query, traffic column) for each output.
OUTPUTS = (
    ("table", "route_geometry", "FROM routes", "NULL"),
    ("table", "route_catalog", catalog_sql.ROUTE_CATALOG, "NULL"),
    ("table", "route_points", catalog_sql.ROUTE_POINTS, "NULL"),
    ("table", "route_monthly_series", series_sql.ROUTE_MONTHLY_SERIES, "mdt"),
    ("table", "route_point_indices", series_sql.ROUTE_POINT_INDICES, "NULL"),
    (
        "table",
        "busiest_point_comparison",
        comparisons_sql.BUSIEST_POINT_COMPARISON,
        "NULL",
    ),
    ("table", "route_index_table", indices_sql.ROUTE_INDEX_TABLE, "NULL"),
    ("table", "network_index_table", indices_sql.NETWORK_INDEX_TABLE, "NULL"),
    ("table", "watchlist_monthly_series", series_sql.WATCHLIST_MONTHLY_SERIES, "mdt"),
    ("table", "watchlist_comparison", comparisons_sql.WATCHLIST_COMPARISON, "NULL"),
    ("export", "season_mdt_extract", seasons_sql.SEASON_MDT_EXTRACT, "MDT"),
    ("export", "route_index_table", indices_sql.ROUTE_INDEX_TABLE, "NULL"),
    ("export", "season_sheet", seasons_sql.SEASON_SHEET, "mdt"),
)

PREPARE_ALL_TABLES = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, '{name}' AS output_name,
        count(*) AS n_rows, sum({traffic_column})::BIGINT AS mdt_sum
    FROM ({query})
    """ for kind, name, query, traffic_column in OUTPUTS)
