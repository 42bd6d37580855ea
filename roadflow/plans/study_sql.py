"""Shared DuckDB SQL fragments for each query's expected result under default settings.

The ``*_sql`` modules are independent reference implementations that tests compare against. They
read the raw tables by name and favor simplicity over scalability.
"""


def round_half_even(expr: str, decimals: int) -> str:
    """Return SQL that rounds a double half to even, based on its decimal string representation."""
    scaled = f"(({expr})::VARCHAR::DECIMAL(36, 20) * {10 ** decimals})"
    rounded = f"if({scaled} - floor({scaled}) = 0.5, 2 * round({scaled} * 0.5), round({scaled}))"
    return f"if(abs({expr}) < 1e15, {rounded}::DOUBLE / {10 ** decimals}, {expr})"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def total(volume_col: str, predicate: str = "true") -> str:
    """Return SQL that sums a volume column, defaulting to 0 if it has no values."""
    return f"coalesce(sum({volume_col}) FILTER ({predicate}), 0)::BIGINT"


def volume_ratio_sql(predicate: str = "true") -> str:
    """Return SQL for the year-over-year ratio of total volumes."""
    return f"({total('calculation_volume', predicate)} / nullif({total('base_volume', predicate)}, 0))"


def index(predicate: str = "true") -> str:
    """Return SQL for the volume-weighted percent change."""
    base = total("base_volume", predicate)
    return f"(100 * ({total('calculation_volume', predicate)}::HUGEINT - {base}) / nullif({base}, 0))"


def format_index_sql(expr: str) -> str:
    """Return SQL that formats an index to one decimal place."""
    return f"(if(signbit({expr}), '-', '') || printf('%.1f', {round_half_even(f'abs({expr})', 1)}))"


def format_mdt_sql(expr: str) -> str:
    """Return SQL that formats traffic with a space as the thousands separator."""
    return f"replace(format('{{:,}}', {expr}), ',', ' ')"


MONTH_NAMES = """['januar', 'februar', 'mars', 'april', 'mai', 'juni',
    'juli', 'august', 'september', 'oktober', 'november', 'desember']"""
INDEX_PERIOD = "(year - 1) || ' - ' || year"
VOLUME_SUMS = f"{total('base_volume')} AS base_volume, {total('calculation_volume')} calculation_volume"

# A word consists of letters, combining marks and digits; apostrophes and periods are allowed between letters.
TITLE_CASED_NAME = r"""array_to_string(list_transform(
    regexp_extract_all(name, '(?s)(?:\p{L}[''.]\p{L}|[\p{L}\p{M}\p{N}])+|.'),
    lambda word: upper(word[1]) || lower(word[2:])), '')"""
ROAD = """nullif(upper(regexp_extract(road_reference, '^([A-Za-z])([A-Za-z]*[0-9]+)', 1))
    || lower(regexp_extract(road_reference, '^([A-Za-z])([A-Za-z]*[0-9]+)', 2)), '')"""
NAME_ON_ROUTE = """replace(replace(replace(replace(
    name, 'E10 ', ''), ' (Fv27)', ''), ' (Fv51)', ''), 'Fv82 ', '')"""
NAME_ON_WATCHLIST = "replace(name, ' E69', '')"

DEDUPLICATED_POINTS = """
SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY source_order) = 1
"""

REGISTER = f"SELECT * REPLACE ({TITLE_CASED_NAME} AS name), {ROAD} AS road FROM ({DEDUPLICATED_POINTS})"

ALL_POINTS = f"""
SELECT *, coalesce(link_id IN (SELECT link_id FROM route_links), false) AS on_route
FROM ({DEDUPLICATED_POINTS})
"""

ROUTE_MEMBERS = f"""
SELECT * REPLACE ({NAME_ON_ROUTE} AS name),
    coalesce(road, 'NA') || ' ' || coalesce({NAME_ON_ROUTE}, 'NA') AS point_label
FROM ({REGISTER}) JOIN route_links USING (link_id)
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY link_order) = 1
"""

ASSIGNMENTS = f"SELECT point_id, route_id FROM ({ROUTE_MEMBERS})"

WATCHLIST_MEMBERS = f"""
SELECT point_id,
    coalesce(road, 'NA') || ' ' || coalesce({NAME_ON_WATCHLIST}, 'NA') AS point_label, area
FROM ({REGISTER}) JOIN watchlist USING (point_id)
"""


def latest_traffic_sql(predicate: str = "true") -> str:
    """Return SQL that filters monthly traffic by ``predicate``, then keeps the latest record per key."""
    return f"""
    SELECT * REPLACE ({nan_to_null('coverage')} AS coverage) FROM monthly_traffic WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY point_id, year, month ORDER BY fetched_at DESC) = 1
    """


def latest_indices_sql(predicate: str = "true") -> str:
    """Return SQL that filters indices by ``predicate``, then keeps the latest record per key."""
    return f"""
    SELECT * REPLACE (
        {nan_to_null('index_total')} AS index_total, {nan_to_null('index_total_p')} AS index_total_p)
    FROM point_indices WHERE {predicate}
    QUALIFY row_number() OVER (
        PARTITION BY point_id, year, month, day_type, period ORDER BY fetched_at DESC) = 1
    """


TRAFFIC = latest_traffic_sql()
COVERED_TRAFFIC = f"SELECT * FROM ({TRAFFIC}) WHERE coverage > 50"
USABLE_TRAFFIC = f"SELECT * FROM ({COVERED_TRAFFIC}) WHERE mdt IS NOT NULL"

ALL_DAY_MONTHLY_FILTER = "day_type = 'ALL' AND period = 'month'"
SUMMER_INDEX_FILTER = "year BETWEEN 2019 AND 2022 AND month BETWEEN 6 AND 8"
MONTHLY_INDICES = f"SELECT * EXCLUDE (day_type, period) FROM ({latest_indices_sql(ALL_DAY_MONTHLY_FILTER)})"
SEASON_INDICES = f"SELECT * FROM ({MONTHLY_INDICES}) WHERE {SUMMER_INDEX_FILTER}"

ROUTE_INDICES = f"""
SELECT * EXCLUDE (fetched_at) FROM ({SEASON_INDICES}) JOIN ({ASSIGNMENTS}) USING (point_id)
"""


def _series_sql(points_query: str, first_year: int) -> str:
    return f"""
    WITH roster AS ({points_query}),
    passing AS (
        SELECT point_id, year, month, mdt FROM ({COVERED_TRAFFIC}) SEMI JOIN roster USING (point_id)
        WHERE year BETWEEN {first_year} AND 2022 AND month BETWEEN 1 AND 12),
    years AS (SELECT *, unnest((SELECT coalesce(list(DISTINCT year), [NULL]) FROM passing)) AS year
        FROM roster),
    grid AS (SELECT *, unnest((SELECT coalesce(list(DISTINCT month), [NULL]) FROM passing)) AS month
        FROM years)
    SELECT * FROM grid LEFT JOIN passing USING (point_id, year, month)
    """


def _panel_sql(series_query: str) -> str:
    return f"""
    SELECT *, index_total_p AS index
    FROM ({series_query}) LEFT JOIN ({SEASON_INDICES}) USING (point_id, year, month)
    """


ROUTE_SERIES = _series_sql(f"SELECT *, route_name AS area FROM ({ROUTE_MEMBERS})", 2018)
WATCHLIST_SERIES = _series_sql(WATCHLIST_MEMBERS, 2020)
ROUTE_PANEL = _panel_sql(ROUTE_SERIES)
WATCHLIST_PANEL = _panel_sql(WATCHLIST_SERIES)
