"""Build the report's tables and chart data from the prepared tables.

The report has one section per route in the catalog. Rows are joined to sections on route name, so
routes that share a name get the same rows and a route with a null name gets none.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, struct

from roadflow.analysis.indices import index_columns
from roadflow.functions.formats import (
    format_index,
    format_length,
    format_mdt,
    metres_to_kilometres,
)
from roadflow.functions.measures import nan_to_null
from roadflow.functions.periods import Calendar, date_stamp, month_name, season_name
from roadflow.operators.joins import salted_lookup_join
from roadflow.operators.ordering import with_position

# Caption and header text for the published report.
INDEX_CAPTION = "Endring i trafikkmengde (%) på Nasjonal turistveg "
PERIOD_HEADER = "Periode"
NAME_HEADER = "Navn"
ROUTE_HEADER = "Nasjonal turistveg"
AREA_HEADER = "Område"
LABEL_HEADER = "Veg, sted"
MDT_HEADER = "MDT {month} {year}"
CHANGE_HEADER = "Endring {previous}-{year} (%)"
OVERVIEW_HEADERS = {
    "route_name": ROUTE_HEADER,
    "counties": "Fylker",
    "roads": "Veger",
    "length_text": "Lengde (km)",
    "n_points": "Antall trafikkregistreringspunkt",
}


@dataclass(frozen=True)
class ReportTable:
    """A formatted table ordered by ``position``, with a header for each displayed column."""

    rows: DataFrame
    headers: dict[str, str]

    def as_printed(self) -> DataFrame:
        """Select the displayed columns and rename them to their headers."""
        return self.rows.select(*self.headers).toDF(*self.headers.values())


def summary(routes: DataFrame, report_date: date | None = None) -> DataFrame:
    """Return one row with the route count and the report date, which defaults to today."""
    date_col = lit((report_date or date.today()).isoformat()).cast("date")
    return routes.agg(
        count("*").alias("n_routes"), date_stamp(date_col).alias("updated")
    )


def build_overview_table(route_points: DataFrame) -> ReportTable:
    """Build the overview of each monitored route's counties, roads, length and point count."""
    sort_columns = ["route_name", "counties", "roads", "length_m", "n_points"]
    routes = (
        route_points.withColumn("length_m", nan_to_null("length_m"))
        .select(*sort_columns)
        .distinct()
    )
    length_km = metres_to_kilometres(col("length_m"))
    overview = with_position(routes, sort_columns).select(
        "position",
        "route_name",
        "counties",
        "roads",
        length_km.alias("length_km"),
        format_length(length_km).alias("length_text"),
        "n_points",
    )
    return ReportTable(overview, OVERVIEW_HEADERS)


def assign_to_sections(
    df: DataFrame,
    catalog: DataFrame,
    position: int | None = None,
    salt_column: str = "point_id",
) -> DataFrame:
    """Add the ``position`` of each matching section, optionally filtering to one section.

    Many routes may share a name, so the join is salted on ``salt_column`` to reduce skew.
    """
    sections = catalog.select("position", "route_name").where("route_name IS NOT NULL")
    if position is not None:
        sections = sections.where(col("position") == position)
    return salted_lookup_join(
        df.where("route_name IS NOT NULL"), sections, ["route_name"], salt_column
    )


def get_month_axis_limits(series: DataFrame) -> DataFrame:
    """Return one row with the first and last month of a saved series."""
    return series.agg(F.min("month_date"), F.max("month_date")).toDF(
        "min_month", "max_month"
    )


def build_bar_chart(series: DataFrame) -> DataFrame:
    """Add the month axis limits to each row of a saved series and make ``year`` categorical."""
    axis_limits = get_month_axis_limits(series).select(struct("*")).scalar()
    bars = series.withColumns({"year": col("year").cast("string"), "axis": axis_limits})
    return bars.select(*series.columns, "axis.*")


def build_route_bar_charts(
    series: DataFrame, catalog: DataFrame, position: int | None = None
) -> DataFrame:
    """Return :func:`build_bar_chart` data per section, with a month axis shared by all routes."""
    return assign_to_sections(build_bar_chart(series), catalog, position).select(
        "position",
        "point_id",
        "point_label",
        "year",
        "month_date",
        "mdt",
        "min_month",
        "max_month",
    )


def build_route_line_charts(
    series: DataFrame, catalog: DataFrame, position: int | None = None
) -> DataFrame:
    """Return each section's months with a non-null ``mdt``, with ``year`` as a category."""
    return assign_to_sections(
        series.where("mdt IS NOT NULL"), catalog, position
    ).select(
        "position",
        "point_id",
        "point_label",
        col("year").cast("string"),
        "month_date",
        "mdt",
    )


def build_section_index_tables(
    route_indices: DataFrame,
    catalog: DataFrame,
    months: Sequence[int],
    position: int | None = None,
) -> DataFrame:
    """Return the formatted route index rows and caption for each section."""
    caption = concat(lit(INDEX_CAPTION), "route_name", lit("."))
    return assign_to_sections(route_indices, catalog, position, "route_id").select(
        "position",
        "route_id",
        "index_period",
        caption.alias("caption"),
        *[format_index(name).alias(name) for name in index_columns(months)],
    )


def format_route_indices(
    route_indices: DataFrame, months: Sequence[int]
) -> ReportTable:
    """Format the route index table, ordered by route name and period."""
    numbered = with_position(route_indices, ["route_name", "route_id", "index_period"])
    return _format_indices(numbered, {"route_name": NAME_HEADER}, months)


def format_network_indices(
    network_indices: DataFrame, months: Sequence[int]
) -> ReportTable:
    """Format the index table for all routes combined, ordered by period."""
    return _format_indices(with_position(network_indices, ["index_period"]), {}, months)


def _format_indices(
    numbered: DataFrame, name_headers: dict[str, str], months: Sequence[int]
) -> ReportTable:
    measures = index_columns(months)
    headers = {
        **name_headers,
        "index_period": PERIOD_HEADER,
        **{name: name for name in measures},
    }
    headers["summer"] = season_name(months)
    formatted = numbered.withColumns({name: format_index(name) for name in measures})
    return ReportTable(formatted.select("position", *headers), headers)


def format_comparison(
    comparison: DataFrame, area_header: str, calendar: Calendar
) -> ReportTable:
    """Format a year-over-year comparison of route or watchlist points, ordered by area."""
    (month,) = calendar.months
    by_area = comparison.withColumnRenamed("route_name", "area")
    label_headers = {"area": area_header, "point_label": LABEL_HEADER}
    headers = {
        name: label_headers[name] for name in by_area.columns if name in label_headers
    }
    format_exprs = {}
    for year in calendar.years:
        mdt_column = f"mdt_{year}"
        index_column = f"index_{year}"
        headers[mdt_column] = MDT_HEADER.format(month=month_name(month), year=year)
        headers[index_column] = CHANGE_HEADER.format(previous=year - 1, year=year)
        format_exprs |= {
            mdt_column: format_mdt(mdt_column),
            index_column: format_index(index_column),
        }
    formatted = with_position(by_area, ["area", "point_id"]).withColumns(format_exprs)
    return ReportTable(formatted.select("position", *headers), headers)


def build_outline(
    catalog: DataFrame, bar_charts: DataFrame, section_indices: DataFrame
) -> DataFrame:
    """Count the chart panels, bars and index rows in each section."""
    chart_counts = bar_charts.groupBy("position").agg(
        count_distinct("point_label").alias("n_panels"), count("mdt").alias("n_bars")
    )
    index_counts = section_indices.groupBy("position").agg(
        count("*").alias("n_index_rows")
    )
    return (
        catalog.join(chart_counts, "position", "left")
        .join(index_counts, "position", "left")
        .fillna(0, ["n_panels", "n_bars", "n_index_rows"])
    )
