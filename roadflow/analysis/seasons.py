"""Per-point summer aggregates and the sheets exported from them for journalists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    struct,
    transform,
)

from roadflow.functions.measures import (
    round_index,
    round_mdt,
    strict_mean,
    volume_index,
    volume_sums,
)
from roadflow.functions.periods import month_label, season_name
from roadflow.operators.ordering import ascending, with_position
from roadflow.operators.ranking import top_per_group
from roadflow.operators.reshape import union_by_name

# Labels for the two groups of points in the season sheet.
ROUTE_AREA_TYPE = "Nasjonal turistveg"
WATCHLIST_AREA_TYPE = "Annen ferieveg"

SHEET_COLUMNS = ("area", "point_id", "point_label", "months", "mdt", "index")

_POINT_KEY_COLUMNS = ("area", "point_id", "point_label")


def summarize(panel: DataFrame) -> DataFrame:
    """Aggregate one summer's panel to one row per point.

    The result has ``mean_mdt`` (null if any month is null), ``n_months`` with an index and both
    volume sums. Monthly values are collected in ``monthly`` to avoid rereading the panel.
    """
    return panel.groupBy(*_POINT_KEY_COLUMNS).agg(
        strict_mean("mdt").alias("mean_mdt"),
        count("index").alias("n_months"),
        *volume_sums(),
        collect_list(struct("month", "mdt", "index")).alias("monthly"),
    )


def complete(summaries: DataFrame, months: Sequence[int]) -> DataFrame:
    """Filter to points with an index in every month of the season, regardless of traffic."""
    return summaries.where(col("n_months") == len(months))


def busiest(summaries: DataFrame, months: Sequence[int]) -> DataFrame:
    """Return the :func:`complete` points with the highest mean traffic in each area."""
    return top_per_group(complete(summaries, months), ["area"], "mean_mdt")


def build_month_rows(summaries: DataFrame) -> DataFrame:
    """Build one sheet row per point and month, with ``month`` and the index from the source."""
    return summaries.select(*_POINT_KEY_COLUMNS, inline(_month_cells()))


def build_total_rows(summaries: DataFrame, months: Sequence[int]) -> DataFrame:
    """Build one season total row per point, recomputing the index from the volumes."""
    return summaries.select(*_POINT_KEY_COLUMNS, *_total_cells(months))


def build_month_and_total_rows(
    summaries: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Build the monthly and season total rows in one pass. Total rows have a null ``month``."""
    total = struct(*_total_cells(months), lit(None).cast("int").alias("month"))
    return summaries.select(
        *_POINT_KEY_COLUMNS, inline(concat(_month_cells(), array(total)))
    )


def _month_cells() -> Column:
    return transform(
        "monthly",
        lambda record: struct(
            month_label(record["month"], short=True).alias("months"),
            record["mdt"].alias("mdt"),
            round_index(record["index"]).alias("index"),
            record["month"].alias("month"),
        ),
    )


def _total_cells(months: Sequence[int]) -> list[Column]:
    return [
        lit(season_name(months, short=True)).alias("months"),
        round_mdt("mean_mdt").alias("mdt"),
        round_index(volume_index()).alias("index"),
    ]


def build_sheet(
    route_summaries: DataFrame, watchlist_summaries: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Build the numbered sheet: route points, then watchlist points, each with totals last."""
    groups = {
        ROUTE_AREA_TYPE: route_summaries,
        WATCHLIST_AREA_TYPE: watchlist_summaries,
    }
    combined = union_by_name(
        [
            build_month_and_total_rows(summaries, months).withColumns(
                {"group": lit(i), "area_type": lit(area_type)}
            )
            for i, (area_type, summaries) in enumerate(groups.items())
        ]
    )
    is_total = col("month").isNull()
    numbered = with_position(combined, ["group", is_total, "area", "point_id", "month"])
    return numbered.select("position", "area_type", *SHEET_COLUMNS)


def format_sheet_export(numbered_sheet: DataFrame) -> DataFrame:
    """Drop row numbers and IDs from the :func:`build_sheet` output, preserving row order."""
    return numbered_sheet.drop("position", "point_id")


def format_traffic_extract(series: DataFrame) -> DataFrame:
    """Sort the route series by route and apply the export headers used for journalists."""
    sort_columns = ["area", "point_label", "point_id", "year", "month"]
    return series.orderBy(*ascending(sort_columns)).select(
        col("area").alias("Turistveg"),
        col("point_label").alias("Veg_og_punkt"),
        col("year").alias("Ar"),
        month_label(col("month"), short=True).alias("Maned"),
        col("mdt").alias("MDT"),
    )
