"""Views of each stage from raw index records to counter- and route-level volumes and indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from roadflow.analysis import figures, indices
from roadflow.functions import measures, periods
from roadflow.operators.reshape import spread
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources.schemas import TRAFFIC_KEY
from roadflow.sources.tables import YEAR_PARTITION_COLUMNS, save_output


def all_route_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route counter's latest index record for every month, day type and period."""
    study = Study(spark, data_dir, settings)
    raw_indices_df = study.inputs["point_indices"].where(
        col("year").isin(*settings.index_years)
    )
    return figures.get_latest_indices(raw_indices_df, study.assignments)


def saved_monthly_indices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every counter's latest all-day monthly indices, partitioned by year."""
    return save_output(
        Study(spark, data_dir).indices,
        output_dir,
        "monthly_indices",
        YEAR_PARTITION_COLUMNS,
    )


def summer_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every counter's latest all-day indices for the summer months."""
    return Study(spark, data_dir, settings).season_indices


def supplied_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the route counters' summer rows with a non-null source index, as required for ranking."""
    return Study(spark, data_dir, settings).route_indices.where(
        "index_total_p IS NOT NULL"
    )


def rounded_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source index with the rounded value used in exported sheets."""
    rounded_col = measures.round_index("index_total_p").alias("rounded")
    return Study(spark, data_dir).indices.select(
        *TRAFFIC_KEY, "index_total_p", rounded_col
    )


def index_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly index records per counter and year-over-year period."""
    by_period = Study(spark, data_dir).indices.groupBy(
        "point_id", periods.index_period()
    )
    return by_period.agg(count("*").alias("n_months"))


def point_indices_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot source indices to one row per route counter and year, with a column per summer month."""
    pivot_columns = {
        periods.month_name(m): ("index_total_p", m) for m in settings.season_months
    }
    indices_df = Study(spark, data_dir, settings).route_indices
    return spread(indices_df, ["point_id", "year"], "month", pivot_columns)


def point_summer_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route counter's summer volumes, with their ratio and percent change."""
    ratio_col = measures.volume_ratio()
    volumes_df = indices.sum_volumes_by_point_year(
        Study(spark, data_dir, settings).route_indices
    )
    return volumes_df.withColumns(
        {"index_i": ratio_col, "index_p": measures.volume_index()}
    )


def route_month_volumes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the volume totals used to compute each route's monthly index."""
    return indices.sum_volumes_by_route_month(
        Study(spark, data_dir, settings).route_indices
    )


def route_indices_by_id(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route's summer and monthly indices, before route names are joined."""
    indices_df = Study(spark, data_dir, settings).route_indices
    return indices.build_index_table(indices_df, ["route_id"], settings.season_months)
