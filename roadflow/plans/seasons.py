"""Summer aggregates for the busiest route counters and the watchlist, plus press exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.analysis import seasons
from roadflow.operators.execution import run_concurrently
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources.text_files import export_output, read_csv


def busiest_point_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route's busiest summer counter, among those with an index in every summer month."""
    busiest_df = _busiest_summers(Study(spark, data_dir, settings))
    return busiest_df.select(
        col("area").alias("route_name"), "point_id", "mean_mdt", "n_months"
    )


def busiest_season_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return traffic and the source index per summer month for each route's busiest counter."""
    return seasons.build_month_rows(
        _busiest_summers(Study(spark, data_dir, settings))
    ).drop("month")


def busiest_season_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return mean summer traffic and volume-weighted change for each route's busiest counter."""
    busiest_df = _busiest_summers(Study(spark, data_dir, settings))
    return seasons.build_total_rows(busiest_df, settings.season_months)


def watchlist_season_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return traffic and the source index per summer month for each watchlist counter."""
    return seasons.build_month_rows(
        _watchlist_summers(Study(spark, data_dir, settings))
    ).drop("month")


def watchlist_season_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return mean summer traffic and volume-weighted change for each watchlist counter."""
    summary_df = _watchlist_summers(Study(spark, data_dir, settings))
    return seasons.build_total_rows(summary_df, settings.season_months)


def season_sheet(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export summer results for each route's busiest counter and the watchlist as one sheet."""
    study = Study(spark, data_dir, settings)
    summary_builders = [_busiest_summers, _watchlist_summers]
    busiest_df, watchlist_df = run_concurrently(
        spark, lambda build: build(study), summary_builders
    )
    sheet_df = seasons.build_sheet(busiest_df, watchlist_df, settings.season_months)
    export_output(seasons.format_sheet_export(sheet_df), output_dir, "season_sheet")
    return sheet_df


def season_mdt_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each route counter's traffic for the last two summers to CSV and read it back."""
    series_df = Study(spark, data_dir, settings).route_roster.series(
        settings.compared_seasons
    )
    extract_df = seasons.format_traffic_extract(series_df)
    return read_csv(
        spark,
        export_output(extract_df, output_dir, "season_mdt_extract"),
        extract_df.schema,
    )


def _busiest_summers(study: Study) -> DataFrame:
    summary_df = seasons.summarize(
        study.route_roster.panel(study.settings.report_season)
    )
    return seasons.busiest(summary_df, study.settings.season_months)


def _watchlist_summers(study: Study) -> DataFrame:
    return seasons.summarize(study.watchlist_roster.panel(study.settings.report_season))
