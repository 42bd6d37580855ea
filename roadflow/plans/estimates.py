"""Summary statistics, approximate aggregations and model-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import indices, statistics
from roadflow.models import clusters, forecast, gap_filling, intervals, profiles, scores
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources.inputs import InputReader
from roadflow.sources.tables import save_output


def summer_daily_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each counter's average daily traffic in summer with its annual average."""
    usable_df = Study(spark, data_dir, settings).usable_traffic
    return statistics.compute_summer_daily_traffic(usable_df, settings.season_months)


def approx_mdt_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate traffic quantiles per month for on-route and off-route counters."""
    study = Study(spark, data_dir, settings)
    return statistics.compute_traffic_quantiles(study.usable_traffic, study.all_points)


def approx_reporting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct counters ever reported an index, by month, by year and overall."""
    return statistics.estimate_reporting_point_counts(
        InputReader(spark, data_dir)["point_indices"]
    )


def route_index_interval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the summer index's 95% confidence interval for well-monitored routes and the network."""
    volumes_df = indices.sum_volumes_by_point_year(
        Study(spark, data_dir, settings).route_indices
    )
    return intervals.index_intervals(volumes_df)


def series_gap_estimates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each route counter's monthly traffic, including gaps, from the rest of its route."""
    study = Study(spark, data_dir, settings)
    return gap_filling.estimate_months(study.usable_history, study.assignments)


def summer_mdt_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each route counter's summer traffic from earlier months, alongside the actuals."""
    study = Study(spark, data_dir, settings)
    return forecast.forecast_season(
        study.usable_history, study.assignments, settings.report_season
    )


def seasonal_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster counters by seasonal traffic profile and save each cluster's mean profile."""
    study = Study(spark, data_dir, settings)
    points_df = study.register.select("point_id")
    profiles_df = profiles.seasonal_profiles(study.usable_history, points_df)
    clustering = clusters.cluster_profiles(profiles_df, settings.season_months)
    save_output(clustering.clusters, output_dir, "cluster_profiles")
    return clustering.members


def holiday_road_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each counter's similarity to route counters to identify watchlist candidates."""
    study = Study(spark, data_dir, settings)
    points_df = study.all_points.select("point_id", "on_route")
    profiles_df = profiles.seasonal_profiles(study.usable_history, points_df)
    return scores.holiday_scores(profiles_df)
