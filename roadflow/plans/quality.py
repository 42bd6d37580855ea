"""Pre-publication data quality checks for invalid inputs, missing data and anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadflow.analysis import anomalies, completeness, figures, register, validation
from roadflow.operators.execution import run_concurrently
from roadflow.operators.reshape import union_with_source_tag
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import storage
from roadflow.sources.inputs import InputReader
from roadflow.sources.tables import save_output


def input_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the raw rows that violate each rule and write them to ``quarantine/<table>``."""
    inputs = InputReader(spark, data_dir)
    # Map each table to its validator and the reference tables it is checked against.
    validators = {
        "points": (validation.inspect_points, []),
        "route_links": (validation.inspect_route_links, ["routes"]),
        "monthly_traffic": (validation.inspect_traffic, ["points"]),
        "point_indices": (validation.inspect_indices, ["points"]),
        "watchlist": (validation.inspect_watchlist, ["points"]),
    }
    inputs.check([*validators, "routes"])
    quarantine_dir = storage.join(
        storage.resolve_output_dir(spark, output_dir), "quarantine"
    )

    def validate_table(name: str) -> DataFrame:
        validator, reference_tables = validators[name]
        result = validator(inputs[name], *[inputs[table] for table in reference_tables])
        violations = result.offences().select(lit(name).alias("table_name"), "*")
        return result.tally(save_output(violations, quarantine_dir, name))

    violation_counts = run_concurrently(spark, validate_table, validators)
    return union_with_source_tag(dict(zip(validators, violation_counts)), "table_name")


def index_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplied indices inconsistent with their volumes, as sheets show both side by side."""
    latest_indices = figures.get_latest_indices(
        InputReader(spark, data_dir)["point_indices"]
    )
    return anomalies.find_inconsistent_indices(latest_indices)


def traffic_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find outliers per counter and calendar month among records with sufficient coverage."""
    return anomalies.find_outliers(Study(spark, data_dir, settings).usable_traffic)


def index_traffic_mismatch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find months where the supplied index disagrees with the year-over-year traffic change."""
    study = Study(spark, data_dir, settings)
    return anomalies.find_index_traffic_mismatches(study.usable_traffic, study.indices)


def duplicate_series_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find distinct point IDs with identical monthly traffic, which an index would double-count."""
    return anomalies.find_duplicate_series(
        Study(spark, data_dir, settings).usable_history
    )


def register_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate register rows whose name or route conflicts with the retained row."""
    inputs = InputReader(spark, data_dir)
    return register.find_conflicting_listings(inputs["points"], inputs["route_links"])


def label_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find distinct counters that share an area and label in the published tables."""
    study = Study(spark, data_dir, settings)
    route_points = study.route_members.withColumnRenamed("route_name", "area")
    rosters = {"route": route_points, "watchlist": study.watchlist_members}
    return anomalies.find_label_collisions(union_with_source_tag(rosters, "roster"))


def route_data_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count usable, rejected, missing and not-yet-expected months per route and year."""
    study = Study(spark, data_dir, settings)
    spans = study.inputs["point_spans"]
    return completeness.compute_route_completeness(
        study.assignments, spans, study.traffic, settings
    )


def series_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find gaps in each route counter's usable data and count the summer months affected."""
    study = Study(spark, data_dir, settings)
    return completeness.find_gaps(
        study.assignments, study.usable_history, settings.season_months
    )


def road_closures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find road closure periods for each route counter, excluding counter outages."""
    study = Study(spark, data_dir, settings)
    return completeness.find_closures(
        study.assignments, study.usable_history, settings.season_months
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the counters and years that a refresh still needs to fetch."""
    study = Study(spark, data_dir, settings)
    fetches = study.inputs["monthly_traffic"], study.inputs["point_indices"]
    return completeness.find_incomplete_fetches(
        study.assignments, study.watchlist_members, *fetches, settings
    )
