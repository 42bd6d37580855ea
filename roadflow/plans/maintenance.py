"""Incremental updates to stored tables for late-arriving and corrected data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.analysis import figures, indices
from roadflow.functions.measures import nan_to_null
from roadflow.operators.versions import version_history
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import merging, storage
from roadflow.sources.inputs import InputReader
from roadflow.sources.keyed_table import ACTION, KEPT, KeyedTable
from roadflow.sources.schemas import TRAFFIC_KEY
from roadflow.sources.tables import (
    YEAR_PARTITION_COLUMNS,
    overwrite_year_partition,
    save_if_absent,
    save_output,
)


def monthly_traffic_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed extracts into the traffic table and return it with each row's ``action``.

    If the table does not exist in ``output_dir``, it is initialized from the latest raw fetches.
    """
    inputs = InputReader(spark, data_dir)
    table = merging.get_traffic_table(
        spark, storage.resolve_output_dir(spark, output_dir)
    )
    if not table.exists():
        table.start_with(
            figures.get_latest_traffic(inputs["monthly_traffic"], in_bulk=True)
        )
    return table.read_with_action(
        merging.merge_extracts(table, inputs["traffic_extracts"])
    )


def point_index_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge landed responses into the index table and return it with a ``refreshed`` flag.

    If the table does not exist in ``output_dir``, it is initialized from the latest raw fetches.
    """
    inputs = InputReader(spark, data_dir)
    table = merging.get_index_table(
        spark, storage.resolve_output_dir(spark, output_dir)
    )
    if not table.exists():
        table.start_with(figures.get_latest_indices(inputs["point_indices"]))
    merged = table.read_with_action(
        merging.merge_responses(table, inputs["index_responses"])
    )
    return merged.withColumn("refreshed", col(ACTION) != KEPT).drop(ACTION)


def refresh_one_year(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    published_at: datetime | None = None,
) -> DataFrame:
    """Overwrite only the report year's partition of the route traffic table.

    If the table does not exist in ``output_dir``, it is first built as of ``published_at``,
    which defaults to the edition's publication cutoff.
    """
    study = Study(spark, data_dir, settings)
    path = storage.join(storage.resolve_output_dir(spark, output_dir), "route_traffic")
    fetches = study.inputs["monthly_traffic"].where(
        col("year").isin(*settings.traffic_years)
    )

    def build_route_traffic(df: DataFrame) -> DataFrame:
        usable_traffic = figures.get_latest_traffic(df).where(
            figures.meets_min_coverage(settings.min_coverage)
        )
        route_traffic = usable_traffic.join(study.assignments, "point_id")
        return route_traffic.select(*TRAFFIC_KEY, "route_id", "mdt", "fetched_at")

    before_cutoff = figures.fetched_before(published_at or settings.published_at)
    save_if_absent(
        build_route_traffic(fetches.where(before_cutoff)), path, YEAR_PARTITION_COLUMNS
    )
    return overwrite_year_partition(
        build_route_traffic(fetches), path, settings.report_year
    )


def route_index_revisions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    published_at: datetime | None = None,
) -> DataFrame:
    """Upsert later fetches into the published route indices and return the revisions.

    The published edition contains data fetched before ``published_at``, which defaults to the
    edition's publication cutoff. It is stored as version 0 of the table and remains readable.
    """
    study = Study(spark, data_dir, settings)
    fetches = study.inputs["point_indices"].where(settings.index_history.contains())
    before_cutoff = figures.fetched_before(published_at or settings.published_at)

    def build_route_indices(df: DataFrame) -> DataFrame:
        return figures.monthly_indices(df).join(study.assignments, "point_id")

    published = build_route_indices(fetches.where(before_cutoff))
    path = storage.join(
        storage.resolve_output_dir(spark, output_dir), "route_index_editions"
    )
    editions = KeyedTable(
        spark, path, published.schema, TRAFFIC_KEY, YEAR_PARTITION_COLUMNS
    )
    editions.start_with(published)
    current_version = merging.upsert_newer_rows(
        editions, build_route_indices(fetches.where(~before_cutoff))
    )
    return indices.compute_index_revisions(
        editions.read(0), editions.read(current_version)
    )


def traffic_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every version of each monthly traffic record with its validity interval (SCD Type 2)."""
    fetches = InputReader(spark, data_dir)["monthly_traffic"]
    fetches = fetches.withColumn("coverage", nan_to_null("coverage"))
    history = version_history(fetches, TRAFFIC_KEY, "fetched_at", ["mdt", "coverage"])
    history = history.withColumnRenamed("n_observations", "n_fetches")
    return save_output(
        history, output_dir, "traffic_revision_history", YEAR_PARTITION_COLUMNS
    )
