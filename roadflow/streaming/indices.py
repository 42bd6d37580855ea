"""Streaming job that maintains each route's monthly summer index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.analysis.figures import monthly_indices
from roadflow.analysis.indices import sum_volumes_by_route_month
from roadflow.functions.measures import volume_index
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import storage
from roadflow.sources.keyed_table import KeyedTable
from roadflow.sources.schemas import DOUBLE, INT, LONG, STRING, TRAFFIC_KEY, schema
from roadflow.streaming import running
from roadflow.streaming.running import BUCKET, ROUTE_BUCKETS

_ROUTE_MONTH_FIELDS = {"route_id": LONG, "year": INT, "month": INT}
_VOLUME_FIELDS = {"base_volume": LONG, "calculation_volume": LONG}


def route_index_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of volumes and index per route and summer month."""
    table_schema = schema(
        **_ROUTE_MONTH_FIELDS, n_rows=LONG, **_VOLUME_FIELDS, index_p=DOUBLE
    )
    return KeyedTable(
        spark,
        storage.join(job_dir, "route_index"),
        table_schema,
        list(_ROUTE_MONTH_FIELDS),
    )


def get_point_volumes_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of latest volumes per route point and summer month."""
    table_schema = schema(
        point_id=STRING, **_ROUTE_MONTH_FIELDS, **_VOLUME_FIELDS, **{BUCKET: INT}
    )
    return KeyedTable(
        spark,
        storage.join(job_dir, "point_volumes"),
        table_schema,
        TRAFFIC_KEY,
        [BUCKET],
    )


def follow_route_index(
    fetches: DataFrame,
    members: DataFrame,
    job_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    n_buckets: int = ROUTE_BUCKETS,
) -> StreamingQuery:
    """Start a query that updates :func:`route_index_table` from a stream of index fetches.

    Each point's latest volumes are upserted into a separate table. The route months affected by a
    micro-batch are re-aggregated from it, so corrections replace earlier values. That table is
    partitioned into ``n_buckets`` buckets, a number fixed on the job's first run.
    """
    spark = fetches.sparkSession
    volumes_table = get_point_volumes_table(spark, job_dir)
    index_table = route_index_table(spark, job_dir)
    assignments = running.with_bucket(
        members.select("point_id", "route_id"), "route_id", n_buckets
    )
    assignments = running.fixed_for_job(assignments, job_dir)
    latest_indices = monthly_indices(fetches.where(settings.index_history.contains()))
    updates = latest_indices.join(assignments, "point_id").select(
        *volumes_table.schema.names
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        running.commit_batch(volumes_table, batch_df, batch_id)
        running.commit_derived(
            index_table,
            lambda: _recompute_affected_routes(volumes_table, batch_id),
            batch_id,
        )

    return running.start(updates, process_batch, job_dir, interval)


def _recompute_affected_routes(volumes_table: KeyedTable, version: int) -> DataFrame:
    affected_keys = (
        volumes_table.changes(version).select(BUCKET, *_ROUTE_MONTH_FIELDS).distinct()
    )
    route_totals = sum_volumes_by_route_month(
        volumes_table.read(version, matching=affected_keys)
    )
    return route_totals.withColumn("index_p", volume_index())
