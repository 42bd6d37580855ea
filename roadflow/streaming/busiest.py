"""Streaming job that tracks each route's busiest counting point in the report month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadflow.analysis.figures import ALL_DAYS, meets_min_coverage, is_monthly
from roadflow.functions.measures import nan_to_null
from roadflow.operators.ranking import top_per_group
from roadflow.operators.reshape import union_by_name
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import storage
from roadflow.sources.keyed_table import KeyedTable
from roadflow.sources.schemas import DOUBLE, INT, LONG, STRING, schema
from roadflow.streaming import running
from roadflow.streaming.running import BUCKET, ROUTE_BUCKETS

_POINT_METRICS_SCHEMA = schema(
    route_name=STRING,
    point_id=STRING,
    point_label=STRING,
    mdt=LONG,
    index_total_p=DOUBLE,
)


def get_busiest_points_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of highest-traffic points per route name, among points with an index."""
    return KeyedTable(
        spark,
        storage.join(job_dir, "busiest_points"),
        _POINT_METRICS_SCHEMA,
        ["point_id"],
    )


def get_point_metrics_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of each route point's latest traffic and index for the report month."""
    table_schema = StructType([*_POINT_METRICS_SCHEMA, *schema(**{BUCKET: INT})])
    path = storage.join(job_dir, "point_figures")
    return KeyedTable(spark, path, table_schema, ["point_id"], [BUCKET])


def follow_busiest_points(
    traffic_fetches: DataFrame,
    index_fetches: DataFrame,
    members: DataFrame,
    job_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    n_buckets: int = ROUTE_BUCKETS,
) -> StreamingQuery:
    """Start a query that updates :func:`get_busiest_points_table` from traffic and index streams.

    Metrics are stored for all points, because a correction can change which one ranks first.
    Each micro-batch reranks the routes it affects. The metrics table is partitioned into
    ``n_buckets`` buckets, a number fixed on the job's first run.
    """
    spark = traffic_fetches.sparkSession
    metrics_table = get_point_metrics_table(spark, job_dir)
    busiest_table = get_busiest_points_table(spark, job_dir)
    labels = members.select("point_id", "route_name", "point_label")
    labels = running.fixed_for_job(
        running.with_bucket(labels, "route_name", n_buckets), job_dir
    )
    updates = _get_latest_metrics(traffic_fetches, index_fetches, settings).join(
        labels, "point_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        running.commit_batch(metrics_table, batch_df, batch_id)
        running.commit_derived(
            busiest_table,
            lambda: _rerank_affected_routes(metrics_table, busiest_table, batch_id),
            batch_id,
        )

    return running.start(updates, process_batch, job_dir, interval)


def _get_latest_metrics(
    traffic: DataFrame, indices: DataFrame, settings: Settings
) -> DataFrame:
    """Return the latest traffic and index per point, with nulls for any not yet received.

    Uses a union and aggregation to keep one state row per point. A stream-stream join would
    retain every fetch in state.
    """
    in_report_month = settings.report_month.contains()
    combined = union_by_name(
        [
            traffic.where(in_report_month).withColumnRenamed(
                "fetched_at", "traffic_at"
            ),
            indices.where(in_report_month & is_monthly(ALL_DAYS)).withColumnRenamed(
                "fetched_at", "index_at"
            ),
        ]
    )
    return (
        combined.groupBy("point_id")
        .agg(
            max_by("mdt", "traffic_at").alias("mdt"),
            max_by(nan_to_null("coverage"), "traffic_at").alias("coverage"),
            max_by(nan_to_null("index_total_p"), "index_at").alias("index_total_p"),
        )
        .withColumn("mdt", when(meets_min_coverage(settings.min_coverage), col("mdt")))
    )


def _rerank_affected_routes(
    metrics_table: KeyedTable, busiest_table: KeyedTable, version: int
) -> DataFrame:
    """Return upserts for the affected routes' busiest points and deletes for outdated ones."""
    affected_routes = (
        metrics_table.changes(version).select(BUCKET, "route_name").distinct()
    )
    candidates = metrics_table.read(version, matching=affected_routes).where(
        "index_total_p IS NOT NULL"
    )
    top_points = top_per_group(candidates, ["route_name"], "mdt")
    return busiest_table.replacing(
        busiest_table.read(matching=affected_routes.drop(BUCKET)), top_points
    )
