"""Streaming ingestion of index responses, with daily counts for monitoring a running refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.reshape import union_by_name
from roadflow.sources import responses, storage
from roadflow.sources.keyed_table import KeyedTable
from roadflow.sources.schemas import DATE, LONG, schema
from roadflow.sources.tables import write_table
from roadflow.streaming import running

# Plain Parquet tables in the job directory, partitioned by batch ID.
ENTRIES_TABLE = "response_entries"
QUARANTINE_TABLE = "quarantined_responses"

# Number of salt buckets for the first deduplication stage. Salting avoids skew: without it, all
# copies of a heavily duplicated response would be shuffled to one task.
_NUM_BUCKETS = 64

_COUNT_FIELDS = {"n_ok": LONG, "n_empty": LONG, "n_rejected": LONG, "n_entries": LONG}


def get_daily_counts_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of response counts by status and loaded entry counts per fetch date."""
    table_schema = schema(fetch_date=DATE, **_COUNT_FIELDS)
    return KeyedTable(
        spark, storage.join(job_dir, "daily_counts"), table_schema, ["fetch_date"]
    )


def follow_responses(
    landed: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that loads deduplicated responses and updates :func:`get_daily_counts_table`.

    Entries are written to :data:`ENTRIES_TABLE` and rejected responses to :data:`QUARANTINE_TABLE`.
    Writes are idempotent: a batch replayed after a restart overwrites its own partition in both.
    """
    counts_table = get_daily_counts_table(landed.sparkSession, job_dir)
    deduplicated = (
        landed.withColumn("lane", spark_partition_id() % _NUM_BUCKETS)
        .dropDuplicates(["response_id", "lane"])
        .dropDuplicates(["response_id"])
        .drop("lane")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = responses.parse_responses(batch_df).persist()
        outputs = {
            ENTRIES_TABLE: responses.get_accepted_entries(parsed),
            QUARANTINE_TABLE: responses.get_rejected_responses(parsed),
        }
        try:
            for table_name, df in outputs.items():
                write_table(df, storage.join(job_dir, table_name, f"batch={batch_id}"))
            running.commit_derived(
                counts_table,
                lambda: _accumulate_daily_counts(counts_table, parsed),
                batch_id,
            )
        finally:
            parsed.unpersist()

    return running.start(
        deduplicated, process_batch, job_dir, interval, output_mode="append"
    )


def _accumulate_daily_counts(counts_table: KeyedTable, parsed: DataFrame) -> DataFrame:
    """Return the stored counts plus the batch's counts for each fetch date in the batch."""
    statuses = (responses.OK, responses.EMPTY, responses.REJECTED)
    batch_counts = parsed.groupBy(
        col("fetched_at").cast("date").alias("fetch_date")
    ).agg(
        *[
            count_if(col("status") == status).alias(f"n_{status}")
            for status in statuses
        ],
        coalesce(F.sum(array_size("entries")), lit(0)).alias("n_entries"),
    )
    combined = union_by_name(
        [counts_table.read(matching=batch_counts.select("fetch_date")), batch_counts]
    )
    return combined.groupBy("fetch_date").agg(
        *[F.sum(name).alias(name) for name in _COUNT_FIELDS]
    )
