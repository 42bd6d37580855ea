"""Merge newly fetched records into stored tables.

The latest ``fetched_at`` takes precedence, so stale files have no effect and merges are idempotent.
Each merge is one atomic commit to a :class:`~roadflow.sources.keyed_table.KeyedTable` and writes
only the changed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roadflow.operators.dedup import last_per_key
from roadflow.operators.execution import materialize, materialize_sized
from roadflow.operators.joins import lookup_join
from roadflow.sources import extracts, responses, storage
from roadflow.sources.keyed_table import ACTION, KeyedTable
from roadflow.sources.schemas import INDEX_KEY, INPUT_SCHEMAS, TRAFFIC_KEY
from roadflow.sources.tables import YEAR_PARTITION_COLUMNS

INSERTED = "inserted"
UPDATED = "updated"

# Each response covers one counter and year.
_REQUEST_KEY = ["point_id", "year"]


def get_traffic_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the monthly traffic table in ``folder``, keyed by counter, year and month."""
    path = storage.join(folder, "stored_traffic")
    return KeyedTable(
        spark,
        path,
        INPUT_SCHEMAS["monthly_traffic"],
        TRAFFIC_KEY,
        YEAR_PARTITION_COLUMNS,
    )


def get_index_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the index table in ``folder``, keyed by counter, year, month, day type and period."""
    path = storage.join(folder, "stored_indices")
    return KeyedTable(
        spark, path, INPUT_SCHEMAS["point_indices"], INDEX_KEY, YEAR_PARTITION_COLUMNS
    )


def upsert_newer_rows(table: KeyedTable, batch_df: DataFrame) -> int:
    """Upsert rows that have a new key or a strictly later ``fetched_at`` than the stored row.

    ``batch_df`` must have one row per key. Returns the version of the commit, whose actions are
    ``inserted`` and ``updated``.
    """
    batch_df = materialize_sized(batch_df)
    stored_at = col("stored_at")
    stored_df = table.read(matching=batch_df.select(*table.keys))
    stored_df = stored_df.select(*table.keys, col("fetched_at").alias("stored_at"))
    return table.commit(
        lookup_join(batch_df, stored_df, table.keys)
        .where(stored_at.isNull() | (col("fetched_at") > stored_at))
        .withColumn(ACTION, when(stored_at.isNull(), INSERTED).otherwise(UPDATED))
    )


def merge_extracts(table: KeyedTable, lines_df: DataFrame) -> int:
    """Upsert the latest valid line per key, breaking ties by highest extract ID and line number."""
    valid_df = extracts.get_valid_lines(extracts.parse_extracts(lines_df))
    order_by = ["fetched_at", "extract_id", "line_no"]
    return upsert_newer_rows(
        table, last_per_key(valid_df, table.keys, order_by).select(*table.schema.names)
    )


def merge_responses(table: KeyedTable, responses_df: DataFrame) -> int:
    """Replace the stored rows of each counter and year that has a newer index response.

    Only the latest accepted response per counter and year is applied, and only if it is strictly
    newer than all matching stored rows. Keys missing from the response are deleted, and duplicate
    keys keep their last entry. Returns the version of the commit.
    """
    parsed_df = responses.parse_responses(
        responses.deduplicate_responses(responses_df)
    ).drop("body")
    accepted_df = parsed_df.where(col("status") != responses.REJECTED)
    latest_df = materialize_sized(
        last_per_key(accepted_df, _REQUEST_KEY, ["fetched_at", "response_id"])
    )

    stored_df = table.read(matching=latest_df.select(*_REQUEST_KEY))
    stored_df = materialize(stored_df.select(*table.keys, "fetched_at"))
    stored_at_df = stored_df.groupBy(*_REQUEST_KEY).agg(
        F.max("fetched_at").alias("stored_at")
    )
    updates_df = latest_df.join(stored_at_df, _REQUEST_KEY, "left").where(
        "stored_at IS NULL OR fetched_at > stored_at"
    )
    entries_df = last_per_key(
        responses.get_accepted_entries(updates_df), table.keys, ["entry_no"]
    )
    return table.commit(
        table.replacing(
            lookup_join(stored_df, updates_df, _REQUEST_KEY, "semi"), entries_df
        )
    )
