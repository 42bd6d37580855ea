"""Deduplicate raw fetches to the latest traffic and index records.

The raw tables hold the full fetch history and may be skewed by a continuously polled counter.
Everything downstream uses the latest fetch per key, which is selected before any join or value
check, so a latest fetch that fails validation never falls back to an earlier one.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from roadflow.functions.measures import nan_to_null
from roadflow.operators.dedup import last_per_key, last_per_key_in_bulk
from roadflow.sources.schemas import INDEX_KEY, TRAFFIC_KEY

ALL_DAYS = "ALL"
WEEKDAYS = "WEEKDAY"
WEEKENDS = "WEEKEND"
SINGLE_MONTH = "month"
YEAR_TO_DATE = "year_to_date"


def fetched_before(cutoff: datetime) -> Column:
    """True for rows fetched before ``cutoff``, regardless of the session time zone."""
    return col("fetched_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def current_at(
    fetches: DataFrame, keys: Sequence[str], cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return each key's latest fetch as of now and of each cutoff, once each and unmodified."""
    interval_id = sum(
        (fetched_before(cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    with_interval = fetches.withColumn("era", interval_id)
    return last_per_key_in_bulk(with_interval, [*keys, "era"], ["fetched_at"]).drop(
        "era"
    )


def get_latest_traffic(fetches: DataFrame, in_bulk: bool = False) -> DataFrame:
    """Return the latest fetch per counter and month, replacing NaN coverage with null.

    ``in_bulk`` counts the fetches first, which is worthwhile when reading most of a stored table.
    """
    deduplicate = last_per_key_in_bulk if in_bulk else last_per_key
    latest = deduplicate(fetches, TRAFFIC_KEY, ["fetched_at"])
    return latest.withColumn("coverage", nan_to_null("coverage"))


def meets_min_coverage(min_coverage: float) -> Column:
    """True for current traffic with coverage strictly above ``min_coverage``. Nulls do not pass."""
    return expr(f"coverage > {float(min_coverage)}D")


def is_usable(min_coverage: float) -> Column:
    """True for current traffic that passes the coverage check and has a non-null ``mdt``."""
    return meets_min_coverage(min_coverage) & col("mdt").isNotNull()


def get_latest_indices(
    fetches: DataFrame, counters: DataFrame | None = None
) -> DataFrame:
    """Return the latest fetch per index with NaN as null, optionally limited to ``counters``."""
    return _replace_nan_with_null(
        last_per_key_in_bulk(fetches, INDEX_KEY, ["fetched_at"], counters)
    )


def is_monthly(*day_types: str) -> Column:
    """True for single-month indices whose day type exactly matches one of ``day_types``."""
    day_types_sql = ", ".join(f"'{day_type}'" for day_type in day_types)
    return expr(f"period = '{SINGLE_MONTH}' AND day_type IN ({day_types_sql})")


def monthly_indices(fetches: DataFrame) -> DataFrame:
    """Return the latest all-days index per counter and month, which is the published index."""
    published = fetches.where(is_monthly(ALL_DAYS)).drop("day_type", "period")
    return _replace_nan_with_null(last_per_key(published, TRAFFIC_KEY, ["fetched_at"]))


def _replace_nan_with_null(indices: DataFrame) -> DataFrame:
    index_columns = ("index_total", "index_total_p")
    return indices.withColumns({name: nan_to_null(name) for name in index_columns})
