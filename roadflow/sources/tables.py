"""Read and write Parquet tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64
from pyspark.sql.types import StructType

from roadflow.sources import storage

YEAR_PARTITION_COLUMNS = ("year",)

_SAVED = "_SAVED"


def load_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, restoring partition columns to their schema positions."""
    df = spark.read.schema(schema).parquet(str(path))
    return df if df.columns == schema.names else df.select(*schema.names)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the whole table, dropping any existing partitions that are absent from ``df``."""
    # Pass STATIC in uppercase, because Spark's own case conversion is locale-sensitive.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "STATIC")
    writer.parquet(str(path), partitionBy=list(partition_by) or None)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table with :func:`write_table` and read it back."""
    write_table(df, path, partition_by)
    return load_table(df.sparkSession, path, df.schema)


def compute_content_digest(df: DataFrame) -> str:
    """Return a checksum of all rows that is independent of row order and file layout."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash.cast("decimal(28)"))).first()
    return f"{n_rows}:{hash_sum}"


def save_if_absent(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table unless a previous run completed the write, then return the stored table."""
    spark = df.sparkSession
    marker_path = storage.join(path, _SAVED)
    if not storage.exists(spark, marker_path):
        write_table(df, path, partition_by)
        storage.write_marker(spark, marker_path)
    return load_table(spark, path, df.schema)


def save_output(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save a job's result as the table ``name`` in its output directory and read it back."""
    resolved_dir = storage.resolve_output_dir(df.sparkSession, output_dir)
    return save_table(df, storage.join(resolved_dir, name), partition_by)


def overwrite_year_partition(df: DataFrame, path: str, year: int) -> DataFrame:
    """Overwrite one partition of a year-partitioned table and return the whole table.

    The partition is written to a hidden staging directory and swapped in only once complete,
    so a failed job leaves the table unchanged. The old partition is retained in the hidden
    directory ``_superseded-<year>-<id>``. Other partitions are not modified.
    """
    spark = df.sparkSession
    suffix = f"{year}-{uuid.uuid4().hex}"
    partition_dir, staging_dir, backup_dir = (
        storage.join(path, name)
        for name in (f"year={year}", f"_staged-{suffix}", f"_superseded-{suffix}")
    )
    write_table(df.where(col("year") == year).drop("year"), staging_dir)
    if storage.exists(spark, partition_dir):
        storage.rename(spark, partition_dir, backup_dir)
    try:
        storage.rename(spark, staging_dir, partition_dir)
    finally:
        if storage.exists(spark, backup_dir) and not storage.exists(
            spark, partition_dir
        ):
            storage.rename(spark, backup_dir, partition_dir)
    return load_table(spark, path, df.schema)
