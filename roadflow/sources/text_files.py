"""CSV and JSON readers and writers that round-trip data losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.types import StructType

from roadflow.sources import storage

# Multiline CSV files are not splittable (each is read by a single task), so cap their size.
# This limit also keeps each file within a spreadsheet's row limit.
MAX_ROWS_PER_FILE = 1_000_000

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output.

    Reading the part files in filename order preserves the order of ``rows``.
    """
    rows.write.mode("overwrite").options(
        **_CSV_DIALECT,
        lineSep="\n",
        timestampNTZFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(str(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing if a header or value does not match the schema.

    An unquoted empty field is null and a quoted one is an empty string. No literal denotes null.
    """
    # Spark's default nullValue is the empty string, which would also turn a quoted "" into null.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_DIALECT,
            multiLine=True,
            nullValue=null_sentinel,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(str(path))
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first CSV file at ``path``."""
    return spark.read.options(**_CSV_DIALECT, multiLine=True).csv(str(path)).columns


def export_output(rows: DataFrame, output_dir: str | None, name: str) -> str:
    """Export a job's result as ``<name>.csv`` in its output directory and return the path."""
    path = storage.join(
        storage.resolve_output_dir(rows.sparkSession, output_dir), f"{name}.csv"
    )
    write_csv(rows, path)
    return path


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, preserving microseconds and null fields."""
    rows.write.mode("overwrite").options(
        timestampNTZFormat=_TIMESTAMP_FORMAT, ignoreNullFields=False
    ).json(str(path))


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, failing on records that do not match the schema. Missing fields are null."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(str(path))


def export_features(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Export ``<name>.geojsonl`` with one GeoJSON feature per line and read it back.

    ``geometry`` must be a struct of ``type`` and ``coordinates``; other columns become properties.
    In the returned DataFrame, ``geometry`` is a JSON string.
    """
    spark = rows.sparkSession
    property_columns = rows.drop("geometry").columns
    path = storage.join(
        storage.resolve_output_dir(spark, output_dir), f"{name}.geojsonl"
    )
    features = rows.select(
        lit("Feature").alias("type"),
        "geometry",
        struct(*property_columns).alias("properties"),
    )
    write_json(features, path)
    saved_features = read_json(spark, path, features.schema)
    return saved_features.select("properties.*", to_json("geometry").alias("geometry"))
