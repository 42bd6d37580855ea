"""Read and validate the raw input tables in a folder."""

import posixpath
from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow.operators.execution import run_concurrently
from roadflow.sources import storage
from roadflow.sources.presence import (
    find_missing_parquet_columns,
    find_missing_json_fields,
)
from roadflow.sources.schemas import INPUT_SCHEMAS, find_schema_errors
from roadflow.sources.tables import load_table
from roadflow.sources.text_files import read_csv_header, read_csv, read_json

_TYPE_MISMATCH = "[FAILED_READ_FILE.PARQUET_COLUMN_DATA_TYPE_MISMATCH]"


def _validate_parquet_schema(
    spark: SparkSession, path: str, declared: StructType
) -> list[str]:
    # Spark writes only a _SUCCESS marker for an empty partitioned table.
    if storage.list_names(spark, path) == ["_SUCCESS"]:
        return []
    errors = find_schema_errors(declared, spark.read.parquet(path).schema)
    if errors or storage.is_file(spark, path):
        return errors
    try:
        missing_columns = find_missing_parquet_columns(spark, path, declared)
    except Py4JJavaError as exc:
        if not str(exc.java_exception.getMessage()).startswith(_TYPE_MISMATCH):
            raise
        return [
            _describe_type_mismatch(dict(exc.java_exception.getMessageParameters()))
        ]
    return [
        f"column {column} is missing in {file}"
        for column, file in missing_columns.items()
    ]


def _describe_type_mismatch(details: dict[str, str]) -> str:
    """Format a column type mismatch reported by Spark's Parquet reader."""
    column = details["column"].strip("[]")
    file = posixpath.basename(details["path"])
    return f"column {column} is {details['actualType']}, not {details['expectedType']}, in {file}"


def _validate_csv_schema(
    spark: SparkSession, path: str, declared: StructType
) -> list[str]:
    header = read_csv_header(spark, path)
    return [
        f"column {column} is missing"
        for column in declared.names
        if column not in header
    ]


def _validate_json_schema(
    spark: SparkSession, path: str, declared: StructType
) -> list[str]:
    return [
        f"column {column} is missing"
        for column in find_missing_json_fields(spark, path, declared)
    ]


_READERS = {"parquet": load_table, "csv": read_csv, "json": read_json}
_SCHEMA_VALIDATORS = {
    "parquet": _validate_parquet_schema,
    "csv": _validate_csv_schema,
    "json": _validate_json_schema,
}


class InputError(ValueError):
    """Raised when a required table is missing or does not match its declared schema."""


class InputReader:
    """Reads ``inputs["points"]`` from ``points.parquet``, ``points.csv`` or ``points.json``.

    Each path may be a file or a folder. Types always come from the declared schema. A table's
    files are listed once, so every read sees the same snapshot even as new files arrive.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            file_format, path = self._find(name)
            self._opened[name] = _READERS[file_format](
                self.spark, path, INPUT_SCHEMAS[name]
            )
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return any(
            storage.exists(self.spark, path) for path in self._paths(name).values()
        )

    def check(self, names: Iterable[str]) -> None:
        """Raise :class:`InputError` listing any missing tables, missing columns or type mismatches.

        Spark reads a missing column as all nulls, so publishing jobs call this before writing.
        Each column must appear in every Parquet file, or in at least one JSON record. One Parquet
        footer must match the declared types exactly; of the other files, only the first with
        incompatible types is reported. Type mismatches in text files and inconsistent CSV headers
        fail at read time instead.
        """
        errors = list(
            chain.from_iterable(run_concurrently(self.spark, self._problems, names))
        )
        if errors:
            raise InputError(f"unusable inputs in {self.folder}: " + "; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        if name not in self:
            return [f"{name}: table is missing"]
        file_format, path = self._find(name)
        errors = _SCHEMA_VALIDATORS[file_format](self.spark, path, INPUT_SCHEMAS[name])
        return [f"{name}: {error}" for error in errors]

    def _find(self, name: str) -> tuple[str, str]:
        for file_format, path in self._paths(name).items():
            if storage.exists(self.spark, path):
                return file_format, path
        raise InputError(f"no table {name} in {self.folder}")

    def _paths(self, name: str) -> dict[str, str]:
        return {
            extension: storage.join(self.folder, f"{name}.{extension}")
            for extension in _READERS
        }


def watchlist_from_pairs(
    spark: SparkSession, pairs: Iterable[tuple[str, str | None]]
) -> DataFrame:
    """Build a watchlist from (point_id, area) pairs, keeping the last area for a duplicate ID."""
    area_by_point_id = dict(pairs)
    table = pa.table(
        {
            "point_id": pa.array(area_by_point_id.keys(), pa.string()),
            "area": pa.array(area_by_point_id.values(), pa.string()),
        }
    )
    return spark.createDataFrame(table, INPUT_SCHEMAS["watchlist"])
