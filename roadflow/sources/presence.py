"""Distinguish missing columns from null values, using checks that run on the executors.

Spark fills a column that is missing from a file with the default in the column's metadata. Reading
with a sentinel default that never occurs in real data therefore reveals where it is missing.
"""

from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, when
from pyspark.sql.types import DataType, StructField, StructType

from roadflow.operators.reshape import union_by_name
from roadflow.sources.schemas import BINARY, STRING

# One sentinel per declared type, far outside the range of real values.
_MISSING_SENTINELS = {
    "string": "'\\u0000absent'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7E308D",
    "timestamp_ntz": "TIMESTAMP_NTZ'9999-12-30 01:02:03.456789'",
}


def find_missing_parquet_columns(
    spark: SparkSession, path: str, declared: StructType
) -> dict[str, str]:
    """Map each declared column missing from a non-empty file to the name of one such file.

    Predicate pushdown skips files that have the columns, based on their footer statistics. Each
    type is scanned separately, since one unsupported predicate would disable pushdown for all.
    """
    df = spark.read.schema(_with_sentinel_defaults(declared)).parquet(path)

    def scan_for_missing(fields: list[StructField]) -> DataFrame:
        return df.where(reduce(or_, map(_is_missing, fields))).select(
            *[
                when(_is_missing(field), col("_metadata.file_name")).alias(field.name)
                for field in fields
            ]
        )

    fields_by_type = groupby(sorted(declared, key=_get_sentinel), _get_sentinel)
    missing_df = union_by_name(
        [scan_for_missing(list(fields)) for _, fields in fields_by_type]
    )
    files = missing_df.agg(*[F.min(name) for name in declared.names]).first()
    return {name: file for name, file in zip(declared.names, files) if file}


def find_missing_json_fields(
    spark: SparkSession, path: str, declared: StructType
) -> list[str]:
    """Return the declared fields that are missing from every record.

    An explicit null counts as present. An empty table has no missing fields.
    """
    df = spark.read.schema(_with_sentinel_defaults(declared)).json(path)
    missing_df = df.agg(
        *[bool_and(_is_missing(field).eqNullSafe(True)) for field in declared]
    )
    return [
        name
        for name, always_missing in zip(declared.names, missing_df.first())
        if always_missing
    ]


def _get_read_type(field: StructField) -> DataType:
    """Return the read type, using string for binary since the Parquet reader has no binary defaults."""
    return STRING if field.dataType == BINARY else field.dataType


def _get_sentinel(field: StructField) -> str:
    return _MISSING_SENTINELS[_get_read_type(field).simpleString()]


def _is_missing(field: StructField) -> Column:
    return col(field.name) == expr(_get_sentinel(field))


def _with_sentinel_defaults(declared: StructType) -> StructType:
    return StructType(
        [
            StructField(
                field.name,
                _get_read_type(field),
                metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
            )
            for field in declared
        ]
    )
