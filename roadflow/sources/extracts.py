"""Parse landed CSV extracts of monthly traffic, stored as one row per line.

Each file has its own header, but Spark's CSV reader assumes one column order for all files.
Instead, each header is parsed into column positions and joined to its file's data lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadflow.functions.text import MISSING_TEXT
from roadflow.operators.execution import materialize_sized, with_pushdown_barrier
from roadflow.operators.joins import lookup_join

OK = "ok"

# A cast alone would also accept spaces, plus signs, exponents and literals such as Infinity.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_NUMERIC_FIELDS = {
    "year": (_INTEGER_PATTERN, "INT"),
    "month": (_INTEGER_PATTERN, "INT"),
    "mdt": (_INTEGER_PATTERN, "BIGINT"),
    "coverage": (_DECIMAL_PATTERN, "DOUBLE"),
}
FIELDS = ("point_id", *_NUMERIC_FIELDS)

_INVALID_NUMBER_CONDITION = " OR ".join(
    f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in _NUMERIC_FIELDS
)
_STATUS_EXPR = f"""CASE
    WHEN NOT size(fields) <=> n_fields THEN 'field_count'
    WHEN {_INVALID_NUMBER_CONDITION} THEN 'bad_number'
    WHEN point_id IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12 THEN '{OK}'
    ELSE 'bad_key'
END"""


def parse_extracts(lines_df: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``status`` and, if that is ``ok``, typed values.

    A line is rejected as ``field_count`` if its field count differs from the header's, as
    ``bad_number`` if a number is malformed or overflows, and as ``bad_key`` if it lacks a counter
    ID, a year or a valid month. Whitespace is not trimmed, and invalid lines never fail the load.
    """
    split_expr = "split(line_text, ',') AS fields"
    headers_df = (
        lines_df.where("line_no = 1")
        .selectExpr("extract_id", split_expr)
        .selectExpr(
            "extract_id",
            "size(fields) AS n_fields",
            *[
                f"int(array_position(fields, '{name}')) - 1 AS {name}_at"
                for name in FIELDS
            ],
        )
    )
    text_exprs = [
        f"{_field_text_sql(f'get(fields, {name}_at)')} AS {name}_text"
        for name in FIELDS
    ]
    cast_exprs = [
        f"if({name}_text RLIKE r'{pattern}', try_cast({name}_text AS {sql_type}), NULL) AS {name}"
        for name, (pattern, sql_type) in _NUMERIC_FIELDS.items()
    ]
    typed_df = (
        lookup_join(
            lines_df.where("line_no != 1"),
            materialize_sized(headers_df),
            ["extract_id"],
        )
        .selectExpr("*", split_expr)
        .selectExpr("*", *text_exprs)
        .selectExpr("*", "point_id_text AS point_id", *cast_exprs)
    )
    return with_pushdown_barrier(typed_df, "status", expr(_STATUS_EXPR)).selectExpr(
        "extract_id",
        "line_no",
        "fetched_at",
        "status",
        *[f"if(status = '{OK}', {name}, NULL) AS {name}" for name in FIELDS],
        "line_text",
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed values and ingestion metadata of lines with status ``ok``."""
    return parsed_df.where(col("status") == OK).drop("status", "line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and status, for quarantine."""
    return parsed_df.where(col("status") != OK).drop(*FIELDS)


def _field_text_sql(field_expr: str) -> str:
    """Build SQL for a field's text, mapping empty strings and the missing-value marker to null."""
    return f"if({field_expr} IN ('', '{MISSING_TEXT}'), NULL, {field_expr})"
