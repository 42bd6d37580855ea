"""Parse raw JSON responses from the index service. Each is accepted or rejected as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json

from roadflow.operators.execution import with_pushdown_barrier

OK = "ok"
EMPTY = "empty"
REJECTED = "rejected"

_ENTRIES_DDL_TEMPLATE = (
    "ARRAY<STRUCT<month INT, day_type {text}, period {text}, index_total DOUBLE, "
    "index_total_p DOUBLE, base_volume BIGINT, calculation_volume BIGINT>>"
)

# Spark ignores content after the first JSON value, so wrap the body in an array between two checksums.
# A malformed body could close that array and open another, but it cannot contain its own hash.
_BODY_CHECKSUM_EXPR = "sha2(body, 256)"
_ENVELOPED_BODY = f"""concat(
    '{{"parts":[{{"seal":"', {_BODY_CHECKSUM_EXPR}, '"}},', body, ',{{"seal":"', {_BODY_CHECKSUM_EXPR}, '"}}]}}'
)"""
# Read text fields as VARIANT, because STRING would coerce any JSON value to text.
_ENVELOPE_SCHEMA = f"parts ARRAY<STRUCT<seal STRING, indices {_ENTRIES_DDL_TEMPLATE.format(text='VARIANT')}>>, damage STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_INDICES_EXPR = "get(parsed.parts, 1).indices"
_STATUS_EXPR = f"""CASE
    WHEN parsed.damage IS NULL AND size(parsed.parts) = 3
        AND get(parsed.parts, 0).seal = {_BODY_CHECKSUM_EXPR} AND get(parsed.parts, 2).seal = {_BODY_CHECKSUM_EXPR}
        AND forall({_INDICES_EXPR}, entry -> entry.month BETWEEN 1 AND 12
            AND (schema_of_variant(entry.day_type) IN ('STRING', 'VOID')) IS NOT FALSE
            AND (schema_of_variant(entry.period) IN ('STRING', 'VOID')) IS NOT FALSE)
    THEN if(size({_INDICES_EXPR}) > 0, '{OK}', '{EMPTY}')
    ELSE '{REJECTED}'
END"""


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. The shuffle also distributes parsing across tasks."""
    return responses_df.dropDuplicates(["response_id"])


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response into a ``status`` and typed ``entries``, keeping ``body`` only if rejected.

    A response is rejected unless its body is a single JSON object with an ``indices`` array in which
    every entry has a valid month and values of the declared types. Unknown fields are ignored.
    """
    parsed_body = from_json(
        expr(_ENVELOPED_BODY), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
    )
    validated_df = with_pushdown_barrier(
        responses_df.withColumn("parsed", parsed_body), "status", expr(_STATUS_EXPR)
    )
    return validated_df.selectExpr(
        "response_id",
        "point_id",
        "year",
        "fetched_at",
        "status",
        f"if(status = '{REJECTED}', NULL, {_INDICES_EXPR}::{_ENTRIES_DDL_TEMPLATE.format(text='STRING')}) AS entries",
        f"if(status = '{REJECTED}', body, NULL) AS body",
    )


def explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode entries into rows numbered from 1; a response without entries gets one row numbered 0."""
    metadata_columns = ["status", "point_id", "year", "fetched_at"]
    return parsed_df.selectExpr(
        "response_id", *metadata_columns, "posexplode_outer(entries) AS (place, entry)"
    ).selectExpr(
        "response_id",
        "coalesce(place + 1, 0) AS entry_no",
        *metadata_columns,
        "entry.*",
    )


def get_accepted_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the :func:`explode_entries` rows of responses with status ``ok``."""
    return explode_entries(parsed_df.where(col("status") == OK)).drop("status")


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected responses in their raw form, for quarantine."""
    return parsed_df.where(col("status") == REJECTED).drop("status", "entries")
