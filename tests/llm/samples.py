"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal

Document = tuple[int | None, str | None]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "seniority",
    "text_hash",
    "node",
    "digest",
    "words",
    "votes",
    "matches",
    "host",
    "score",
    "kept",
    "count",
    "start",
    "length",
    "n_words",
    "toxic",
    "features",
    "payload",
    "a.b",
    "n",
    "bucket",
    "rest",
    "vector",
    "cluster",
    "distance",
    "lot",
    "item",
    "serial",
)


def make_unique_words(n_words: int, seed: int) -> list[str]:
    """Generate random words that are effectively unique to ``seed``."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghkmnprstvaeiou", k=7)) for _ in range(n_words)]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(make_unique_words(n_words, seed))


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, blanks, duplicate rows and IDs, extreme IDs and special characters."""
    duplicate_text = make_text(70, seed=901)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f "),
        (None, None),
        (1004, "x"),
        (1005, duplicate_text),
        (1005, duplicate_text),
        (1005, make_text(60, seed=902)),
        (None, duplicate_text),
        (-(2**63), make_text(55, seed=903)),
        (2**63 - 2, make_text(55, seed=903).upper()),
        (1006, "İ ı K ß é 日本語 🙂\x00\x1c " * 20),
        (1007, "é" * 3000),
        (1008, "a" * 3000),
        (1009, "a" * 2000 + " !"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all :data:`CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def seniority(doc_id: int | None) -> int:
    return 2**63 - 1 if doc_id is None else doc_id


def assert_columns_match_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that types and rows match the DuckDB query result, ignoring extra columns."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = conn.sql(sql).to_arrow_table()
    actual = actual_df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def assert_no_python_udf_or_shuffle(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDF or shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
