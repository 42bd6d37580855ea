"""Corpus table access, plus column expressions and join helpers shared across operators."""

import json
import pickle
import string

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from roadflow.operators.execution import materialize_sized
from roadflow.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from roadflow.sources import storage

# Ids may be duplicated or null, so results are joined back to rows on both id and text hash.
ROW_KEY = ["doc_id", "text_hash"]

_LARGEST_ID = 2**63 - 1
# Estimated size of a row of up to 12 numeric columns in a broadcast hash table.
_KEY_ROW_BYTES = 192


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` from Parquet."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return :func:`text` with invalid UTF-8 replaced by U+FFFD, for tasks that decode it."""
    return make_valid_utf8(text()).alias("text")


def text_hash() -> Column:
    return xxhash64(text()).alias("text_hash")


def seniority() -> Column:
    """Return the sort key for document precedence: the id, with nulls last."""
    return coalesce(doc_id(), lit(_LARGEST_ID)).alias("seniority")


def lower_ascii(value: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as one literal; ``lit`` would create a column per element."""
    return from_json(lit(json.dumps(value)), data_type)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialise ``keys`` and add a broadcast hint if the row count is small enough.

    The size estimate assumes at most 12 numeric columns.
    """
    keys = materialize_sized(keys)
    return (
        broadcast(keys)
        if keys.count() * _KEY_ROW_BYTES <= MAX_BROADCAST_BYTES
        else keys
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions, so executors don't need this package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :data:`ROW_KEY` is in ``keys``, preserving all columns."""
    return _join_on_row_key(docs, keys, "anti").select("row.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one arbitrary matching row of ``docs`` for each :data:`ROW_KEY` in ``keys``."""
    return _join_on_row_key(docs, keys, "semi").dropDuplicates(ROW_KEY).select("row.*")


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(struct("*").alias("row"), doc_id(), text_hash())
    return lookup_join(
        keyed_docs, broadcast_if_small(keys.select(*ROW_KEY).distinct()), ROW_KEY, how
    )
