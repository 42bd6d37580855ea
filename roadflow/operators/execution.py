"""Materialise intermediate results and run independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer

from roadflow.sources import storage
from roadflow.sources.tables import save_table

Item = TypeVar("Item")
Result = TypeVar("Result")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving its partitions.

    Later reads avoid recomputation and survive the loss of the original executors.
    """
    storage.get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_sum(rows: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and compute the sum of ``value`` in the same pass.

    Nulls are ignored, and an empty input sums to 0.
    """
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, F.sum(value).alias("total")))
    return checkpointed, observation.get["total"] or 0


def materialize_sized(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a table so the planner has accurate size statistics.

    Use it for the smaller side of a join with a raw table. Spark then broadcasts it if it is
    under the session's threshold, without first shuffling the other side, and otherwise uses a
    shuffle join. Loops use it too, since size estimates compound across checkpoints.
    """
    return save_table(
        rows, storage.join(storage.create_scratch_dir(rows.sparkSession), "rows")
    )


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting predicate pushdown re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression, including
    all its subexpressions. It does not do so with the output of a generator.
    """
    return rows.withColumn(name, explode_outer(array(value)))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on a few items, one thread each, so their Spark jobs share the cluster.

    Results are returned in input order. Any exception is raised after all calls have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
