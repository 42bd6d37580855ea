"""Tests that task code runs on executors that cannot import the library."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from roadflow.llm import decontamination, queries, queries_sql
from tests.llm import samples


@pytest.mark.parametrize(
    "task", [decontamination._verify_candidates, decontamination._verify_all_windows]
)
def test_leak_verifiers_unpickle_without_library(task):
    unpickle_script = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-I", "-c", unpickle_script],
        input=cloudpickle.dumps(task),
        check=True,
    )


def test_repeated_words_runs_without_library_on_executors(
    spark, monkeypatch, generated_dir
):
    # Exclude the working directory from the workers' sys.path so they cannot import the library.
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
    result = queries.repeated_words(spark, generated_dir)
    samples.assert_columns_match_sql(result, queries_sql.REPEATED_WORDS, generated_dir)
