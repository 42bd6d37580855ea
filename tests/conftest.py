"""Shared fixtures for the Spark session and raw input directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from roadflow.session import build_session
from tests import datasets

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")

# The Turkish locale's decimal comma and dotted capital I expose locale-dependent behaviour.
TURKISH_LOCALE_JVM_OPTS = "-Duser.language=tr -Duser.country=TR"
# The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
FAST_JIT_JVM_OPTS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "roadflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{TURKISH_LOCALE_JVM_OPTS} {FAST_JIT_JVM_OPTS}",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def with_conf(spark):
    """Override Spark SQL options for the duration of one test."""
    original_conf = {}

    def set_conf(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(with_conf):
    """Simulate large inputs by disabling partition coalescing and automatic broadcast joins."""
    with_conf(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def generated_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return datasets.write_inputs(
        tmp_path_factory.mktemp("example"), **datasets.build_worked_example()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_inputs(
        tmp_path_factory.mktemp("awkward"), **datasets.awkward(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_inputs(tmp_path_factory.mktemp("empty"))
