"""SparkSession configuration for these jobs. The library also works with any existing session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one entry per counter and month, too much to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A full run compiles several hundred classes; the codegen cache defaults to 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "roadflow", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**RECOMMENDED_SPARK_CONF, **(extra_conf or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
