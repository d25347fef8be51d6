"""Builds a Spark session tuned for these jobs. The jobs also run in a caller-provided session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot identity key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Responses compress about 10x and are expensive to parse, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state has one row per person, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the given overrides, applying defaults for properties that the cluster has not set."""
    override_pairs = list((overrides or {}).items())
    # SparkConf picks up settings from spark-submit and spark-defaults.conf only once the JVM is connected.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(override_pairs))
    conf = SparkConf().setAll(override_pairs)
    for name, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
