"""Build a SparkSession tuned for loamflow jobs. The jobs also run in any other session."""

import os
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "loamflow",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming jobs never evict state, so store it off-heap in RocksDB and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # In a single-session application, these two features only add query planning overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession.

    Config precedence, highest first: ``conf_overrides``, ``spark-submit`` options, ``DEFAULT_SPARK_CONF``.
    """
    explicit_conf = dict(conf_overrides or {})
    # spark-submit options can only be read after the JVM has started.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list(explicit_conf.items()))
    )
    merged_conf = DEFAULT_SPARK_CONF | dict(SparkConf().getAll()) | explicit_conf
    if merged_conf.get("spark.master", "local").startswith("local"):
        merged_conf.setdefault("spark.sql.shuffle.partitions", str(os.cpu_count()))
    return SparkSession.builder.config(map=merged_conf).getOrCreate()
