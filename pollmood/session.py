"""SparkSession creation with default settings tuned for the pollmood jobs."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# RocksDB keeps streaming state on disk, so the state can exceed executor memory.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_PARTITIONS_PER_CORE = 16
_MIN_CLUSTER_PARTITIONS = 2000


def _choose_shuffle_partitions(sc: SparkContext) -> int:
    """Overpartition on a cluster, because AQE coalesces small partitions but cannot split those of an aggregation."""
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(
        _MIN_CLUSTER_PARTITIONS, _CLUSTER_PARTITIONS_PER_CORE * sc.defaultParallelism
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. These settings affect performance only, not results.

    Defaults for shuffle partitions and the state store apply only if the cluster configuration does not set them.
    """
    builder = SparkSession.builder.appName("pollmood").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_conf = spark.conf.getAll
    defaults = {
        "spark.sql.shuffle.partitions": _choose_shuffle_partitions(spark.sparkContext),
        **STATE_STORE_SETTINGS,
    }
    for key in defaults.keys() - current_conf.keys():
        spark.conf.set(key, defaults[key])
    return spark


def derive_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with the configuration of `spark` plus `overrides`, leaving `spark` unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings cannot be set on a session, and already apply to it.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
