"""SparkSession setup and configuration for task sizing and parallelism."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.lotflow.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000
PRUNE_DUPLICATES_KEY = "spark.lotflow.thinCopies"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Streaming state grows with the input, so keep it on disk rather than on the heap and checkpoint only the changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default an Arrow batch of strings can reach 64 MB, and both the JVM and the Python worker hold off-heap copies.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# These settings never affect results; they only reduce cost or skew.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more than the default 100 classes, so code shared between jobs would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_SQL_CONF = (
    ROCKSDB_STATE_STORE_CONF
    | SMALL_ARROW_BATCH_CONF
    | {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The JVM never JIT-compiles larger methods, and Spark generates them for rows as wide as the candidates.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
)

_sized_session_cache: WeakKeyDictionary[
    SparkSession, tuple[dict[str, str], SparkSession]
] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. `settings` and SQL settings from the launcher take precedence."""
    builder = SparkSession.builder.appName("lotflow").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_SQL_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any `settings` that are not already configured, and unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` plus `settings`. Unlike mutating `spark`, this is thread-safe."""
    new_session = spark.newSession()
    for key, value in [
        *spark.conf.getAll.items() - new_session.conf.getAll.items(),
        *settings.items(),
    ]:
        new_session.conf.set(key, value)
    return new_session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may process. Larger groups are split into blocks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is far more expensive than its shuffle size suggests.

    AQE would coalesce such a stage into a few tasks, so it gets a fixed count: the configured shuffle
    partitions. If that is unset, local mode uses one task per core, while a cluster uses at least
    Spark's default because some of its executors may not have started yet.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def get_sized_session(spark: SparkSession, rows: float) -> SparkSession:
    """A session with no more tasks per stage than `rows` fill, but enough for all cores.

    A loop pays for every task in every pass, however little it holds. Each session starts Python workers
    of its own, so the last one is handed out again for as long as its settings fit.
    """
    target_partitions = max(
        rows / max_group_rows(spark), spark.sparkContext.defaultParallelism
    )
    if target_partitions >= task_count(spark):
        return spark
    overrides = {SHUFFLE_PARTITIONS_KEY: str(math.ceil(target_partitions))}
    target_conf = spark.conf.getAll | overrides
    cached_conf, sized_session = _sized_session_cache.get(spark, (None, None))
    if cached_conf != target_conf:
        sized_session = with_settings(spark, overrides)
        _sized_session_cache[spark] = target_conf, sized_session
    return sized_session


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
