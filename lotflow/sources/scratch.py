"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lotflow.session import SMALL_ARROW_BATCH_CONF, is_local_mode, unless_set
from lotflow.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Without this, shuffle files are only removed when the JVM happens to run garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_checkpoint_paths: ContextVar[list[str] | None] = ContextVar(
    "steps_of_scope", default=None
)
_checkpoint_path_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/lotflow/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet to truncate lineage, and read them back in `spark` (by default their own session).

    This also gives the optimizer accurate size statistics and lets each reader prune columns. The
    directory is deleted when the application, or an enclosing `short_lived_steps` block, exits.
    """
    spark = spark or rows.sparkSession
    checkpoint_path = new_scratch_path(spark, "step")
    rows.write.parquet(checkpoint_path)
    if (scoped_paths := _scoped_checkpoint_paths.get()) is not None:
        scoped_paths.append(checkpoint_path)
    else:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_path)
        file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(checkpoint_path)
    _checkpoint_path_by_df[materialized_df] = checkpoint_path
    return materialized_df


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union any number of `materialize` results with the same schema in a single scan."""
    return (
        dfs[0]
        .sparkSession.read.schema(dfs[0].schema)
        .parquet(*(_checkpoint_path_by_df[df] for df in dfs))
    )


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the checkpoints of `materialize` results that won't be read again, such as a previous iteration's."""
    for df in dfs:
        _delete_checkpoint(df.sparkSession, _checkpoint_path_by_df.pop(df))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, and clean up its intermediate checkpoints and shuffle files."""
    outer_context = copy_context()
    with short_lived_steps(spark), unless_set(
        spark, _SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
    ):
        return outer_context.run(materialize, build())


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete this block's `materialize` checkpoints on exit. A stream would otherwise accumulate them indefinitely."""
    scoped_paths = []
    token = _scoped_checkpoint_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_checkpoint_paths.reset(token)
        for checkpoint_path in scoped_paths:
            _delete_checkpoint(spark, checkpoint_path)


def _delete_checkpoint(spark: SparkSession, checkpoint_path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_path)
    file_system.delete(hadoop_path, True)
