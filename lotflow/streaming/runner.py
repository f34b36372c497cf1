"""Shared streaming utilities: sources, deduplication, sinks and replay of stored tables.

A job is a function that takes streams and returns a `DataStreamWriter`. The caller sets the
checkpoint location and trigger, then starts the query.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotflow.incremental.changes import split_into_batches
from lotflow.kernels.batches import first_of_each
from lotflow.schema import to_ddl
from lotflow.session import (
    SHUFFLE_PARTITIONS_KEY,
    ROCKSDB_STATE_STORE_CONF,
    PRUNE_DUPLICATES_KEY,
    run_concurrently,
    task_count,
    unless_set,
)
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.scratch import materialize, new_scratch_path, short_lived_steps
from lotflow.sources.tables import INPUT_TABLES, load


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of the given input table.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit the micro-batch size.
    """
    return (
        spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
        .options(**options)
        .parquet(input_dir)
    )


def deduplicate_locally(stream: DataFrame, id_column: str) -> DataFrame:
    """Drop nearby duplicates within each partition, without a shuffle or streaming state.

    Streaming `dropDuplicates` does no map-side aggregation. Without this step, a source that
    keeps resending the same row would shuffle all of those duplicates to a single task.
    """
    return stream.mapInArrow(partial(first_of_each, id_column), stream.schema)


def deduplicate_locally_if_enabled(stream: DataFrame, id_column: str) -> DataFrame:
    """Apply `deduplicate_locally` if `spark.lotflow.thinCopies` is enabled. Intended for duplicate-heavy sources."""
    return (
        deduplicate_locally(stream, id_column)
        if stream.sparkSession.conf.get(PRUNE_DUPLICATES_KEY, "false") == "true"
        else stream
    )


def deduplicate_stream(
    stream: DataFrame, id_column: str, repeats_within: str | None = None
) -> DataFrame:
    """Deduplicate a stream by `id_column`.

    By default every ID stays in state, so no row is dropped for being late. If duplicates are known
    to arrive within some interval, pass it as `repeats_within` (e.g. "14 days") to bound the state.
    """
    stream = deduplicate_locally_if_enabled(stream, id_column)
    if repeats_within is None:
        return stream.dropDuplicates([id_column])
    return stream.withWatermark(
        "received_at", repeats_within
    ).dropDuplicatesWithinWatermark([id_column])


def create_merge_sink(
    stream: DataFrame,
    merge_batch: Callable[[int, DataFrame], object],
    *tables: KeyedTable,
) -> DataStreamWriter:
    """Create a sink that calls `merge_batch(version, batch)` to write each micro-batch to `tables`.

    Versions start at 1 and are reused on retry. The batch is materialized first, so stateful operators run
    exactly once and `merge_batch` gets a static DataFrame of known size, planned with adaptive query execution.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _claim_table_ownership(batch, tables)
        with short_lived_steps(spark):
            merge_batch(batch_id + 1, materialize(batch, spark))

    return stream.writeStream.foreachBatch(process_batch)


def create_upsert_sink(stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Create a sink that upserts each micro-batch directly into `table`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _claim_table_ownership(batch, [table])
        if table.has_version(batch_id + 1):
            # A retried batch must still be evaluated, or its rows would be missing from the streaming state.
            batch.write.format("noop").mode("append").save()
        table.write(batch_id + 1, batch)

    return stream.writeStream.foreachBatch(process_batch)


def _claim_table_ownership(batch: DataFrame, tables: Sequence[KeyedTable]) -> None:
    """Register the running query as the owner of `tables`. Its ID is stable for the lifetime of its checkpoint."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    for table in tables:
        table.claim(query_id)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Start or resume a query from its checkpoint, process all available data, and stop.

    Unless the session overrides these settings, a new query stores state in RocksDB, partitioned to suit the cluster.
    """
    with unless_set(
        spark,
        ROCKSDB_STATE_STORE_CONF | {SHUFFLE_PARTITIONS_KEY: str(task_count(spark))},
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job: Callable[..., DataStreamWriter],
    arrival: str = "unix_seconds(received_at)",
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job by replaying rows from stored tables, unchanged and in `arrival` order.

    The job stops after each batch and restarts from its checkpoint for the next.
    """
    replay_dir = new_scratch_path(spark, "replay")
    input_dirs = [f"{replay_dir}/{table}" for table in tables]
    for table_batches in zip(
        *(
            split_into_batches(load(spark, data_dir, table), arrival, num_batches)
            for table in tables
        )
    ):
        run_concurrently(
            spark,
            *(
                partial(batch.write.parquet, input_dir, "append")
                for batch, input_dir in zip(table_batches, input_dirs)
            ),
        )
        streams = [
            read_file_stream(spark, input_dir, table)
            for input_dir, table in zip(input_dirs, tables)
        ]
        run_available_now(spark, job(*streams), f"{replay_dir}/progress")
