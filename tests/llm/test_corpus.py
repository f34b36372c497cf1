"""Tests for the byte limit on Arrow batches of text sent to Python workers."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotflow.llm.corpus import select_keyed_texts
from lotflow.session import SMALL_ARROW_BATCH_CONF
from lotflow.sources.scratch import materialize_with_cleanup

TEXTS, TEXT_BYTES = 100, 100_000
(BATCH_BYTES,) = SMALL_ARROW_BATCH_CONF


def batch_sizes(spark: SparkSession) -> DataFrame:
    def count_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    docs_df = spark.range(TEXTS, numPartitions=1).selectExpr(
        "id AS doc_id", f"repeat('a', {TEXT_BYTES}) AS text"
    )
    return select_keyed_texts(docs_df).mapInArrow(count_rows, "rows bigint")


def test_all_texts_reach_python_in_small_batches(spark):
    assert tuple(batch_sizes(spark).selectExpr("sum(rows)", "max(rows)").first()) == (
        TEXTS,
        21,
    )


def test_new_session_uses_small_batches_only_during_materialization(spark):
    new_session = spark.newSession()
    assert (
        materialize_with_cleanup(new_session, lambda: batch_sizes(new_session)).count()
        == 5
    )
    assert new_session.conf.get(BATCH_BYTES, None) is None


def test_explicit_batch_size_is_not_overridden(spark):
    new_session = spark.newSession()
    new_session.conf.set(BATCH_BYTES, "32m")
    assert (
        materialize_with_cleanup(new_session, lambda: batch_sizes(new_session)).count()
        == 1
    )
