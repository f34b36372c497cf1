"""Exact token counts for texts of any length.

A short text is counted by the task that reads it. A long one is split into overlapping chunks, which
are counted across the cluster and spliced where their boundary tokens match; see `splicing`.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lotflow.functions.columns import agg_each, literal
from lotflow.llm.corpus import VALID_UTF8_TEXT
from lotflow.llm.splicing import Chunking, map_token_chunks, split_by_length
from lotflow.llm.tokens import DEFAULT_PIECE_MODEL, SHARED_BYTES, Vocabulary, read_model
from lotflow.llm.words import chunk_text_batches
from lotflow.sources.scratch import materialize_with_cleanup


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (excluding special tokens) for each row's `text`.

    The tokenizer is a SentencePiece BPE model or a byte-level JSON tokenizer, and defaults to the former in
    `TOKENIZER_DIR`. Special token strings are encoded as plain text. `chunking` never affects the counts.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Duplicate rows
    and rows with a null id are each counted separately. Columns other than `doc_id` and `text` are
    ignored regardless of name, and empty input produces no rows.
    """
    spark = docs_df.sparkSession
    model_bytes = read_model(tokenizer_path, DEFAULT_PIECE_MODEL)
    normalized_text_expr = f"replace({VALID_UTF8_TEXT}, {literal(Vocabulary.of(model_bytes).space_mark)}, ' ')"
    size_expr = "bigint(coalesce(octet_length(text), 0))"
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{size_expr} AS n_bytes",
        f"{normalized_text_expr} AS text",
    )
    model, (short_df, long_df) = spark.sparkContext.broadcast(
        model_bytes
    ), split_by_length(texts_df, chunking)

    def count_long_text_tokens() -> DataFrame:
        chunks_df = map_token_chunks(
            long_df,
            lambda: [Vocabulary.of(model.value)],
            chunking,
            lambda _, tokens: {"n_tokens": len(tokens.ids)},
            pa.schema({"n_tokens": pa.int64()}),
        )
        totals_df = chunks_df.groupBy("text_id").agg(*agg_each("sum", "n_tokens"))
        return long_df.join(totals_df, "text_id").select(
            "doc_id", "n_bytes", "n_tokens"
        )

    short_counts_df = short_df.mapInArrow(
        partial(_count_batch_tokens, model),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    return short_counts_df.union(
        materialize_with_cleanup(spark, count_long_text_tokens)
    )


def _count_batch_tokens(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary.of(model.value)
    for batch in chunk_text_batches(batches, size=SHARED_BYTES):
        counts = pa.array(map(len, vocabulary.encode_many(batch["text"])), pa.int64())
        yield batch.drop_columns("text").append_column("n_tokens", counts)
