"""From raw documents to packed training sequences: filter, de-duplicate, decontaminate, redact and pack.

Every stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including extra columns with any name.
Empty input produces empty output. Run with `spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns
from lotflow.llm.corpus import unique_column_name
from lotflow.llm.decontamination import drop_contaminated
from lotflow.llm.jaccard import drop_near_duplicates
from lotflow.llm.jobs import QUALITY_THRESHOLD, SOURCE_OWNERSHIP, trusted_documents
from lotflow.llm.packing import pack_documents
from lotflow.llm.quality import drop_low_quality
from lotflow.llm.secrets import redact_secrets
from lotflow.session import build_session
from lotflow.sources.scratch import materialize_with_cleanup, delete_materialized
from lotflow.sources.tables import load_raw_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text.

    Texts are scored without truncation, and a score equal to the threshold passes. Duplicate rows are
    either all kept or all dropped.
    """
    return drop_low_quality(docs, trusted_documents(spark, sf_dir), QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Texts are compared without truncation, and a pair exactly at the threshold counts as near duplicates.
    Null and empty texts never match, so they are kept. Duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    Texts are searched without truncation, and null and empty texts are kept. Duplicate rows are
    either all kept or all dropped.
    """
    return drop_contaminated(docs, load_raw_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live credentials with a placeholder, and adjust `n_chars` by the change in length.

    Texts are searched without truncation, and null and empty texts are unchanged. All rows are kept,
    including duplicates.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, SOURCE_OWNERSHIP)
    old_length_col = unique_column_name(docs, "length_before")
    redacted = redact_secrets(
        with_columns(docs, **{old_length_col: "length(text)"}), SOURCE_OWNERSHIP
    )
    return with_columns(
        redacted, n_chars=f"n_chars + coalesce(length(text) - {old_length_col}, 0)"
    ).drop(old_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs, each with its position in a 1,024-token sequence.

    Null or empty text yields only the end token, long texts span multiple sequences, and duplicate rows
    are each packed.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet for the next stage."""
    docs = load_raw_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        delete_materialized(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
