"""Predefined jobs that each run one operator with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
"""

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import literal
from lotflow.llm.alignment import align_tokens
from lotflow.llm.decontamination import find_leaks
from lotflow.llm.embeddings import embedding_groups
from lotflow.llm.jaccard import jaccard_components
from lotflow.llm.packing import pack_documents
from lotflow.llm.quality import score_quality
from lotflow.llm.revisits import parse_records, resolve_revisits
from lotflow.llm.search import search
from lotflow.llm.search_index import build_index
from lotflow.llm.secrets import BASE_PATTERNS, Ownership, find_secrets
from lotflow.llm.sharding import assign_shards
from lotflow.llm.token_counts import count_tokens
from lotflow.llm.token_links import score_links, summarise_alignments
from lotflow.llm.toxicity import fit_toxicity_model
from lotflow.llm.urls import (
    BLOCKED_WORDS,
    Unigrams,
    count_words,
    fit_url_model,
    classify_urls,
)
from lotflow.sources.scratch import materialize, materialize_with_cleanup
from lotflow.sources.tables import load_raw_table

# Each classifier's holdout predicate (labels excluded from training) and its threshold for predicting label 1.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
QUALITY_THRESHOLD = 0.3
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_THRESHOLD = 0.7

# The model's context window size, in tokens.
CONTEXT_TOKENS = 4096

# Treat each source as an owner with one repository per language.
SOURCE_OWNERSHIP = Ownership(owner="source", repository="lang")

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_MARKUP = r"(?is)<(script|style)\b.*?(</\1\s*>|$)|<!--.*?(-->|$)|<[^<>]*>"

# Captures title, heading and footer text, which identifies a page's topic and owner.
_PAGE_METADATA_PATTERN = r"(?i)<(?:title|h1|footer)\b[^<>]*>([^<]*)"


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of each document that is labelled high quality and is not in the holdout set."""
    labels = load_raw_table(spark, data_dir, "labels")
    return labels.filter(f"quality = 1 AND NOT {QUALITY_HELD_OUT}").select("doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(load_raw_table(spark, data_dir, "documents"))
    checksum = "crc32(token_ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "`offset`",
        "size_class",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on positive and unlabelled examples only."""
    scores = score_quality(
        load_raw_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )
    return _to_predictions(scores, QUALITY_HELD_OUT, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity as a calibrated probability."""
    docs, labels = (
        load_raw_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter(f"NOT {TOXICITY_HELD_OUT}")
    scores = materialize_with_cleanup(
        spark,
        lambda: fit_toxicity_model(docs, train_labels)
        .score(docs)
        .select("doc_id", "score"),
    )
    return _to_predictions(scores, TOXICITY_HELD_OUT, TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using only its URL, so the same model can classify pages before they are fetched.

    Training labels come from page content: a page is labelled blocked if its title, heading or footer
    contains a blocklisted word. URLs are segmented into words using unigram counts from the page text.
    """
    pages = load_raw_table(spark, data_dir, "pages")
    values = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    unigrams = Unigrams.of(
        count_words(pages, f"regexp_replace(html, {literal(_MARKUP)}, ' ')")
    )
    description = (
        f"array_join(regexp_extract_all(html, {literal(_PAGE_METADATA_PATTERN)}), ' ')"
    )
    blocklist_pattern = literal(rf"(?i)\b({'|'.join(BLOCKED_WORDS)})\b")
    labelled = materialize(
        pages.selectExpr(
            "url", f"{description} RLIKE {blocklist_pattern} AS is_blocked"
        )
    )
    classified = classify_urls(
        pages.select("page_id", "url"), rules, fit_url_model(labelled, unigrams)
    )
    return classified.selectExpr(
        "* EXCEPT (url, tokens)", "array_join(tokens, ' ') AS tokens"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's potential credentials as `kind:start:end`, and count them by kind and by verdict."""
    findings = find_secrets(
        load_raw_table(spark, data_dir, "documents"), SOURCE_OWNERSHIP
    )
    kinds = [pattern.kind for pattern in BASE_PATTERNS]
    is_base = f"secret.kind IN ({', '.join(map(literal, kinds))})"

    def build_count_expr(field: str, value: str) -> str:
        return f"bigint(size(filter(secrets, secret -> secret.{field} = '{value}'))) AS n_{value}"

    def build_spans_expr(condition: str) -> str:
        span = "concat_ws(':', secret.kind, secret.start, secret.end)"
        return f"array_join(transform(filter(secrets, secret -> {condition}), secret -> {span}), ',')"

    return findings.selectExpr(
        "doc_id",
        *(build_count_expr("kind", kind) for kind in kinds),
        f"sha2({build_spans_expr(is_base)}, 256) AS base_sha256",
        f"{build_spans_expr('true')} AS spans",
        *(
            build_count_expr("verdict", verdict)
            for verdict in ("live", "example", "placeholder", "ordinary")
        ),
    )


def revisit_report(raw_records: DataFrame) -> DataFrame:
    """Resolve the revisits in raw WARC records, replacing each payload with its size and checksum."""
    return resolve_revisits(parse_records(raw_records)).selectExpr(
        "* EXCEPT (headers, payload)",
        r"array_join(transform(headers, header -> header.name || ': ' || header.value), '\n') AS headers",
        "bigint(length(payload)) AS payload_bytes",
        "crc32(payload) AS payload_crc32",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.93, and mark one per group to keep."""
    return embedding_groups(
        load_raw_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards and return the assignments with a checksum of the text.

    `law` records that the shards are balanced by bytes. Adding a shard requires a full reassignment
    under this strategy, so `grown_shard` is null.
    """
    return assign_shards(
        load_raw_table(spark, data_dir, "documents"), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        load_raw_table(spark, data_dir, "documents"), n=4, threshold=0.85
    ).drop("row_key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the span of its best match."""
    leaks = find_leaks(
        *(load_raw_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return leaks.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(get(leaks, 0).score, 0) AS score",
        *(f"get(leaks, 0).{field} AS {field}" for field in ("item_id", "start", "end")),
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common its links are in the corpus."""
    docs = load_raw_table(spark, data_dir, "documents")
    return materialize_with_cleanup(
        spark, lambda: score_links(summarise_alignments(align_tokens(docs)))
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    docs, items = (
        load_raw_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return materialize_with_cleanup(
        spark, lambda: search(materialize(build_index(docs)), items, k=10)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's SentencePiece tokens and flag documents that exceed the context window."""
    counts = count_tokens(load_raw_table(spark, data_dir, "documents"))
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def _to_predictions(
    scores: DataFrame, holdout_expr: str, threshold: float
) -> DataFrame:
    return scores.selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )
