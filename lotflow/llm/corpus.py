"""Row keys, key-based filtering, deduplication and training-set sampling for a text corpus.

Operators read only the columns they name, so other input columns never collide with their internal ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from lotflow.functions.columns import quoted
from lotflow.llm.sieve import Sieve

# Identifies a document even if its id is null or reused. Only duplicate rows share a key. The cast matches the
# key's type after materialization; otherwise a join with a stored table would add a cast and an extra shuffle.
ROW_KEY = (
    "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, text_hash: bigint>)"
)

# Sanitized text for Python stages: null becomes empty, and invalid UTF-8 becomes the replacement character.
VALID_UTF8_TEXT = "make_valid_utf8(coalesce(text, ''))"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project `doc_id` and `text` to `row_key` and sanitized `text` for a Python stage."""
    return docs.selectExpr(f"{ROW_KEY} AS row_key", f"{VALID_UTF8_TEXT} AS text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_by_key_filter(
    docs: DataFrame, row_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for `row_keys` and definite non-matches, without shuffling text."""
    flag = unique_column_name(docs, "may_be_listed")
    flagged = Sieve.of(row_keys, "xxhash64(row_key.doc_id)").mark(
        docs, "xxhash64(bigint(doc_id))", flag
    )
    return flagged.filter(flag).drop(flag), flagged.filter(f"NOT {flag}").drop(flag)


def exclude_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents on `row_key`, keeping all columns. `excluded_keys` must be materialized and distinct."""
    join_key = unique_column_name(docs, "row_key")
    candidates, unmatched = split_by_key_filter(docs, excluded_keys)
    false_positives = candidates.join(
        excluded_keys.selectExpr(f"row_key AS {join_key}"),
        expr(f"{ROW_KEY} = {join_key}"),
        "anti",
    )
    return unmatched.union(false_positives)


def select_unique_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one document per `row_key` in `selected_keys`, keeping the duplicate with the smallest hash."""
    row_struct = f"struct({', '.join(map(quoted, docs.columns))})"
    metadata_struct = f"struct({', '.join(quoted(name) for name in docs.columns if name.lower() != 'text')})"
    keyed = docs.selectExpr(
        f"{ROW_KEY} AS row_key",
        f"{row_struct} AS whole",
        f"xxhash64(string({metadata_struct})) AS tie",
    )
    deduplicated = keyed.groupBy("row_key").agg(min_by("whole", "tie").alias("whole"))
    return deduplicated.join(
        selected_keys.select("row_key").distinct(), "row_key", "semi"
    ).select("whole.*")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the smallest hash of the SQL expression `key`, or all rows if there are fewer.

    Rows far above the hash cutoff are filtered out map-side, so only on the order of `max_rows` reach the final sort.
    """
    hash_fraction = expr(f"pmod(xxhash64({key}, 'sample'), {2**53}) / {2**53}")
    return (
        df.filter(hash_fraction <= (2 * max_rows + 100) / max(1, df.count()))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )
