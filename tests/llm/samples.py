"""Synthetic text and tables for the corpus tests."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ché ñe".split()
_VOCABULARY = ["the", "of", "and", "to"] + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(2, len(_VOCABULARY) + 2))
)

# Extra input columns whose names collide with columns that the operators use or add.
CONFLICTING_COLUMNS = (
    "row_key",
    "score",
    "size",
    "node",
    "content",
    "start",
    "length",
    "shard",
    "features",
    "toxic",
    "secrets",
)
CONFLICTING_COLUMNS += ("text_id", "chunk", "n_tokens", "task", "term", "query", "rank")


def words(seed: int, count: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural text."""
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def generate_prose(seed: int, count: int = 120) -> str:
    """Generate synthetic sentences with `count` words in total."""
    sampled_words = words(seed, count)
    return " ".join(
        " ".join(sampled_words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


# Tokenizer edge cases: long runs, no spaces, multibyte characters and special-token literals.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\0",
        "É é",
        "<s> <unk> <0x41> <|endoftext|>",
        "a▁b",
        f"{generate_prose(2, 200)} ▁▁ {generate_prose(3, 200)}",
    ),
    *(
        generate_prose(4, 6000),
        "x" + "a" * 3001,
        "=" * 2000 + " end",
        "y" + " " * 2500 + "z",
        "\r\n" * 700,
        "0123456789" * 150,
    ),
    *(
        "漢字とかな𠀀😀" * 150,
        "we'll they're 'tis it's''s " * 60,
        generate_prose(5, 300).replace(" ", ""),
    ),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "'extra' AS `odd.name`",
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source, lang) rows, adding columns with conflicting names."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect `columns` as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the minimum ID in its connected component, by checking every pair of rows."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    min_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return list(zip(degrees, min_ids, strict=True))
