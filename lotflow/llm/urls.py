"""URL classification by rules, falling back to a model over the words in the host and path.

Names such as `freecasinobonus` are segmented into their most likely words under a unigram model, using
the Viterbi algorithm. Multinomial naive Bayes, trained on labelled URLs, then scores the words. The same
word is a different token in the host than in the path, where `/adult-education` is harmless.
The vocabulary and the model are joined as DataFrames, so neither has to fit on one machine.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, agg_each, literal, named_columns
from lotflow.llm.corpus import unique_column_name
from lotflow.operators.joins import join_summary
from lotflow.sources.scratch import materialize, materialize_with_cleanup

# Keywords for adult, gambling, pill-selling, advertising and piracy sites, one category per line.
BLOCKED_WORDS = """
    adult escort hentai nude porn porno xxx
    bets betting blackjack casino gambling jackpot lottery poker roulette slots
    cialis pills viagra
    ads adserver adware clickbait malware payday phishing spam
    keygen torrent warez
""".split()

# Words that are common in URLs, regardless of the page language.
WEB_WORDS = """
    app best blog buy cheap club com daily docs edu forum free games gov home html index info live mail media mobile
    net news online org page shop site store top web wiki world www
""".split()

# Maximum length of the word prefix used as the join key. Longer words are compared in full after the join.
_KEY_LETTERS = 24

# Minimum probability of a seed word, however rare it is in the corpus.
_LISTED_PROBABILITY = 1e-5

# Cap on word probability. Words such as "in" are frequent in prose, but would over-segment names such as "win".
_MAX_PROBABILITY = 0.005

# Per-letter penalty for an out-of-vocabulary word, added to the cost of a word seen once.
_UNKNOWN_LETTER_COST = math.log(10)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Unigrams:
    """The materialized `cost` (negative log probability) of each known `word`, and the cost of a word seen once."""

    costs: DataFrame
    unknown_cost: float

    @classmethod
    def of(
        cls,
        word_counts_df: DataFrame,
        seed_words: Sequence[str] = (*BLOCKED_WORDS, *WEB_WORDS),
    ) -> "Unigrams":
        """Build from lower-case `word` and `count`, as returned by `count_words`. `seed_words` are always included.

        Single letters are excluded, or every out-of-vocabulary word would be split into letters.
        """
        counts_df = materialize(
            word_counts_df.select("word", "count").filter(
                "count > 0 AND length(word) > 1"
            )
        )
        total = max(
            counts_df.selectExpr("coalesce(sum(count), 0)").first()[0],
            1 / _LISTED_PROBABILITY,
        )
        seed_exprs = [
            f"explode({_string_array_sql(seed_words)}) AS word",
            f"{total * _LISTED_PROBABILITY}D AS count",
        ]
        vocabulary_df = counts_df.unionByName(
            counts_df.sparkSession.range(0, 1, 1, 1).selectExpr(*seed_exprs)
        )
        cost_sql = f"-ln(least(count / {total}D, {_MAX_PROBABILITY}D)) AS cost"
        return cls(vocabulary_df.selectExpr("word", cost_sql), math.log(total))


@dataclass(frozen=True)
class UrlModel:
    """The segmentation model, the materialized `weight` of each `token`, and the prior log-odds of a blocked URL."""

    unigrams: Unigrams
    weights: DataFrame
    log_prior: float


def fit_url_model(labelled_df: DataFrame, unigrams: Unigrams) -> UrlModel:
    """Fit naive Bayes with Laplace smoothing to rows with a `url` and an `is_blocked` label.

    Rows are deduplicated by host and path, and count as blocked if any duplicate is. Other columns and
    rows with a null label or no words are ignored. A model trained on no rows allows every URL.
    """
    valid_df = labelled_df.filter("is_blocked IS NOT NULL").select("url", "is_blocked")
    addresses_df = (
        _with_url_parts(valid_df, "address")
        .groupBy("address", "host", "path")
        .agg(*agg_each("bool_or", "is_blocked"))
    )

    def count_tokens() -> DataFrame:
        distinct_df = materialize(addresses_df)
        training_df = _tokenize_addresses(distinct_df, unigrams).join(
            distinct_df.select("address", "is_blocked"), "address"
        )
        # Append one null sentinel token per address, so its counts give the number of addresses in each class.
        tokens_df = training_df.selectExpr(
            "is_blocked", "explode(array_append(tokens, string(NULL))) AS token"
        )
        return tokens_df.groupBy("token").agg(
            *named_columns(
                blocked="count_if(is_blocked)", allowed="count_if(NOT is_blocked)"
            )
        )

    counts_df = with_columns(
        materialize_with_cleanup(labelled_df.sparkSession, count_tokens),
        weight="ln((blocked + 1) / (allowed + 1))",
    )
    class_total_template = "sum(IF(token IS NULL, NULL, {} + 1))"
    total_exprs = [
        "sum(IF(token IS NULL, weight, 0))",
        f"ln({class_total_template.format('blocked')} / {class_total_template.format('allowed')})",
    ]
    log_prior, log_size_ratio = (
        total or 0.0 for total in counts_df.selectExpr(*total_exprs).first()
    )
    weights_df = counts_df.filter("token IS NOT NULL").selectExpr(
        "token", f"weight - {log_size_ratio}D AS weight"
    )
    return UrlModel(unigrams, weights_df, log_prior)


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, model: UrlModel
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict`, `block_score` and `tokens`.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lower-cased, and the path from
    there to a `?` or `#`. `rules_df` holds `host`, `path` and a `verdict` of allow or block. A rule
    matches its host and subdomains by path prefix. The longest match wins, and ties resolve to block.
    If no rule matches, the verdict is block when `block_score` exceeds 0.5.
    The tokens are the host's words followed by the path's words, the latter prefixed with `/`.
    Tokens not seen in training have zero weight.

    A URL that is null or has no `://` gets an empty host and path. A URL with no words scores 0.
    Long URLs are not truncated, and duplicate rows each get a result. Other columns are preserved
    unless they collide with an output column, and empty input returns no rows.
    """
    output_cols = ["host", "path", "rule", "verdict", "block_score", "tokens"]
    key_col = unique_column_name(pages_df, "address")
    parsed_df = _with_url_parts(pages_df.drop(*output_cols), key_col)

    def classify_addresses() -> DataFrame:
        distinct_df = materialize(
            parsed_df.selectExpr(f"{key_col} AS address", "host", "path").distinct()
        )
        scores_df = _with_block_score(
            materialize(_tokenize_addresses(distinct_df, model.unigrams)), model
        )
        return scores_df.join(
            _match_rules(distinct_df, rules_df), "address", "full"
        ).withColumnRenamed("address", key_col)

    return with_columns(
        parsed_df.join(
            materialize_with_cleanup(pages_df.sparkSession, classify_addresses).select(
                key_col, *output_cols[2:]
            ),
            key_col,
            "left",
        ),
        verdict="coalesce(verdict, IF(block_score > 0.5, 'block', 'allow'))",
        block_score="coalesce(block_score, 0)",
        tokens="coalesce(tokens, array())",
    ).drop(key_col)


def count_words(texts_df: DataFrame, text_sql: str = "text") -> DataFrame:
    """Return each lower-case `word` in the expression `text_sql` with its `count`, excluding parts of URLs and codes."""
    token_counts_df = (
        texts_df.selectExpr(rf"explode(split({text_sql}, '\\s+')) AS piece")
        .groupBy("piece")
        .count()
    )
    word_pattern = literal(r"^\p{P}*(\p{L}+)\p{P}*$")
    words_df = token_counts_df.selectExpr(
        f"lower(regexp_extract(piece, {word_pattern})) AS word", "count"
    ).filter("word <> ''")
    return words_df.groupBy("word").agg(*named_columns(count="sum(count)"))


def segment_names(names_df: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Segment each distinct, non-empty `name` into its most likely `words`, matching known words of any length."""
    keyed_df = materialize(
        names_df.filter("name <> ''")
        .selectExpr("unhex(md5(name)) AS key", "name")
        .distinct()
    )
    # A regex lookahead extracts the substring at each offset without copying a long name once per offset.
    substrings_sql = f"regexp_extract_all(name, '(?s)(?=(.{{1,{_KEY_LETTERS}}})).', 1)"
    substrings_df = keyed_df.selectExpr(
        "key", f"posexplode({substrings_sql}) AS (start, onward)"
    )
    prefixes_sql = "explode(transform(sequence(1, length(onward)), size -> left(onward, size))) AS head"
    vocabulary_df = with_columns(unigrams.costs, head=f"left(word, {_KEY_LETTERS})")
    grouped_matches = (
        substrings_df.selectExpr("key", "start", prefixes_sql)
        .join(vocabulary_df, "head")
        .groupBy("key")
    )
    lattices_df = grouped_matches.agg(
        *named_columns(arcs="collect_list(struct(start, word, cost))")
    )
    segment = partial(_segment_batches, unigrams.unknown_cost)
    return (
        keyed_df.join(lattices_df, "key", "left")
        .drop("key")
        .mapInArrow(segment, "name string, words array<string>")
    )


def find_best_segmentation(
    name: str, arcs: Iterable[tuple[int, int, float]], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of a name. `arcs` holds the end, start and cost of each known word in it.

    Any substring can also be an out-of-vocabulary word. Its cost is linear in its length, so only the
    best candidate in progress has to be tracked. Ties go to the segmentation with the longer last word.
    """
    arcs_by_end: dict[int, list[tuple[int, float]]] = {}
    for end, start, cost in arcs:
        arcs_by_end.setdefault(end, []).append((start, cost))
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        running_cost, unknown_start = min(
            best_unknown, (best[-1][0] + unknown_cost, end - 1)
        )
        best_unknown = (running_cost + _UNKNOWN_LETTER_COST, unknown_start)
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in arcs_by_end.get(end, ())
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _segment_batches(
    unknown_cost: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def segment_name(name: str, arcs: list[dict] | None) -> list[str]:
        matches = (
            arc.values()
            for arc in arcs or ()
            if name.startswith(arc["word"], arc["start"])
        )
        return find_best_segmentation(
            name,
            ((start + len(word), start, cost) for start, word, cost in matches),
            unknown_cost,
        )

    for batch in batches:
        words = [segment_name(**row) for row in batch.to_pylist()]
        yield pa.record_batch(
            {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
        )


def _string_array_sql(words: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(literal, words))}) AS array<string>)"


def _with_url_parts(pages_df: DataFrame, key_col: str) -> DataFrame:
    """Add the `host` and `path` of each `url`, and their MD5 hash as `key_col`."""
    extract_template = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"
    host_sql = f"translate({extract_template.format(1)}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    return with_columns(
        with_columns(pages_df, host=host_sql, path=extract_template.format(2)),
        **{key_col: "unhex(md5(host || path))"},
    )


def _tokenize_addresses(addresses_df: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Return the ordered host and path `tokens` for each `address` that contains letters."""
    part_exprs = "host", "coalesce(try_url_decode(path), path)"
    host_names_sql, path_names_sql = (
        rf"regexp_extract_all(lower({part}), '\\p{{L}}+', 0)" for part in part_exprs
    )
    name_arrays_df = addresses_df.selectExpr(
        "address", f"{host_names_sql} AS of_host", f"{path_names_sql} AS of_path"
    )
    names_df = name_arrays_df.selectExpr(
        "address",
        "size(of_host) AS path_start",
        "posexplode(of_host || of_path) AS (place, name)",
    )
    segmented_df = join_summary(names_df, segment_names(names_df, unigrams), ["name"])
    prefixed_df = with_columns(
        segmented_df,
        words="IF(place < path_start, words, transform(words, word -> '/' || word))",
    )
    return prefixed_df.groupBy("address").agg(
        *named_columns(
            tokens="flatten(array_sort(collect_list(struct(place, words))).words)"
        )
    )


def _with_block_score(addresses_df: DataFrame, model: UrlModel) -> DataFrame:
    token_weights_df = addresses_df.selectExpr(
        "address", "explode(tokens) AS token"
    ).join(model.weights, "token", "left")
    log_odds_sql = f"{model.log_prior}D + coalesce(sum(weight), 0)"
    scores_df = token_weights_df.groupBy("address").agg(
        *named_columns(block_score=f"1 / (1 + exp(-({log_odds_sql})))")
    )
    return addresses_df.join(scores_df, "address")


def _match_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each `address` that has a match."""
    valid_rules_df = rules_df.filter("host <> '' AND verdict IN ('allow', 'block')")
    valid_rules_df = materialize(
        valid_rules_df.selectExpr(
            "lower(host) AS domain", "coalesce(path, '') AS prefix", "verdict"
        )
    )
    max_depth = valid_rules_df.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domains_sql = f"array_distinct(transform(sequence(1, {max_depth}), depth -> substring_index(host, '.', -depth)))"
    candidates_df = addresses_df.selectExpr(
        "address", "path", f"explode({domains_sql}) AS domain"
    ).join(valid_rules_df, "domain")
    best_match_sql = (
        "max(struct(length(domain || prefix), verdict, domain || prefix AS rule))"
    )
    best_matches_df = (
        candidates_df.filter("startswith(path, prefix)")
        .groupBy("address")
        .agg(*named_columns(winner=best_match_sql))
    )
    return best_matches_df.select("address", "winner.rule", "winner.verdict")
