"""Detect credentials and use distinct owner counts to separate copied examples from live secrets.

Regex patterns find candidates, then distinct repositories and owners are counted per value hash across
the corpus. A tutorial key appears under many owners, while a leaked key appears under only one, however
often it is repeated. Numbers, slugs and digests are also rare, so a value that isn't assigned to a
secret-like name must also look random and follow a credential keyword. Everything runs in Spark SQL,
and values are shuffled or stored only as hashes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.columns import with_columns, literal, named_columns
from lotflow.llm.corpus import ROW_KEY, split_by_key_filter, unique_column_name
from lotflow.operators.joins import join_summary
from lotflow.sources.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class Pattern:
    """A detection rule: a `regex` match is a candidate if group `value_group` has at least `min_length` characters.

    `is_bare` marks patterns that can also match ordinary text.
    """

    kind: str
    regex: str
    value_group: int = 0
    min_length: int = 0
    is_bare: bool = False


# Patterns reported regardless of ownership: assignments to secret-like names, cloud access key ids and hex digests.
BASE_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Pattern("access", "AKIA[A-Z0-9]{14,}"),
    Pattern("hex", "[0-9a-f]{16,}", is_bare=True),
)

# Any other long run of token characters. Reported only if it mixes letters and digits and is classified as live.
LOOSE_TOKEN = Pattern("token", "[A-Za-z0-9+_-]{20,}", is_bare=True)

# Common placeholders used instead of real credentials.
_PLACEHOLDER = (
    "(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxxxx|12345678"
)

# Keywords that indicate a credential, unless followed by a digest or identifier keyword.
_CREDENTIAL_KEYWORD = (
    r"(?is)(?<![a-z])(api|access|auth|client|private|secret)?"
    r"(key|secret|token|password|passwd|credential|bearer|auth|authorization)s?(?![a-z])"
    r"(?!.*(?<![a-z])(commit|revision|sha|md5|hash|checksum|digest|fingerprint|uuid)(?![a-z]))"
)

# In characters: the keyword lookback window, and the maximum gap between listed values that share a keyword.
_KEY_WORD_REACH, _LIST_GAP = 40, 6

# Token prefixes of well-known services. A value with one of these needs no keyword.
_TOKEN_PREFIX = "^(gh[opsru]_|github_pat_|glpat-|[rs]k_live_|xox[abps]-|npm_|AIza)"

_UUID = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"

# Random values switch between digits, lowercase and uppercase at nearly every other character; words rarely do.
_CHANGE_OF_KIND = "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
_LEAST_CHANGE_SHARE = 0.15

_MIN_ENTROPY_PER_CHARACTER = 2.5


@dataclass(frozen=True)
class Ownership:
    """SQL expressions for a document's owner and repository, and the counts a value must reach to be an example."""

    owner: str = "owner"
    repository: str = "repository"
    example_owners: int = 3
    example_repositories: int = 4


def find_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return `doc_id` and a `secrets` array, sorted by start and then kind, for each row of `doc_id` and `text`.

    Each secret has a `kind`; the match's `start`, exclusive `end` and `value_start` as 0-based code point
    offsets; the number of `owners` and `repositories` containing the value; and a `verdict`:

    * `example` if it is widely copied;
    * `ordinary` if it is a bare hex string or token that doesn't look random or has no preceding keyword;
    * `placeholder` if it has low entropy or contains placeholder text;
    * otherwise `live`.

    Texts are scanned in full, and null or empty texts have no secrets. All null owners count as one, as
    do an owner's null repositories. Duplicate rows each get a result but don't increase these counts.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    joined = docs.selectExpr(f"{ROW_KEY} AS row_key").join(
        _find_secrets_by_row(docs, ownership), "row_key", "left"
    )
    return joined.selectExpr("row_key.doc_id", "coalesce(secrets, array()) AS secrets")


def redact_secrets(
    docs: DataFrame, ownership: Ownership = Ownership(), replacement: str = "<SECRET>"
) -> DataFrame:
    """Replace each live secret value in `text` with `replacement`. Overlapping values share one replacement.

    All rows and all other columns are preserved, regardless of column name. See `find_secrets`.
    """
    key_col = unique_column_name(docs, "row_key")
    gaps_col = unique_column_name(docs, "gaps")
    live_secrets = (
        _find_secrets_by_row(docs, ownership)
        .selectExpr("row_key", "inline(secrets)")
        .filter("verdict = 'live'")
    )
    preceding_window = "PARTITION BY row_key ORDER BY value_start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    spans_by_row = with_columns(
        live_secrets, covered=f"max(end) OVER ({preceding_window})"
    ).groupBy("row_key")
    gap = "IF(covered > value_start, NULL, struct(coalesce(covered, 0) AS start, value_start AS end))"
    tail = "struct(max(end) AS start, bigint(NULL) AS end)"
    gaps_by_row = materialize(
        spans_by_row.agg(
            *named_columns(
                gaps=f"array_append(array_sort(collect_list({gap})), {tail})"
            )
        )
    )
    # A UTF-8 substring scans from the start of the text. Slicing a character array costs only the gap's length.
    gap_text = "array_join(slice(letters, int(gap.start) + 1, int(coalesce(gap.end, size(letters)) - gap.start)), '')"
    segments = f"transform(array(split(text, '')), letters -> transform({gaps_col}, gap -> {gap_text}))[0]"
    candidate_docs, clean_docs = split_by_key_filter(docs, gaps_by_row)
    joined = candidate_docs.join(
        gaps_by_row.toDF(key_col, gaps_col), F.expr(f"{ROW_KEY} = {key_col}"), "left"
    )
    redacted = with_columns(
        joined,
        text=f"IF({gaps_col} IS NULL, text, array_join({segments}, {literal(replacement)}))",
    )
    return clean_docs.union(redacted.drop(key_col, gaps_col))


def _find_secrets_by_row(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Materialize the `secrets` array for each `row_key` with at least one finding."""

    def classify_candidates() -> DataFrame:
        matches = materialize(_extract_matches(docs, ownership))
        per_owner = matches.groupBy("value_hash", "owner").agg(
            *named_columns(repositories="count(DISTINCT repository)")
        )
        value_stats = per_owner.groupBy("value_hash").agg(
            *named_columns(owners="count(*)", repositories="sum(repositories)")
        )
        is_example = f"owners >= {ownership.example_owners} AND repositories >= {ownership.example_repositories}"
        verdict = f"CASE WHEN {is_example} THEN 'example' WHEN is_announced THEN looks ELSE 'ordinary' END"
        spans = with_columns(
            join_summary(_locate_candidates(matches), value_stats, ["value_hash"]),
            verdict=verdict,
        )
        findings = spans.filter(
            f"kind <> '{LOOSE_TOKEN.kind}' OR verdict = 'live' AND NOT is_covered"
        )
        secret = "struct(kind, start, end, value_start, owners, repositories, verdict)"
        sorted_secrets = f"array_sort(collect_list(struct(start, kind_rank, {secret} AS secret))).secret"
        return findings.groupBy("row_key").agg(*named_columns(secrets=sorted_secrets))

    return materialize_with_cleanup(docs.sparkSession, classify_candidates)


def _extract_matches(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Extract all pattern matches and how far each advances the scan offset. Only candidates have a `value_hash`."""
    patterns = [*BASE_PATTERNS, LOOSE_TOKEN]
    extract_exprs = [
        f"regexp_extract_all(text, {literal(pattern.regex)}, 0)" for pattern in patterns
    ]
    extracted = docs.selectExpr(
        f"{ROW_KEY} AS row_key",
        f"xxhash64({ownership.owner}) AS owner",
        f"xxhash64({ownership.repository}) AS repository",
        "text",
    ).selectExpr(
        "*", f"posexplode(array({', '.join(extract_exprs)})) AS (kind_rank, matches)"
    )

    def case_by_kind(exprs: list[str]) -> str:
        return f"CASE kind_rank {' '.join(f'WHEN {rank} THEN {expr}' for rank, expr in enumerate(exprs))} END"

    # Spark doesn't return match offsets, so derive them from the lengths of the text between matches.
    gap_texts = case_by_kind(
        [f"split(text, {literal(pattern.regex)})" for pattern in patterns]
    )
    has_keyword = f"right(gap, {_KEY_WORD_REACH}) RLIKE {literal(_CREDENTIAL_KEYWORD)}"
    keyword_flag = f"CASE WHEN {has_keyword} THEN true WHEN length(gap) > {_LIST_GAP} THEN false END AS announces"
    gaps = f"transform(slice({gap_texts}, 1, size(matches)), gap -> struct(length(gap) AS size, {keyword_flag}))"
    with_gaps = with_columns(extracted.filter("size(matches) > 0"), gaps=gaps).drop(
        "text"
    )
    exploded = with_gaps.selectExpr(
        "* EXCEPT (matches, gaps)",
        "posexplode(arrays_zip(matches, gaps)) AS (turn, hit)",
    )
    value = case_by_kind(
        [
            f"regexp_extract(hit.matches, {literal(pattern.regex)}, {pattern.value_group})"
            for pattern in patterns
        ]
    )
    length_checks = [
        f"length(value) >= {pattern.min_length}" for pattern in BASE_PATTERNS
    ]
    is_candidate = case_by_kind(
        [*length_checks, "value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'"]
    )
    is_bare = case_by_kind([str(pattern.is_bare) for pattern in patterns])
    return with_columns(
        with_columns(exploded, value=value),
        kind=case_by_kind([literal(pattern.kind) for pattern in patterns]),
        advance="hit.gaps.size + length(hit.matches)",
        match_length="length(hit.matches)",
        value_length="length(value)",
        value_hash=f"IF({is_candidate}, unhex(sha2(value, 256)), NULL)",
        is_announced=f"NOT {is_bare} OR value RLIKE {literal(_TOKEN_PREFIX)} OR hit.gaps.announces",
        looks=_classify_value("value", is_bare),
    ).drop("hit", "value")


def _classify_value(value: str, is_bare: str) -> str:
    """Build the SQL verdict expression for a value that appears in a credential context and isn't widely copied."""
    characters = f"array_distinct(split({value}, ''))"
    frequencies = f"transform({characters}, one -> 1 - length(replace({value}, one)) / length({value}))"
    entropy = (
        f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"
    )
    is_random = f"regexp_count({value}, {literal(_CHANGE_OF_KIND)}) >= {_LEAST_CHANGE_SHARE} * length({value})"
    return f"""CASE
        WHEN {is_bare} AND (NOT {is_random} OR {value} RLIKE {literal(_UUID)}) THEN 'ordinary'
        WHEN {entropy} < {_MIN_ENTROPY_PER_CHARACTER} THEN 'placeholder'
        WHEN {value} RLIKE {literal(_PLACEHOLDER)} AND NOT {is_random} THEN 'placeholder'
        ELSE 'live'
    END"""


def _locate_candidates(matches: DataFrame) -> DataFrame:
    """Compute candidate offsets for each distinct row and flag candidates covered by a base pattern match."""
    deduplicated = matches.drop("owner", "repository").distinct().repartition("row_key")
    window = "OVER (PARTITION BY row_key, kind_rank ORDER BY turn)"
    with_end = with_columns(
        deduplicated,
        end=f"sum(advance) {window}",
        is_announced=f"last(is_announced, true) {window}",
    )
    spans = with_columns(
        with_end.filter("value_hash IS NOT NULL"),
        start="end - match_length",
        value_start="end - value_length",
    )
    base_end = f"max(IF(kind = '{LOOSE_TOKEN.kind}', 0, end)) OVER (PARTITION BY row_key ORDER BY start)"
    return with_columns(spans, is_covered=f"{base_end} >= end")
