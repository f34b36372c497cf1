"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration.

The features measure the density of lexicon words, their proximity to second-person pronouns, and
signs of shouting or obfuscated spelling. The lexicon is seeded with a list of insults and extended
with marker words learned from the toxic training documents, which lets it cover other languages.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.llm.corpus import VALID_UTF8_TEXT, bounded_sample
from lotflow.llm.words import (
    Characters,
    Words,
    all_characters,
    build_alphanumeric_symbol_table,
    chunk_text_batches,
)
from lotflow.session import run_concurrently
from lotflow.sources.scratch import materialize, short_lived_steps

# Common English insults, used to seed the lexicon.
INSULTS = """
    asshole bastard bitch clown creep cretin degenerate dickhead disgusting dumb dumbass fool freak fuck fucker
    fucking idiot idiotic idiots imbecile jackass jerk loser losers lowlife moron moronic morons pathetic prick scum
    scumbag shit stupid trash twat vermin wanker worthless
""".split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = """
    you your yours yourself youre u ur
    tu toi vous votre vos
    du dich dir dein deine euch
    tú usted ustedes vosotros
""".split()

# Leetspeak digits and symbols, mapped to the letters they replace.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

FEATURES = (
    "lexicon_density",
    "peak_density",
    "lexicon_hits",
    "distinct_hits",
    "certain_density",
    "strongest_word",
    "second_person_proximity",
    "second_person_density",
    "capitals_rate",
    "punctuation_rate",
    "lookalike_rate",
    "stretch_rate",
    "spelled_out_rate",
)

# Sliding window size for peak density, in words. The window keeps a long text from diluting an abusive passage.
_PEAK_WINDOW_WORDS = 200

# Prior odds that a word is a toxicity marker, and the expected fraction of a marker's documents that are toxic.
_MARKER_ODDS, _MARKER_PRECISION = 1e-3, 0.95

# Words whose log-odds of being a marker fall below this threshold get zero weight.
_MIN_LOG_ODDS = -3.0

_FOLDS = 3

# Weight of the raw score in the final score, which preserves the ranking where the calibration curve is flat.
_UNCALIBRATED_SHARE = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes, their toxicity marker log-odds, and the log-likelihood ratio per clean or toxic document."""

    hashes: np.ndarray
    log_odds: np.ndarray
    evidence: tuple[float, float]

    def weights(self, words: Words, training_labels: np.ndarray | None) -> np.ndarray:
        """Return each word's probability of being a marker. Training texts get leave-one-out weights."""
        # Nearly all words are outside the lexicon, so prefilter on the top hash bits to skip most binary searches.
        has_prefix = np.zeros(1 << 20, bool)
        has_prefix[self.hashes >> 44] = True
        word_indices = np.flatnonzero(has_prefix[words.hashes >> 44])
        lexicon_indices = np.searchsorted(self.hashes, words.hashes[word_indices])
        is_match = (
            self.hashes.take(lexicon_indices, mode="clip") == words.hashes[word_indices]
        )
        word_indices = word_indices[is_match]
        log_odds = self.log_odds[lexicon_indices[is_match]]
        if training_labels is not None:
            log_odds = log_odds - np.take(
                self.evidence, training_labels[words.owners[word_indices]]
            )
        weights = np.zeros(len(words.hashes))
        weights[word_indices] = np.where(
            log_odds > _MIN_LOG_ODDS, 0.5 + 0.5 * np.tanh(log_odds / 2), 0
        )
        return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, one tree ensemble per fold and a calibration model. If untrained, every text scores `base_rate`."""

    lexicon: Lexicon
    base_rate: float
    ensembles: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full `text` of each row, returning its `doc_id`, a `score` from 0 to 1, and `FEATURES`.

        A null or empty text has all-zero features and scores like a harmless one. Duplicate rows
        and rows with a null id are scored normally. Other columns are ignored regardless of their
        names, and empty input returns no rows.
        """
        texts_df = docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"{VALID_UTF8_TEXT} AS text"
        )
        features_df = _with_features(texts_df, self.lexicon)
        if self.calibration is None:
            return features_df.selectExpr(
                "doc_id", f"{self.base_rate!r}D AS score", *FEATURES
            )
        calibrated_df = self.calibration.transform(
            _with_raw_score(features_df, self.ensembles)
        )
        score_sql = (
            f"least(1, calibrated + {_UNCALIBRATED_SHARE}D * (raw_score - calibrated))"
        )
        return calibrated_df.selectExpr("doc_id", f"{score_sql} AS score", *FEATURES)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    trees: int = 16,
    max_depth: int = 3,
    max_training_rows: int = 20_000,
) -> ToxicityModel:
    """Train on `docs` (`doc_id`, `text`) joined by `doc_id` to `labels`, whose `toxic` column is 0 or 1.

    At most `max_training_rows` documents are used, split into three folds. Each fold is scored by
    `trees` trees trained on the others, and the calibration is fitted to these out-of-fold scores.
    Exact duplicates count once and near-duplicates share a fold. Other label values are ignored, and
    an id with conflicting labels counts as toxic. If either class has fewer than three distinct texts,
    the model predicts the toxic base rate for every text. The lexicon includes every word in the
    training documents that is sufficiently likely to be a marker.
    """
    spark = docs.sparkSession
    with short_lived_steps(spark):
        training_df = _build_training_set(docs, labels, max_training_rows)
        class_stats_df = training_df.groupBy("toxic").agg(
            *named_columns(families="sum(weight)", words="sum(weight * size(words))")
        )
        totals = np.zeros((2, 2))
        for label, *stats in class_stats_df.collect():
            totals[label] = stats
        cluster_counts, word_counts = totals.round(6).T
        lexicon = _fit_lexicon(
            training_df, (word_counts[1] + 1) / (word_counts.sum() + 2), insults
        )
        base_rate = float(cluster_counts[1] / max(1, cluster_counts.sum()))
        if cluster_counts.min() < _FOLDS:
            return ToxicityModel(lexicon, base_rate)

        features_df = _with_features(
            training_df.select("toxic", "fold", "weight", "text"), lexicon
        )
        # The sample is now bounded and narrow. One sorted partition makes training independent of input partitioning.
        sample_df = materialize(
            features_df.repartition(1).sortWithinPartitions(
                "fold", "toxic", "weight", *FEATURES
            )
        )
        estimator = GBTClassifier(
            labelCol="toxic",
            weightCol="weight",
            maxIter=trees,
            maxDepth=max_depth,
            seed=0,
        )
        estimator.setParams(stepSize=0.3, maxBins=128, checkpointInterval=-1)
        fit_tasks = (
            partial(estimator.copy().fit, sample_df.filter(f"fold <> {fold}"))
            for fold in range(_FOLDS)
        )
        ensembles = run_concurrently(spark, *fit_tasks)
        out_of_fold_dfs = (
            _with_raw_score(sample_df.filter(f"fold = {fold}"), [model])
            for fold, model in enumerate(ensembles)
        )
        isotonic = IsotonicRegression(
            featuresCol="raw_score", labelCol="toxic", weightCol="weight"
        )
        calibration = isotonic.setPredictionCol("calibrated").fit(
            union_all(out_of_fold_dfs)
        )
    return ToxicityModel(lexicon, base_rate, ensembles, calibration)


def _build_training_set(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Return materialized training texts with distinct `words`, a `fold`, and a `weight` split among near-duplicates."""
    grouped_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels_df = bounded_sample(
        materialize(grouped_labels.agg(*named_columns(toxic="int(max(toxic))"))),
        "doc_id",
        most,
    )
    texts_df = docs.selectExpr("doc_id", f"{VALID_UTF8_TEXT} AS text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    distinct_df = texts_df.select("toxic", "text").distinct()
    tokenized_df = materialize(
        distinct_df.mapInArrow(
            _extract_words, "toxic int, text string, words array<bigint>, family bigint"
        )
    )
    clusters_df = tokenized_df.groupBy("toxic", "family").agg(
        *named_columns(weight="1 / count(*)")
    )
    # Assign folds round-robin per class, so every fold has both classes. The cluster count never exceeds `most`.
    folds_df = clusters_df.orderBy("family", "toxic").limit(most)
    folds_df = with_columns(
        folds_df,
        fold=f"row_number() OVER (PARTITION BY toxic ORDER BY family) % {_FOLDS}",
    )
    return tokenized_df.join(broadcast(materialize(folds_df)), ["toxic", "family"])


def _extract_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's distinct word hashes and its `family`, a shingle MinHash that near-duplicates usually share."""
    symbol_table = build_alphanumeric_symbol_table()
    is_letter = np.strings.isalpha(all_characters())
    for chunk in chunk_text_batches(batches):
        words = _normalise_leetspeak(Characters.of(chunk["text"]), is_letter).words(
            symbol_table
        )
        doc_words, doc_shingles = (
            np.split(hashes, words.bounds[1:-1])
            for hashes in (words.hashes, words.ngrams(5)[0])
        )
        distinct_words = pa.array(
            [np.unique(hashes).view(np.int64) for hashes in doc_words],
            pa.list_(pa.int64()),
        )
        min_hashes = np.array(
            [
                hashes[: max(1, len(hashes) - 4)].min(initial=2**64 - 1)
                for hashes in doc_shingles
            ]
        )
        yield chunk.append_column("words", distinct_words).append_column(
            "family", pa.array(min_hashes.view(np.int64))
        )


def _fit_lexicon(
    training_df: DataFrame, toxic_rate: float, insults: Sequence[str]
) -> Lexicon:
    """Estimate the log-odds that each word's documents are nearly all toxic, versus the baseline `toxic_rate`."""
    precision = max(_MARKER_PRECISION, (1 + toxic_rate) / 2)
    evidence = math.log((1 - precision) / (1 - toxic_rate)), math.log(
        precision / toxic_rate
    )
    grouped_words = training_df.selectExpr(
        "explode(words) AS word", "toxic", "weight"
    ).groupBy("word")
    log_odds_sql = f"{math.log(_MARKER_ODDS)}D + sum(weight * IF(toxic = 1, {evidence[1]}D, {evidence[0]}D))"
    log_odds_df = grouped_words.agg(
        *named_columns(log_odds=f"round({log_odds_sql}, 6)")
    )
    learned_words = log_odds_df.filter(
        f"log_odds > {_MIN_LOG_ODDS + evidence[0]}D"
    ).toArrow()
    seed_hashes = _hash_words(insults)
    hashes, first_indices = np.unique(
        np.concatenate([seed_hashes, learned_words["word"].to_numpy().view(np.uint64)]),
        return_index=True,
    )
    return Lexicon(
        hashes,
        np.concatenate([np.full(len(seed_hashes), np.inf), learned_words["log_odds"]])[
            first_indices
        ],
        evidence,
    )


def _with_features(texts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace `text` with the `FEATURES` columns and a `features` vector assembled from them."""
    schema = ", ".join(
        [texts_df.drop("text").schema.toDDL(), *(f"{name} double" for name in FEATURES)]
    )
    features_df = texts_df.mapInArrow(partial(_extract_features, lexicon), schema)
    return features_df.withColumn("features", array_to_vector(array(*FEATURES)))


def _with_raw_score(
    rows: DataFrame, ensembles: Sequence[GBTClassificationModel]
) -> DataFrame:
    rows = with_columns(rows, raw_score="0D")
    for ensemble in ensembles:
        contribution = vector_to_array(col("probability"))[1] / len(ensembles)
        rows = (
            ensemble.transform(rows)
            .withColumn("raw_score", col("raw_score") + contribution)
            .select(*rows.columns)
        )
    return rows


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return (
        Characters.of(pa.array([" ".join(words)]))
        .words(build_alphanumeric_symbol_table())
        .hashes
    )


def _normalise_leetspeak(characters: Characters, is_letter: np.ndarray) -> Characters:
    """Replace each leetspeak character that directly precedes a letter with the letter it represents."""
    replacements = np.zeros(128, np.uint8)
    replacements[list(map(ord, _LEETSPEAK_MAP))] = list(
        map(ord, _LEETSPEAK_MAP.values())
    )
    codes = characters.codes.copy()
    leet_indices = np.flatnonzero(replacements.take(codes, mode="clip") > 0)
    leet_indices = leet_indices[is_letter[codes[leet_indices + 1]]]
    codes[leet_indices] = replacements[codes[leet_indices]]
    return Characters(codes, characters.bounds)


def _extract_features(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_alphanumeric_symbol_table()
    second_person_hashes = _hash_words(SECOND_PERSON)
    is_letter = np.strings.isalpha(all_characters())
    is_uppercase = np.strings.isupper(all_characters())
    for chunk in chunk_text_batches(batches):
        raw_chars = Characters.of(chunk["text"])
        normalised_chars = _normalise_leetspeak(raw_chars, is_letter)
        codes = raw_chars.codes
        lengths = np.diff(raw_chars.bounds)
        words = normalised_chars.words(symbol_table)
        training_labels = (
            chunk["toxic"].to_numpy() if "toxic" in chunk.column_names else None
        )
        is_second_person = np.isin(words.hashes, second_person_hashes)
        word_counts = np.maximum(words.sizes, 1)
        is_elongated = np.pad(
            (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]), (0, 2)
        )[: len(codes)]
        is_elongated[is_elongated] = is_letter[codes[is_elongated]]
        is_single_char = words.ends - words.starts == 1
        is_spelled_out = (
            is_single_char
            & np.roll(is_single_char, -1)
            & np.roll(is_single_char, -2)
            & words.ngrams(3)[1]
        )
        features = _lexicon_features(
            words, lexicon.weights(words, training_labels), is_second_person
        ) | {
            "second_person_density": words.total(is_second_person) / word_counts,
            "capitals_rate": raw_chars.count(is_uppercase.take(codes)) / lengths,
            "punctuation_rate": raw_chars.count(
                (codes == ord("!")) | (codes == ord("?"))
            )
            / lengths,
            "lookalike_rate": raw_chars.count(normalised_chars.codes != codes)
            / word_counts,
            "stretch_rate": raw_chars.count(is_elongated) / word_counts,
            "spelled_out_rate": words.total(is_spelled_out) / word_counts,
        }
        yield pa.record_batch(
            {name: chunk[name] for name in chunk.column_names if name != "text"}
            | features
        )


def _lexicon_features(
    words: Words, weights: np.ndarray, is_second_person: np.ndarray
) -> dict[str, np.ndarray]:
    doc_indices = words.owners
    # Offset positions per document so that windows and distances never cross a document boundary.
    positions = np.arange(len(doc_indices)) + doc_indices * 2**32
    hits = np.flatnonzero(weights)
    # Quantize to multiples of a power of two, so sums are exact and independent of preceding documents.
    weights, doc_indices = np.round(weights[hits] * 2**16) / 2**16, doc_indices[hits]
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    window_sums = (
        prefix_sums[
            np.searchsorted(positions[hits], positions[hits] + _PEAK_WINDOW_WORDS)
        ]
        - prefix_sums[:-1]
    )
    pronoun_positions = np.concatenate(
        [[-(2**32)], positions[is_second_person], [2**62]]
    )
    next_pronoun = np.searchsorted(pronoun_positions, positions[hits])
    distance = np.minimum(
        pronoun_positions[next_pronoun] - positions[hits],
        positions[hits] - pronoun_positions[next_pronoun - 1],
    )

    def max_per_doc(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(words.sizes))
        np.maximum.at(result, doc_indices, values)
        return result

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(words.sizes)).astype(float)

    is_first_hit = np.zeros(len(hits), bool)
    is_first_hit[
        np.unique(
            words.hashes[hits] + doc_indices.astype(np.uint64), return_index=True
        )[1]
    ] = True
    return {
        "lexicon_density": sum_per_doc(weights) / np.maximum(words.sizes, 1),
        "peak_density": max_per_doc(window_sums)
        / np.clip(words.sizes, 1, _PEAK_WINDOW_WORDS),
        "lexicon_hits": sum_per_doc(weights),
        "distinct_hits": sum_per_doc(weights * is_first_hit),
        "certain_density": sum_per_doc(weights == 1) / np.maximum(words.sizes, 1),
        "strongest_word": max_per_doc(weights),
        "second_person_proximity": max_per_doc(
            weights * (distance < _PEAK_WINDOW_WORDS) / np.maximum(distance, 1)
        ),
    }
