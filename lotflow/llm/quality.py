"""A positive-unlabelled (PU) quality classifier, trained only on trusted documents and the unlabelled corpus.

The corpus is a mixture of good (positive) and bad (negative) text. Given the class prior, the fraction of
good text, the risk on negatives is the loss on the corpus minus the prior times the loss on the trusted
documents. This estimate is unbiased, but a model can drive it below zero by overfitting, so it is clamped
at zero (Kiryo et al., 2017). The prior comes from best bin estimation with an initial ranking model that
separates trusted from unlabelled text (Garg et al., 2021).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import stddev_pop

from lotflow.functions.columns import named_columns
from lotflow.llm.corpus import bounded_sample, select_keyed_texts, exclude_by_row_key
from lotflow.llm.spelling import SpellingModel, fit_spelling_model, letter_alphabet
from lotflow.llm.words import (
    Characters,
    all_characters,
    build_whitespace_symbol_table,
    chunk_text_batches,
)
from lotflow.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    short_lived_steps,
)

_CHARACTER_CLASSES = (
    "symbols",
    "letters",
    "capitals",
    "digits",
    "spaces",
    "line_breaks",
    "punctuation",
    "exclamations",
)

_WORD_SHAPES = (
    "letterless_words",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_trigrams",
)

FEATURES = (*_CHARACTER_CLASSES, *_WORD_SHAPES, "rare_spellings")

# These weights are regularised towards the given values, and all others towards 0. This penalises spellings
# never seen in trusted text, even if the training corpus contained none.
_EXPECTED_WEIGHTS = {"rare_spellings": -20.0}

# Approximate fan-in for the tree aggregation of per-task loss sums.
_SUMS_PER_TASK = 256

_PUNCTUATION = ".,;:'\"()-‘’“”«»–—。、，"

# Smooth ratios by adding this many words to the denominator, so one word can't dominate a short text's score.
_PADDING_WORDS, _CHARACTERS_PER_WORD = 5, 6

# Only count trigram repeats within this many words, so the ratio doesn't grow with text length.
_REPEAT_WINDOW = 200

# Each step scans the corpus features, so stop early once the improvement is negligible.
_STEPS, _LEAST_GAIN = 600, 1e-8

# Each pass tries all of these damping factors, ranging from a short gradient step to nearly a full Newton step.
_DAMPINGS = 0.25 ** np.arange(-1, 11)

# Larger steps can push a rare type of bad text far onto the positive side, where the sigmoid loss is too flat to recover.
_MAX_STEP_SIZE = 1.0

# L2 strength, in units of trusted rows. Higher for the initial model: it only ranks, and overfitting biases the prior.
_WEIGHT_DECAY, _RANKING_WEIGHT_DECAY = 1.0, 10.0


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `FEATURES`, with the class prior (fraction of good text) used to fit it."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    prior: float = 0.5

    def score(self, prefix: str = "") -> str:
        """Return a SQL expression for a score in [0, 1], over feature columns whose names are prefixed with `prefix`."""
        terms = (
            f"{weight!r}D * {prefix}{name}"
            for weight, name in zip(self.weights, FEATURES, strict=True)
        )
        return f"1 / (1 + exp(-({' + '.join(terms)} + {self.bias!r}D)))"


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Score each row of `doc_id` and `text`, using documents whose `doc_id` is in `trusted` as positive examples.

    Returns `doc_id` and a `score` in [0, 1] that depends on the full text and on no other column.
    See `fit_quality_model` for the options.

    Null, empty or blank text scores 0. Duplicate rows are all scored but count once in training. Rows with
    a null id are never trusted. If there is no trusted text, all non-blank text scores 0.5. Other columns
    are ignored regardless of their names, and empty input returns no rows.
    """
    return _compute_scores(docs, trusted, prior, max_training_rows).select(
        "row_key.doc_id", "score"
    )


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float,
    prior: float | None = None,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Return the documents whose `score_quality` score is at least `threshold`, preserving all columns."""
    rejected = _compute_scores(docs, trusted, prior, max_training_rows).filter(
        f"score < {threshold}D"
    )
    return exclude_by_row_key(docs, materialize(rejected.select("row_key").distinct()))


def quality_features(
    docs: DataFrame, spelling: SpellingModel | None = None
) -> DataFrame:
    """Return `row_key`, `doc_id`, `has_words` and the `FEATURES` (character and word ratios) for each row.

    `rare_spellings` is the fraction of letter trigrams that are rare under `spelling`, or 0 if no model is given.
    """
    texts = select_keyed_texts(docs)
    fields = [
        texts.select("row_key").schema.toDDL(),
        "has_words boolean",
        *(f"{name} double" for name in FEATURES),
    ]
    return texts.mapInArrow(
        partial(_extract_features, spelling), ", ".join(fields)
    ).select("row_key.doc_id", "*")


def fit_quality_model(
    features: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Fit a model to the output of `quality_features`, using the ids in `trusted` as the only labels.

    Training uses at most `max_training_rows` trusted rows and all unlabelled rows, which stay on the
    executors. `prior` is the fraction of good text. If None, it is estimated from all rows.
    """
    labels = trusted.selectExpr(
        "bigint(doc_id) AS doc_id", "true AS is_trusted"
    ).distinct()
    joined = features.filter("has_words").join(labels, "doc_id", "left")
    with short_lived_steps(features.sparkSession):
        corpus = materialize(
            joined.groupBy(*FEATURES).agg(
                *named_columns(is_trusted="count(is_trusted) > 0")
            )
        )
        labelled = corpus.filter("is_trusted").select(*FEATURES)
        positives = np.array(
            bounded_sample(labelled, ", ".join(FEATURES), max_training_rows).toArrow()
        )
        if not len(positives):
            return QualityModel()
        scale = np.array(corpus.select(*map(stddev_pop, FEATURES)).first()) + 0.02
        ranking_model = _minimise_risk(positives, corpus, scale, None, QualityModel())
        if prior is None:
            prior = _estimate_prior(corpus, ranking_model)
        # Warm start from the ranking model. Its loss is convex, so this is safer than starting from zero weights.
        return _minimise_risk(positives, corpus, scale, prior, ranking_model)


def risk_terms(
    trials: np.ndarray,
    positives: np.ndarray,
    corpus: DataFrame,
    standardise: Callable,
    prior: float | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive-class and negative-class risks for each weight vector in `trials`.

    Each row holds the value, gradient and flattened Hessian. The negative-class risk is the unbiased
    estimate and may be below zero. If `prior` is None, the whole corpus is treated as negative.
    """
    loss = _logistic_loss if prior is None else _sigmoid_loss
    pos_risk = _loss_sums(loss, trials, -positives) / len(positives)
    corpus_risk = _corpus_loss(corpus, standardise, loss, trials)
    if prior is None:
        return pos_risk, corpus_risk
    return prior * pos_risk, corpus_risk - prior * _loss_sums(
        loss, trials, positives
    ) / len(positives)


def _compute_scores(
    docs: DataFrame, trusted: DataFrame, prior: float | None, max_training_rows: int
) -> DataFrame:
    """Fit the model and materialize the `row_key` and `score` of every row."""

    def fit_and_score() -> DataFrame:
        features = materialize(
            quality_features(docs, fit_spelling_model(docs, trusted, max_training_rows))
        )
        model = fit_quality_model(features, trusted, prior, max_training_rows)
        return features.selectExpr(
            "row_key", f"IF(has_words, {model.score()}, 0) AS score"
        )

    return materialize_with_cleanup(docs.sparkSession, fit_and_score)


def _estimate_prior(corpus: DataFrame, ranking_model: QualityModel) -> float:
    """Estimate the class prior with best bin estimation.

    The fraction of the corpus above any score threshold is at least `prior` times the fraction of trusted
    rows above it. Their ratio is taken at the threshold that minimises its upper confidence bound.
    """
    binned = corpus.selectExpr(
        f"int(1000 * {ranking_model.score()}) AS bin", "is_trusted"
    ).groupBy("bin")
    histogram = binned.agg(
        *named_columns(rows="count(*)", trusted="count_if(is_trusted)")
    )
    bins = histogram.toArrow().sort_by([("bin", "descending")])
    cum_rows, cum_trusted = (
        np.cumsum(bins[name].to_numpy()) for name in ("rows", "trusted")
    )
    corpus_fraction, trusted_fraction = (
        counts[cum_trusted > 0] / counts[-1] for counts in (cum_rows, cum_trusted)
    )
    margin = sum(
        math.sqrt(math.log(40) / (2 * counts[-1])) for counts in (cum_rows, cum_trusted)
    )
    best = np.argmin((corpus_fraction + margin) / trusted_fraction)
    return min(1.0, float(corpus_fraction[best] / trusted_fraction[best]))


def _minimise_risk(
    positives: np.ndarray,
    corpus: DataFrame,
    scale: np.ndarray,
    prior: float | None,
    initial_model: QualityModel,
) -> QualityModel:
    """Minimise the non-negative PU risk under the sigmoid loss. If `prior` is None, fit a trusted-vs-corpus model."""
    centre = positives.mean(axis=0)
    standardise = partial(_standardised, centre, scale)
    scaled_positives = standardise(positives)
    decay = (_RANKING_WEIGHT_DECAY if prior is None else _WEIGHT_DECAY) / len(
        scaled_positives
    )
    penalty = np.diag([decay] * len(FEATURES) + [0])
    expected = np.append(
        scale * [_EXPECTED_WEIGHTS.get(name, 0) for name in FEATURES], 0
    )
    weights = np.append(
        scale * initial_model.weights,
        initial_model.bias + centre @ initial_model.weights,
    )
    trials, neg_coeffs, risk = weights[None], [1.0], math.inf
    for _ in range(_STEPS):
        pos_risk, neg_risk = risk_terms(
            trials, scaled_positives, corpus, standardise, prior
        )
        pos_risk += [
            np.r_[offset @ penalty @ offset / 2, penalty @ offset, penalty.ravel()]
            for offset in trials - expected
        ]
        risks = pos_risk[:, 0] + np.maximum(0, neg_risk[:, 0])
        best = np.argmin(risks)
        gain = risk - risks[best]
        if gain > 0:
            weights, risk = trials[best], risks[best]
        if gain < _LEAST_GAIN:
            break
        newton_step = partial(
            _newton_step, pos_risk[best], neg_risk[best], neg_coeffs[best]
        )
        steps, neg_coeffs = zip(*map(newton_step, _DAMPINGS), strict=True)
        trials = weights + steps
    raw_weights = weights[:-1] / scale
    return QualityModel(
        tuple(raw_weights.tolist()),
        float(weights[-1] - raw_weights @ centre),
        0.5 if prior is None else prior,
    )


def _newton_step(
    on_good: np.ndarray, on_bad: np.ndarray, bad_share: float, damping: float
) -> tuple[np.ndarray, float]:
    """Return a damped Newton step for `on_good + max(0, on_bad)` and the coefficient of `on_bad`'s gradient in it.

    The coefficient is 1 if the negative-class risk stays above zero and 0 if it stays below. Otherwise it is
    chosen to bring that risk to zero. `bad_share` is the coefficient from the previous step.
    """
    size = len(FEATURES) + 1
    pos_grad, neg_grad = (terms[1 : size + 1] for terms in (on_good, on_bad))
    pos_hess, neg_hess = (
        terms[size + 1 :].reshape(size, size) for terms in (on_good, on_bad)
    )
    eigvals, eigvecs = np.linalg.eigh(pos_hess + bad_share * neg_hess)
    # The sigmoid loss isn't convex. Using absolute eigenvalues ensures a descent direction.
    pos_step, neg_step = (
        -eigvecs @ (grad @ eigvecs / (abs(eigvals) + damping))
        for grad in (pos_grad, neg_grad)
    )
    step = np.zeros(size)
    neg_decrease = max(-neg_grad @ neg_step, 1e-30)
    # The second iteration corrects for the curvature of the negative-class risk along the first step.
    for _ in range(2):
        bad_share = np.clip(
            (on_bad[0] + neg_grad @ pos_step + step @ neg_hess @ step / 2)
            / neg_decrease,
            0,
            1,
        )
        step = pos_step + bad_share * neg_step
    return step / max(1, np.linalg.norm(step) / _MAX_STEP_SIZE), bad_share


def _corpus_loss(
    corpus: DataFrame, standardise: Callable, loss: Callable, trials: np.ndarray
) -> np.ndarray:
    """Average `_loss_sums` over all corpus rows. Each task emits one row of partial sums."""
    schema = "sums array<double>"
    partial_sums = corpus.select(*FEATURES).mapInArrow(
        partial(_sum_losses, standardise, loss, trials), schema
    )
    num_partitions = corpus.rdd.getNumPartitions()
    while num_partitions > _SUMS_PER_TASK:
        num_partitions = math.ceil(num_partitions / _SUMS_PER_TASK)
        partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
            _merge_partial_sums, schema
        )
    totals = sum(sums.values.to_numpy() for sums in partial_sums.toArrow()["sums"])
    return totals[1:].reshape(len(trials), -1) / totals[0]


def _sum_losses(
    standardise: Callable,
    loss: Callable,
    trials: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    count = sums = 0
    for batch in batches:
        count += len(batch)
        sums += _loss_sums(loss, trials, standardise(np.column_stack(batch.columns)))
    if count:
        yield pa.record_batch({"sums": [np.append(count, sums)]})


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if rows := [sums.values.to_numpy() for batch in batches for sums in batch["sums"]]:
        yield pa.record_batch({"sums": [sum(rows)]})


def _loss_sums(loss: Callable, trials: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the total loss, gradient and flattened Hessian per weight vector, treating all `rows` as negatives."""
    terms = zip(*loss(trials @ rows.T), strict=True)
    return np.array(
        [
            np.r_[value.sum(), grad @ rows, (rows.T * hess @ rows).ravel()]
            for value, grad, hess in terms
        ]
    )


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sigmoid loss and its first two derivatives at each margin."""
    scores = 0.5 + 0.5 * np.tanh(margins / 2)
    grads = scores * (1 - scores)
    return scores, grads, grads * (1 - 2 * scores)


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), *_sigmoid_loss(margins)[:2]


def _standardised(
    centre: np.ndarray, scale: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    return np.column_stack([(rows - centre) / scale, np.ones(len(rows))])


def _character_class_table() -> np.ndarray:
    """Build a lookup table from each code point to its index in `_CHARACTER_CLASSES`."""
    characters = all_characters()
    class_ids = np.zeros(len(characters), np.uint8)
    members = {
        "letters": np.strings.isalpha(characters),
        "capitals": np.strings.isupper(characters),
        "digits": np.strings.isdigit(characters),
        "spaces": np.strings.isspace(characters),
        "line_breaks": [ord("\n")],
        "punctuation": list(map(ord, _PUNCTUATION)),
        "exclamations": list(map(ord, "!?")),
    }
    for name, codes in members.items():
        class_ids[codes] = _CHARACTER_CLASSES.index(name)
    return class_ids


def _extract_features(
    spelling: SpellingModel | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_whitespace_symbol_table()
    letters = letter_alphabet()
    class_table = _character_class_table()
    for chunk in chunk_text_batches(batches):
        characters = Characters.of(chunk["text"])
        class_ids, words = class_table.take(characters.codes), characters.words(
            symbol_table
        )
        padded_length = (
            np.diff(characters.bounds) + _PADDING_WORDS * _CHARACTERS_PER_WORD
        )
        ratios = {
            name: characters.count(class_ids == class_id) / padded_length
            for class_id, name in enumerate(_CHARACTER_CLASSES)
        }
        is_letter = (class_ids == _CHARACTER_CLASSES.index("letters")) | (
            class_ids == _CHARACTER_CLASSES.index("capitals")
        )
        doc_idx = words.owners
        lengths = words.ends - words.starts
        trigrams, is_complete = words.ngrams(3)
        word_masks = {
            "letterless_words": ~np.logical_or.reduceat(is_letter, words.starts),
            "short_words": lengths <= 3,
            "long_words": lengths > 20,
            "doubled_words": (np.diff(words.hashes, prepend=np.uint64(0)) == 0)
            & (np.diff(doc_idx, prepend=-1) == 0),
            "repeated_trigrams": _flag_recent_repeats(trigrams, doc_idx) & is_complete,
        }
        for name, mask in word_masks.items():
            ratios[name] = np.bincount(doc_idx[mask], minlength=len(chunk)) / (
                words.sizes + _PADDING_WORDS
            )
        rare_counts = trigram_counts = np.zeros(len(chunk))
        if spelling:
            rare_counts, trigram_counts = spelling.rare_trigrams(
                characters, chunk["row_key"].field("text_hash").to_pylist(), letters
            )
        ratios["rare_spellings"] = rare_counts / (
            trigram_counts + _PADDING_WORDS * _CHARACTERS_PER_WORD
        )
        yield pa.record_batch(
            {"row_key": chunk["row_key"], "has_words": words.sizes > 0} | ratios
        )


def _flag_recent_repeats(hashes: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Flag hashes that already occurred in the previous `_REPEAT_WINDOW` positions of the same document.

    Each hash's low bits are replaced with its position, so a single sort orders by hash and then by position.
    """
    bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicate_idx = np.flatnonzero(sorted_keys[1:] >> bits == sorted_keys[:-1] >> bits)
    earlier, later = (
        (sorted_keys[idx] & (1 << bits) - 1).astype(np.int64)
        for idx in (duplicate_idx, duplicate_idx + 1)
    )
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[
        later[
            (later - earlier <= _REPEAT_WINDOW) & (doc_idx[earlier] == doc_idx[later])
        ]
    ] = True
    return is_repeat
