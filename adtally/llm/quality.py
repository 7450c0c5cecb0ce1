"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled text with no negative examples.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (NeurIPS 2017). This requires the class prior, the fraction of positives among the unlabelled texts.
The prior is estimated over the whole corpus by the best-bin method of Garg et al., "Mixture Proportion
Estimation and PU Learning" (NeurIPS 2021), alternating with model fitting.

Scores depend only on the text, so null ids and duplicate rows are scored like any other. Duplicate texts count
once in training. Texts without words score 0. If there is no trusted text to train on, all others score 1.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.rows import bounded_sample, limit_arrow_batch_size
from adtally.llm.text import text_bytes
from adtally.operators.joins import unique_column_name
from adtally.sources.workspace import materialize

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b"\"'(),-.:;?",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "word_length",
    "top_word",
    "repeated_word_pairs",
    "repeated_lines",
)

_FIT_ROUNDS = 3
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over each feature's deviation ``above`` or ``below`` the ``centre`` of trusted text."""

    centre: tuple[float, ...] = (0.0,) * len(FEATURES)
    above: tuple[float, ...] = (0.0,) * len(FEATURES)
    below: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = math.inf
    prior: float = 1.0

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1; higher means more similar to the trusted documents."""
        margin = F.lit(self.bias)
        for index, (centre, weight_above, weight_below) in enumerate(
            zip(self.centre, self.above, self.below)
        ):
            deviation = features[index] - centre
            margin += deviation * F.when(deviation > 0, weight_above).otherwise(
                -weight_below
            )
        return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``features`` (an array of ``FEATURES``, null if no words)."""
    return limit_arrow_batch_size(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _features().alias("features")
    )


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit a model on two DataFrames produced by ``extract_features``.

    The weights are fitted on at most ``max_examples`` rows of each. The class prior is estimated from all rows.
    """
    feature_dfs = [
        materialize(df.select("text_hash", "features").dropna().distinct())
        for df in (trusted, unlabelled)
    ]
    x_positive, x_unlabelled = (
        _to_matrix(bounded_sample(df, max_examples)) for df in feature_dfs
    )
    if not len(x_positive) or not len(x_unlabelled):
        return QualityModel()
    # With a prior of 0.5, the initial fit simply separates trusted texts from unlabelled ones.
    model = _minimise_risk(x_positive, x_unlabelled, 0.5)
    for _ in range(_FIT_ROUNDS - 1):
        model = _minimise_risk(
            x_positive, x_unlabelled, _estimate_prior(model, *feature_dfs)
        )
    return model


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with all their columns. Requires no shuffle."""
    features_col = unique_column_name(docs, "features")
    with_features = limit_arrow_batch_size(docs).withColumn(features_col, _features())
    return with_features.filter(model.score(F.col(features_col)) >= threshold).drop(
        features_col
    )


def _features() -> Column:
    def compute_batch_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_text_features, texts.to_pylist()), pa.list_(pa.float32())
        )

    return F.arrow_udf(compute_batch_features, "array<float>")(text_bytes())


def _compute_text_features(text: bytes) -> list[float] | None:
    words = text.lower().split()
    if not words:
        return None
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    # Smooth the denominators so that a single capital letter or repeat does not dominate a very short text.
    smoothed_size = len(text) + 20
    smoothed_count = len(words) + 4
    return [
        *(
            math.sqrt(
                (len(text) - len(text.translate(None, byte_class))) / smoothed_size
            )
            for byte_class in _BYTE_CLASSES.values()
        ),
        math.log(smoothed_size / smoothed_count),
        (max(Counter(words).values()) - 1) / smoothed_count,
        (len(words) - 1 - len(set(zip(words, words[1:])))) / smoothed_count,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / smoothed_size,
    ]


def _to_matrix(sample: DataFrame) -> np.ndarray:
    values = sample.toArrow()["features"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(-1, len(FEATURES))


def _minimise_risk(
    x_positive: np.ndarray, x_unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimise the non-negative PU risk with Adam, using the sigmoid loss.

    The risk is ``prior * miss(x_positive) + max(0, accept(x_unlabelled) - prior * accept(x_positive))``.
    The second term is the unbiased estimate of the false positive risk. It can turn negative only through
    overfitting, in which case it contributes no gradient. Weights are clipped to at most 0, so that deviating
    from trusted text in one feature never compensates for deviating in another.
    """
    centre = np.median(x_positive, axis=0)
    scale = x_unlabelled.std(axis=0) + 0.02

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        deviations = (features - centre) / scale
        return np.hstack(
            [
                deviations.clip(min=0),
                (-deviations).clip(min=0),
                np.ones((len(features), 1)),
            ]
        )

    def compute_mean_score_and_grad(x: np.ndarray) -> tuple[float, np.ndarray]:
        scores = 0.5 + 0.5 * np.tanh(x @ weights / 2)
        return scores.mean(), scores * (1 - scores) @ x / len(x)

    x_positive = build_design_matrix(x_positive)
    x_unlabelled = build_design_matrix(x_unlabelled)
    weights, first_moment, second_moment = np.zeros((3, x_positive.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
            compute_mean_score_and_grad(x_positive),
            compute_mean_score_and_grad(x_unlabelled),
        )
        gradient = _WEIGHT_DECAY * np.append(weights[:-1], 0) - prior * positive_grad
        if unlabelled_score >= prior * positive_score:
            gradient += unlabelled_grad - prior * positive_grad
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights[:-1] = weights[:-1].clip(max=0)
    weights_above, weights_below = (
        tuple((part / scale).tolist()) for part in np.split(weights[:-1], 2)
    )
    return QualityModel(
        tuple(centre.tolist()), weights_above, weights_below, float(weights[-1]), prior
    )


def _estimate_prior(
    model: QualityModel, trusted: DataFrame, unlabelled: DataFrame
) -> float:
    """Estimate the class prior as the ratio of the unlabelled to the trusted fraction above a score threshold.

    The ratio equals the prior when no negative example reaches the threshold. The threshold is chosen to
    minimise the ratio plus its sampling error.
    """

    def compute_tail_fractions(df: DataFrame) -> tuple[np.ndarray, float]:
        counts = np.zeros(_SCORE_BINS + 1)
        for score_bin, count in (
            df.groupBy(F.floor(model.score(F.col("features")) * _SCORE_BINS))
            .count()
            .collect()
        ):
            counts[score_bin] = count
        return counts[::-1].cumsum() / counts.sum(), math.sqrt(2 / counts.sum())

    (positive_tail, positive_error), (unlabelled_tail, unlabelled_error) = (
        compute_tail_fractions(trusted),
        compute_tail_fractions(unlabelled),
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    best_bin = np.argmin(
        (unlabelled_tail + positive_error + unlabelled_error) / positive_tail
    )
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0))
