"""A quality classifier: a support vector machine on naive Bayes features.

The features follow Wang and Manning, "Baselines and Bigrams" (2012), and the solver follows
Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED, random_bits, uniform
from basketlab.llm.corpus import (
    broadcast,
    count_feature_buckets,
    join_on_doc_id,
    with_text_columns,
)
from basketlab.llm.words import WORD_PUNCT_TOKEN_CLASSES, RaggedArray, TextBuffer
from basketlab.plans.staging import materialize

_SHAPE_NGRAM_SIZE = 5
_CHARACTER_CLASSES = bytes(
    [char.isupper(), char.isdigit(), char in string.punctuation.encode(), True].index(
        True
    )
    for char in (bytes([byte]) for byte in range(256))
)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training parameters for the quality classifier.

    Log-count ratios are computed over all labelled texts except the ``calibration_share`` held
    out for probability calibration. To bound memory use, the solver and calibration use a seeded
    sample of at most ``max_examples`` full texts and ``max_ngrams`` n-grams in total. ``cost`` is
    the SVM's C parameter, which trades off hinge loss against the norm of the weights.
    """

    bucket_bits: int = 18
    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.01
    max_epochs: int = 50
    max_examples: int = 10_000
    max_ngrams: int = 12_000_000
    calibration_share: float = 0.2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: per-bucket log-count ratios and weights, a bias, and Platt scaling terms."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, ngrams: RaggedArray) -> np.ndarray:
        """Return each text's signed decision margin, given its set of n-gram buckets."""
        ratios = self.ratios[ngrams.values]
        norms = np.sqrt(ngrams.sums(ratios**2))
        dot_products = ngrams.sums(ratios * self.weights[ngrams.values])
        return dot_products / np.where(norms > 0, norms, 1.0) + self.bias

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1 based only on the full ``text``.

        Identical texts get the same score. A null or empty text has no n-grams, so only the bias
        contributes to its margin.
        """
        broadcast_model = broadcast(documents.sparkSession, self)
        bucket_bits = len(self.ratios).bit_length() - 1

        def predict_proba(strings: pa.Array) -> list[np.ndarray]:
            model = broadcast_model.value
            margins = model.margins(_extract_hashed_features(strings, bucket_bits))
            return [_sigmoid(model.slope * margins + model.intercept)]

        return with_text_columns(documents, "text", "score double", predict_proba)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``label`` 0 or 1) from document ``text``.

    Null ids, other label values, ids with conflicting labels and all other columns are ignored.
    Labels are deduplicated, but duplicate document rows each count. With no training examples
    every text scores 0.5; with a single class, scores are biased towards that class. The result
    does not depend on how the input is partitioned.
    """
    is_calibration = (
        uniform("calibration", ["doc_id"], config.seed) < config.calibration_share
    )
    sample_key = random_bits("example", ["doc_id"], config.seed)
    valid_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("flag"), F.max("label").alias("highest"))
        .filter(F.col("flag") == F.col("highest"))
        .select(
            "doc_id",
            "flag",
            sample_key.alias("draw"),
            is_calibration.alias("set_aside"),
        )
    )
    texts = documents.select("doc_id", "text")
    ratios = _compute_log_count_ratios(
        join_on_doc_id(texts, valid_labels.filter(~F.col("set_aside"))), config
    )

    sample = _draw_bounded_sample(texts, valid_labels, config)
    ngrams, signs = _collect_examples(sample.filter(~F.col("set_aside")))
    model = QualityModel(ratios, *solve_hinge_dual(ngrams, signs, ratios, config))
    ngrams, signs = _collect_examples(sample.filter("set_aside"))
    slope, intercept = _fit_platt_scaling(model.margins(ngrams), signs)
    return replace(model, slope=slope, intercept=intercept)


def solve_hinge_dual(
    ngrams: RaggedArray,
    signs: np.ndarray,
    ratios: np.ndarray,
    config: QualityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing ``(|w|^2 + bias^2) / 2 + cost * sum of hinge losses``.

    An example's feature vector is the L2-normalized ``ratios`` of its buckets. Each step solves
    exactly for one dual variable. The descent stops once all projected gradients are within the
    tolerance, or after ``max_epochs``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(signs))
    norms = [np.linalg.norm(ratios[ngrams[i]]) for i in range(len(signs))]
    rng = np.random.default_rng(config.seed)
    for _ in range(config.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(signs)):
            buckets = ngrams[i].astype(np.intp)
            sign = signs[i]
            dual = duals[i]
            features = ratios[buckets] / (norms[i] or 1.0)
            gradient = sign * (weights[buckets] @ features + bias) - 1.0
            curvature = 2.0 if norms[i] else 1.0
            duals[i] = min(max(dual - gradient / curvature, 0.0), config.cost)
            if step := sign * (duals[i] - dual):
                max_gradient = max(max_gradient, abs(gradient))
                weights[buckets] += step * features
                bias += step
        if max_gradient < config.tolerance:
            break
    return weights, float(bias)


def _extract_hashed_features(strings: pa.Array, bucket_bits: int) -> RaggedArray:
    """Return the distinct hash buckets of each text's unigrams, bigrams and token-shape n-grams.

    A token's shape encodes the class of its first character and whether it equals the token two
    positions earlier. This lets the model detect all-caps or repetitive text in unseen words.
    """
    texts = TextBuffer.of(strings)
    starts, ends = texts.spans(WORD_PUNCT_TOKEN_CLASSES)
    tokens = texts.hashed(starts, ends)
    shapes = texts.codes(_CHARACTER_CLASSES)[starts].astype(np.uint64) * 2
    shapes[2:] += (tokens.values[2:] == tokens.values[:-2]) & tokens.window_starts(3)[
        :-2
    ]
    feature_groups = (
        tokens.ngrams(1),
        tokens.ngrams(2),
        RaggedArray(shapes, tokens.bounds).ngrams(_SHAPE_NGRAM_SIZE),
    )
    return reduce(
        RaggedArray.followed_by,
        [ngrams.bucketed(bucket_bits) for ngrams in feature_groups],
    ).distinct()


def _compute_log_count_ratios(
    labelled_texts: DataFrame, config: QualityTrainingConfig
) -> np.ndarray:
    bits = config.bucket_bits
    counts = count_feature_buckets(
        labelled_texts,
        lambda strings: _extract_hashed_features(strings, bits),
        1 << bits,
    )
    negative, positive = counts + config.smoothing
    ratios = np.log(positive / positive.sum()) - np.log(negative / negative.sum())
    return np.where(counts.any(axis=0), ratios, 0.0)


def _draw_bounded_sample(
    texts: DataFrame, labels: DataFrame, config: QualityTrainingConfig
) -> DataFrame:
    """Sample labelled texts as n-gram sets in ``draw`` order, up to the row and n-gram limits."""
    bits = config.bucket_bits
    candidates = texts.join(
        F.broadcast(labels.orderBy("draw").limit(config.max_examples)), "doc_id"
    )
    sample = materialize(
        with_text_columns(
            candidates,
            "text",
            "ngrams array<int>",
            lambda strings: [_extract_hashed_features(strings, bits).to_arrow()],
        ).drop("text")
    )
    counts_by_key = sample.groupBy("draw").agg(F.count("*"), F.sum(F.size("ngrams")))
    total_examples = total_ngrams = 0
    for sample_key, row_count, ngram_count in sorted(counts_by_key.collect()):
        total_examples = total_examples + row_count
        total_ngrams = total_ngrams + ngram_count
        if total_examples > config.max_examples or total_ngrams > config.max_ngrams:
            return sample.filter(F.col("draw") < sample_key)
    return sample


def _collect_examples(sample: DataFrame) -> tuple[RaggedArray, np.ndarray]:
    table = sample.select(
        "draw", F.xxhash64("ngrams").alias("tie"), "flag", "ngrams"
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("tie", "ascending")])
    return RaggedArray.from_arrow(table["ngrams"]), 2.0 * table["flag"].to_numpy() - 1.0


def _fit_platt_scaling(margins: np.ndarray, signs: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, regularized towards slope 4 and intercept 0 to handle small samples."""
    prior = np.array([4.0, 0.0])
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    # The sigmoid's derivative is at most 1/4, which bounds the Hessian, so steps cannot overshoot.
    inverse_hessian_bound = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + np.eye(2)
    )
    params = prior
    while True:
        gradient = (
            design_matrix.T @ (_sigmoid(design_matrix @ params) - (signs > 0))
            + params
            - prior
        )
        if np.abs(gradient).max() < 1e-4:
            return float(params[0]), float(params[1])
        params = params - inverse_hessian_bound @ gradient


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
