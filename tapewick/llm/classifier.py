"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators for unigrams and bigrams of words and word *shapes*. A shape
encodes capitalisation, digits, punctuation, and whether the word repeats the previous word or is
part of a repeated trigram. Each feature is scaled by its class log-count ratio, and a linear model
with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008). Platt scaling on
cross-validated margins converts margins to probabilities.
"""

import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewick.llm import arrays
from tapewick.llm.frames import staged

_FEATURE_BITS = 20
_FOLDS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a seeded sample of labelled rows, without truncating texts.

    The sample is capped at ``max_examples`` rows and ``max_indicators`` features in total to bound
    memory use. ``cost`` is the SVM's C parameter, which trades hinge loss against regularisation.
    """

    max_examples: int = 10_000
    max_indicators: int = 20_000_000
    cost: float = 1.0
    tolerance: float = 0.1
    max_passes: int = 200
    seed: int = 0


class QualityModel(NamedTuple):
    """Linear model whose log-odds are ``weights`` dot a text's L2-normalised ``ratios``, plus ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return (
            float(self.weights[features] @ _l2_normalise(self.ratios[features]))
            + self.bias
        )


def fit(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels_df``.

    Null ids and other labels are ignored. Rows are deduplicated, and an id with both labels yields
    an example for each class. With fewer than two classes, the model always predicts the smoothed
    base rate.
    """
    features, labels = _sample_examples(docs_df, labels_df, config)
    if len(set(labels)) < 2:
        zeros = np.zeros(1 << _FEATURE_BITS, np.float32)
        return QualityModel(
            zeros, zeros, float(np.sign(labels.sum()) * np.log(len(labels) + 1))
        )
    margins = np.zeros(len(labels))
    folds = np.argsort(np.argsort(labels, stable=True)) % _FOLDS
    for fold in range(_FOLDS):
        train_rows, validation_rows = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        model = fit_linear_svm(
            [features[row] for row in train_rows], labels[train_rows], config
        )
        margins[validation_rows] = [
            model.margin(features[row]) for row in validation_rows
        ]
    slope, intercept = _fit_sigmoid(margins, labels)
    ratios, weights, bias = fit_linear_svm(features, labels, config)
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def with_scores(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the text only.

    Every row is scored, with null and empty texts using only the bias. An existing ``score`` column
    is replaced. Empty input produces empty output. The broadcast model has a fixed size of 8 MB.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        ratios, weights, bias = broadcast_model.value
        row_ids, features = _extract_hashed_features(texts)
        values = ratios[features]
        norms = np.sqrt(np.bincount(row_ids, values * values, len(texts)))
        dot_products = np.bincount(row_ids, values * weights[features], len(texts))
        return pa.array(_sigmoid(dot_products / np.maximum(norms, 1e-12) + bias))

    return docs_df.withColumn(
        "score", arrays.make_sliced_udf(score_texts, "double")("text")
    )


def fit_linear_svm(
    features: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Fit a linear SVM with hinge loss by dual coordinate descent. Labels must be -1 or +1."""
    ratios = _log_count_ratios(features, labels)
    vectors = [_l2_normalise(ratios[row]) for row in features]
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(config.seed)
    for _ in range(config.max_passes):
        max_violation = 0.0
        for row in rng.permutation(len(labels)):
            indices = features[row].astype(np.intp)
            vector = vectors[row]
            label = float(labels[row])
            gradient = label * (float(weights[indices] @ vector) + bias) - 1
            curvature = float(vector @ vector) + 1
            dual = min(max(duals[row] - gradient / curvature, 0.0), config.cost)
            if step := float(dual - duals[row]) * label:
                max_violation = max(max_violation, abs(gradient))
                weights[indices] += step * vector
                bias, duals[row] = bias + step, dual
        if max_violation <= config.tolerance:
            break
    else:
        warnings.warn(f"The classifier did not converge in {config.max_passes} passes")
    return QualityModel(ratios, weights, bias)


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return training features and -1/+1 labels, sampling by id to avoid shuffling text."""
    sampled_labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id", "label")
        .limit(config.max_examples)
    )
    examples_df = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            F.xxhash64(F.lit(config.seed), "doc_id", "label", "text").alias("draw"),
            "label",
            arrays.make_sliced_udf(_extract_feature_lists, "array<int>")("text").alias(
                "features"
            ),
        )
        .dropDuplicates(["draw"])
    )
    with staged(examples_df.withColumn("size", F.size("features"))) as staged_df:
        sizes = (
            staged_df.select("draw", "size")
            .orderBy("draw")
            .limit(config.max_examples)
            .toArrow()
        )
        hashes_in_budget = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"]) <= config.max_indicators
        ]
        if not len(hashes_in_budget):
            return [], np.zeros(0)
        sample = staged_df.filter(F.col("draw") <= int(hashes_in_budget[-1])).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    features = [row.values.to_numpy() for row in sample["features"]]
    return [features[row] for row in order], 2.0 * sample["label"].to_numpy()[order] - 1


def _log_count_ratios(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return positive-to-negative log-count ratios with add-one smoothing; 0 for unseen features."""
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for row, label in zip(features, labels):
        counts[int(label > 0), row] += 1
    ratios = np.zeros(counts.shape[1], np.float32)
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + 1
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios[is_seen] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to smoothed targets using damped Newton steps."""
    num_positive = (labels > 0).sum()
    num_negative = (labels < 0).sum()
    targets = np.where(
        labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _l2_normalise(vector: np.ndarray) -> np.ndarray:
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    row_ids, features = _extract_hashed_features(texts)
    return arrays.to_list_array(features.astype(np.int32), row_ids, len(texts))


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashed feature ids, deduplicated per text and sorted by row."""
    words = arrays.words(texts)
    word_hashes = arrays.hash_strings(pc.utf8_lower(words.distinct))[words.ids]
    row_prefixes = words.owner << _FEATURE_BITS
    is_same_row = np.diff(words.owner) == 0
    shape_hashes = _hash_word_shapes(words.distinct)[
        words.ids
    ] + arrays.repeated_trigram_mask(words)
    shape_hashes[1:][is_same_row & (np.diff(words.ids) == 0)] += 2
    keys = []
    for unigrams in (word_hashes, shape_hashes):
        bigrams = (unigrams[:-1] * arrays.HASH_INCREMENT + unigrams[1:])[is_same_row]
        for prefixes, ngrams in (
            (row_prefixes, unigrams),
            (row_prefixes[1:][is_same_row], bigrams),
        ):
            keys.append(
                prefixes | (arrays.mix64(ngrams) >> (64 - _FEATURE_BITS)).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.find_run_starts(keys)]
    return keys >> _FEATURE_BITS, keys & ((1 << _FEATURE_BITS) - 1)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash word shapes, collapsing runs of capitals, digits and other letters to one symbol each."""
    byte_classes = np.arange(256, dtype=np.uint8)
    byte_classes[128:] = ord("a")
    for first, last in ("az", "AZ", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    data, offsets = arrays.get_bytes_and_offsets(words)
    shape_bytes = byte_classes[data]
    run_starts = arrays.find_run_starts(
        shape_bytes, np.repeat(np.arange(len(words)), np.diff(offsets))
    )
    buffers = [
        None,
        pa.py_buffer(np.searchsorted(run_starts, offsets)),
        pa.py_buffer(shape_bytes[run_starts]),
    ]
    return ~arrays.hash_strings(
        pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
    )
