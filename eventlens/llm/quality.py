"""Document quality classifier: a linear SVM with Naive Bayes features (NBSVM).

Binary n-gram features are scaled by their log-count ratios between the two classes (Wang and Manning, "Baselines
and bigrams", 2012), and a hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
Features include word and word-shape n-grams; the shapes generalise to out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.blocks import (
    to_binary_array,
    apply_in_blocks,
    hash_strings,
    split_words,
    unpack_binary,
    sanitize_text,
)
from eventlens.llm.frames import join_by_id, store
from eventlens.llm.ragged import Ragged

# Word n-grams are hashed into the lower half of the feature space, and shape n-grams into the upper half.
_HALF_BITS = 17
NUM_FEATURES = 2 << _HALF_BITS
# Hold out every Nth sampled row to calibrate margins into probabilities.
_CALIBRATION_SHARE = 5
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a log-count ratio and a weight per feature. Calibrated margins are log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: Ragged) -> np.ndarray:
        return (
            features.looked_up(self.ratios * self.weights).sums()
            / _compute_norms(features, self.ratios)
            + self.bias
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(self.margins(extract_ngram_features(texts))))


def train_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    sample_rows: int = 10_000,
    sample_features: int = 8_000_000,
    cost: float = 1,
) -> QualityModel:
    """Train on documents whose ``doc_id`` has a ``label`` of 0 or 1, ignoring all other rows.

    Log-count ratios use all labelled documents. The SVM is fitted on a uniform sample of at most ``sample_rows``
    documents with at most ``sample_features`` non-zero features in total. ``cost`` is the SVM's C parameter, which
    weights the hinge loss against the L2 penalty.
    """
    labels_df = (
        labels_df.selectExpr("doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .distinct()
    )
    examples_df = join_by_id(docs.select("doc_id", "text"), labels_df, "inner")
    features = apply_in_blocks(
        examples_df,
        lambda texts: to_binary_array(extract_ngram_features(texts)),
        "BINARY",
        sanitize_text(),
    )
    examples_df = examples_df.select(
        "label", features.alias("features"), F.xxhash64("doc_id", "text").alias("draw")
    )
    examples_df = store(
        examples_df.withColumn("size", F.expr("octet_length(features) div 4")),
        "examples",
    )

    ratios = _compute_log_count_ratios(examples_df)
    features, labels = _sample_examples(examples_df, sample_rows, sample_features)
    indices = np.arange(len(labels))
    is_holdout = indices % _CALIBRATION_SHARE == 0
    # If either class has too few holdout rows, use all rows for both training and calibration.
    use_holdout = (
        min(np.count_nonzero(labels[is_holdout] == label) for label in (-1, 1)) >= 20
    )
    train_indices, calibration_indices = (
        (indices[~is_holdout], indices[is_holdout])
        if use_holdout
        else (indices, indices)
    )

    svm = fit_linear_svm(
        features.take(train_indices), labels[train_indices], ratios, cost
    )
    slope, intercept = _fit_platt_scaling(
        svm.margins(features.take(calibration_indices)), labels[calibration_indices]
    )
    return QualityModel(ratios, slope * svm.weights, slope * svm.bias + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, where ``score`` is the probability of label 1 given only the full text.

    Null text is treated as empty. A model trained on no rows returns 0.5, and a model trained on a single class
    favours that class for every text.
    """
    return docs.select(
        "doc_id", apply_in_blocks(docs, model, "DOUBLE", sanitize_text()).alias("score")
    )


def extract_ngram_features(texts: pa.Array) -> Ragged:
    """Return each text's distinct hashed features: word 1-2-grams, word-shape 1-3-grams and a log2 word-count bucket."""
    words, vocabulary = split_words(texts)
    is_repeat = np.diff(words.values, prepend=-1) == 0
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    shapes = Ragged(
        2 * _encode_word_shapes(vocabulary)[words.values] + is_repeat, words.offsets
    )
    word_hashes = words.looked_up(hash_strings(pc.utf8_lower(vocabulary)))
    length_buckets = Ragged(
        -1 - np.log2(words.lengths + 1).astype(np.int64), np.arange(len(words) + 1)
    )

    keys = []
    for half, tokens, ngram_sizes in (
        (0, word_hashes, (1, 2)),
        (1, shapes, (1, 2, 3)),
        (1, length_buckets, (1,)),
    ):
        for ngrams in map(tokens.ngrams, ngram_sizes):
            key_offsets = (
                np.arange(len(words)) * NUM_FEATURES + (half << _HALF_BITS)
            ).astype(np.uint64)
            keys.append(
                np.repeat(key_offsets, ngrams.lengths)
                + (ngrams.values >> np.uint64(64 - _HALF_BITS))
            )
    keys = np.concatenate(keys).view(np.int64)
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return Ragged(
        (keys & NUM_FEATURES - 1).astype("<i4"),
        np.searchsorted(keys, np.arange(len(words) + 1) * NUM_FEATURES),
    )


def fit_linear_svm(
    features: Ragged, labels: np.ndarray, ratios: np.ndarray, cost: float
) -> QualityModel:
    """Minimise ``(|weights|^2 + bias^2) / 2 + cost * hinge losses`` by dual coordinate descent. Labels are -1 or 1."""
    rows = list(features)
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            feature_ids = rows[i].astype(np.intp)
            values = ratios[feature_ids]
            values /= np.sqrt(values @ values + 1)
            gradient = labels[i] * (weights[feature_ids] @ values + bias) - 1
            curvature = values @ values + 1
            step = min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[feature_ids] += step * labels[i] * values
                bias += step * labels[i]
                max_step = max(max_step, abs(step) * curvature)
        if max_step < _TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _compute_norms(features: Ragged, ratios: np.ndarray) -> np.ndarray:
    """Return the smoothed L2 norm of each feature vector, used to normalise for text length."""
    return np.sqrt(features.looked_up(ratios * ratios).sums() + 1)


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's case, length bucket, and first and last characters as a positive integer.

    Letters are collapsed into one character class and digits into another.
    """
    char_classes = np.array(
        [
            ord("0" if c.isdigit() else "a" if c.isalpha() else c)
            for c in map(chr, range(128))
        ]
    )
    char_classes = np.append(char_classes, np.full(128, ord("a")))
    word_bytes = unpack_binary(vocabulary)
    chars = np.append(word_bytes.values, 0)
    first = char_classes[chars[word_bytes.offsets[:-1]]]
    last = char_classes[chars[word_bytes.offsets[1:] - 1]]
    is_upper, is_lower = (
        fn(vocabulary).to_numpy(zero_copy_only=False)
        for fn in (pc.utf8_is_upper, pc.utf8_is_lower)
    )
    length_bucket = np.digitize(word_bytes.lengths, [0, 5, 25])
    return np.ravel_multi_index(
        (length_bucket, is_upper, is_lower, first, last), (4, 2, 2, 128, 128)
    )


def _compute_log_count_ratios(examples_df: DataFrame) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to that in class 0."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NUM_FEATURES), np.int64)
        for batch in batches:
            for label, feature_ids in zip(
                batch["label"].to_numpy(), unpack_binary(batch["features"], "<i4")
            ):
                counts[label, feature_ids] += 1
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "texts": counts.ravel()[flat_indices]}
        )

    partial_counts_df = examples_df.select("label", "features").mapInArrow(
        count_features, "cell BIGINT, texts BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.ones((2, NUM_FEATURES))
    counts.ravel()[totals["cell"].to_numpy()] += totals["texts"].to_numpy()
    log_freq_neg, log_freq_pos = np.log(counts / counts.sum(axis=1, keepdims=True))
    return log_freq_pos - log_freq_neg


def _sample_examples(
    examples_df: DataFrame, max_rows: int, max_features: int
) -> tuple[Ragged, np.ndarray]:
    """Return features and labels (-1 or 1) for the deduplicated examples with the lowest ``draw`` hashes."""
    candidates = (
        examples_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_features
    ]
    sampled_df = examples_df.filter(
        F.col("draw") <= int(hashes[-1]) if len(hashes) else F.lit(False)
    )
    sample = (
        sampled_df.groupBy("draw", "features")
        .agg(F.min("label").alias("label"))
        .toArrow()
        .sort_by("draw")
    )
    return (
        unpack_binary(sample["features"].combine_chunks(), "<i4"),
        2.0 * sample["label"].to_numpy() - 1,
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method on Platt's smoothed targets."""
    num_pos = np.count_nonzero(labels > 0)
    num_neg = np.count_nonzero(labels < 0)
    if not num_pos or not num_neg:
        return 0.0, float(np.log((num_pos + 1) / (num_neg + 1)))
    targets = np.where(labels > 0, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients += (
            np.linalg.solve(hessian, inputs.T @ (targets - probabilities)) / 2
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
