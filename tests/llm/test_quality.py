import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.llm.quality import (
    NUM_FEATURES,
    fit_linear_svm,
    train_quality_model,
    extract_ngram_features,
    score_quality,
)
from eventlens.llm.queries import quality_scores
from eventlens.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, label INT")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 4 == 2


def test_features_are_binary_and_independent_of_batch():
    texts = ["b a", "a a b", "", "a a b a a b a a", "a a b a a b a a b"]

    batch_features = [row.tolist() for row in extract_ngram_features(pa.array(texts))]

    assert batch_features == [
        extract_ngram_features(pa.array([text])).values.tolist() for text in texts
    ]
    assert batch_features[3] == batch_features[4] == sorted(set(batch_features[3]))


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.random((80, 12)) < 0.4
    ratios = rng.normal(size=12)
    targets = np.sign(features @ rng.normal(size=12) + rng.normal(size=80))
    scaled = features * ratios
    inputs = np.column_stack(
        [scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True) + 1), np.ones(80)]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - targets * (inputs @ weights), 0).sum()
        )

    subgradient_weights = np.zeros(13)
    for step in range(1, 20_000):
        subgradient_weights -= (
            subgradient_weights
            - (targets * (targets * (inputs @ subgradient_weights) < 1)) @ inputs
        ) / step
    model = fit_linear_svm(
        Ragged.grouped(np.nonzero(features)[1], np.nonzero(features)[0], 80),
        targets,
        ratios,
        cost=1,
    )

    assert objective(np.append(model.weights, model.bias)) == pytest.approx(
        objective(subgradient_weights), rel=0.01
    )


def test_log_count_ratios_use_all_labelled_texts_regardless_of_sample_size(
    spark, never_broadcast
):
    rng = random.Random(2)
    texts = [
        (" | " if i % 2 else " ").join(random_words(rng, 12, 50)) for i in range(60)
    ]
    counts = np.ones((2, NUM_FEATURES))
    for i, feature_indices in enumerate(extract_ngram_features(pa.array(texts))):
        counts[1 - i % 2, feature_indices] += 1

    model = train_quality_model(
        documents(spark, texts),
        labels(spark, [(n, 1 - n % 2) for n in range(60)]),
        sample_rows=20,
    )

    assert np.allclose(
        model.ratios,
        np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum()),
    )
    positive_score, negative_score = model(
        pa.array([sep.join(random_words(rng, 12, 50)) for sep in (" ", " | ")])
    ).to_pylist()
    assert positive_score > 0.7 and negative_score < 0.3


def test_trains_on_and_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "a", "a", "b"],
            [*range(len(EDGE_CASE_TEXTS)), 99, 99, None],
        )
    )
    label_rows = [
        (0, 0),
        (1, 0),
        (4, 1),
        (4, 1),
        (5, None),
        (6, 7),
        (11, 1),
        (99, 0),
        (99, 1),
        (None, 1),
        (500, 1),
    ]

    scores = [
        row.score
        for row in score_quality(
            docs, train_quality_model(docs, labels(spark, label_rows))
        ).collect()
    ]

    assert len(scores) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_insufficient_training_data_gives_constant_score(spark, rows, score):
    docs = documents(spark, ["one", "two"])
    model = train_quality_model(docs, labels(spark, rows))

    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_data, "labels")
    }
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_data}/documents.parquet", tmp_path)

    scores = collect_sorted(quality_scores(spark, sample_data))

    assert scores == collect_sorted(quality_scores(spark, str(tmp_path)))
    assert all(
        held_out == is_held_out(doc_id) and prediction == (score >= 0.7)
        for doc_id, held_out, score, prediction in scores
    )
    for label in (0, 1):
        predictions = [
            prediction
            for doc_id, held_out, _, prediction in scores
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
