import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.language import (
    PhraseCounter,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from eventlens.llm.queries import document_languages
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted

ENGLISH = "The weather was fine that morning, and the children walked together through the fields to the old school."
GERMAN = "Das Wetter war an diesem Morgen schön, und die Kinder gingen zusammen über die Felder zur alten Schule."


def learn(spark, *rows):
    return train_language_model(
        spark.createDataFrame(list(rows), "text STRING, lang STRING")
    )


@pytest.fixture(scope="module")
def model(spark):
    return learn(
        spark,
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "fr"),
        ("123", "es"),
        ("hej", None),
    )


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_phrase_counter_uses_greedy_longest_match(reference_text, text):
    expected, remaining = 0, text
    while remaining:
        match_length = max(
            size
            for size in range(len(remaining) + 1)
            if remaining[:size] in reference_text
        )
        expected, remaining = expected + 1, remaining[max(match_length, 1) :]

    padded_bytes = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]

    assert PhraseCounter(reference_text.encode())(padded_bytes).tolist() == [expected]


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    texts = [ENGLISH * 20 + GERMAN * 60, "THE CHILDREN!", "", "die kinder"]

    predictions = model(pa.array(texts)).to_pylist()

    assert [
        prediction["lang_pred"] for prediction in predictions[:2] + predictions[3:]
    ] == ["de", "en", "de"]
    assert predictions == [model(pa.array([text]))[0].as_py() for text in texts]


def test_handles_edge_case_texts(spark, model):
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), model
    ).collect()

    assert list(model.counters) == ["de", "en"]
    for text, row in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        assert row.lang_pred in (
            ("de", "en") if any(map(str.isalpha, text or "")) else ("und",)
        )
        assert 0 <= row.score <= 1


def test_filter_keeps_only_known_languages(spark, model):
    docs = documents(
        spark,
        [ENGLISH, ENGLISH, GERMAN, "天气很好孩子们一起去学校" * 9, "12 34", None],
        [1, 1, None, 3, 4, 5],
    )

    filtered_rows = collect_sorted(
        filter_by_language(with_conflicting_columns(docs), model)
    )

    assert filtered_rows == [
        (*CONFLICTING_COLUMN_NAMES, *row)
        for row in [(None, GERMAN), (1, ENGLISH), (1, ENGLISH)]
    ]
    assert collect_sorted(filter_by_language(docs, model, wanted=("de",))) == [
        (None, GERMAN)
    ]
    assert filter_by_language(documents(spark, []), model).collect() == []


def test_breaks_ties_alphabetically(spark):
    prediction = learn(spark, (ENGLISH, "b"), (ENGLISH, "a"))(pa.array([ENGLISH]))[
        0
    ].as_py()

    assert (prediction["lang_pred"], prediction["score"]) == ("a", 0.5)


def test_handles_empty_training_set(spark):
    docs = documents(spark, [ENGLISH, "1"])
    empty_model = learn(spark)

    assert collect_sorted(identify_languages(docs, empty_model)) == [
        (0, "und", 0, None),
        (1, "und", 0, None),
    ]
    assert collect_sorted(filter_by_language(docs, empty_model)) == [(0, ENGLISH)]


def test_held_out_accuracy(spark, sample_data):
    true_labels = {row["doc_id"]: row["lang"] for row in read_table_rows(sample_data)}

    predictions = document_languages(spark, sample_data).collect()

    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
