import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventlens.llm.stages import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def table(rows: list[tuple]) -> pa.Table:
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}
        for doc_id, text, lang in rows
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def random_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "nu", "re", "sta", "vi"], k=4))
        for _ in range(40)
    )


def test_each_stage_applies_its_transformation(spark, tmp_path):
    # The email address is synthetic test data.
    texts = [
        f"{random_text(1)}\n{random_text(2)}",
        "12345 67890",
        f"{random_text(3)}\n{random_text(1)}",
        random_text(2),
        f"{random_text(1)} {random_text(2)} kakakaka",
        f"{random_text(4)} jane@example.com",
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(table([(n, text, "xx") for n, text in enumerate(texts)]))
    )
    columns, outputs = docs.columns, {}

    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = {row.doc_id: row for row in docs.collect()}
        assert name == "packing" or docs.columns == columns

    assert sorted(outputs["language_id"]) == [0, 2, 3, 4, 5]
    assert sorted(outputs["line_dedup"]) == [0, 2, 4, 5] and outputs["line_dedup"][
        2
    ].text == random_text(3)
    assert (
        sorted(outputs["near_dedup"])
        == sorted(outputs["pii"])
        == sorted(outputs["packing"])
        == [0, 2, 5]
    )
    assert outputs["pii"][0].text == texts[0] and "jane" not in outputs["pii"][5].text
    assert all(row.n_chars == len(row.text) for row in outputs["pii"].values())


def test_handles_edge_case_rows_end_to_end(spark, tmp_path):
    rows = [
        (100, random_text(1), "xx"),
        (100, random_text(1), "xx"),
        (None, random_text(2), "xx"),
        (101, random_text(3), None),
    ]
    pq.write_table(
        table(rows + [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]),
        tmp_path / "documents.parquet",
    )

    packed_doc_ids = [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ]

    assert [packed_doc_ids.count(doc_id) for doc_id in (100, 101, None, 0, 1)] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_sequences_contain_all_document_tokens(spark, tmp_path):
    texts = [random_text(seed) for seed in range(60)]
    pq.write_table(
        table([(n, text, "xx") for n, text in enumerate(texts)]),
        tmp_path / "documents.parquet",
    )
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )

    actual = []
    for row in corpus_pipeline.run(spark, str(tmp_path), sequences=True).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= SEQUENCE_TOKENS
        actual += zip(
            row.doc_ids, (piece.tolist() for piece in np.split(ids, row.offsets[1:]))
        )

    assert sorted(actual) == [
        (n, [*encoding.ids, END_OF_DOCUMENT_ID]) for n, encoding in enumerate(encodings)
    ]


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
