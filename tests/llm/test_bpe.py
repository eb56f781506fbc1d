import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from eventlens.llm import bpe
from eventlens.llm.queries import token_digests
from eventlens.llm.ragged import Ragged
from eventlens.llm.stages import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    "aa",
    "!!",
    " ",
    "\n",
    "Σ",
    "́",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder() -> bpe.Encoder:
    return bpe.Encoder(get_tokenizer_path())


@pytest.fixture(scope="module")
def lossless_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def lossless(lossless_file) -> tuple[Tokenizer, bpe.Encoder, bpe.Decoder]:
    return (
        Tokenizer.from_file(lossless_file),
        bpe.Encoder(lossless_file),
        bpe.Decoder(lossless_file),
    )


def encode_with_reference(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(library, encoder, texts):
    assert [ids.tolist() for ids in encoder(pa.array(texts))] == encode_with_reference(
        library, texts
    )


def test_encoding_matches_reference_for_latin_characters_in_context(library, encoder):
    texts = [f"a{c}b {c}{c} 1{c}! '{c} A{c}" for c in map(chr, range(0x250))]

    assert [ids.tolist() for ids in encoder(pa.array(texts))] == encode_with_reference(
        library, texts
    )


def test_chunk_cache_eviction_does_not_change_encoding(library, encoder, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_CHUNKS", 2)
    for text in ("one two three", "three four", "four one"):
        assert (
            encoder(pa.array([text])).values.tolist()
            == encode_with_reference(library, [text])[0]
        )


def test_cache_size_is_bounded_for_long_chunks(library, encoder, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_IDS", 1000)
    for i in range(20):
        text = f"{i}{'漢字' * 200}"
        [ids] = encode_with_reference(library, [text])

        assert encoder(pa.array([text])).values.tolist() == ids
        assert len(encoder._known.values) <= 1000 + len(ids)


def test_encodes_and_decodes_edge_case_and_duplicate_rows(spark, library):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    docs = with_conflicting_columns(documents(spark, texts, doc_ids))
    expected = [
        (
            doc_id,
            serialize_token_ids(tokens),
            library.decode(tokens, skip_special_tokens=False),
        )
        for doc_id, tokens in zip(doc_ids, encode_with_reference(library, texts))
    ]

    two_step_result = bpe.decode_ids(
        bpe.encode_texts(docs, get_tokenizer_path()), get_tokenizer_path()
    )

    assert list(map(tuple, two_step_result.collect())) == expected
    assert (
        list(map(tuple, bpe.encode_and_decode(docs, get_tokenizer_path()).collect()))
        == expected
    )
    assert (
        bpe.encode_and_decode(documents(spark, []), get_tokenizer_path()).collect()
        == []
    )


def test_decoding_skips_unknown_ids(spark, library):
    encoded = spark.createDataFrame(
        [(serialize_token_ids([320, 10**6, 49407]),), (None,)], "ids BINARY"
    )

    decoded = [
        row.decoded for row in bpe.decode_ids(encoded, get_tokenizer_path()).collect()
    ]

    assert decoded == [
        library.decode([320, 10**6, 49407], skip_special_tokens=False),
        "",
    ]


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join),
        min_size=1,
    )
)
@example([f"a{c}b {c}{c} 1{c}! '{c}  A{c} {c} " for c in map(chr, range(0x250))])
def test_lossless_tokenizer_matches_reference_and_round_trips(lossless, texts):
    reference, encoder, decoder = lossless

    encoded = encoder(pa.array(texts))

    assert [ids.tolist() for ids in encoded] == encode_with_reference(reference, texts)
    assert decoder(encoded).tolist() == texts


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 400)))
def test_decoding_matches_reference_for_partial_utf8_sequences(lossless, ids):
    reference, _, decoder = lossless

    assert decoder(Ragged(np.array(ids, "<u4"), np.array([0, len(ids)]))).tolist() == [
        reference.decode(ids)
    ]


def test_lossless_round_trip_preserves_edge_case_texts(spark, lossless_file):
    decoded = bpe.decode_ids(
        bpe.encode_texts(documents(spark, EDGE_CASE_TEXTS), lossless_file),
        lossless_file,
    )

    assert [row.decoded for row in decoded.collect()] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("part", "other"),
    [
        ("normalizer", normalizers.NFKC()),
        ("pre_tokenizer", pre_tokenizers.Whitespace()),
    ],
)
def test_rejects_unsupported_tokenizer(lossless_file, tmp_path, part, other):
    tokenizer = Tokenizer.from_file(lossless_file)
    path = str(tmp_path / "other.json")
    setattr(tokenizer, part, other)
    tokenizer.save(path)

    with pytest.raises(ValueError, match="word ends"):
        bpe.Encoder(path)


def test_token_digests_match_reference_on_sample_data(spark, sample_data, library):
    rows = read_table_rows(sample_data)
    expected = []
    for row, ids in zip(
        rows, encode_with_reference(library, [row["text"] for row in rows])
    ):
        contents = (
            serialize_token_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )

    assert collect_sorted(token_digests(spark, sample_data)) == sorted(expected)
