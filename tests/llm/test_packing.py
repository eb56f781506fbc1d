import math
import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm.packing import (
    pack_best_fit,
    split_into_pieces,
    compute_bin_lower_bound,
    assemble_sequences,
    pack_pieces,
)
from eventlens.llm.queries import packed_pieces
from eventlens.llm.stages import get_tokenizer_path
from tests.llm.corpus import read_table_rows
from tests.support import collect_sorted


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins(remaining: tuple[int, ...], free_space: int) -> int:
        bin_counts = (
            (size > free_space)
            + min_bins(
                remaining[:i] + remaining[i + 1 :],
                (free_space if size <= free_space else capacity) - size,
            )
            for i, size in enumerate(remaining)
        )
        return min(bin_counts, default=0)

    return min_bins(tuple(sorted(lengths)), 0)


def count_valid_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def serialize_token_ids(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(st.data(), st.integers(1, 25))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = sorted(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8)),
        reverse=True,
    )

    bins, _ = pack_best_fit(lengths, capacity)

    assert math.ceil(sum(lengths) / capacity) <= compute_bin_lower_bound(
        np.array(lengths), capacity
    )
    assert (
        compute_bin_lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_accounts_for_unusable_capacity():
    assert compute_bin_lower_bound(np.array([34] * 10), 100) == 5
    assert compute_bin_lower_bound(np.array([98] * 50 + [3] * 10), 100) == 51


def test_best_fit_selects_tightest_bin():
    bins, offsets = pack_best_fit([12, 9, 9, 2], 20)

    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 9, 18])


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(3)
    pieces = spark.createDataFrame(
        [(rng.randint(20, 70),) for _ in range(2000)], "length INT"
    ).coalesce(1)

    baseline, exchanged = (
        pack_pieces(pieces, capacity=150, partition_pieces=40, exchanges=n).collect()
        for n in (0, 3)
    )

    assert len(baseline) == len(exchanged) == 2000
    assert count_valid_sequences(exchanged, 150) < count_valid_sequences(baseline, 150)
    assert (
        sum(row.certified for row in exchanged)
        > sum(row.certified for row in baseline)
        > 0
    )


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rows = [
        (1, serialize_token_ids(5, 6, 7)),
        (2, serialize_token_ids(5, 6, 7, 8)),
        (3, None),
        (None, b""),
        (4, serialize_token_ids(9)),
        (4, serialize_token_ids(9)),
    ]
    pieces = split_into_pieces(
        spark.createDataFrame(rows, "doc_id BIGINT, ids BINARY"), capacity=4, end_id=1
    )

    packed_df = pack_pieces(
        pieces.selectExpr("*", "'x' AS piece_id", "'y' AS row", "'z' AS offset"),
        capacity=4,
    )

    assert collect_sorted(
        packed_df.select("doc_id", "piece", "start", "length", "ids", "piece_id", "row")
    ) == [
        (None, 0, 0, 1, serialize_token_ids(1), "x", "y"),
        (1, 0, 0, 4, serialize_token_ids(5, 6, 7, 1), "x", "y"),
        (2, 0, 0, 4, serialize_token_ids(5, 6, 7, 8), "x", "y"),
        (2, 1, 4, 1, serialize_token_ids(1), "x", "y"),
        (3, 0, 0, 1, serialize_token_ids(1), "x", "y"),
        *[(4, 0, 0, 2, serialize_token_ids(9, 1), "x", "y")] * 2,
    ]
    assert count_valid_sequences(packed_df.collect(), 4) == 4
    sequences = sorted(row.ids for row in assemble_sequences(packed_df).collect())
    assert sequences == [
        serialize_token_ids(1, 1, 1),
        serialize_token_ids(5, 6, 7, 1),
        serialize_token_ids(5, 6, 7, 8),
        serialize_token_ids(9, 1, 9, 1),
    ]


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(spark.createDataFrame([], "length INT"), capacity=4).collect() == []
    )
    with pytest.raises(Exception, match="not within 1 to 4"):
        pack_pieces(spark.createDataFrame([(5,)], "length INT"), capacity=4)


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_matches_reference_tokenizer_on_sample_data(spark, sample_data):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for row in read_table_rows(sample_data):
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(serialize_token_ids(*piece_tokens)),
                )
            )

    packed_df = packed_pieces(spark, sample_data)

    assert collect_sorted(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == sorted(expected)
    assert (
        count_valid_sequences(packed_df.collect(), 4096)
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )
