import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from eventlens.llm.definitions import EXACT_DUPLICATES_SQL
from eventlens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    misra_gries,
)
from eventlens.llm.queries import exact_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def test_misra_gries_summary_is_bounded_and_retains_heavy_hitters():
    rng = random.Random(1)
    digests = [b"%d" % int(rng.paretovariate(0.4)) for _ in range(5000)]
    batches = pa.table({"digest": digests}).to_batches(100)

    summary = {
        row["digest"]: row["weight"]
        for batch in misra_gries(batches, 9)
        for row in batch.to_pylist()
    }

    assert 0 < len(summary) <= 9
    assert all(
        0 <= count - summary.get(digest, 0) <= 500
        for digest, count in Counter(digests).items()
    )


@pytest.mark.parametrize("counters", [4, 4096])
def test_duplicate_groups_match_naive_grouping_on_skewed_data(spark, counters):
    texts = [
        *EDGE_CASE_TEXTS,
        *["Hot", "hOT"] * 60,
        *(f"text {i % 50}" for i in range(120)),
        "É",
        "é",
        "éA",
        "éa",
    ]
    ids_by_digest = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).digest()].append(
            doc_id
        )
    expected = [
        (member_id, max(ids), len(ids), member_id == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for member_id in ids
    ]

    assert collect_sorted(
        find_exact_duplicate_groups(documents(spark, texts), counters=counters)
    ) == sorted(expected)


def test_deduplication_with_repeated_and_null_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a", "A", "b", "b", "a"], [7, 7, 3, None, None, None])
    )

    groups = find_exact_duplicate_groups(docs)

    assert collect_sorted(
        groups.filter("kept").select("doc_id", "keep_id", "group_size")
    ) == [(None, None, 2), (7, 7, 4)]
    expected_rows = [(None, "a"), (None, "b"), (None, "b"), (7, "a")]
    assert collect_sorted(drop_exact_duplicates(docs)) == [
        (*CONFLICTING_COLUMN_NAMES, *row) for row in expected_rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_exact_duplicates_match_sql_on_sample_data(spark, sample_data):
    assert_matches_sql(
        exact_duplicates(spark, sample_data), EXACT_DUPLICATES_SQL, sample_data
    )
