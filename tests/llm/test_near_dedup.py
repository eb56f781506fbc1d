import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm.definitions import NEAR_DUPLICATES_SQL
from eventlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    signatures,
)
from eventlens.llm.queries import near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def brute_force_dedup(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    size, shingle_sets = similarity.shingle_words, []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + size])
                for start in range(max(len(words) - size + 1, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if not left.isdisjoint(right) and 100 * len(
            left & right
        ) >= similarity.percent * len(left | right):
            ids_to_merge = component_ids[i], component_ids[j]
            component_ids = [
                min(ids_to_merge) if component_id in ids_to_merge else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=2, percent=90)]
)
def test_groups_match_brute_force(spark, never_broadcast, similarity):
    """Edits accumulate across copies, so groups are transitive chains with many pairs close to the threshold."""
    rng = random.Random(5)
    versions = [
        random_words(rng, size) for size in (1, 3, 5, 12, 40, 60, 100, 100, 200, 400)
    ]
    for _ in range(400):
        words = list(rng.choice(versions))
        for _ in range(rng.randint(0, 1 + len(words) // 35)):
            words[rng.randrange(len(words))] = random_words(rng, 1)[0]
        versions.append(words)
    rng.shuffle(versions)
    texts = [
        *map(" ".join, versions),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tb",
        "a  B\n",
        "b a",
        "É",
        "é",
    ]

    assert collect_sorted(
        find_near_duplicate_groups(documents(spark, texts), similarity)
    ) == brute_force_dedup(texts, similarity)


def test_band_collisions_and_sketch_distances_match_theory_at_threshold():
    rng = random.Random(6)
    similarity = SimilarityConfig(shingle_words=1)
    word_lists = [random_words(rng, 100, 10**12) for _ in range(1500)]
    left = signatures(
        pa.array(" ".join(words[:90]) for words in word_lists), similarity
    )
    right = signatures(
        pa.array(" ".join(words[10:]) for words in word_lists), similarity
    )

    band_matches = (
        left.field("buckets").values.to_numpy()
        == right.field("buckets").values.to_numpy()
    ).reshape(1500, -1)
    sketch_fields = [
        field.name for field in left.type if field.name.startswith("sketch")
    ]
    xors = [
        (left.field(name).to_numpy() ^ right.field(name).to_numpy()).view(np.uint64)
        for name in sketch_fields
    ]
    distances = np.bitwise_count(xors).sum(axis=0)

    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.8**similarity.band_samples, rel=0.03
    )
    assert distances.mean() == pytest.approx(similarity.sketch_distance(), rel=0.02)
    assert distances.std() == pytest.approx(
        similarity.sketch_distance(1) - similarity.sketch_distance(), rel=0.1
    )


def test_large_group_of_near_duplicates_avoids_pair_explosion(spark):
    common_prefix = " ".join(f"w{i}" for i in range(60))
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{common_prefix} own' || id % 15000 AS text"
    )

    assert collect_sorted(
        find_near_duplicate_groups(docs).groupBy("component_id").count()
    ) == [(0, 20_000)]


def test_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        ["a b", "a b", "A B", "a b", None, None, "x", "y"],
        [5, 5, 7, None, 8, 9, 10, 10],
    )

    deduplicated_rows = collect_sorted(
        drop_near_duplicates(with_conflicting_columns(docs))
    )

    assert deduplicated_rows == [
        (*CONFLICTING_COLUMN_NAMES, *row)
        for row in [(None, "a b"), (5, "a b"), (8, None), (9, None), (10, "y")]
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    assert_matches_sql(
        near_duplicates(spark, sample_data), NEAR_DUPLICATES_SQL, sample_data
    )
