import random

import pytest

from eventlens.llm import line_dedup
from eventlens.llm.definitions import DEDUPLICATED_LINES_SQL
from eventlens.llm.frames import store
from eventlens.llm.line_dedup import deduplicate_lines, find_duplicate_lines
from eventlens.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def brute_force_dedup(texts: list[str], percent: int) -> list[tuple[int, int]]:
    seen, duplicates = [], []
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if words := set(line.lower().split()):
                if any(
                    100 * len(words & other) >= percent * len(words | other)
                    for other in seen
                ):
                    duplicates.append((doc_id, line_no))
                seen.append(words)
    return duplicates


def make_near_duplicate_texts(seed: int, percent: int) -> list[str]:
    """Generate texts of short and long lines, with many edited copies above and below the Jaccard threshold."""
    rng = random.Random(seed)
    lines = [
        random_words(rng, size, 3 * size + 5)
        for size in (0, 1, 2, 4, 5, 9, 20, 70, 150, 400) * 12
    ]
    for _ in range(600):
        source = rng.choice(lines)
        num_edits = rng.randint(0, 1 + int(1.6 * len(source) * (100 - percent) / 100))
        num_deletions = rng.randint(0, min(num_edits, len(source)))
        lines.append(
            rng.sample(source, len(source) - num_deletions)
            + random_words(rng, num_edits - num_deletions, 3000)
        )
    rng.shuffle(lines)
    return [
        "\n".join(map(" ".join, lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize(
    ("percent", "options"),
    [(80, {}), (50, {"hot_lines": 8}), (95, {"rarity_buckets": 1})],
)
def test_similarity_join_matches_brute_force(spark, never_broadcast, percent, options):
    texts = make_near_duplicate_texts(percent, percent)

    assert collect_sorted(
        find_duplicate_lines(documents(spark, texts), percent=percent, **options)
    ) == brute_force_dedup(texts, percent)


def test_removes_only_near_duplicate_lines(spark):
    cases = [
        ("a b c d\n\na b c d\n", "a b c d\n\n"),
        ("D\tC  b A e\r\nnew line", "new line"),
        ("a b c d e f", ""),
        ("a b c", "a b c"),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(documents(spark, [text for text, _ in cases]))

    deduplicated_df = deduplicate_lines(docs)

    assert collect_sorted(deduplicated_df) == [
        (*CONFLICTING_COLUMN_NAMES, n, expected)
        for n, (_, expected) in enumerate(cases)
    ]


def test_handles_duplicate_ids_null_ids_and_emptied_documents(spark):
    docs = documents(
        spark, ["a b", "a b", "a b", "a b\n \n", "", "x", "y"], [1, 1, None, 2, 3, 4, 4]
    )

    assert collect_sorted(deduplicate_lines(docs, drop_emptied=True)) == [
        (None, "a b"),
        (1, "a b"),
        (3, ""),
        (4, "y"),
    ]


def test_large_group_of_similar_lines_avoids_pair_explosion(spark):
    common_prefix = " ".join(f"w{i}" for i in range(30))
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", f"'{common_prefix} own' || id AS text"
    )

    assert find_duplicate_lines(docs).selectExpr("count(*)", "min(doc_id)").first() == (
        39_999,
        1,
    )


def test_plan_counts_words_during_tokenization_and_ranks_once_per_line(
    spark, monkeypatch, capsys
):
    plans = {}

    def explain_and_store(df, label):
        df.explain()
        plans[label] = capsys.readouterr().out
        return store(df, label)

    monkeypatch.setattr(line_dedup, "store", explain_and_store)

    assert collect_sorted(
        find_duplicate_lines(documents(spark, ["a b  b", "B a"]))
    ) == [(1, 0)]
    assert "Union" not in plans["rarity"]
    assert (
        "transform(hashes" in plans["prefix-entries"]
        and "AS levels" not in plans["prefix-entries"]
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    assert_matches_sql(
        deduplicated_lines(spark, sample_data), DEDUPLICATED_LINES_SQL, sample_data
    )
