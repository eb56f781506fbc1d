import pytest

from eventlens.llm.frames import BROADCAST_THRESHOLD_KEY, join_by_id
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# Broadcast thresholds at which the join broadcasts the 2,000-id table, only a bitmap of its ids, or neither.
WHOLE_TABLE = 1 << 20
BITMAP_ONLY = 8192
NOTHING = -1


@pytest.fixture
def docs(spark):
    """Return 20,000 rows, including negative, duplicate and null ids."""
    doc_id_expr = "CASE WHEN id % 100 = 1 THEN NULL WHEN id % 100 = 2 THEN 10 ELSE id - 5000 END AS doc_id"
    return with_conflicting_columns(
        spark.range(20_000).selectExpr(doc_id_expr, "'text ' || id AS text")
    )


@pytest.fixture
def table(spark):
    return spark.range(-6000, 14_000, 10).selectExpr(
        "id AS doc_id", "array(id) AS numbers"
    )


def count_shuffled_text_rows(plan) -> int:
    """Count the shuffle records with a ``text`` column written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_text_rows(plan.plan())
    shuffles_text = (
        plan.nodeName() == "Exchange" and "text" in plan.schema().fieldNames()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )
    return records_written + sum(
        count_shuffled_text_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_result_is_independent_of_broadcast_threshold(
    spark, never_broadcast, docs, table, how
):
    right_df = table.withColumnRenamed("doc_id", "key")
    expected_df = docs.join(right_df, docs.doc_id == right_df.key, how).drop("key")
    expected = collect_sorted(expected_df)

    for threshold in (WHOLE_TABLE, BITMAP_ONLY, NOTHING):
        spark.conf.set(BROADCAST_THRESHOLD_KEY, threshold)
        joined_df = join_by_id(docs, table, how)

        assert joined_df.columns == expected_df.columns
        assert collect_sorted(joined_df) == expected


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_bitmap_filter_avoids_shuffling_most_unmatched_rows(
    spark, never_broadcast, docs, table, how
):
    spark.conf.set(BROADCAST_THRESHOLD_KEY, BITMAP_ONLY)
    joined_df = join_by_id(docs, table, how)
    joined_df.collect()

    assert (
        2100
        <= count_shuffled_text_rows(joined_df._jdf.queryExecution().executedPlan())
        < 3000
    )
