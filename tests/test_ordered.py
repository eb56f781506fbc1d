"""Test ordered scans, with hot keys split into slices, against a brute-force reference implementation."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ordered import (
    Ordered,
    count_before,
    next_non_null,
    max_before,
    min_before,
    previous_non_null,
    sum_before,
)
from tests.support import make_df

SCHEMA = "key STRING, ts BIGINT, seq BIGINT, value BIGINT"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 5 + list("abc")
    # Keep values sparse so that some slices contain only nulls.
    values = [None] * 60 + [-5, 2, 9]
    seqs = rng.sample(range(900), 600)
    return [
        (rng.choice(keys), rng.randrange(-5, 5), seq, rng.choice(values))
        for seq in seqs
    ]


def brute_force(rows, key_fn):
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda row: (key_fn(row), row[1], row[2])), key_fn
    ):
        seqs, values = zip(*((row[2], row[3]) for row in group))
        for index, seq in enumerate(seqs):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            expected[seq] = {
                "place": index,
                "total": sum(preceding),
                "greatest": max(preceding, default=None),
                "least": min(preceding, default=None),
                "before": preceding[-1] if preceding else None,
                "after": following[0] if following else None,
                "places": index * (index - 1) // 2,
                "recent": list(seqs[max(index - 45, 0) : index]),
            }
    return expected


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slicing", [True, False])
def test_scans_match_brute_force(spark, request, rows, keys, slicing):
    if slicing:
        request.getfixturevalue("sliced")
    scanned = (
        Ordered.by(make_df(spark, rows, SCHEMA), keys)
        .scan(
            place=count_before(),
            total=sum_before("value"),
            greatest=max_before("value"),
            least=min_before("value"),
            before=previous_non_null("value"),
            after=next_non_null(F.col("value")),
        )
        .scan(places=sum_before("place"))
        .trail("recent", "seq", 45)
    )

    actual = [row.asDict() for row in scanned.rows.drop("key", "ts", "value").collect()]

    assert {row.pop("seq"): row for row in actual} == brute_force(
        rows, lambda row: str(row[0]) if keys else ""
    )
    assert len(actual) == len(rows)


def test_rows_with_same_key_and_timestamp_are_spread_across_partitions(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "'hot' AS key", "5L AS ts", "id AS seq"
    )

    numbered_df = Ordered.by(skewed_df, ["key"]).scan(place=count_before()).rows
    partition_counts = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(place = seq) AS right"))
        .collect()
    )

    assert sum(row.right for row in partition_counts) == 1_000_000
    assert max(row.right for row in partition_counts) < 600_000


def test_plan_stays_small_with_thousands_of_slice_boundaries(spark, sliced, capsys):
    skewed_df = spark.range(400_000).selectExpr("'hot' AS key", "5L AS ts", "id AS seq")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        ordered = Ordered.by(skewed_df, ["key"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

    numbered_df = (
        ordered.scan(place=count_before())
        .scan(last_place=previous_non_null("place"))
        .rows
    )
    numbered_df.explain()

    assert len(capsys.readouterr().out.splitlines()) < 200
    assert (
        numbered_df.filter("place = seq AND coalesce(last_place, -1) = seq - 1").count()
        == 400_000
    )
