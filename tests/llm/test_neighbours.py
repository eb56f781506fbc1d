from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from eventlens.llm.neighbours import find_nearest_neighbours, build_probe_sequence
from eventlens.llm.queries import nearest_embeddings
from tests.llm.corpus import read_table_rows
from tests.support import collect_sorted


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def validate_and_compute_recall(result_df, matrix: np.ndarray) -> float:
    """Validate ranks and scores and return recall@20, using every 20th row of ``matrix`` as a query."""
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted(result_df):
        assert rank == len(neighbours[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(matrix[query_id] @ matrix[vec_id], rel=1e-12)
        neighbours[query_id].append((-score, vec_id))
    hits = []
    for query_id in range(0, len(matrix), 20):
        assert len(neighbours[query_id]) == 20 and neighbours[query_id] == sorted(
            set(neighbours[query_id])
        )
        exact_ranking = np.argsort(
            -(matrix * matrix[query_id]).sum(axis=1), kind="stable"
        )
        hits.append(
            np.isin(
                exact_ranking[exact_ranking != query_id][:20],
                [vec_id for _, vec_id in neighbours[query_id]],
            )
        )
    return np.mean(hits)


def test_probes_are_ordered_by_expected_distance():
    boundary_distances = np.sort(
        np.random.default_rng(0).uniform(0, 0.5, (200_000, 3)), axis=1
    )
    mean_squared_distances = (
        np.column_stack([boundary_distances, 1 - boundary_distances[:, ::-1]]) ** 2
    ).mean(axis=0)
    valid_probes = {
        probe
        for probe in product((0, 1), repeat=6)
        if not any(probe[i] and probe[5 - i] for i in range(3))
    }

    probes = build_probe_sequence(3, 100)

    assert len(probes) == 27 and set(map(tuple, probes)) == valid_probes
    assert (np.diff(probes @ mean_squared_distances) > -0.005).all()


def test_recall_with_varying_norms_and_skew_across_partitions(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + 0.3 * rng.normal(
        size=(3000, 16)
    )
    matrix *= rng.lognormal(sigma=0.3, size=(3000, 1))
    matrix[::3] = 2 * matrix[1]
    df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))

    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), part_rows=2000),
            matrix,
        )
        >= 0.9
    )


def test_handles_invalid_vectors_ties_and_few_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (3, [-1.0, 0.0]),
        (4, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = make_embeddings_df(
        spark,
        [
            *valid_rows,
            (None, [9.0, 9.0]),
            *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    df = df.selectExpr("*", "1 AS score", "2 AS part", "3 AS query_id")

    neighbours = collect_sorted(
        find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"))
    )

    assert neighbours == [
        (0, 1, 4, 3.0),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 3, -1.0),
    ]


def test_finds_neighbours_for_outlier_query(spark):
    matrix = 1 + 0.01 * np.random.default_rng(2).normal(size=(2000, 8))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[0] *= -1
    df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))

    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(df, df.filter("vec_id % 20 = 0")), matrix
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    rows = make_embeddings_df(spark, rows)

    result_df = find_nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"))

    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []


def test_recall_on_stored_embeddings(spark, large_data):
    rows = sorted(
        read_table_rows(large_data, "embeddings"), key=lambda row: row["vec_id"]
    )

    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, large_data),
            np.array([row["embedding"] for row in rows]),
        )
        >= 0.9
    )
