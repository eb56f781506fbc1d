"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate reduces maximum inner product search to minimum distance search (Neyshabur and Srebro, 2015).
Each hash table quantises Gaussian projections into slots (Datar et al., 2004). A query probes its own bucket, then
adjacent buckets in order of likelihood (Lv et al., "Multi-probe LSH", 2007). Buckets are partitioned across tasks,
which score their candidates exactly. The per-task top-k results are then merged for each query.

Table selectivity depends on the data, so it is tuned against the exact neighbours of a sample of queries.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import to_list_array
from eventlens.llm.frames import store
from eventlens.llm.ragged import Ragged, concat_ranges

_MAX_HASHES = 32
# Slot width as a multiple of the typical distance to a true neighbour.
_SLOT_WIDTH = 3
_CANDIDATE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
# Limits on the number of rows hashed and scores held in memory at a time.
_BLOCK_ROWS = 512
_BLOCK_SCORES = 1 << 18


@dataclass(frozen=True)
class HashTables:
    """LSH functions ``floor(direction . point + shift)``, stored in arrays indexed by table and function."""

    longest: float
    directions: np.ndarray
    shifts: np.ndarray
    # A bucket key is the table index plus the dot product of the slots and these factors, modulo 2^64.
    factors: np.ndarray
    probes: int
    # Fraction of the tuning queries' true neighbours found in the probed buckets.
    recall: float = 1.0

    @property
    def dimensions(self) -> int:
        return self.directions.shape[2] - 1

    def first(self, n_hashes: int) -> "HashTables":
        """Return a copy with only the first ``n_hashes`` hash functions per table, which gives larger buckets."""
        truncated = {
            name: getattr(self, name)[:, :n_hashes]
            for name in ("directions", "shifts", "factors")
        }
        return replace(self, **truncated)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each indexed vector's bucket key in every table."""
        return self._keys(
            np.floor(self._project(_transform_index_vectors(vectors, self.longest)))
        )

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, indexed by query, table and probe."""
        projections = self._project(_transform_query_vectors(queries))
        slots = np.floor(projections)
        # The nearest slot boundaries are the most likely to be crossed. The far ones follow in reverse order.
        order = np.argsort(-np.abs(projections - slots - 0.5), axis=2)
        near_deltas = np.take_along_axis(
            np.where(projections - slots < 0.5, -self.factors, self.factors),
            order,
            axis=2,
        )
        key_deltas = np.concatenate([near_deltas, -near_deltas[:, :, ::-1]], axis=2)
        return (
            self._keys(slots)[:, :, None]
            + key_deltas @ build_probe_sequence(self.shifts.shape[1], self.probes).T
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, axes=(1, 2)) + self.shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.factors).sum(axis=2) + np.arange(
            len(self.factors)
        )


def build_probe_sequence(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return up to ``n_probes`` binary masks selecting which of the ``2 * n_hashes`` slot boundaries (nearest first) to cross.

    A perturbation set is more likely to find a neighbour when its boundaries' expected squared distances have a lower
    sum. Sets are popped from a min-heap in that order, and each generates two more by the shift and expand operations.
    """
    rank = np.arange(1, n_hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (n_hashes + 1) + near_costs)[::-1]]
    ).tolist()
    sequence = [()]
    heap = [(cost, (0,)) for cost in costs[:1]]
    while heap and len(sequence) < n_probes:
        cost, boundaries = heapq.heappop(heap)
        if not any(
            2 * n_hashes - 1 - boundary in boundaries for boundary in boundaries
        ):
            sequence.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            heapq.heappush(
                heap,
                (
                    cost - costs[boundaries[-1]] + costs[next_boundary],
                    (*boundaries[:-1], next_boundary),
                ),
            )
            heapq.heappush(
                heap, (cost + costs[next_boundary], (*boundaries, next_boundary))
            )
    return np.array(
        [
            [boundary in boundaries for boundary in range(2 * n_hashes)]
            for boundaries in sequence
        ],
        np.int64,
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    tables: int = 16,
    probes: int = 64,
    recall: float = 0.96,
    tuning_queries: int = 200,
    part_rows: int = 100_000,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` neighbours by inner product.

    Both inputs have ``vec_id, embedding`` columns. Ties go to the smaller id, and a query never matches its own id.
    Rows are ignored if the id or vector is null, or if the vector is zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated, keeping the highest score. The result is
    empty if there are no candidates or no queries.

    Every vector is indexed, with about ``part_rows`` per partition. The tables are tuned to reach ``recall`` on a
    sample of at most ``tuning_queries`` queries. A query with too few candidates in its buckets falls back to
    brute-force search, so it still gets ``k`` results if that many exist.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    combined = vectors.withColumn("stored", F.lit(True)).union(
        queries.withColumn("stored", F.lit(False))
    )
    norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    n_vectors, n_queries, dimensions, max_norm = combined.selectExpr(
        "count_if(stored)",
        "count_if(NOT stored)",
        "max(size(embedding))",
        f"max({norm}) FILTER (WHERE stored)",
    ).first()
    if not n_vectors or not n_queries:
        return _rank_top_k(
            vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), k
        )

    rng = np.random.default_rng(0)
    untuned = HashTables(
        max_norm,
        directions=rng.standard_normal((tables, _MAX_HASHES, dimensions + 1)),
        shifts=rng.random((tables, _MAX_HASHES)),
        factors=rng.integers(1 << 63, size=(tables, _MAX_HASHES)) | 1,
        probes=probes,
    )
    sample = (
        queries.orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(tuning_queries)
        .toArrow()
    )
    tuned = tune_hash_tables(untuned, vectors, sample, k, recall)
    results = store(
        _search_partitions(tuned, vectors, queries, k, n_vectors, part_rows),
        "neighbours",
    )

    complete_ids = results.filter(F.col("rank") == k).selectExpr("query_id AS vec_id")
    incomplete_queries = store(
        queries.join(complete_ids, "vec_id", "left_anti"), "short-queries"
    )
    if incomplete_queries.isEmpty():
        return results
    single_bucket = HashTables(
        max_norm, untuned.directions[:1], untuned.shifts[:1], untuned.factors[:1], 1
    ).first(0)
    fallback_results = _search_partitions(
        single_bucket, vectors, incomplete_queries, k, n_vectors, part_rows
    )
    return results.join(complete_ids.toDF("query_id"), "query_id", "left_semi").union(
        fallback_results
    )


def tune_hash_tables(
    tables: HashTables,
    vectors: DataFrame,
    sample: pa.Table,
    k: int,
    target_recall: float,
) -> HashTables:
    """Scale the slot width and keep the most hash functions that still achieve ``target_recall`` on the sample."""
    sample = sample.sort_by("vec_id")
    ids = sample["vec_id"].to_numpy()
    queries = _to_matrix(sample["embedding"], tables.dimensions)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(ids, queries, k)
        for batch in batches:
            top_k.offer(
                np.arange(len(ids)),
                batch["vec_id"].to_numpy(),
                _to_matrix(batch["embedding"], tables.dimensions),
            )
        yield top_k.result()

    # Small enough to broadcast: at most k rows per sampled query.
    ground_truth = F.broadcast(
        _rank_top_k(vectors.mapInArrow(search_exact, _CANDIDATE_SCHEMA), k)
    )
    ground_truth = (
        vectors.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    ground_truth = ground_truth.toArrow()
    if not len(ground_truth):
        return tables.first(0)
    query_idx = np.searchsorted(ids, ground_truth["query_id"])
    neighbours = _to_matrix(ground_truth["embedding"], tables.dimensions)

    deltas = _transform_query_vectors(queries)[query_idx] - _transform_index_vectors(
        neighbours, tables.longest
    )
    width = _SLOT_WIDTH * max(
        np.quantile(np.linalg.norm(deltas, axis=1), target_recall), 1e-6
    )
    scaled = replace(tables, directions=tables.directions / width)
    for n_hashes in range(tables.shifts.shape[1], -1, -1):
        trial = scaled.first(n_hashes)
        recall = (
            (trial.probed(queries)[query_idx] == trial.buckets(neighbours)[:, :, None])
            .any(axis=(1, 2))
            .mean()
        )
        if recall >= target_recall:
            return replace(trial, recall=recall)
    raise ValueError(f"No index reaches a recall of {target_recall}")


def _search_partitions(
    tables: HashTables,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    n_vectors: int,
    part_rows: int,
) -> DataFrame:
    """Partition by bucket and search. A row is sent once to each partition holding any of its buckets, with their keys."""
    n_partitions = math.ceil(n_vectors * len(tables.shifts) / part_rows)
    hot_keys, hot_fanouts = _find_hot_buckets(
        tables, vectors, max(part_rows // 4, 1), n_partitions
    )

    def route_batches(
        batches: Iterator[pa.RecordBatch], is_query: bool
    ) -> Iterator[pa.RecordBatch]:
        for block in _slice_batches(batches, _BLOCK_ROWS):
            matrix = _to_matrix(block["embedding"], tables.dimensions)
            keys = (
                tables.probed(matrix) if is_query else tables.buckets(matrix)
            ).reshape(len(block), -1)
            rows = np.repeat(np.arange(len(block)), keys.shape[1])
            keys = keys.ravel()
            # Salt hot buckets across consecutive partitions: a vector goes to one, and a query is replicated to all.
            hot_idx = np.minimum(np.searchsorted(hot_keys, keys), len(hot_keys) - 1)
            fanout = np.where(hot_keys[hot_idx] == keys, hot_fanouts[hot_idx], 1)
            if is_query:
                rows = np.repeat(rows, fanout)
                keys = np.repeat(keys, fanout)
                salts = concat_ranges(0 * fanout, fanout)
            else:
                salts = block["draw"].to_numpy()[rows] % fanout
            routes, groups = np.unique(
                rows * n_partitions
                + ((keys >> 8) % n_partitions + salts) % n_partitions,
                return_inverse=True,
            )
            routed_rows = block.select(["vec_id", "embedding"]).take(
                routes // n_partitions
            )
            buckets = to_list_array(Ragged.grouped(keys, groups, len(routes)))
            yield routed_rows.append_column(
                "part", pa.array(routes % n_partitions)
            ).append_column("buckets", buckets)

    def assign_partitions(df: DataFrame, is_query: bool) -> DataFrame:
        schema = f"vec_id BIGINT, embedding {dict(df.dtypes)['embedding']}, part BIGINT, buckets ARRAY<BIGINT>"
        hashed = df.withColumn("draw", F.xxhash64("vec_id", "embedding"))
        return hashed.mapInArrow(
            lambda batches: route_batches(batches, is_query), schema
        ).withColumn("is_query", F.lit(is_query))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index a partition's vectors in memory, then stream its queries against them. The vectors must arrive first."""
        indexed_partition = None
        for (partition, is_query), chunks in groupby(
            _split_by_partition_and_kind(batches),
            key=lambda b: (b["part"][0], b["is_query"][0]),
        ):
            if not is_query.as_py():
                indexed_partition, index = partition, _Buckets(
                    pa.concat_batches(list(chunks)), tables.dimensions
                )
            elif partition == indexed_partition:
                yield from (
                    index.search(_Buckets(chunk, tables.dimensions), k)
                    for chunk in chunks
                )

    # Repartition by id directly: hashing the ids would give some tasks several partitions and others none.
    routed = (
        assign_partitions(vectors, False)
        .union(assign_partitions(queries, True))
        .repartitionById(n_partitions, F.col("part").cast("int"))
    )
    return _rank_top_k(
        routed.sortWithinPartitions("part", "is_query").mapInArrow(
            score_partition, _CANDIDATE_SCHEMA
        ),
        k,
    )


def _find_hot_buckets(
    tables: HashTables, vectors: DataFrame, max_rows: int, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and partition counts of buckets with over ``max_rows`` rows (at most a few per partition)."""

    def compute_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _slice_batches(batches, _BLOCK_ROWS):
            yield pa.record_batch(
                {
                    "key": tables.buckets(
                        _to_matrix(block["embedding"], tables.dimensions)
                    ).ravel()
                }
            )

    bucket_sizes = (
        vectors.mapInArrow(compute_bucket_keys, "key BIGINT")
        .groupBy("key")
        .count()
        .filter(F.col("count") > max_rows)
    )
    hot_buckets = sorted(
        (key, min(n_partitions, math.ceil(n_rows / max_rows)))
        for key, n_rows in bucket_sizes.collect()
    )
    return tuple(np.array(hot_buckets or [(0, 1)]).T)


class _Buckets:
    """Rows from one partition, with an inverted index from bucket key to row indices."""

    def __init__(self, batch: pa.RecordBatch, dimensions: int):
        self.ids = batch["vec_id"].to_numpy()
        self.matrix = _to_matrix(batch["embedding"], dimensions)
        self.keys, groups = np.unique(
            batch["buckets"].flatten().to_numpy(), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(batch)), batch["buckets"].value_lengths())
        self.members = list(Ragged.grouped(row_idx, groups, len(self.keys)))

    def search(self, queries: "_Buckets", k: int) -> pa.RecordBatch:
        top_k = _TopKCandidates(queries.ids, queries.matrix, k)
        _, index_buckets, query_buckets = np.intersect1d(
            self.keys, queries.keys, assume_unique=True, return_indices=True
        )
        for index_bucket, query_bucket in zip(index_buckets, query_buckets):
            members = self.members[index_bucket]
            top_k.offer(
                queries.members[query_bucket], self.ids[members], self.matrix[members]
            )
        return top_k.result()


class _TopKCandidates:
    """Accumulator for the top ``k`` candidates of each query in a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._floors = np.full(len(ids), -np.inf)
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unsorted = 0

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` against the queries at indices ``query_idx``.

        Matrix product rounding depends on shape, so it is only used as a prefilter. Final scores are computed per
        pair, so a pair gets the same score in every bucket and identical vectors tie exactly.
        """
        queries = self._queries[query_idx]
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
        chunk_size = max(1, _BLOCK_SCORES // len(query_idx) // 8)
        for start in range(0, len(ids), chunk_size):
            approx_scores = queries @ vectors[start : start + chunk_size].T
            rows, columns = np.nonzero(
                approx_scores >= (self._floors[query_idx] - tolerance)[:, None]
            )
            scores = (queries[rows] * vectors[start + columns]).sum(axis=1)
            self._found.append((query_idx[rows], ids[start + columns], scores))
            self._unsorted += len(rows)
            if self._unsorted > self._k * len(self._ids):
                self._prune()

    def result(self) -> pa.RecordBatch:
        self._prune()
        query_idx, ids, scores = self._found[0]
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _prune(self) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((-scores, ids, query_idx))
        order = order[ids[order] != self._ids[query_idx[order]]]
        is_new_pair = np.ones(len(order), bool)
        is_new_pair[1:] = (query_idx[order[1:]] != query_idx[order[:-1]]) | (
            ids[order[1:]] != ids[order[:-1]]
        )
        order = order[is_new_pair]
        order = order[np.lexsort((-scores[order], query_idx[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        self._floors[query_idx[kth]] = scores[kth]
        self._found, self._unsorted = [(query_idx[top_k], ids[top_k], scores[top_k])], 0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "FLOAT" if dict(df.dtypes)["embedding"] == "array<float>" else "DOUBLE"
    )
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS ARRAY<{element_type}>) AS embedding",
    )
    is_finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _transform_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale the vectors into the unit ball and append a coordinate that gives each one unit norm."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _transform_query_vectors(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _split_by_partition_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever ``part`` or ``is_query`` changes."""
    for batch in batches:
        group_keys = 2 * batch["part"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        boundaries = np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        yield from (batch[start:stop] for start, stop in pairwise(boundaries.tolist()))
