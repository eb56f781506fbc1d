"""Pack tokenised documents into training sequences, splitting only documents longer than a sequence.

Pieces are hash-partitioned into groups of bounded size and packed with best-fit decreasing. Dual feasible functions
give each partition a lower bound (Fekete and Schepers, "New classes of fast lower bounds for bin packing problems",
2001). A partition that meets its bound is certified optimal and is not repacked. In the remaining partitions,
underfilled sequences are reshuffled and their pieces are packed again.
"""

import math
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bpe import ID_BYTES
from eventlens.llm.frames import store

_PLACEMENT_SCHEMA = "piece_id BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, filled BIGINT, certified BOOLEAN"
# Maximum number of steps in the staircase functions used for the lower bound.
_MAX_STEPS = 20


def split_into_pieces(
    encoded_df: DataFrame, *, capacity: int, end_id: int
) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Null or empty ``ids`` produce one piece containing only the end
    token. Duplicate rows and rows with a null ``doc_id`` are split like any other row.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}")
    ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    piece_bytes = capacity * ID_BYTES
    split_sql = f"transform(sequence(1, octet_length(ids), {piece_bytes}), first -> substring(ids, first, {piece_bytes}))"
    pieces_df = encoded_df.select("doc_id", ids.alias("ids")).selectExpr(
        "doc_id", f"posexplode({split_sql}) AS (piece, ids)"
    )
    return pieces_df.selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"octet_length(ids) div {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces_df: DataFrame,
    *,
    capacity: int,
    partition_pieces: int = 20_000,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each row to a sequence by ``length``. A length outside 1 to ``capacity`` raises an error.

    Adds ``sequence_id``, the row's ``offset`` in that sequence, and ``certified``, which is true if the partition
    that last packed the row provably uses the fewest sequences. Repacking runs for up to ``exchanges`` rounds and
    stops early when a round does not reduce the sequence count.
    """
    is_valid = F.col("length").between(1, capacity)
    length = F.when(is_valid, F.col("length")).otherwise(
        F.raise_error(F.lit(f"A length is not within 1 to {capacity}"))
    )
    piece_id = F.monotonically_increasing_id().alias("piece_id")
    indexed_df = store(
        pieces_df.select(
            piece_id, length.cast("long").alias("length"), F.struct("*").alias("row")
        ),
        "pieces",
    )

    # Start with one sequence per piece so the initial packing uses the same logic as the repacking rounds.
    placements_df = indexed_df.selectExpr(
        "piece_id",
        "length",
        "piece_id AS sequence_id",
        "0L AS offset",
        "length AS filled",
        "false AS certified",
    ).withColumn("certified", F.col("length") == capacity)
    is_open = ~F.col("certified") & (F.col("filled") < capacity)
    finalised_dfs, prev_open_sequences = [], None
    for iteration in range(exchanges + 1):
        is_first = F.col("offset") == 0
        counts_df = placements_df.select(
            F.count_if(is_first), F.count_if(is_first & is_open), F.count_if(is_open)
        )
        num_sequences, num_open_sequences, num_open_pieces = counts_df.first()
        if (
            not num_open_pieces
            or num_sequences == prev_open_sequences
            and iteration > 1
        ):
            break
        finalised_dfs.append(placements_df.filter(~is_open))
        partition = F.expr(
            f"pmod(xxhash64({iteration}, sequence_id), {math.ceil(num_open_pieces / partition_pieces)})"
        )
        grouped = (
            placements_df.filter(is_open)
            .withColumn("partition", partition)
            .groupBy("partition")
        )
        placements_df = store(
            grouped.applyInArrow(
                lambda table: _repack(table, capacity), _PLACEMENT_SCHEMA
            ),
            "placements",
        )
        prev_open_sequences = num_open_sequences

    result_df = indexed_df.drop("length").join(
        reduce(DataFrame.union, finalised_dfs, placements_df), "piece_id"
    )
    added_cols = ("sequence_id", "offset", "certified")
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in pieces_df.columns
        if name.lower() not in added_cols
    )
    return result_df.select(*passthrough_cols, *added_cols)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one ``sequence_id, ids, doc_ids, offsets`` row per sequence."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    ids_sql = "unhex(array_join(transform(parts, part -> hex(part.ids)), '')) AS ids"
    return parts_df.selectExpr(
        "sequence_id", ids_sql, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin index and offset."""
    open_bins: list[tuple[int, int]] = []
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        index = bisect_left(open_bins, (length, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return np.array(bins), np.array(offsets)


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function maps sizes so that any items that fit in a bin still fit, so the mapped total divided
    by the capacity is a lower bound. This returns the tightest bound from two families of such functions.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cum_sizes = np.append(0, np.cumsum(sizes * counts))
    cum_counts = np.append(0, np.cumsum(counts))

    # Threshold functions: sizes below the threshold map to 0, and sizes above capacity - threshold to a full bin.
    thresholds = np.unique(np.minimum(sizes, (capacity + 1) // 2))
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, side="right")
    totals = (
        cum_sizes[high]
        - cum_sizes[low]
        + (cum_counts[-1] - cum_counts[high]) * capacity
    )
    bounds = [-(-totals.max() // capacity)]

    # Staircase functions: quantise all sizes except exact multiples of capacity / (steps + 1).
    for steps in range(1, _MAX_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        total = np.where(remainder == 0, sizes * steps, quotient * capacity) @ counts
        bounds.append(-(-total // (capacity * steps)))
    return int(max(bounds))


def _repack(placements: pa.Table, capacity: int) -> pa.Table:
    """Repack whole sequences unless that increases their count. Each sequence takes the id of its first piece."""
    placements = placements.sort_by(
        [("length", "descending"), ("piece_id", "ascending")]
    )
    result = {
        name: placements[name].to_numpy()
        for name in ("piece_id", "length", "sequence_id", "offset", "filled")
    }
    lengths = result["length"]
    bins, offsets = pack_best_fit(lengths.tolist(), capacity)
    if np.count_nonzero(offsets == 0) <= np.count_nonzero(result["offset"] == 0):
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        result |= {
            "sequence_id": result["piece_id"][offsets == 0][bins],
            "offset": offsets,
            "filled": bin_loads[bins],
        }
    is_optimal = np.count_nonzero(result["offset"] == 0) == compute_bin_lower_bound(
        lengths, capacity
    )
    return pa.table(result | {"certified": np.full(len(lengths), is_optimal)})
