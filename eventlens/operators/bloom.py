"""A Bloom filter stored as a table, so that it can scale beyond the memory of a single machine.

This is a split-block filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007): each key hashes to one block of eight 64-bit words and sets one bit per word. Insertion
is a ``bit_or`` per block, and a membership test is a join on the block. When the filter is full, new
keys go into a new *layer* with at least twice as many blocks (Almeida et al., "Scalable
Bloom filters", 2007). A layer is identified by its block count, stored in ``blocks``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import materialize

_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
FILTER_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in ("blocks", "block", *_WORD_COLUMNS)
)

# Under three bytes per key, which gives a full layer a false positive rate of about 1 in 5,000.
_MEMBERS_PER_BLOCK = 24


def flag_first_occurrences(
    df: DataFrame, key: str, period_col: str, stored_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Test distinct ``period_col, key`` rows against the stored filter and against earlier periods in ``df``.

    Returns the rows with an ``is_new`` flag (never true for a previously seen key) and the filter updates per period.
    """
    fill_ratios = dict(
        stored_filter.groupBy("blocks")
        .agg(F.expr("sum(bit_count(word_0)) / (64 * blocks)"))
        .collect()
    )
    probes = _with_hash_bits(df, key)
    for layer in fill_ratios:
        blocks = stored_filter.filter(f"blocks = {layer}").select(
            "block", F.struct(*_WORD_COLUMNS).alias("known")
        )
        probes = _check_membership(_with_block_index(probes, layer), blocks, ["block"])
    if fill_ratios:
        probes = materialize(probes, "probes")

    active_layer = _select_layer_with_capacity(
        fill_ratios,
        probes.filter("is_new").selectExpr(f"approx_count_distinct({key})").first()[0],
    )
    probes = _with_block_index(probes, active_layer)
    updates = probes.filter("is_new").groupBy("block", period_col).agg(*_bit_or_exprs())
    window_spec = f"PARTITION BY block ORDER BY {period_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_bits = ", ".join(
        f"bit_or({word}) OVER ({window_spec}) AS {word}" for word in _WORD_COLUMNS
    )
    flagged = _check_membership(
        probes,
        updates.selectExpr("block", period_col, f"struct({prior_bits}) AS known"),
        ["block", period_col],
    )
    return flagged.select(*df.columns, "is_new"), updates.selectExpr(
        f"{active_layer}L AS blocks", "*"
    )


def merge_bloom_filters(stored_filter: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the updates from ``flag_first_occurrences`` into a stored filter."""
    combined = DataFrame.union(
        *(
            df.select("blocks", "block", *_WORD_COLUMNS)
            for df in (stored_filter, updates)
        )
    )
    return combined.groupBy("blocks", "block").agg(*_bit_or_exprs())


def _bit_or_exprs() -> list[Column]:
    return [F.expr(f"bit_or({word}) AS {word}") for word in _WORD_COLUMNS]


def _select_layer_with_capacity(
    fill_ratios: dict[int, float], num_new_keys: int
) -> int:
    """Return a layer with capacity for ``num_new_keys``, estimating its current key count from its fill ratio."""
    max_blocks = max(fill_ratios, default=0)
    if (
        fill_ratios
        and num_new_keys - 64 * max_blocks * math.log1p(-fill_ratios[max_blocks])
        <= max_blocks * _MEMBERS_PER_BLOCK
    ):
        return max_blocks
    return max(2 * max_blocks, num_new_keys // _MEMBERS_PER_BLOCK + 1)


def _with_hash_bits(df: DataFrame, key: str) -> DataFrame:
    masks = (
        f"shiftleft(1L, int(shiftright(pattern, {6 * i}) & 63)) AS {word}"
        for i, word in enumerate(_WORD_COLUMNS)
    )
    hashed = df.selectExpr(
        "*", f"xxhash64({key}) AS hash", f"xxhash64({key}, 1) AS pattern"
    )
    return hashed.selectExpr("*", *masks, "true AS is_new")


def _with_block_index(probes: DataFrame, num_blocks: int) -> DataFrame:
    return probes.withColumn("block", F.expr(f"pmod(hash, {num_blocks})"))


def _check_membership(
    probes: DataFrame, blocks: DataFrame, join_keys: list[str]
) -> DataFrame:
    all_bits_set = " AND ".join(
        f"({word} & known.{word}) != 0" for word in _WORD_COLUMNS
    )
    is_new = F.expr(f"is_new AND ({all_bits_set}) IS NOT TRUE")
    return (
        probes.join(blocks, join_keys, "left")
        .withColumn("is_new", is_new)
        .drop("known")
    )
