"""Distinct counts in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def count_set_bits(
    df: DataFrame, group_cols: Sequence[str], position: Column
) -> DataFrame:
    """Count the set bits in each group's bitmap as ``group_cols..., cnt``, using one row per non-zero 64-bit word."""
    by_word = df.withColumn("position", position).groupBy(
        *group_cols, F.expr("position div 64")
    )
    words = by_word.agg(F.expr("bit_or(shiftleft(1L, int(position % 64))) AS bits"))
    return words.groupBy(*group_cols).agg(F.expr("sum(bit_count(bits)) AS cnt"))


def count_set_bits_by_bucket(
    df: DataFrame, group_cols: Sequence[Column | str], position: Column
) -> DataFrame:
    """Count the set bits in each 4 KiB bucket of a group's bitmap as ``group_cols..., bucket, marked``.

    A group's distinct count is the sum over its buckets. This is a single aggregation with few rows per group,
    so a streaming query can update it incrementally.
    """
    # Spark's bitmap functions use 1-based positions.
    with_position = df.withColumn("position", position + 1)
    return with_position.groupBy(
        *group_cols, F.expr("bitmap_bucket_number(position) AS bucket")
    ).agg(
        F.expr(
            "bitmap_count(bitmap_construct_agg(bitmap_bit_position(position))) AS marked"
        )
    )


def distinct_sketch(column: str) -> Column:
    """Return an aggregate expression that builds a mergeable HyperLogLog sketch of ``column``."""
    return F.hll_sketch_agg(column, SKETCH_PRECISION)
