"""Shared DataFrame helpers for materializing small intermediate results and joining them back to the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import default_settings, materialize

# Session config key for the maximum size in bytes of a broadcast lookup table. Larger tables are shuffled.
BROADCAST_THRESHOLD_KEY = "spark.eventlens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
# Gives the bitmap filter a false positive rate of about 3%.
_BITS_PER_ID = 32
# Size of the bitmaps produced by Spark's bitmap aggregation.
_BLOCK_BITS = 1 << 15


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size threshold. Assumes numeric or numeric array columns."""
    _, size_bytes = _measure_table_size(df)
    return F.broadcast(df) if size_bytes <= _get_broadcast_threshold(df) else df


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join a numeric lookup table on ``doc_id``. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``.

    The table is broadcast if it is within the threshold. Otherwise, a bitmap of its hashed ids prefilters the
    documents so that only possible matches are shuffled. If the threshold does not allow more than one bit per id,
    all documents with a non-null id are shuffled.
    """
    join_key = get_unique_column_name(docs, "other_id")
    right_df = lookup_df.withColumnRenamed("doc_id", join_key)
    join_condition = F.col("doc_id") == F.col(join_key)
    (num_ids, size_bytes), threshold = _measure_table_size(
        lookup_df
    ), _get_broadcast_threshold(lookup_df)
    if size_bytes <= threshold:
        return docs.join(F.broadcast(right_df), join_condition, how).drop(join_key)

    may_match = F.col("doc_id").isNotNull()
    num_blocks = min(num_ids * _BITS_PER_ID + _BLOCK_BITS, 8 * threshold) // _BLOCK_BITS
    if num_blocks * _BLOCK_BITS > num_ids:
        may_match &= _bitmap_might_contain(lookup_df, num_blocks)
    joined_df = docs.filter(may_match).join(right_df, join_condition, how)
    # Spark rewrites a join with an empty relation as a projection, or eliminates it entirely.
    return joined_df.union(
        docs.filter(~may_match).join(right_df.limit(0), join_condition, how)
    ).drop(join_key)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. Rows with a null id are always kept."""
    counts_df = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids_df = store(
        counts_df.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids_df.isEmpty():
        return docs
    duplicate_groups = join_by_id(docs, duplicate_ids_df, "left_semi").groupBy("doc_id")
    deduplicated_df = duplicate_groups.agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    ).select("row.*")
    return join_by_id(docs, duplicate_ids_df, "left_anti").union(deduplicated_df)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it repeatedly."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def _measure_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated size in bytes as a join input. Assumes numeric or numeric array columns."""
    size_exprs = [
        f"2 + coalesce(size(`{name}`), 0)" if dtype.startswith("array") else "1"
        for name, dtype in df.dtypes
    ]
    return tuple(
        df.selectExpr(
            "count(*)", f"coalesce(8 * sum(2L + {' + '.join(size_exprs)}), 0)"
        ).first()
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def _bitmap_might_contain(df: DataFrame, num_blocks: int) -> Column:
    """Build a bitmap of the hashed ids in ``df`` and return a predicate testing whether ``doc_id`` may be in it."""
    position = f"pmod(xxhash64(bigint(doc_id)), {num_blocks * _BLOCK_BITS})"
    block = f"({position} div {_BLOCK_BITS})"
    bit = f"({position} % {_BLOCK_BITS})"
    all_blocks_df = df.sparkSession.range(num_blocks).selectExpr("id", "NULL")
    bits_df = df.selectExpr(f"{block} AS block", f"{bit} AS bit").union(all_blocks_df)
    blocks_df = bits_df.groupBy("block").agg(
        F.bitmap_construct_agg("bit").alias("bits")
    )
    bitmap_df = store(
        blocks_df.selectExpr(
            "sort_array(collect_list(struct(block, bits))).bits AS blocks"
        ),
        "id-bitmap",
    )
    byte = F.substring(
        F.get(bitmap_df.scalar(), F.expr(f"int({block})")),
        F.expr(f"int({bit} div 8) + 1"),
        F.lit(1),
    )
    return (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.expr(f"int({bit} % 8)"))
        == 1
    )
