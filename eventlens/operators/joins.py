"""Joins on a key and event time. Inputs have ``ts`` and ``seq`` columns, and null join keys never match."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import all_not_null, quote_columns
from eventlens.functions.hashing import salt
from eventlens.operators.ordered import (
    Ordered,
    count_before,
    next_non_null,
    previous_non_null,
)

# Time bucket width for interval joins, in intervals. Wider buckets replicate fewer left rows into
# a second bucket; narrower buckets compare fewer non-matching rows for a hot key.
_INTERVALS_PER_BUCKET = 4


@dataclass(frozen=True)
class Interval:
    """Inclusive join bounds: a right row can be from ``before`` seconds before to ``after`` seconds after a left row."""

    before: int
    after: int

    def __post_init__(self):
        if self.before < 0 or self.after < 0:
            raise ValueError(f"Both bounds must be zero or more, not {self}")

    def holds(self, time_diff: str) -> str:
        """Return a SQL predicate that checks whether ``time_diff`` (right time minus left time) is within bounds."""
        return f"({time_diff}) BETWEEN {-self.before} AND {self.after}"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant many-to-one join of ``df`` to ``lookup_df``, which has one row per key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, which is not the case
    for a table just grouped by the same keys. Wrapping the join keys in a struct forces that shuffle.
    Spark's own size check still decides whether to broadcast ``lookup_df``.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed = lookup_df.filter(all_not_null(keys)).select(
        F.struct(*keys).alias("_lookup_key"), *value_cols
    )
    return df.join(keyed, F.struct(*keys) == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def interval_join(
    left: DataFrame, right: DataFrame, key: str, interval: Interval, num_salts: int = 1
) -> DataFrame:
    """Return all row pairs with the same key that fall within ``interval``, as ``left`` and ``right`` structs.

    The join key includes a time bucket, which spreads a hot key across tasks. If a key is still skewed
    within a few seconds, ``num_salts`` splits each bucket further, at the cost of replicating the right side
    that many times. Streaming inputs must have no null keys, and need a watermarked ``event_time`` column so that
    Spark can evict state for rows that can no longer match.
    """
    bucket_width = _INTERVALS_PER_BUCKET * (interval.before + interval.after + 1)
    lower_bound = f"ts - {interval.before}"
    buckets = f"sequence({lower_bound} - pmod({lower_bound}, {bucket_width}), ts + {interval.after}, {bucket_width}L)"
    left = left.select(
        "*", F.expr(f"explode({buckets}) AS bucket"), salt("seq", num_salts)
    )
    right = right.selectExpr(
        "*",
        f"ts - pmod(ts, {bucket_width}) AS bucket",
        f"explode(sequence(0L, {num_salts - 1}L)) AS salt",
    )

    if left.isStreaming:
        # Use null-safe equality: plain equality implies a not-null filter, which Spark pushes below the watermarks.
        condition = (
            f"l.`{key}` <=> r.`{key}` AND r.event_time >= l.event_time - INTERVAL {interval.before} SECONDS"
            f" AND r.event_time <= l.event_time + INTERVAL {interval.after} SECONDS"
        )
    else:
        condition = f"l.`{key}` = r.`{key}` AND {interval.holds('r.ts - l.ts')}"
    joined = left.alias("l").join(
        right.alias("r"),
        F.expr(f"l.bucket = r.bucket AND l.salt <=> r.salt AND {condition}"),
    )
    return joined.selectExpr("struct(l.*) AS left", "struct(r.*) AS right")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each left row: the latest right row with the same key, at most ``tolerance`` earlier.

    With ``forward``, match the earliest right row at most ``tolerance`` later. Equal timestamps match. Both
    sides are sorted together and scanned once, so hot keys do not cause a row explosion.
    """
    left_side = 0 if forward else 2
    probes = left.selectExpr(
        *quote_columns(keys), "ts", f"{left_side} AS side", "seq", "struct(*) AS probe"
    )
    candidates = right.filter(all_not_null(keys)).selectExpr(
        *quote_columns(keys), "ts", "1 AS side", "seq", "struct(*) AS offer"
    )
    ordered = Ordered.by(
        probes.unionByName(candidates, allowMissingColumns=True),
        keys,
        ["ts", "side", "seq"],
    )
    scanned = ordered.scan(
        nearest=next_non_null("offer") if forward else previous_non_null("offer")
    ).rows
    return scanned.filter(f"side = {left_side}").selectExpr(
        "probe.*", f"IF(abs(nearest.ts - ts) <= {tolerance}, nearest, NULL) AS match"
    )


def union_join_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both inputs by name, keeping all columns and adding the ``is_right`` flag for ``match_one_to_one``."""
    sides = left.withColumn("is_right", F.lit(False)), right.withColumn(
        "is_right", F.lit(True)
    )
    return DataFrame.unionByName(*sides, allowMissingColumns=True)


def match_one_to_one(df: DataFrame, key: str, interval: Interval) -> DataFrame:
    """Match left and right rows per key, using each row at most once.

    Rows are processed by time, then side (left first), then ``seq``, with at most one row pending. An incoming row
    matches the pending row if it is from the other side and within ``interval``; otherwise it replaces it.

    Returns one row per match or unmatched row, with the structs ``left`` and ``right`` (null where absent)
    and ``decided_at``, the time after which no further row can change the outcome. Unmatched rows also
    have ``nearest_gap``: right time minus left time for the closest row on the other side, with ties going
    to the earlier row.

    Only adjacent rows can match, so in a chain of compatible rows the first matches the second, the third
    matches the fourth, and so on. This can be computed from row numbers without traversing the chain.
    """
    time_diff = "IF(is_right, ts - {0}, {0} - ts)"
    can_match = f"(`{key}` IS NOT NULL AND {{0}}.is_right != is_right AND {interval.holds(time_diff.format('{0}.ts'))}) IS TRUE"
    row_struct = F.struct(*df.columns)
    scanned = (
        Ordered.by(df, [key], ["ts", "is_right", "seq"])
        .scan(
            place=count_before(),
            before=previous_non_null(row_struct),
            after=next_non_null("struct(is_right, ts)"),
            left_before=previous_non_null("IF(is_right, NULL, ts)"),
            left_after=next_non_null("IF(is_right, NULL, ts)"),
            right_before=previous_non_null("IF(is_right, ts, NULL)"),
            right_after=next_non_null("IF(is_right, ts, NULL)"),
        )
        .derive(
            fits_before=can_match.format("before"), fits_after=can_match.format("after")
        )
        .scan(chain_start=previous_non_null("IF(fits_before, NULL, place)"))
        .derive(
            own=row_struct,
            completes="fits_before AND (place - chain_start) % 2 = 1",
            earlier="IF(is_right, left_before, right_before)",
            later="IF(is_right, left_after, right_after)",
        )
        .derive(
            nearest="IF(later - ts < ts - earlier, later, coalesce(earlier, later))"
        )
        .rows
    )
    timeout = f"IF(is_right, {interval.before}, {interval.after})"
    return scanned.filter("completes OR NOT fits_after").selectExpr(
        f"`{key}`",
        "CASE WHEN NOT is_right THEN own WHEN completes THEN before END AS left",
        "CASE WHEN is_right THEN own WHEN completes THEN before END AS right",
        f"IF(completes OR `{key}` IS NULL, ts, least(after.ts, ts + {timeout})) AS decided_at",
        f"IF(completes OR `{key}` IS NULL, NULL, {time_diff.format('nearest')}) AS nearest_gap",
    )
