"""Rankings within groups and windows, with leaderboard and changelog output.

Ranks start at 1 and are ordered by score descending, then key ascending, so ties break deterministically.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import Windows, format_utc
from eventlens.operators.ordered import limit_rows_per_key, with_row_number
from eventlens.operators.windows import explode_windows, split_spans

# The overlap, in windows per event, above which a second pruning pass is worth the extra shuffle.
_LONG_STRETCH = 32


def rank_all(
    df: DataFrame, group_cols: Sequence[str], score_col: str, key: str
) -> DataFrame:
    """Add ``rank`` to every row. Large groups are ranked in parallel slices."""
    return with_row_number(
        _negated(df, score_col), group_cols, ["_negated", key], "rank"
    ).drop("_negated")


def top_n(
    df: DataFrame, group_cols: Sequence[str], score_col: str, key: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group as ``group_cols..., rank, key``, followed by the other columns.

    Spark limits each input partition to ``n`` rows per group before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*group_cols, key)]
    return limit_rows_per_key(
        _negated(df, score_col), group_cols, ["_negated", key], "rank", n
    ).select(*group_cols, "rank", key, *other_cols)


def top_per_window(
    segments: DataFrame, windows: Windows, score_col: str, key: str, n: int
) -> DataFrame:
    """Return the top ``n`` keys per window, computed from segments (see ``operators.windows``).

    Among segments that cover exactly the same windows, only the top ``n`` can rank in any of them.
    This prunes the long tail of keys before segments are exploded into individual windows.
    """
    range_cols = ["first_end", "last_end"]
    candidates = top_n(segments, range_cols, score_col, key, n).drop("rank")
    overlap = windows.size // windows.step
    if overlap > _LONG_STRETCH:
        # Long segments rarely have identical ranges, so split them into short blocks and prune again.
        block_segments = split_spans(candidates, windows, math.isqrt(overlap)).drop(
            "block"
        )
        candidates = top_n(block_segments, range_cols, score_col, key, n).drop("rank")
    return top_n(
        explode_windows(candidates, windows), ["window_end"], score_col, key, n
    )


def leaderboards(
    ranking: DataFrame, key: str, label: str, rule_width: int
) -> DataFrame:
    """Format rankings as ``window_end, report``: a header with the window end in UTC, then one line per rank."""
    rule = "-" * rule_width
    header = F.format_string(f"{rule}%s.0{rule}\n", format_utc("window_end"))
    line = F.format_string("Top%d %s:%s Count:%d\n", "rank", F.lit(label), key, "cnt")
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("text"))))
    return ranking.groupBy("window_end").agg(
        F.concat(header, F.array_join(lines["text"], "")).alias("report")
    )


def compute_changelog(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two sets of distinct rows. ``is_add`` is true for rows only in ``new``."""
    changelog = old.withColumn("is_add", F.lit(False)).unionByName(
        new.withColumn("is_add", F.lit(True))
    )
    return (
        _compute_net_counts(changelog)
        .filter("balance != 0")
        .withColumn("is_add", F.expr("balance > 0"))
        .drop("balance")
    )


def materialize_changelog(changelog: DataFrame) -> DataFrame:
    """Return the changelog rows that were added and not retracted."""
    return _compute_net_counts(changelog).filter("balance > 0").drop("balance")


def _negated(df: DataFrame, score_col: str) -> DataFrame:
    return df.selectExpr("*", f"-`{score_col}` AS _negated")


def _compute_net_counts(changelog: DataFrame) -> DataFrame:
    columns = [name for name in changelog.columns if name != "is_add"]
    return changelog.groupBy(*columns).agg(F.expr("sum(IF(is_add, 1, -1)) AS balance"))
