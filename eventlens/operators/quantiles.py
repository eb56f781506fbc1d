"""Exact quantiles computed from value counts, so no task has to sort or hold all of a group's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import quote_columns
from eventlens.operators.ordered import Ordered, sum_before


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, per_mille: Sequence[int]
) -> DataFrame:
    """For each key and quantile, return the smallest value whose cumulative frequency reaches the quantile.

    ``counts`` has one row ``keys..., value_col, cnt`` per key and value, and is read more than once. Returns
    ``keys..., per_mille, total, value_col`` and ``reached``, the cumulative count. Null keys form their own group.
    """
    if not per_mille or not all(0 < quantile <= 1000 for quantile in per_mille):
        raise ValueError(f"Shares must be from 1 to 1000 per mille, not {per_mille}")
    cumulative = (
        Ordered.by(counts, keys, [value_col])
        .scan(below=sum_before("cnt"))
        .derive(reached="below + cnt")
        .rows
    )
    totals = counts.groupBy(F.struct(*keys).alias("_of_key")).agg(
        F.expr("sum(cnt) AS total")
    )
    quantiles = (
        f"array({', '.join(f'{quantile}L' for quantile in sorted(set(per_mille)))})"
    )
    matched_quantiles = f"filter({quantiles}, share -> below * 1000 < total * share AND total * share <= reached * 1000)"
    return cumulative.join(totals, F.struct(*keys) == F.col("_of_key")).selectExpr(
        *quote_columns(keys),
        f"explode({matched_quantiles}) AS per_mille",
        "total",
        f"`{value_col}`",
        "reached",
    )
