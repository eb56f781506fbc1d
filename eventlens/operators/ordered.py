"""Skew-resistant window functions that stay parallel when one key is very large.

``Window.partitionBy(key)`` processes all rows of a key in one task. ``Ordered`` first takes a small
sample to detect hot keys, which have more than one task's share of the rows. Each hot key is range-partitioned
into slices of about equal size, at boundaries sampled from the sort order, and its rows are materialized
to scratch storage. Window functions run per slice, and a summary table with one row per slice supplies the
aggregates of the preceding or following slices. All other (cold) keys use a regular window, so the input is
read twice regardless of how many scans follow. The sample affects only the slice boundaries, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventlens.functions.columns import (
    Expression,
    as_column,
    to_sql_column_list,
    quote_columns,
)
from eventlens.session import materialize

EVENT_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)

# Session config: keys with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_KEY = "spark.eventlens.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
# Limits the size of the boundary list and the broadcast slice summary, regardless of input size.
_MAX_SLICE_BOUNDARIES = 20_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Scan:
    """A window computation over the other rows of a key, defined by three SQL templates.

    ``running`` is the window expression, ``total`` aggregates a whole slice, and ``merge`` combines a
    row's result within its slice with the result from the other slices.
    """

    value: Expression
    running: str
    total: str
    merge: str


def sum_before(value: Expression) -> Scan:
    """Build a scan that sums ``value`` over the preceding rows, or returns 0 if there are none."""
    running = "coalesce(sum({value}) OVER ({window} " + _PRECEDING_ROWS_FRAME + "), 0)"
    return Scan(value, running, "sum({value})", "{inside} + coalesce({outside}, 0)")


def count_before() -> Scan:
    """Build a scan that counts the preceding rows."""
    return sum_before("1")


def max_before(value: Expression) -> Scan:
    """Build a scan for the maximum ``value`` over the preceding rows."""
    return Scan(
        value,
        "max({value}) OVER ({window} " + _PRECEDING_ROWS_FRAME + ")",
        "max({value})",
        "greatest({inside}, {outside})",
    )


def min_before(value: Expression) -> Scan:
    """Build a scan for the minimum ``value`` over the preceding rows."""
    return Scan(
        value,
        "min({value}) OVER ({window} " + _PRECEDING_ROWS_FRAME + ")",
        "min({value})",
        "least({inside}, {outside})",
    )


def previous_non_null(value: Expression) -> Scan:
    """Build a scan for the nearest preceding non-null ``value``."""
    total = "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return Scan(
        value,
        "lag({value}) IGNORE NULLS OVER ({window})",
        total,
        "coalesce({inside}, {outside})",
    )


def next_non_null(value: Expression) -> Scan:
    """Build a scan for the nearest following non-null ``value``."""
    total = "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return Scan(
        value,
        "lead({value}) IGNORE NULLS OVER ({window})",
        total,
        "coalesce({inside}, {outside})",
    )


@dataclass(frozen=True)
class Ordered:
    """Rows ordered within each key. Chained scans share one shuffle; ``rows`` returns the result."""

    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cold: DataFrame
    # Hot-key rows with their ``_slice``, and whether they have been scanned since they were materialized.
    _hot: DataFrame | None = None
    _is_scanned: bool = False

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        *,
        row_id: str | None = None,
        sample_from: DataFrame | None = None,
    ) -> "Ordered":
        """Order ``df`` within ``keys``, which may be empty. This triggers the sampling job.

        ``df`` must be deterministic, and ``order`` must be unique within each key.
        Rows are sampled by ``row_id`` (by default the last ``order`` column), so it should be nearly
        unique within a key. ``sample_from`` is a DataFrame with about the same keys and sort positions
        that is cheaper to compute than ``df``.
        """
        key_hash = f"xxhash64({to_sql_column_list(keys) or 0})"
        position = f"struct({key_hash} AS _key, {to_sql_column_list(order)})"
        boundaries = _sample_slice_boundaries(
            df if sample_from is None else sample_from, position, row_id or order[-1]
        )
        if boundaries is None:
            return cls(tuple(keys), tuple(order), df)
        is_hot = F.expr(
            f"{key_hash} IN ({', '.join(f'{key}L' for key in boundaries.hot_keys)})"
        )
        hot_df = materialize(
            boundaries.number_slices(df.filter(is_hot), position), "hot-rows"
        )
        return cls(tuple(keys), tuple(order), df.filter(~is_hot), hot_df)

    @property
    def rows(self) -> DataFrame:
        return (
            self._cold
            if self._hot is None
            else self._cold.unionByName(self._hot.drop("_slice"))
        )

    def derive(self, **columns: Expression) -> "Ordered":
        """Add row-level derived columns for use in the next scan."""
        columns = {name: as_column(sql) for name, sql in columns.items()}
        hot_df = None if self._hot is None else self._hot.withColumns(columns)
        return replace(self, _cold=self._cold.withColumns(columns), _hot=hot_df)

    def scan(self, **scans: Scan) -> "Ordered":
        """Add one new column for each scan."""
        return self._gather(scans, lambda df: df)

    def trail(self, name: str, value: Expression, length: int) -> "Ordered":
        """Add an array of the non-null ``value`` from up to ``length`` immediately preceding rows, oldest first."""
        last_n_template = f"reverse(slice(reverse({{}}), 1, {length}))"
        frame = f"ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
        scan = Scan(
            F.array(as_column(value)),
            running=last_n_template.format(
                "flatten(collect_list({value}) OVER ({window} " + frame + "))"
            ),
            total="flatten(sort_array(collect_list(struct({position}, {value} AS item))).item)",
            merge=last_n_template.format(
                "concat(coalesce({outside}, array()), {inside})"
            ),
        )
        desc_window = _window_spec_sql(
            self._slice_keys, ", ".join(f"`{column}` DESC" for column in self._order)
        )
        row_number_sql = f"row_number() OVER ({desc_window}) AS _from_end"
        return self._gather(
            {name: scan},
            lambda df: df.selectExpr("*", row_number_sql).filter(
                f"_from_end <= {length}"
            ),
        )

    def _gather(
        self,
        scans: Mapping[str, Scan],
        filter_for_totals: Callable[[DataFrame], DataFrame],
    ) -> "Ordered":
        """Add each scan's result. ``filter_for_totals`` selects the hot-key rows needed for the slice totals."""
        values = {name: as_column(scan.value) for name, scan in scans.items()}
        order = to_sql_column_list(self._order)
        cold_df = self._cold.withColumns(values).withColumns(
            _running_aggregate_exprs(scans, _window_spec_sql(self._keys, order))
        )
        if self._hot is None:
            return replace(self, _cold=cold_df)

        # Hot-key rows feed both the windows and the totals. Materialize them so the plan does not double per scan.
        hot_df = (
            materialize(self._hot, "hot-rows") if self._is_scanned else self._hot
        ).withColumns(values)
        position = f"struct({order})"
        totals = [
            F.expr(scan.total.format(value=name, position=position)).alias(name)
            for name, scan in scans.items()
        ]
        cross_slice_df = (
            filter_for_totals(hot_df)
            .groupBy(*self._slice_keys)
            .agg(*totals)
            .withColumns(
                _running_aggregate_exprs(scans, _window_spec_sql(self._keys, "_slice"))
            )
            .select(
                F.struct(*self._slice_keys).alias("_of_slice"),
                F.struct(*scans).alias("_outside"),
            )
        )
        merge_exprs = {
            name: F.expr(scan.merge.format(inside=name, outside=f"_outside.{name}"))
            for name, scan in scans.items()
        }
        within_slice_df = hot_df.withColumns(
            _running_aggregate_exprs(scans, _window_spec_sql(self._slice_keys, order))
        )
        joined = within_slice_df.join(
            F.broadcast(cross_slice_df),
            F.struct(*self._slice_keys) == F.col("_of_slice"),
            "left",
        )
        hot_df = joined.withColumns(merge_exprs).drop("_of_slice", "_outside")
        return replace(self, _cold=cold_df, _hot=hot_df, _is_scanned=True)

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        return (*self._keys, "_slice")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key as column ``name``."""
    return (
        Ordered.by(df, keys, order)
        .scan(**{name: count_before()})
        .derive(**{name: f"{name} + 1"})
        .rows
    )


def limit_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in column ``name``.

    Small limits need no slicing, because Spark applies its window group limit before the shuffle.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(df, keys, order, name).filter(f"{name} <= {limit}")
    numbered = df.selectExpr(
        "*",
        f"row_number() OVER ({_window_spec_sql(keys, to_sql_column_list(order))}) AS {name}",
    )
    return numbered.filter(f"{name} <= {limit}").withColumn(
        name, F.expr(f"bigint({name})")
    )


def _window_spec_sql(keys: Sequence[str], order: str) -> str:
    return (
        f"PARTITION BY {to_sql_column_list(keys)} ORDER BY {order}"
        if keys
        else f"ORDER BY {order}"
    )


def _running_aggregate_exprs(
    scans: Mapping[str, Scan], window: str
) -> dict[str, Column]:
    return {
        name: F.expr(scan.running.format(value=name, window=window))
        for name, scan in scans.items()
    }


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted start positions of the slices, and the hashes of the hot keys they split."""

    positions_json: str
    positions_type: ArrayType
    count: int
    hot_keys: list[int]

    def number_slices(self, df: DataFrame, position: str) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row's position."""
        # Unroll the binary search into one projection per step for codegen; a lambda would be interpreted.
        # The two single-row explodes are optimizer barriers. Without them, Catalyst would copy the search into
        # every branch of a union and inline its steps into one exponentially long join key.
        search_df = df.withColumns(
            {
                "_cuts": F.from_json(F.lit(self.positions_json), self.positions_type),
                "_at": F.explode(F.array(F.expr(position)).cast(self.positions_type)),
                "_found": F.lit(0),
            }
        )
        for bit in reversed(range(self.count.bit_length())):
            probe = f"_found + {1 << bit}"
            search_df = search_df.withColumn(
                "_found", F.expr(f"IF(get(_cuts, {probe} - 1) <= _at, {probe}, _found)")
            )
        return search_df.selectExpr(
            *quote_columns(df.columns), "explode(array(_found)) AS _slice"
        )


def _sample_slice_boundaries(
    df: DataFrame, position: str, row_id: str
) -> _SliceBoundaries | None:
    def sample_positions(modulus: int) -> DataFrame:
        # Hash-based sampling is deterministic, and Spark can push the filter below upstream transformations.
        return df.filter(f"pmod(xxhash64(`{row_id}`), {modulus}) = 0").selectExpr(
            f"{position} AS position"
        )

    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS)))
    num_partitions = int(
        conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    sample_weight = max(1, min_rows // _SAMPLES_PER_SLICE)
    key_counts = sample_positions(sample_weight).groupBy("position._key").count()
    total_rows, max_key_rows = key_counts.selectExpr(
        f"sum(count) * {sample_weight}", f"max(count) * {sample_weight}"
    ).first()
    if not total_rows or max_key_rows < max(min_rows, total_rows / num_partitions):
        return None

    rows_per_slice = max(
        min_rows,
        total_rows
        // min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICE_BOUNDARIES // 2),
    )
    boundaries = (
        sample_positions(max(1, rows_per_slice // _SAMPLES_PER_SLICE))
        .selectExpr(
            "position",
            "row_number() OVER (PARTITION BY position._key ORDER BY position) AS place",
        )
        .filter(f"place % {_SAMPLES_PER_SLICE} = 0")
        .limit(_MAX_SLICE_BOUNDARIES)
        .selectExpr("sort_array(collect_list(position)) AS positions")
    )
    row = boundaries.selectExpr(
        "to_json(positions)", "size(positions)", "array_distinct(positions._key)"
    ).first()
    positions, count, hot_keys = row
    return (
        _SliceBoundaries(
            positions,
            boundaries.schema["positions"].dataType.toNullable(),
            count,
            hot_keys,
        )
        if count
        else None
    )
