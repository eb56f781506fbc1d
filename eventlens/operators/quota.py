"""A daily quota of events per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import SHOP_UTC_OFFSET, day_start
from eventlens.operators.joins import lookup_join
from eventlens.operators.ordered import EVENT_ORDER, limit_rows_per_key, with_row_number


@dataclass(frozen=True)
class DailyQuota:
    """An event limit per key and local calendar day. Event number ``cap`` and all later events exceed it.

    The first event of a day is always allowed, so a cap below 2 is treated as 2.
    """

    keys: Sequence[str]
    cap: int
    utc_offset: int = SHOP_UTC_OFFSET

    @property
    def allowed(self) -> int:
        """The number of events allowed per key and day."""
        return max(self.cap - 1, 1)

    @property
    def day_keys(self) -> list[str]:
        return [*self.keys, "day_start"]

    def with_day(self, events: DataFrame) -> DataFrame:
        return events.withColumn("day_start", day_start("ts", self.utc_offset))

    def number(
        self, events: DataFrame, prior_usage: DataFrame | None = None
    ) -> DataFrame:
        """Add ``day_start``, ``event_no`` (1-based, ordered by ``ts`` then ``seq``) and ``passes``.

        If ``prior_usage`` is given, numbering continues from its ``event_count`` for each key and day.
        """
        numbered = with_row_number(
            self.with_day(events), self.day_keys, EVENT_ORDER, "event_no"
        )
        if prior_usage is not None:
            joined = lookup_join(
                numbered,
                prior_usage.select(*self.day_keys, "event_count"),
                self.day_keys,
                "left",
            )
            event_no = F.expr("event_no + coalesce(event_count, 0)")
            numbered = joined.withColumn("event_no", event_no).drop("event_count")
        return numbered.withColumn("passes", F.expr(f"event_no <= {self.allowed}"))

    def earliest(self, events: DataFrame, limit: int) -> DataFrame:
        """Return the first ``limit`` events per key and day, with ``day_start`` and ``event_no``."""
        return limit_rows_per_key(
            self.with_day(events), self.day_keys, EVENT_ORDER, "event_no", limit
        )

    def passing(self, events: DataFrame) -> DataFrame:
        """Return the events within the quota."""
        return self.earliest(events, self.allowed).select(*events.columns)

    def breaches(self, events: DataFrame) -> DataFrame:
        """Return ``keys..., day_start, seq, ts`` of the first event over the quota for each key and day."""
        first_breaches = self.earliest(events, self.allowed + 1).filter(
            f"event_no > {self.allowed}"
        )
        return first_breaches.select(*self.day_keys, "seq", "ts")

    def usage(self, events: DataFrame) -> DataFrame:
        """Return ``keys..., day_start, passed, dropped``. Counts need no ordering, so this is a plain aggregation."""
        return (
            self.with_day(events)
            .groupBy(*self.day_keys)
            .agg(
                F.expr(f"least(count(*), {self.allowed}) AS passed"),
                F.expr(f"greatest(count(*) - {self.allowed}, 0) AS dropped"),
            )
        )
