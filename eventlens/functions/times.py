"""Time window and calendar day expressions over epoch seconds.

All timestamps are BIGINT epoch seconds, so results do not depend on the session time zone.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# The shop's calendar day is UTC+8, so it starts at 16:00 UTC.
SHOP_UTC_OFFSET = 8 * HOUR

# Supported timestamp range: the first second of year 1 to the last second of year 9999.
_FIRST_DATED = -62_135_596_800
_LAST_DATED = 253_402_300_799


@dataclass(frozen=True)
class Windows:
    """Sliding windows ``[start, start + size)`` that start at every multiple of ``step`` seconds."""

    size: int
    step: int

    def __post_init__(self):
        if self.size <= 0 or self.step <= 0:
            raise ValueError(f"Window size and step must be positive, not {self}")

    def __str__(self) -> str:
        return f"{self.size}/{self.step}"

    @classmethod
    def parse(cls, text: str) -> "Windows":
        """Parse ``SIZE/STEP`` in seconds, or just ``SIZE`` for tumbling windows."""
        size, _, step = text.partition("/")
        return cls(int(size), int(step or size))

    def first_end(self, ts_expr: str = "ts") -> Column:
        """Return the earliest window end after ``ts_expr``."""
        return F.expr(
            f"({ts_expr}) - pmod(({ts_expr}) - {self.size % self.step}, {self.step}) + {self.step}"
        )

    def last_end(self, ts_expr: str = "ts") -> Column:
        """Return the end of the latest window that starts at or before ``ts_expr``."""
        return F.expr(f"({ts_expr}) - pmod({ts_expr}, {self.step}) + {self.size}")

    def last_closed(self, watermark: int) -> int:
        """Return the latest window end at or before ``watermark``."""
        return watermark - (watermark - self.size) % self.step


HOURLY = Windows(HOUR, HOUR)


def hour_end(ts_expr: str = "ts") -> Column:
    """Return the end of the hour containing ``ts_expr``, aliased as ``window_end``."""
    return HOURLY.first_end(ts_expr).alias("window_end")


def day_start(ts_expr: str = "ts", utc_offset: int = SHOP_UTC_OFFSET) -> Column:
    """Truncate ``ts_expr`` to the start of its local calendar day, aliased as ``day_start``."""
    return F.expr(f"({ts_expr}) - pmod(({ts_expr}) + {utc_offset}, {DAY})").alias(
        "day_start"
    )


def millis_to_seconds(milliseconds: str) -> Column:
    """Floor epoch milliseconds to epoch seconds, aliased as ``ts``."""
    return F.expr(f"({milliseconds} - pmod({milliseconds}, 1000)) div 1000").alias("ts")


def epoch_to_utc_timestamp(ts_expr: str) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, or null outside the years 1 to 9999."""
    seconds = f"IF({ts_expr} BETWEEN {_FIRST_DATED} AND {_LAST_DATED}, {ts_expr}, NULL)"
    return F.expr(
        f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def format_utc(ts_expr: str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, falling back to the raw number if out of range."""
    return F.coalesce(
        epoch_to_utc_timestamp(ts_expr).cast("string"), F.expr(ts_expr).cast("string")
    )
