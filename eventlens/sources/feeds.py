"""Define the six raw log formats and parse their lines into typed events.

Lines are split on every separator. Quoting is not supported, extra fields are ignored, strings are kept
verbatim and empty strings become null. Parsing works on both batch and streaming DataFrames of
``(seq, feed, line)``.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventlens.sources import tables

# Event timestamps are epoch seconds of at most ten digits; a longer value indicates the wrong unit.
FIRST_TIME, LAST_TIME = 1, 9_999_999_999

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The access log's local time (dd/MM/yyyy:HH:mm:ss) and UTC offset (at most 18 hours).
_LOCAL_TIME_PATTERN = (
    r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_UTC_OFFSET_PATTERN = r"^[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\z"

REJECTED_SCHEMA = "seq BIGINT, feed STRING, line STRING, verdict STRING"

_VERDICT_SQL = f"""
    CASE WHEN fields_needed IS NULL THEN 'unknown_feed'
         WHEN line IS NULL OR line = '' THEN 'blank'
         WHEN fields_found < fields_needed THEN 'short'
         WHEN has_bad_id THEN 'bad_id'
         WHEN ts BETWEEN {FIRST_TIME} AND {LAST_TIME} THEN 'ok'
         ELSE 'bad_time' END AS verdict"""


@dataclass(frozen=True)
class Feed:
    """A delimited log format. Fields map to ``table`` columns by name and must be valid for the column type."""

    name: str
    table: tables.Table
    fields: tuple[str, ...]
    separator: str = ","
    disorder: int = 0
    """How many seconds the feed's live jobs wait by default for events that arrive out of order."""

    def events(self, lines: DataFrame) -> DataFrame:
        """Parse this feed's valid lines into rows matching its table schema."""
        column_exprs = {
            name: self.column_sql(name)
            for name in self.table.columns
            if name not in ("seq", "ts")
        }
        parsed = _parse(lines.filter(f"feed = '{self.name}'"), [self], column_exprs)
        return parsed.filter("verdict = 'ok'").selectExpr(*self.table.columns)

    def column_sql(self, name: str) -> str:
        """Return SQL that parses a column from the ``fields`` array, yielding null for invalid values."""
        if name == "ts" and "local_time" in self.fields:
            return _parse_timestamp_sql(
                self._field("local_time"), self._field("utc_offset")
            )
        field = self._field(name)
        sql_type = self.table.columns[name]
        if sql_type == "STRING":
            return f"nullif({field}, '')"
        return f"CASE WHEN {field} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({field} AS {sql_type}) END"

    def bad_id_sql(self, index: int) -> str:
        """Return a SQL predicate that is true if the field at ``index`` is a numeric ID that fails to parse."""
        name = self.fields[index] if index < len(self.fields) else None
        is_id = name != "ts" and self.table.columns.get(name, "STRING") != "STRING"
        return f"{self.column_sql(name)} IS NULL" if is_id else "false"

    def _field(self, name: str) -> str:
        return f"get(fields, {self.fields.index(name)})"


BEHAVIOR = Feed(
    "behavior",
    tables.BEHAVIOR_EVENTS,
    ("user_id", "item_id", "category_id", "behavior", "ts"),
)
ACCESS = Feed(
    "access",
    tables.WEB_REQUESTS,
    ("ip", "user_id", "unused", "local_time", "utc_offset", "method", "url"),
    separator=" ",
    disorder=2,
)
AD_CLICK = Feed(
    "ad_click", tables.AD_CLICK_EVENTS, ("user_id", "ad_id", "province", "city", "ts")
)
LOGIN = Feed(
    "login", tables.LOGIN_EVENTS, ("user_id", "ip", "event_type", "ts"), disorder=5
)
ORDER = Feed("order", tables.ORDER_EVENTS, ("order_id", "event_type", "tx_id", "ts"))
RECEIPT = Feed("receipt", tables.RECEIPT_EVENTS, ("tx_id", "pay_channel", "ts"))

FEEDS = {
    feed.name: feed for feed in (BEHAVIOR, ACCESS, AD_CLICK, LOGIN, ORDER, RECEIPT)
}


def get_feed(name: str) -> Feed:
    if name not in FEEDS:
        raise ValueError(f"Unknown feed {name!r}; choose from {', '.join(FEEDS)}")
    return FEEDS[name]


def verdicts(lines: DataFrame) -> DataFrame:
    """Validate each line and add a ``verdict`` column with the first matching status.

    In order: ``unknown_feed``, ``blank``, ``short`` (too few fields), ``bad_id``, ``bad_time`` and ``ok``.
    """
    return _parse(lines, FEEDS.values(), {}).drop("ts")


def get_rejected_lines(lines: DataFrame, feeds: Collection[Feed]) -> DataFrame:
    """Return the raw lines from ``feeds`` that fail validation, with the rejection reason in ``verdict``."""
    feed_lines = lines.filter(lines.feed.isin([feed.name for feed in feeds]))
    return _parse(feed_lines, feeds, {}).filter("verdict != 'ok'").drop("ts")


def _parse(
    lines: DataFrame, feeds: Collection[Feed], column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add ``verdict``, ``ts`` and the columns in ``column_exprs``, parsing all feeds in a single pass."""
    max_fields = max(len(feed.fields) for feed in feeds)
    fields_sql = _case_by_feed_sql(
        {feed: f"split(line, '{feed.separator}', {max_fields + 1})" for feed in feeds}
    )
    bad_id_exprs = (
        _case_by_feed_sql({feed: feed.bad_id_sql(index) for feed in feeds})
        for index in range(max_fields)
    )
    raw_cols = tuple(tables.LOG_LINES.columns)
    parsed = lines.selectExpr(*raw_cols, f"{fields_sql} AS fields").selectExpr(
        *raw_cols,
        "size(fields) AS fields_found",
        _case_by_feed_sql({feed: str(len(feed.fields)) for feed in feeds})
        + " AS fields_needed",
        " OR ".join(bad_id_exprs) + " AS has_bad_id",
        _case_by_feed_sql({feed: feed.column_sql("ts") for feed in feeds}) + " AS ts",
        *(f"{sql} AS {name}" for name, sql in column_exprs.items()),
    )
    # This single-row generator blocks predicate pushdown, which would split the line again for each field.
    return parsed.selectExpr(
        *raw_cols,
        f"inline(array(struct({', '.join([_VERDICT_SQL, 'ts', *column_exprs])})))",
    )


def _case_by_feed_sql(sql_by_feed: Mapping[Feed, str]) -> str:
    """Build a CASE expression on ``feed``, merging identical branches to keep the generated code small."""
    branches = defaultdict(list)
    for feed, sql in sql_by_feed.items():
        branches[sql].append(f"'{feed.name}'")
    when_clauses = (
        f"WHEN feed IN ({', '.join(names)}) THEN {sql}"
        for sql, names in branches.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def _parse_timestamp_sql(local_time: str, offset: str) -> str:
    return f"""
        CASE WHEN {local_time} RLIKE r'{_LOCAL_TIME_PATTERN}' AND {offset} RLIKE r'{_UTC_OFFSET_PATTERN}'
        THEN unix_seconds(try_make_timestamp(
            int(substr({local_time}, 7, 4)), int(substr({local_time}, 4, 2)), int(substr({local_time}, 1, 2)),
            int(substr({local_time}, 12, 2)), int(substr({local_time}, 15, 2)), int(substr({local_time}, 18, 2)), {offset}))
        END"""
