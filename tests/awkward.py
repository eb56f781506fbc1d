"""Small synthetic tables with many edge cases: ties, nulls, duplicates, hot keys and boundary timestamps.

All users, addresses and transactions are synthetic, and some lines are deliberately malformed.
"""

import random
from datetime import UTC, datetime

# Midnight in the shop's time zone, which is also an hour boundary.
MIDNIGHT = 1741622400
USER_IDS = [1, 1, 1, 2, 3, -4, 1123456, 2123456, 9_000_000_000_000_000_005]
IP_ADDRESSES = ["192.0.2.1", "192.0.2.1", "192.0.2.2", "2001:db8::1"]
MALFORMED_LINES = [
    None,
    "",
    ",",
    "a,b",
    "user_id,a,b,c,ts",
    "1,2,3,4,5.0",
    " 1,2,3,4,x",
    "a b c d e f g",
]


def make_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _EventGenerator(seed)
    feeds = {
        "behavior": ("behavior_events", generator.behavior()),
        "access": ("web_requests", generator.requests()),
        "ad_click": ("ad_click_events", generator.clicks()),
        "login": ("login_events", generator.logins()),
        "order": ("order_events", generator.orders()),
        "receipt": ("receipt_events", generator.receipts()),
    }
    tables = {
        name: generator.arrive(generator.with_strays(events))
        for name, events in feeds.values()
    }
    tables["web_requests"] = [
        (*row[:3], row[5], *row[3:5]) for row in tables["web_requests"]
    ]

    lines = [
        (feed, _format_log_line(feed, event), event[-1])
        for feed, (_, events) in feeds.items()
        for event in events
    ]
    lines += [
        (feed, line, MIDNIGHT) for feed in [*feeds, "Login"] for line in MALFORMED_LINES
    ]
    return tables | {
        "log_lines": [row[:3] for row in generator.arrive(lines)],
        "market_events": generator.promotions(),
    }


def _format_log_line(feed: str, event: tuple) -> str:
    fields = ["" if value is None else str(value) for value in event]
    if feed != "access":
        return ",".join(fields)
    local_time = datetime.fromtimestamp((event[-1] or 0) + 19800, UTC).strftime(
        "%d/%m/%Y:%H:%M:%S"
    )
    return " ".join([*fields[:2], "-", local_time, "+0530", *fields[2:4]])


class _EventGenerator:
    """Generates random events as tuples whose last field is the timestamp."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def behavior(self) -> list[tuple]:
        event_types = ["pv"] * 6 + ["cart", "cart", "buy", "buy", "fav", "PV", "pv "]
        item_ids = [10, 10, 10, 11, 12, 13, 14, 15, -16, 17]
        return self.events(
            900,
            [0] * 20 + [1, 1, 299, 300, 899, 900, 1800],
            USER_IDS,
            item_ids,
            [1, 1, 2],
            event_types,
        )

    def requests(self) -> list[tuple]:
        urls = [
            "/",
            "/",
            "/",
            "/a",
            "/A",
            "/a/",
            "/\u00e9",
            "/e\u0301",
            "/\uff5e",
            "/\U0001f600",
            "/static/x.css",
        ]
        return self.events(
            500,
            [0] * 4 + [1, 1, 2, 3, 5, 18],
            IP_ADDRESSES,
            ["-"],
            ["GET"] * 8 + ["get", "POST"],
            urls,
        )

    def clicks(self) -> list[tuple]:
        provinces = ["north", "north", "North", "süd"]
        user_ids = [1] * 6 + [2, 2, 3]
        ad_ids = [7] * 24 + [1, 2, 3, 4, 5, 6]
        return self.events(
            1100, [0] * 6 + [1, 5, 60], user_ids, ad_ids, provinces, ["x"]
        )

    def logins(self) -> list[tuple]:
        event_types = ["fail"] * 12 + ["success"] * 3 + ["FAIL"]
        return self.events(
            900,
            [0] * 24 + [1] * 12 + [2, 2, 3, 5, 59],
            USER_IDS,
            IP_ADDRESSES,
            event_types,
        )

    def orders(self) -> list[tuple]:
        event_types = ["create"] * 4 + ["pay"] * 4 + ["modify", "PAY"]
        sparse_events = self.events(
            300,
            [0, 0, 0, 0, 1, 60, 899, 900],
            [1, 1, 1, 2, 3],
            event_types,
            ["a", "b", "c"],
        )
        dense_events = self.events(
            300,
            [0, 0, 1, 1, 2, 4],
            range(4, 90),
            event_types,
            ["a", "a", "a", "b", "B", "d"],
        )
        return sparse_events + dense_events

    def receipts(self) -> list[tuple]:
        return self.events(
            200,
            [0, 0, 1, 1, 3, 6],
            ["a", "a", "a", "b", "c", "e"],
            ["card", "Card", "wallet"],
        )

    def promotions(self) -> list[tuple]:
        event_types = ["CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "click"]
        events = self.events(
            400,
            [0] * 6 + [1, 5, 300],
            [1] * 8 + list(range(16)),
            event_types,
            ["store", "Store", "feed"],
        )
        rows = []
        for user_id, event_type, channel, ts in self.with_strays(events):
            ts_ms = (
                None if ts is None else ts * 1000 + self.random.choice([0, 0, 0, 999])
            )
            arrived_ms = (
                max(ts or 0, MIDNIGHT - 9000) + self.random.choice([0, 5, 3600])
            ) * 1000 + 999
            rows.append((user_id, event_type, channel, ts_ms, arrived_ms))
        return sorted(rows, key=lambda row: row[-1])

    def events(self, count: int, gaps: list[int], *column_choices) -> list[tuple]:
        """Generate events around midnight at intervals drawn from ``gaps``, with 2% nulls and some duplicates."""
        ts = MIDNIGHT - sum(gaps) * count // len(gaps) // 2
        events = []
        for _ in range(count):
            ts += self.random.choice(gaps)
            event = (*(self.random.choice(values) for values in column_choices), ts)
            events.append(
                tuple(None if self.random.random() < 0.02 else value for value in event)
            )
        return events + self.random.sample(events, count // 30)

    def with_strays(self, events: list[tuple]) -> list[tuple]:
        """Add a few events with outlier timestamps, some before the epoch, to simulate clock resets."""
        timestamps = [946684800, 0, -1, -4000, -100_000] * 3
        return events + [
            (*event[:-1], ts)
            for event, ts in zip(
                self.random.sample(events, len(timestamps)), timestamps
            )
        ]

    def arrive(self, events: list[tuple]) -> list[tuple]:
        """Assign sequence numbers in a simulated arrival order, with about a third of the events delayed."""
        delays = [0] * 16 + [1, 2, 3, 6, 60, 64, 400, 4000]
        arrivals = sorted(
            events, key=lambda event: self._sent(event[-1]) + self.random.choice(delays)
        )
        return [(10 * index + 3, *event) for index, event in enumerate(arrivals)]

    @staticmethod
    def _sent(ts: int | None) -> int:
        return MIDNIGHT if ts is None or ts < 10**9 else ts
