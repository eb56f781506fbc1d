"""Test log line parsing and validation. All lines are synthetic, and many are deliberately malformed."""

import pytest

from eventlens.sources import feeds
from eventlens.sources.tables import LOG_LINES
from tests.support import make_df, collect_sorted

BEHAVIOR_VERDICTS = {
    None: "blank",
    "": "blank",
    " ": "short",
    "1,2,3,pv": "short",
    "1;2;3;pv;5": "short",
    ",,,,": "bad_id",
    "user_id,item_id,category_id,behavior,ts": "bad_id",
    " 1,2,3,pv,5": "bad_id",
    '"1",2,3,pv,5': "bad_id",
    "1.0,2,3,pv,5": "bad_id",
    "+,2,3,pv,5": "bad_id",
    "\N{ARABIC-INDIC DIGIT ONE},2,3,pv,5": "bad_id",
    "9223372036854775808,2,3,pv,5": "bad_id",
    "1,2,2147483648,pv,5": "bad_id",
    "x,2,3,pv,x": "bad_id",
    "1,2,3,pv,": "bad_time",
    "1,2,3,pv,0": "bad_time",
    "1,2,3,pv,5\n": "bad_time",
    "1,2,3,pv,5\r": "bad_time",
    "1,2,3,pv,10000000000": "bad_time",
    "-9223372036854775808,2,-2147483648,,9999999999": "ok",
    "+000000000000000000000007,2,3,pv,1,extra,fields": "ok",
}
ACCESS_VERDICTS = {
    "a - - 10/03/2025:00:00:00 +0000 GET": "short",
    "a  - - 10/03/2025:00:00:00 +0000 GET /": "bad_time",
    "a - - 29/02/2025:00:00:00 +0000 GET /": "bad_time",
    "a - - 00/13/2025:00:00:00 +0000 GET /": "bad_time",
    "a - - 10/03/2025:24:00:00 +0000 GET /": "bad_time",
    "a - - 10/03/2025:23:59:60 +0000 GET /": "bad_time",
    "a - - 1/3/2025:00:00:00 +0000 GET /": "bad_time",
    "a - - 10/03/2025:00:00:00 +1801 GET /": "bad_time",
    "a - - 10/03/2025:00:00:00 +0060 GET /": "bad_time",
    "a - - 10/03/2025:00:00:00 UTC GET /": "bad_time",
    "a - - 01/01/1970:08:00:00 +0800 GET /": "bad_time",
    "a - - 01/01/0000:00:00:00 +0000 GET /": "bad_time",
    "a - - 01/01/2287:00:00:00 +0000 GET /": "bad_time",
    "a - - 29/02/2024:23:59:59 -1800 GET /": "ok",
    "a - - 31/12/1969:23:59:59 -0001 GET /": "ok",
    "   10/03/2025:00:00:00 -0000  ": "ok",
}


def lines(spark, feed, raw_lines):
    return make_df(
        spark,
        [(seq, feed, line) for seq, line in enumerate(raw_lines)],
        LOG_LINES.schema,
    )


@pytest.mark.parametrize(
    ("feed", "expected"),
    [
        ("behavior", BEHAVIOR_VERDICTS),
        ("access", ACCESS_VERDICTS),
        ("Order", {None: "unknown_feed"}),
    ],
)
def test_validation_reports_first_failing_rule(spark, feed, expected):
    assert {
        row.line: row.verdict
        for row in feeds.verdicts(lines(spark, feed, expected)).collect()
    } == expected


@pytest.mark.parametrize(
    ("feed", "line", "event"),
    [
        (feeds.BEHAVIOR, "007,+2,-3,PV ,5,x", (7, 2, -3, "PV ", 5)),
        (feeds.AD_CLICK, '1,2,"a,b",5', (1, 2, '"a', 'b"', 5)),
        (feeds.LOGIN, "1,, fail,5", (1, None, " fail", 5)),
        (feeds.ORDER, "1,create,,5", (1, "create", None, 5)),
        (feeds.RECEIPT, "007,card,5", ("007", "card", 5)),
        (
            feeds.ACCESS,
            "::1 - x 01/01/1970:05:30:09 +0530 get /%41 200",
            ("::1", "-", 9, "get", "/%41"),
        ),
    ],
)
def test_parsing_preserves_string_fields(spark, feed, line, event):
    assert collect_sorted(feed.events(lines(spark, feed.name, [line]))) == [(0, *event)]
