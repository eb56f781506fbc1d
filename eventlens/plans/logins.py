"""Brute-force attack detection over stored login events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import MINUTE, Windows
from eventlens.operators import windows as sliding
from eventlens.operators.joins import lookup_join
from eventlens.operators.ordered import (
    ARRIVAL_ORDER,
    Ordered,
    count_before,
    previous_non_null,
)
from eventlens.operators.sequences import (
    find_adjacent_pairs,
    find_bursts,
    group_into_bursts,
    find_consecutive_events,
    find_burst_candidates,
)
from eventlens.session import materialize
from eventlens.sources.events import IS_FAILURE, IS_SUCCESS, read_logins
from eventlens.sources.tables import LOGIN_EVENTS

# Failures this close together are too fast for a human; fixed-length runs use a slightly higher threshold.
PAIR_THRESHOLD_SECONDS = 2
RUN_THRESHOLD_SECONDS = 5


def detect_failure_bursts(
    logins: DataFrame, interval: int = PAIR_THRESHOLD_SECONDS
) -> DataFrame:
    """Find failure bursts that are uninterrupted until a timer of ``interval`` seconds expires."""
    return find_bursts(logins, ["user_id"], IS_FAILURE, interval).withColumnRenamed(
        "event_count", "fail_count"
    )


def detect_failure_pairs_by_arrival(
    logins: DataFrame, max_gap: int = PAIR_THRESHOLD_SECONDS
) -> DataFrame:
    """Find failure pairs adjacent in arrival order and at most ``max_gap`` seconds apart (inclusive)."""
    return find_adjacent_pairs(
        logins,
        ["user_id"],
        IS_FAILURE,
        IS_FAILURE,
        max_gap,
        inclusive=True,
        order=ARRIVAL_ORDER,
    )


def detect_failure_pairs(
    logins: DataFrame, within: int = PAIR_THRESHOLD_SECONDS
) -> DataFrame:
    """Find failure pairs adjacent in event time and strictly less than ``within`` seconds apart."""
    return find_adjacent_pairs(logins, ["user_id"], IS_FAILURE, IS_FAILURE, within)


def detect_consecutive_failures(
    logins: DataFrame, failures: int, within: int = RUN_THRESHOLD_SECONDS
) -> DataFrame:
    """Find runs of exactly ``failures`` consecutive failures in event time; a longer run yields multiple matches."""
    runs = find_consecutive_events(logins, ["user_id"], IS_FAILURE, failures, within)
    return runs.drop("events").selectExpr("*", f"{failures}L AS fail_count")


def login_fail_bursts(
    spark: SparkSession, data_dir: str, *, interval: int = PAIR_THRESHOLD_SECONDS
) -> DataFrame:
    """Return failure bursts whose timer expires. The first failure starts the timer; any non-failure cancels it."""
    return detect_failure_bursts(read_logins(spark, data_dir), interval)


def login_fail_pairs(
    spark: SparkSession, data_dir: str, *, max_gap: int = PAIR_THRESHOLD_SECONDS
) -> DataFrame:
    """Return each user's failure pairs adjacent by arrival, at most ``max_gap`` seconds apart in either direction."""
    return detect_failure_pairs_by_arrival(read_logins(spark, data_dir), max_gap)


def login_fail_next(
    spark: SparkSession, data_dir: str, *, within: int = PAIR_THRESHOLD_SECONDS
) -> DataFrame:
    """Return failures where the user's next event is another failure less than ``within`` seconds later."""
    return detect_failure_pairs(read_logins(spark, data_dir), within)


def login_fail_consecutive(
    spark: SparkSession,
    data_dir: str,
    *,
    failures: int = 2,
    within: int = RUN_THRESHOLD_SECONDS,
) -> DataFrame:
    """Return fixed-length runs of consecutive failures spanning less than ``within`` seconds."""
    return detect_consecutive_failures(read_logins(spark, data_dir), failures, within)


def login_fail_triples(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: tuple[str, ...] = ("user_id",),
    test: str = IS_FAILURE,
    length: int = 3,
    within: int = RUN_THRESHOLD_SECONDS,
) -> DataFrame:
    """Return runs of consecutive logins matching a SQL predicate (three failures by default), with their events."""
    runs = find_consecutive_events(
        LOGIN_EVENTS.read(spark, data_dir, "ts", *keys),
        keys,
        test,
        length,
        within,
        keep=["ip"],
    )
    return runs.selectExpr(
        *keys,
        "first_seq",
        "first_ts",
        "last_ts",
        "array_join(CAST(events.seq AS ARRAY<STRING>), ',') AS event_seqs",
        "bigint(size(array_distinct(array_compact(events.ip)))) AS ip_count",
    )


def login_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per user for each of the four failure detection rules."""
    logins = read_logins(spark, data_dir)
    # Three rules compare adjacent events in event time, so they share one search using the largest threshold.
    failures = materialize(
        find_burst_candidates(logins, ["user_id"], IS_FAILURE, RUN_THRESHOLD_SECONDS),
        "failures",
    )
    pair_exprs = f"int(gap < {PAIR_THRESHOLD_SECONDS}) AS next_pairs", "1 AS loop_pairs"
    alerts = [
        group_into_bursts(failures, ["user_id"], PAIR_THRESHOLD_SECONDS).selectExpr(
            "user_id", "1 AS bursts"
        ),
        detect_failure_pairs_by_arrival(logins).selectExpr(
            "user_id", "1 AS arrival_pairs"
        ),
        failures.filter(f"gap < {RUN_THRESHOLD_SECONDS}").selectExpr(
            "user_id", *pair_exprs
        ),
    ]
    all_alerts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), alerts
    )
    totals = [
        F.expr(f"coalesce(sum({rule}), 0) AS {rule}") for rule in all_alerts.columns[1:]
    ]
    return all_alerts.groupBy("user_id").agg(*totals)


def login_takeover_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    within: int = PAIR_THRESHOLD_SECONDS,
    max_delay: int = MINUTE,
) -> DataFrame:
    """Detect likely account takeovers: a success soon after a run of failures with two in rapid succession."""
    logins = read_logins(spark, data_dir)
    annotated = (
        Ordered.by(
            logins.selectExpr("*", f"({IS_FAILURE}) IS TRUE AS failed"), ["user_id"]
        )
        .scan(place=count_before(), before=previous_non_null("struct(failed, ts)"))
        .scan(
            run_start=previous_non_null(
                "IF(failed AND before.failed IS NOT TRUE, struct(place, ts), NULL)"
            ),
            last_quick=previous_non_null(
                f"IF(failed AND before.failed AND ts - before.ts < {within}, place, NULL)"
            ),
        )
    )
    takeovers = annotated.rows.filter(
        f"{IS_SUCCESS} AND before.failed AND ts - before.ts <= {max_delay} AND last_quick > run_start.place"
    )
    first_successes = (
        logins.filter(IS_SUCCESS)
        .groupBy("user_id", "ip")
        .agg(F.expr("min(struct(ts, seq)) AS first_success"))
    )
    return lookup_join(
        takeovers, first_successes, ["user_id", "ip"], "left"
    ).selectExpr(
        "seq",
        "user_id",
        "ts",
        "ip",
        "place - run_start.place AS fail_count",
        "run_start.ts AS first_fail_ts",
        "(first_success < struct(ts, seq)) IS TRUE AS known_ip",
    )


def login_ip_spray(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = Windows(10 * MINUTE, 5 * MINUTE),
    min_users: int = 5,
) -> DataFrame:
    """Detect password spraying, which per-user rules miss: IPs with failed logins for many users in one window."""
    logins = read_logins(spark, data_dir, "ip")
    count_exprs = {
        "failures": f"count_if({IS_FAILURE})",
        "successes": f"count_if({IS_SUCCESS})",
    }
    spans = sliding.union_spans(
        sliding.build_distinct_count_spans(
            logins.filter(IS_FAILURE), ["ip"], windows, "user_id", "failed_users"
        ),
        sliding.build_count_spans(logins, ["ip"], windows, **count_exprs),
    )
    return sliding.explode_windows(
        sliding.sum_overlapping_spans(spans, ["ip"], windows).filter(
            f"failed_users >= {min_users}"
        ),
        windows,
    )
