"""Login anomaly scoring against each user's own history."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.times import DAY
from eventlens.operators.ordered import Ordered, previous_non_null, sum_before
from eventlens.sources.events import IS_FAILURE, IS_SUCCESS, read_logins

_DAY_PARTS = 6


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login's anomaly ``score`` (surprisal in bits), based only on the same user's earlier logins.

    The score sums three components: how rarely the user has succeeded from this IP address, how rarely at this
    time of day, and how unlikely the current failure streak is at their baseline failure rate. The streak has
    no time limit, so it detects brute-force attacks that are too slow for the short-window rules. The IP and time
    profiles use successful logins only, so failed attempts cannot make an attacker's address look familiar.
    """
    logins = read_logins(spark, data_dir).selectExpr(
        "*",
        f"int(({IS_SUCCESS}) IS TRUE) AS succeeded",
        f"int(({IS_FAILURE}) IS TRUE) AS failed",
        f"pmod(ts, {DAY}) div {DAY // _DAY_PARTS} AS day_part",
    )
    ip_successes = sum_before("IF(ip IS NULL, 0, succeeded)")
    with_ip_history = (
        Ordered.by(logins, ["user_id", "ip"]).scan(from_address=ip_successes).rows
    )
    part_counts = {
        f"in_part_{part}": sum_before(f"IF(day_part = {part}, succeeded, 0)")
        for part in range(_DAY_PARTS)
    }
    with_user_history = (
        Ordered.by(with_ip_history, ["user_id"], sample_from=logins)
        .scan(
            successes=sum_before("succeeded"),
            failures=sum_before("failed"),
            **part_counts,
        )
        .scan(at_last_success=previous_non_null("IF(succeeded = 1, failures, NULL)"))
        .derive(
            usual_failures="coalesce(at_last_success, 0)",
            in_part=f"array({', '.join(part_counts)})[int(day_part)]",
        )
    )
    # Smooth every count with a small prior so that a user's first logins score as only mildly anomalous.
    surprisals = with_user_history.rows.selectExpr(
        "seq",
        "user_id",
        "ts",
        "ip",
        "event_type",
        "log2((successes + 1D) / (from_address + 0.5D)) AS address_bits",
        f"log2((successes + {_DAY_PARTS}D) / (in_part + 1D)) AS time_bits",
        "(failures + failed - usual_failures)"
        " * log2((usual_failures + successes + 3D) / (usual_failures + 1D)) AS failure_bits",
    )
    return surprisals.selectExpr(
        "*", "address_bits + time_bits + failure_bits AS score"
    )
