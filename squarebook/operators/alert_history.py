"""Alert log analysis: summaries, cooldown auditing and cooldown state repair."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squarebook.functions.clock import elapsed
from squarebook.functions.json_text import (
    member,
    number_text,
    rounded_amount,
    with_members,
)
from squarebook.operators.alerts import ALERT_KEY
from squarebook.operators.cooldown import with_blocked_by
from squarebook.operators.slices import Slices
from squarebook.policy import (
    ALERT_COOLDOWN,
    CARRY_FORWARD_ALERT,
    LIMIT_ALERT,
    STALE_ALERT,
)
from squarebook.tuning import ensure_min_partitions

# The payload field that holds the severity of each alert type.
SEVERITY_MEMBER = {
    LIMIT_ALERT: "breach_amount",
    CARRY_FORWARD_ALERT: "break_amount",
    STALE_ALERT: "streak_length",
}


def summarise_log(log: DataFrame) -> DataFrame:
    """Summarise alert counts, first and last trigger times and maximum severity per alert type and currency."""
    severities = [
        F.when(F.col("alert_type") == alert_type, member(name))
        for alert_type, name in SEVERITY_MEMBER.items()
    ]
    triggered_at = F.col("triggered_at")
    return (
        with_members(ensure_min_partitions(log), "payload")
        .withColumn(
            "severity", F.abs(rounded_amount(number_text(F.coalesce(*severities))))
        )
        .groupBy(ALERT_KEY)
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct(triggered_at.cast("date")).alias("alert_days"),
            F.min(triggered_at).alias("first_at"),
            F.max(triggered_at).alias("last_at"),
            F.max("severity").alias("worst_value"),
            F.count_if(F.col("severity").isNull()).alias("without_measure"),
        )
    )


def find_cooldown_violations(
    log: DataFrame, cooldown: timedelta = ALERT_COOLDOWN
) -> DataFrame:
    """Return logged alerts that the cooldown should have suppressed, each with the time of the blocking alert."""
    alerts = log.select(*ALERT_KEY, "triggered_at")
    replayed = with_blocked_by(
        alerts, Slices.of(alerts, ALERT_KEY, ["triggered_at"]), cooldown
    )
    seconds_since = elapsed(
        F.col("blocked_by"), F.col("triggered_at"), timedelta(seconds=1)
    )
    return replayed.filter(F.col("blocked_by").isNotNull()).withColumn(
        "seconds_since", seconds_since
    )


def compare_state_with_log(state: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile state with the log, returning both timestamps, the later one and a status for each key in either."""
    state_time = F.col("state_before")
    log_time = F.col("last_logged_at")
    status = (
        F.when(state_time.isNull(), "missing_state")
        .when(log_time.isNull(), "no_events")
        .when(state_time < log_time, "behind")
        .when(state_time > log_time, "ahead")
        .otherwise("in_step")
    )
    return (
        state.select(*ALERT_KEY, F.col("last_triggered_at").alias("state_before"))
        .join(
            log.groupBy(ALERT_KEY).agg(F.max("triggered_at").alias("last_logged_at")),
            ALERT_KEY,
            "full",
        )
        .withColumns(
            {"last_triggered_at": F.greatest(state_time, log_time), "finding": status}
        )
    )
