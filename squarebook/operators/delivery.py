"""Latency and backlog metrics for the delivery of trade events from their source to the ledger."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.clock import (
    MICROSECOND,
    elapsed,
    interval,
    interval_start,
    moment,
)
from squarebook.operators.ledger import QUANTILE_ACCURACY
from squarebook.policy import DELIVERY_TARGET, MONITORING_INTERVAL

_CHECKS_PER_BLOCK = 2048


def publishing_delay() -> Column:
    """Return the delay from event time to publish time in microseconds. Clock skew can make it negative."""
    return elapsed(F.col("event_ts"), F.col("publish_time"))


def delay_by_interval(
    ledger_df: DataFrame,
    length: timedelta = MONITORING_INTERVAL,
    sla: timedelta = DELIVERY_TARGET,
) -> DataFrame:
    """Aggregate event counts, SLA breaches and maximum delay per publish-time interval. Supports streaming input."""
    delay = F.col("delay")
    return (
        ledger_df.withColumn("delay", publishing_delay())
        .groupBy(interval_start(F.col("publish_time"), length).alias("interval_start"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(delay > sla // MICROSECOND).alias("over_sla_count"),
            F.count_if(delay < 0).alias("negative_count"),
            F.max(delay).alias("max_delay_us"),
        )
    )


def daily_delay_percentiles(
    ledger_df: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate daily delay percentiles from sketches that are merged across tasks."""
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        ledger_df.withColumn("delay", publishing_delay())
        .groupBy(F.col("publish_time").cast("date").alias("publish_date"))
        .agg(
            F.count("*").alias("event_count"),
            *(
                quantiles[i].alias(f"p{percentile}_us")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("delay").alias("max_delay_us"),
        )
    )


def queue_backlog(
    messages_df: DataFrame,
    first_check: datetime,
    last_check: datetime,
    period: timedelta = MONITORING_INTERVAL,
    sla: timedelta = DELIVERY_TARGET,
) -> DataFrame:
    """Return the unacknowledged message count and oldest message age at each periodic check that finds a backlog.

    To avoid joining messages to checks, each message increments a counter at its first check and decrements it after
    its last. A running sum of these deltas gives the backlog. Time is split into blocks that are summed independently.
    """

    def count_checks_before(timestamp: Column) -> Column:
        return F.greatest(
            elapsed(moment(first_check - period + MICROSECOND), timestamp, period),
            F.lit(0),
        )

    check_count = F.lit((last_check - first_check) // period + 1)
    acked_at = F.col("acked_at")
    wait_ranges_df = (
        messages_df.select("message_id", "publish_time", acked_at)
        .withColumn("start", count_checks_before(F.col("publish_time")))
        .withColumn(
            "end",
            F.least(
                F.when(acked_at.isNotNull(), count_checks_before(acked_at)), check_count
            ),
        )
        .filter(F.col("start") < F.col("end"))
        .distinct()
        .groupBy("start", "end")
        .agg(F.count("*").alias("messages"), F.min("publish_time").alias("published"))
    )
    checked_at = moment(first_check) + interval(period) * F.col("check")
    oldest_age = elapsed(F.col("oldest"), checked_at)
    return _backlog_by_check(wait_ranges_df).select(
        checked_at.alias("checked_at"),
        "waiting_messages",
        oldest_age.alias("oldest_age_us"),
        (oldest_age > sla // MICROSECOND).alias("sla_breached"),
    )


def find_backlog_incidents(
    backlog_df: DataFrame, now: datetime, period: timedelta = MONITORING_INTERVAL
) -> DataFrame:
    """Group consecutive SLA breaches from :func:`queue_backlog` into incidents and flag those still open at ``now``.

    The input has at most one row per check regardless of message volume, so a single task can aggregate it.
    """
    incident_window = F.session_window(
        "checked_at", f"{period * 1.5 // MICROSECOND} microseconds"
    )
    return (
        backlog_df.filter("sla_breached")
        .groupBy(incident_window)
        .agg(
            F.min("checked_at").alias("first_check"),
            F.max("checked_at").alias("last_check"),
            F.count("*").alias("check_count"),
            F.max("waiting_messages").alias("peak_waiting_messages"),
            F.max("oldest_age_us").alias("peak_age_us"),
            (F.max("checked_at") > moment(now - period)).alias("is_open"),
        )
        .drop("session_window")
    )


def _backlog_by_check(wait_ranges_df: DataFrame) -> DataFrame:
    """Compute the backlog size and ``oldest`` publish time per check from message groups pending in ``[start, end)``."""
    blocks = F.sequence(
        F.floor(F.col("start") / _CHECKS_PER_BLOCK),
        F.floor((F.col("end") - 1) / _CHECKS_PER_BLOCK),
    )
    block_start = F.col("block") * _CHECKS_PER_BLOCK

    def build_delta(check_idx: Column, change: Column, publish_time: Column) -> Column:
        return F.struct(
            check_idx.alias("check"),
            change.alias("change"),
            publish_time.alias("leaving"),
        )

    increment = build_delta(
        F.greatest("start", block_start), F.col("messages"), F.lit(None)
    )
    decrement = build_delta(
        F.least("end", block_start + _CHECKS_PER_BLOCK),
        -F.col("messages"),
        F.col("published"),
    )
    deltas_df = (
        wait_ranges_df.withColumn("block", F.explode(blocks))
        .select("block", F.inline(F.array(increment, decrement)))
        .groupBy("block", "check")
        .agg(F.sum("change").alias("change"), F.min("leaving").alias("leaving"))
    )
    # A block's deltas sum to 0, so every metric can be derived from the later deltas. While the backlog is non-empty,
    # the oldest message yet to be dequeued has already been published, so it is also the oldest pending message.
    lookahead_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("check"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges_df = deltas_df.select(
        "check",
        (F.min("check").over(lookahead_window) - 1).alias("last_check"),
        (-F.sum("change").over(lookahead_window)).alias("waiting_messages"),
        F.min("leaving").over(lookahead_window).alias("oldest"),
    )
    return ranges_df.filter("waiting_messages > 0").withColumn(
        "check", F.explode(F.sequence("check", "last_check"))
    )
