"""Compute positions from the append-only ledger, where amendments and reversals are additional signed amounts."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.clock import interval, moment, reporting_date
from squarebook.functions.money import (
    TOTAL,
    exceeds_limits,
    difference,
    excess_over_limit,
    zero_if_null,
    total,
)
from squarebook.operators.cooldown import with_blocked_by
from squarebook.operators.daily_series import date_window, cumulative_date_window
from squarebook.operators.lookup import lookup_join
from squarebook.operators.running import sum_before, with_running_measures
from squarebook.operators.slices import Slices
from squarebook.policy import (
    ALERT_COOLDOWN,
    AMENDMENT,
    DESK_LIMITS,
    END_OF_DAY,
    REVERSAL,
    Limits,
)
from squarebook.tuning import checkpoint_reliably

EVENT_ORDER = ["publish_time", "event_seq"]
POSITION_EVENT_COLUMNS = ["currency", *EVENT_ORDER, "amount_usd"]

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A double preserves cent precision for USD amounts below this value.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def live_positions(ledger: DataFrame) -> DataFrame:
    """Sum all event amounts per currency. Supports batch and streaming DataFrames."""
    return ledger.groupBy("currency").agg(
        total("amount_usd").alias("position_usd"),
        F.count("*").alias("event_count"),
        F.max("publish_time").alias("last_publish_time"),
    )


def merge_live_positions(positions: DataFrame, other_positions: DataFrame) -> DataFrame:
    """Merge the :func:`live_positions` results of two disjoint sets of events."""
    return (
        positions.unionByName(other_positions)
        .groupBy("currency")
        .agg(
            total("position_usd").alias("position_usd"),
            F.sum("event_count").alias("event_count"),
            F.max("last_publish_time").alias("last_publish_time"),
        )
    )


def trade_states(ledger: DataFrame) -> DataFrame:
    """Return each trade's net amount, with the currency and state from its latest event. Also supports streaming."""
    latest_event = F.max(F.struct(*EVENT_ORDER, "currency", "event_type"))
    return ledger.groupBy("trade_id").agg(
        latest_event["currency"].alias("currency"),
        F.when(latest_event["event_type"] == REVERSAL, "reversed")
        .otherwise("open")
        .alias("state"),
        total("amount_usd").alias("net_usd"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_type") == AMENDMENT).alias("amendment_count"),
        latest_event["publish_time"].alias("last_publish_time"),
    )


def compute_end_of_day_positions(
    ledger: DataFrame, start: date, end: date, cutoff: time = END_OF_DAY
) -> DataFrame:
    """Compute each currency's position as published by ``cutoff`` on every date from ``start`` to ``end`` inclusive."""
    day = F.greatest(reporting_date(F.col("publish_time"), cutoff), F.lit(start))
    daily_totals = (
        ledger.filter(F.col("publish_time") <= moment(datetime.combine(end, cutoff)))
        .groupBy("currency", day.alias("day"))
        .agg(F.sum("amount_usd").alias("moved"), F.count("*").alias("events"))
    )
    position_intervals = daily_totals.withColumns(
        {
            "position_usd": F.sum("moved")
            .over(cumulative_date_window("day"))
            .cast(TOTAL),
            "event_count": F.sum("events").over(cumulative_date_window("day")),
            "stands_until": F.coalesce(
                F.date_sub(F.lead("day").over(date_window("day")), 1), F.lit(end)
            ),
        }
    )
    as_of_date = F.explode(F.sequence("day", "stands_until")).alias("as_of_date")
    return position_intervals.select(
        as_of_date, "currency", "position_usd", "event_count"
    )


def reconcile_live_positions(
    eod: DataFrame, live: DataFrame, ledger: DataFrame, cutoff: datetime
) -> DataFrame:
    """Check that ``live`` positions equal one day's ``eod`` positions plus the amounts published after ``cutoff``."""
    post_cutoff = (
        ledger.filter(F.col("publish_time") > moment(cutoff))
        .groupBy("currency")
        .agg(
            F.count("*").alias("post_cutoff_events"),
            total("amount_usd").alias("post_cutoff_usd"),
        )
    )
    eod_positions = eod.select(
        "currency", F.col("position_usd").alias("eod_position_usd")
    )
    live_positions = live.select(
        "currency", F.col("position_usd").alias("live_position_usd"), "event_count"
    )
    joined = eod_positions.join(live_positions, "currency", "full").join(
        post_cutoff, "currency", "full"
    )
    gap = difference("live_position_usd", "eod_position_usd")
    return joined.withColumns(
        {name: zero_if_null(name) for name in joined.columns[1:]}
    ).select(
        "currency",
        "event_count",
        "eod_position_usd",
        "live_position_usd",
        gap.alias("gap_usd"),
        "post_cutoff_events",
        "post_cutoff_usd",
        (gap == F.col("post_cutoff_usd")).alias("reconciled"),
    )


def compute_point_in_time_positions(
    ledger: DataFrame, dates: Sequence[date], cutoff: time = END_OF_DAY
) -> DataFrame:
    """Compute the position in effect on each of a few reporting ``dates``, as known on that date and each later one."""
    dates = sorted(set(dates))

    def first_date_on_or_after(day: Column) -> Column:
        return F.coalesce(
            *(F.when(day <= candidate, F.lit(candidate)) for candidate in dates)
        )

    def explode_dates_from(day: Column) -> Column:
        return F.explode(F.filter(F.lit(dates), lambda candidate: candidate >= day))

    last_cutoff = moment(datetime.combine(dates[-1], cutoff))
    positions = (
        ledger.filter(
            (F.col("trade_date") <= dates[-1]) & (F.col("publish_time") <= last_cutoff)
        )
        .withColumn("reported_on", reporting_date(F.col("publish_time"), cutoff))
        .groupBy(
            "currency",
            first_date_on_or_after(F.col("trade_date")).alias("valid_from"),
            first_date_on_or_after(F.col("reported_on")).alias("known_from"),
        )
        .agg(F.sum("amount_usd").alias("moved"), F.count("*").alias("events"))
        .repartition("currency")
        .withColumn("valid_date", explode_dates_from(F.col("valid_from")))
        .withColumn(
            "known_on", explode_dates_from(F.greatest("known_from", "valid_date"))
        )
        .groupBy("valid_date", "known_on", "currency")
        .agg(total("moved").alias("position_usd"), F.sum("events").alias("event_count"))
    )
    same_day_position = F.when(
        F.col("known_on") == F.col("valid_date"), F.col("position_usd")
    )
    original_position = zero_if_null(
        F.max(same_day_position).over(Window.partitionBy("currency", "valid_date"))
    )
    return positions.withColumn(
        "restated_usd", (F.col("position_usd") - original_position).cast(TOTAL)
    )


def with_running_position(events: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Add ``position_usd``: the currency's position after the event, in order of publication."""
    slices = slices or Slices.of(events, ["currency"], EVENT_ORDER)
    running = with_running_measures(
        events, slices, position_usd=sum_before(F.col("amount_usd"))
    )
    return running.withColumn(
        "position_usd", (F.col("position_usd") + F.col("amount_usd")).cast(TOTAL)
    )


def compute_intraday_ranges(
    ledger: DataFrame, limits: Limits = DESK_LIMITS
) -> DataFrame:
    """Compute each currency's daily open, high, low and close, and count the events that left it beyond a limit."""
    position = F.col("position_usd")
    daily_stats = (
        with_running_position(ledger.select(POSITION_EVENT_COLUMNS))
        .groupBy("currency", F.col("publish_time").cast("date").alias("publish_date"))
        .agg(
            F.sum("amount_usd").alias("moved"),
            F.max(position).alias("highest"),
            F.min(position).alias("lowest"),
            F.count("*").alias("event_count"),
            F.count_if(exceeds_limits(position, limits)).alias("events_beyond_limit"),
        )
        .withColumn(
            "closing_usd",
            F.sum("moved").over(cumulative_date_window("publish_date")).cast(TOTAL),
        )
        .withColumn("opening_usd", difference("closing_usd", "moved"))
    )
    return daily_stats.select(
        "currency",
        "publish_date",
        "opening_usd",
        F.greatest("opening_usd", "highest").alias("high_usd"),
        F.least("opening_usd", "lowest").alias("low_usd"),
        "closing_usd",
        "event_count",
        "events_beyond_limit",
    )


def estimate_intraday_limits(
    ledger: DataFrame, tail_fraction: float = 0.01
) -> DataFrame:
    """Estimate limits per currency from approximate quantiles of its running position. Each limit is an observed value.

    The quantile sketch uses doubles, so currencies whose positions would lose precision use exact ranking instead.
    """
    events = ledger.select(POSITION_EVENT_COLUMNS)
    position = F.col("position_usd")

    def summarize(
        positions: DataFrame, short_limit: Column, long_limit: Column
    ) -> DataFrame:
        return positions.groupBy("currency").agg(
            F.count("*").alias("event_count"),
            F.min(position).alias("min_usd"),
            short_limit.alias("short_limit_usd"),
            long_limit.alias("long_limit_usd"),
            F.max(position).alias("max_usd"),
        )

    def exact_quantile(fraction: float) -> Column:
        return F.max(
            F.when(
                F.col("lower") == F.floor((F.col("events") - 1) * fraction), position
            )
        )

    quantiles = F.percentile_approx(
        position, [tail_fraction, 1 - tail_fraction], QUANTILE_ACCURACY
    )
    estimated = checkpoint_reliably(
        summarize(with_running_position(events), quantiles[0], quantiles[1])
    )
    needs_exact = F.greatest(-F.col("min_usd"), "max_usd") >= _MAX_EXACT_DOUBLE_AMOUNT
    exact_currencies = estimated.filter(needs_exact).select(
        "currency", F.col("event_count").alias("events")
    )
    if exact_currencies.isEmpty():
        return estimated
    positions = checkpoint_reliably(
        with_running_position(
            lookup_join(events, exact_currencies, ["currency"], EVENT_ORDER)
        )
    )
    position_slices = Slices.of(positions, ["currency"], ["position_usd", "event_seq"])
    ranked = with_running_measures(
        positions, position_slices, lower=sum_before(F.lit(1))
    )
    return estimated.filter(~needs_exact).unionByName(
        summarize(
            ranked, exact_quantile(tail_fraction), exact_quantile(1 - tail_fraction)
        )
    )


def limit_alerts(
    events: DataFrame,
    limits: Limits = DESK_LIMITS,
    cooldown: timedelta = ALERT_COOLDOWN,
    opening_position: Column | None = None,
    last_fired: Column | None = None,
    event_count: int | None = None,
) -> DataFrame:
    """Return the events that leave a currency beyond a limit at least one cooldown period after its last alert.

    To resume partway through the ledger, pass the currency's position (``opening_position``) and last alert time
    (``last_fired``) from before the first of ``events``. Passing a known ``event_count`` avoids an extra scan.
    """
    slices = Slices.of(events, ["currency"], EVENT_ORDER, event_count)
    position = F.col("position_usd")
    candidates = with_running_position(events, slices)
    if opening_position is not None:
        candidates = candidates.withColumn(
            "position_usd", (position + opening_position).cast(TOTAL)
        )
    if last_fired is not None:
        candidates = candidates.filter(
            last_fired.isNull()
            | (F.col("publish_time") >= last_fired + interval(cooldown))
        )
    candidates = candidates.filter(exceeds_limits(position, limits)).select(
        "currency", *EVENT_ORDER, position
    )
    if slices.any_hot:
        # Checkpoint because the cooldown step reads its input twice when there is a hot key.
        candidates = checkpoint_reliably(candidates)
    return (
        with_blocked_by(candidates, slices, cooldown)
        .filter(F.col("blocked_by").isNull())
        .select(
            "event_seq",
            "currency",
            F.col("publish_time").alias("triggered_at"),
            position,
            excess_over_limit(position, limits).alias("breach_amount"),
        )
    )
