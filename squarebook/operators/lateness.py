"""Measure the impact of late-arriving trades on previously reported positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.clock import days_late
from squarebook.functions.money import (
    TOTAL,
    difference,
    usd_for_side,
    zero_if_null,
    signed_usd,
    total,
)
from squarebook.operators.daily_series import DAY_KEY, cumulative_date_window
from squarebook.operators.positions import (
    carry_forward,
    first_opening,
    net_flow,
    select_official_figures,
    join_to_calendar,
)
from squarebook.operators.ranking import latest_per_key
from squarebook.operators.running import sum_before
from squarebook.operators.trades import (
    VERSION_KEY,
    aggregate_daily_flows,
    is_confirmed,
    stage_trades,
)
from squarebook.operators.versions import deduplicate_versions
from squarebook.policy import BUY, LATE_AFTER_DAYS, SELL

ROUNDING_TOLERANCE_USD = 1


def late_trades(trades: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Return the confirmed ``trades`` whose current version arrived late, with the flow that on-time reports missed.

    The net impact treats every side other than a buy as a sale.
    """
    usd = F.col("usd_equivalent")
    return trades.filter(days_late() > late_after_days).select(
        "trade_ref",
        "trade_date",
        "currency",
        "side",
        "usd_equivalent",
        "ingested_at",
        usd_for_side(BUY).alias("missed_net_buys_usd"),
        usd_for_side(SELL).alias("missed_net_sells_usd"),
        F.when(F.col("side") == BUY, usd).otherwise(-usd).alias("net_nop_impact_usd"),
        F.lit(1).cast("long").alias("late_trade_count"),
        days_late().cast("long").alias("days_late"),
    )


def late_totals_by_day(late_trades: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`late_trades` by currency and trade date."""
    amount_columns = (
        "missed_net_buys_usd",
        "missed_net_sells_usd",
        "net_nop_impact_usd",
    )
    return late_trades.groupBy("currency", "trade_date").agg(
        *(total(name).alias(name) for name in amount_columns),
        F.count("*").alias("late_trade_count"),
        F.max("days_late").alias("max_days_late"),
    )


def compute_misstatement(
    trades: DataFrame, snapshot: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compare closing positions with and without late trades. A positive misstatement is an overstatement."""
    positions = carry_forward(_days_with_late_flows(trades, snapshot, late_after_days))
    missed_usd = zero_if_null(
        F.sum(F.when(F.col("is_trading_day"), F.col("late_usd"))).over(
            cumulative_date_window()
        )
    )
    closings = positions.select(
        *DAY_KEY,
        F.col("closing_position_usd").alias("corrected_closing"),
        (F.col("closing_position_usd") - missed_usd).cast(TOTAL).alias("naive_closing"),
    )
    return closings.withColumn(
        "misstatement_usd", difference("naive_closing", "corrected_closing")
    )


def attribute_flow_gaps(
    trades: DataFrame, snapshot: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Find trading days whose net flow differs from the snapshot, and whether late trades or rounding explain it."""
    gap = net_flow() - (F.col("snapshot_net_buys") - F.col("snapshot_net_sells"))
    residual = F.abs("unexplained_usd")
    cause = (
        F.when(residual == 0, "late_trades")
        .when(residual <= ROUNDING_TOLERANCE_USD, "rounding")
        .otherwise("unexplained")
    )
    return (
        _days_with_late_flows(trades, snapshot, late_after_days)
        .filter(F.col("is_trading_day") & (gap != 0))
        .select(
            *DAY_KEY,
            gap.cast(TOTAL).alias("flow_gap_usd"),
            "late_trade_count",
            "late_usd",
        )
        .withColumn("unexplained_usd", difference("flow_gap_usd", "late_usd"))
        .withColumn("cause", cause)
    )


def compute_point_in_time_closings(
    blotter: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Compute each day's closing position as known at the end of that day and as restated by all later versions.

    Replaying the history for every day would multiply the work by the number of days. Instead, each version becomes
    two dated deltas, one when it takes effect and one when it is superseded, and one running sum accumulates them.
    """
    days = select_official_figures(snapshot)
    trading_days = days.filter("is_trading_day").select(
        F.col("snapshot_date").alias("trade_date"), "currency"
    )
    intervals = _confirmed_validity_intervals(blotter).join(
        trading_days, ["trade_date", "currency"], "left_semi"
    )

    def build_delta(day: Column, known: Column, final: Column) -> Column:
        return F.struct(
            day.alias("snapshot_date"), known.alias("known"), final.alias("final")
        )

    usd, zero = F.col("usd"), F.lit(0).cast(TOTAL)
    start_delta = build_delta(
        F.greatest("trade_date", "known_from"), known=usd, final=zero
    )
    superseded_delta = build_delta(
        F.greatest("trade_date", "known_until"), known=-usd, final=zero
    )
    current_delta = build_delta(F.col("trade_date"), known=zero, final=usd)
    outcome_delta = F.when(F.col("known_until").isNull(), current_delta).otherwise(
        superseded_delta
    )
    daily_deltas = (
        intervals.select("currency", F.inline(F.array(start_delta, outcome_delta)))
        .unionByName(
            days.select(*DAY_KEY, "snapshot_opening", "is_trading_day"),
            allowMissingColumns=True,
        )
        .groupBy(DAY_KEY)
        .agg(
            total("known").alias("known"),
            total("final").alias("final"),
            F.max("snapshot_opening").alias("snapshot_opening"),
            (F.count("is_trading_day") > 0).alias("on_calendar"),
        )
    )

    def compute_closing(view: str) -> Column:
        # No delta is dated before its trade's calendar day, so a currency's first row here is its first snapshot row.
        return (
            (first_opening() + F.sum(view).over(cumulative_date_window()))
            .cast(TOTAL)
            .alias(f"{view}_closing")
        )

    return (
        daily_deltas.select(
            *DAY_KEY, compute_closing("known"), compute_closing("final"), "on_calendar"
        )
        .filter("on_calendar")
        .drop("on_calendar")
        .withColumn("restatement_usd", difference("final_closing", "known_closing"))
    )


def count_arrival_delays(blotter: DataFrame) -> DataFrame:
    """Count first and later trade versions by the number of days between trade date and arrival."""
    versions = deduplicate_versions(
        blotter.select(*VERSION_KEY, "trade_date"), earlier=sum_before(F.lit(1))
    )
    is_first = F.col("earlier") == 0
    histogram = (
        versions.filter(F.col("trade_date").isNotNull())
        .groupBy(days_late().alias("days_late"))
        .agg(
            F.count_if(is_first).alias("first_versions"),
            F.count_if(~is_first).alias("later_versions"),
        )
    )
    # An unpartitioned window is safe here: the histogram has one row per delay in days, regardless of blotter size.
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum(F.col("first_versions") + F.col("later_versions"))
    return histogram.withColumn(
        "cumulative_share", count.over(running_window) / count.over(full_window)
    )


def _days_with_late_flows(
    trades: DataFrame, snapshot: DataFrame, late_after_days: int
) -> DataFrame:
    is_late = days_late() > late_after_days
    late_aggs = [
        F.count_if(is_late).alias("late_trade_count"),
        total(F.when(is_late, signed_usd())).alias("late_usd"),
    ]
    days = join_to_calendar(aggregate_daily_flows(trades, *late_aggs), snapshot)
    return days.withColumns(
        {name: zero_if_null(name) for name in ("late_trade_count", "late_usd")}
    )


def _confirmed_validity_intervals(blotter: DataFrame) -> DataFrame:
    """Sum the signed USD of confirmed versions by trade date, currency and the interval in which they were current."""
    versions = blotter.withColumn("known_from", F.col("ingested_at").cast("date"))
    # Only a day's last version is visible at end of day, so even a heavily amended trade has at most one row per day.
    daily_versions = latest_per_key(
        versions, ["trade_ref", "known_from"], ["ingested_at"]
    )
    known_until = F.lead("known_from").over(
        Window.partitionBy("trade_ref").orderBy("known_from")
    )
    return (
        stage_trades(
            daily_versions.withColumn("known_until", known_until).filter(is_confirmed())
        )
        .groupBy("trade_date", "currency", "known_from", "known_until")
        .agg(total(signed_usd()).alias("usd"))
    )
