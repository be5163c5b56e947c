"""Stale position detection based on streaks of idle days, when a currency has no confirmed trades."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.clock import days_late
from squarebook.functions.findings import first_true_condition_name
from squarebook.functions.money import zero_if_null, signed_usd, total
from squarebook.operators.daily_series import DAY_KEY, with_state_runs, join_by_day
from squarebook.operators.ranking import latest_per_key
from squarebook.policy import DESK_STALENESS_RULE, LATE_AFTER_DAYS, StalenessRule


def find_idle_streaks(daily_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per run of consecutive rows with a ``confirmed_trade_count`` of 0, with any ``extra_aggs``."""
    return (
        _group_idle_days(daily_df)
        .groupBy("currency", F.col("run_start").alias("streak_start"))
        .agg(
            F.max("snapshot_date").alias("streak_end"),
            F.count("*").alias("streak_length"),
            *extra_aggs
        )
    )


def find_stale_streaks(
    daily_df: DataFrame,
    as_of: date,
    *extra_aggs: Column,
    rule: StalenessRule = DESK_STALENESS_RULE
) -> DataFrame:
    """Return streaks, ongoing or ended, with at least ``rule.min_days`` in the lookback window ending on ``as_of``."""
    recent_df = daily_df.filter(
        F.col("snapshot_date").between(
            as_of - timedelta(days=rule.lookback_days), as_of
        )
    )
    return find_idle_streaks(recent_df, *extra_aggs).filter(
        F.col("streak_length") >= rule.min_days
    )


def explain_streaks(
    snapshot_df: DataFrame,
    trades_df: DataFrame,
    rule: StalenessRule = DESK_STALENESS_RULE,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Classify the cause of each stale streak in the snapshot using the confirmed trades now known for its dates."""
    daily_trades_df = trades_df.groupBy(
        F.col("trade_date").alias("snapshot_date"), "currency"
    ).agg(
        F.count("*").alias("trades"),
        F.count_if(days_late() > late_after_days).alias("late"),
        total(signed_usd()).alias("usd"),
    )
    streaks_df = find_idle_streaks(
        join_by_day(
            snapshot_df.select(*DAY_KEY, "confirmed_trade_count"), daily_trades_df
        ),
        zero_if_null(F.sum("trades")).alias("hidden_trades"),
        zero_if_null(F.sum("late")).alias("late_trades"),
        total("usd").alias("hidden_usd"),
    )
    unreported_count = F.col("hidden_trades")
    late_count = F.col("late_trades")
    cause = first_true_condition_name(
        no_trading=unreported_count == 0,
        late_trades=unreported_count == late_count,
        missed_trades=unreported_count > late_count,
    )
    return streaks_df.filter(F.col("streak_length") >= rule.min_days).withColumn(
        "cause", cause
    )


def backtest_stale_rule(
    daily_df: DataFrame, rule: StalenessRule = DESK_STALENESS_RULE
) -> DataFrame:
    """Return the latest streak per currency that the rule would have flagged on each date in ``daily_df``.

    Streaks are computed once. Each day of a qualifying streak is then exploded to the few as-of dates that cover it.
    """
    snapshot_date = F.col("snapshot_date")
    full_length = F.count("*").over(Window.partitionBy("currency", "run_start"))
    as_of_streaks_df = (
        _group_idle_days(daily_df)
        .withColumn("full_length", full_length)
        .filter(F.col("full_length") >= rule.min_days)
        .withColumn(
            "as_of_date",
            F.explode(
                F.sequence(snapshot_date, F.date_add(snapshot_date, rule.lookback_days))
            ),
        )
        .groupBy("currency", "as_of_date", "run_start")
        .agg(
            F.count("*").alias("streak_length"),
            F.min(snapshot_date).alias("streak_start"),
            F.max(snapshot_date).alias("streak_end"),
        )
        .filter(F.col("streak_length") >= rule.min_days)
    )
    reported_dates_df = daily_df.select(snapshot_date.alias("as_of_date")).distinct()
    return (
        latest_per_key(as_of_streaks_df, ["currency", "as_of_date"], ["streak_end"])
        # Safe to broadcast: at most one row per calendar day.
        .join(F.broadcast(reported_dates_df), "as_of_date", "left_semi").select(
            "as_of_date", "currency", "streak_length", "streak_start", "streak_end"
        )
    )


def _group_idle_days(daily_df: DataFrame) -> DataFrame:
    return with_state_runs(daily_df, F.when(F.col("confirmed_trade_count") == 0, True))
