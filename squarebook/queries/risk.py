"""Risk reports on exposure against fixed and dynamic limits, and on stale positions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators import dynamic_limits, exposure, staleness
from squarebook.operators.trades import deduplicate_trades, is_confirmed
from squarebook.queries.desk import DeskInputs
from squarebook.queries.period import LIMITS_TRAINING_CUTOFF, TODAY


def limit_breach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical limit breach with the three most recent trades leading up to it."""
    desk = DeskInputs(spark, data_dir, stage_first=True)
    return exposure.breach_context(desk.positions(), desk.trades)


def limit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the snapshot by currency: days in breach of each limit, min and max closes, and days without trades."""
    return exposure.count_limit_days(DeskInputs(spark, data_dir).snapshot)


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five currencies for each of: reported long breaches, short breaches, idle days, longest idle streak."""
    return exposure.rank_findings(DeskInputs(spark, data_dir).snapshot)


def limit_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each currency's consecutive reported limit breaches into episodes, for escalating persistent exposure."""
    return exposure.find_breach_episodes(DeskInputs(spark, data_dir).snapshot)


def counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's five largest counterparties by net USD traded."""
    return exposure.largest_counterparties(
        deduplicate_trades(DeskInputs(spark, data_dir).blotter).filter(is_confirmed())
    )


def desk_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the desk's daily metrics: long and short exposure, limit breaches, breaks and idle currencies."""
    return exposure.daily_dashboard(DeskInputs(spark, data_dir).positions())


def zero_trade_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak of days without a confirmed trade in each currency's full history."""
    return staleness.find_idle_streaks(
        DeskInputs(spark, data_dir).days(),
        F.count_if("is_trading_day").alias("trading_days"),
    )


def stale_positions_business_days(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Find positions idle for five or more trading days within the lookback window, with their open exposure."""
    trading_days = DeskInputs(spark, data_dir).positions().filter("is_trading_day")
    latest_position = F.max_by("closing_position_usd", "snapshot_date").alias(
        "position_usd"
    )
    return staleness.find_stale_streaks(trading_days, as_of, latest_position)


def stale_streak_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stale streak in the official snapshot by cause: no trading, late trades or missed trades."""
    desk = DeskInputs(spark, data_dir)
    return staleness.explain_streaks(desk.snapshot, desk.trades)


def stale_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stale-position check, returning the currencies it would have flagged on each past day."""
    return staleness.backtest_stale_rule(DeskInputs(spark, data_dir).snapshot)


def percentile_limits(
    spark: SparkSession, data_dir: str, learn_before: date = LIMITS_TRAINING_CUTOFF
) -> DataFrame:
    """Compute each currency's limits from its historical 5th and 95th percentiles, and report subsequent breaches."""
    return dynamic_limits.compute_percentile_limits(
        DeskInputs(spark, data_dir).snapshot, learn_before
    )


def volatility_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily limits at three standard deviations from the mean of the last twenty closing positions."""
    return dynamic_limits.compute_volatility_limits(
        DeskInputs(spark, data_dir).snapshot
    )


def adaptive_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily limits that track each currency's level and spread and are robust to outliers."""
    return dynamic_limits.compute_robust_smoothing_limits(
        DeskInputs(spark, data_dir).snapshot
    )


def learned_position_bands(
    spark: SparkSession, data_dir: str, learn_before: date = LIMITS_TRAINING_CUTOFF
) -> DataFrame:
    """Return a 90% prediction interval for each close from ``learn_before`` on, trained on earlier position changes."""
    return dynamic_limits.predict_closing_bands(
        DeskInputs(spark, data_dir).snapshot, learn_before
    )
