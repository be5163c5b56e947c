"""Check positions against the desk's limits and report the underlying trades and counterparties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.money import (
    exceeds_limits,
    excess_over_limit,
    signed_usd,
    total,
)
from squarebook.operators.daily_series import DAY_KEY, with_state_runs
from squarebook.operators.ranking import top_n_per_key
from squarebook.operators.reconciliation import divergence
from squarebook.operators.staleness import find_idle_streaks
from squarebook.policy import BUY, CONTEXT_TRADES, DESK_LIMITS, SELL, Limits
from squarebook.tuning import repartition_without_coalescing

CONTEXT_FIELDS = ["trade_ref", "trade_date", "side", "usd_equivalent"]


def find_limit_breaches(
    positions: DataFrame, limits: Limits = DESK_LIMITS, *extra_cols: str
) -> DataFrame:
    """Return positions that close beyond a limit, with the signed excess in ``breach_amount`` and ``extra_cols``."""
    closing = F.col("closing_position_usd")
    return positions.filter(exceeds_limits(closing, limits)).select(
        *DAY_KEY,
        "closing_position_usd",
        excess_over_limit(closing, limits).alias("breach_amount"),
        *extra_cols
    )


def with_recent_trades(
    daily_df: DataFrame, trades: DataFrame, count: int = CONTEXT_TRADES
) -> DataFrame:
    """Add ``recent_trades``: the currency's latest ``count`` trades as of each snapshot date, newest first.

    Joining each day to all earlier trades would be quadratic. Only the latest ``count`` trades per date can qualify,
    so they are collected into rolling lists, unioned with the daily rows and forward-filled.
    """
    valid_trades = trades.filter(
        F.col("trade_date").isNotNull() & F.col("currency").isNotNull()
    )
    newest_first = [F.desc_nulls_last("ingested_at"), F.desc_nulls_last("trade_ref")]
    candidates = top_n_per_key(
        valid_trades, ["currency", "trade_date"], newest_first, count, "_place"
    )
    trailing_window = (
        Window.partitionBy("currency")
        .orderBy("trade_date", F.desc("_place"))
        .rowsBetween(1 - count, 0)
    )
    trade_lists = (
        # Shuffle trades as flat columns, with their rank within the date instead of the ingestion timestamp.
        repartition_without_coalescing(
            candidates.select("currency", "_place", *CONTEXT_FIELDS), "currency"
        )
        .withColumn(
            "_recent", F.collect_list(F.struct(*CONTEXT_FIELDS)).over(trailing_window)
        )
        .filter(F.col("_place") == 1)
        .select(
            F.col("trade_date").alias("snapshot_date"), "currency", "_place", "_recent"
        )
    )
    fill_window = Window.partitionBy("currency").orderBy(
        "snapshot_date", F.asc_nulls_last("_place")
    )
    latest_trades = F.last("_recent", ignorenulls=True).over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_df.unionByName(trade_lists, allowMissingColumns=True)
        .withColumn("recent_trades", F.coalesce(F.reverse(latest_trades), F.array()))
        .filter(F.col("_place").isNull())
        .select(*daily_df.columns, "recent_trades")
    )


def breach_context(
    positions: DataFrame, trades: DataFrame, limits: Limits = DESK_LIMITS
) -> DataFrame:
    """Return one row per breach and recent trade, ranked from 1. A breach without trades gets one row of rank 0."""
    breaches = with_recent_trades(find_limit_breaches(positions, limits), trades)
    exploded_df = breaches.select(
        "*", F.posexplode_outer("recent_trades").alias("place", "trade")
    )
    rank = F.coalesce(F.col("place") + 1, F.lit(0))
    return exploded_df.select(
        *DAY_KEY, rank.alias("trade_rank"), "breach_amount", "trade.*"
    )


def count_limit_days(positions: DataFrame, limits: Limits = DESK_LIMITS) -> DataFrame:
    """Return each currency's days beyond each limit, min and max closing positions, and days without trades."""
    closing = F.col("closing_position_usd")
    return positions.groupBy("currency").agg(
        F.count("*").alias("day_count"),
        F.count_if(closing > limits.long).alias("long_days"),
        F.count_if(closing < limits.short).alias("short_days"),
        F.max(closing).alias("max_closing_usd"),
        F.min(closing).alias("min_closing_usd"),
        F.count_if(F.col("confirmed_trade_count") == 0).alias("stale_days"),
    )


def rank_findings(
    positions: DataFrame, count: int = 5, limits: Limits = DESK_LIMITS
) -> DataFrame:
    """Return the top ``count`` currencies per metric: long and short breach days, idle days and longest idle streak."""
    finding_names = {
        "long_days": "days_above_long_limit",
        "short_days": "days_below_short_limit",
        "stale_days": "idle_days",
    }
    day_counts = count_limit_days(positions, limits).withColumnsRenamed(finding_names)
    longest_streaks = (
        find_idle_streaks(positions)
        .groupBy("currency")
        .agg(
            F.lit("longest_idle_streak").alias("finding"),
            F.max("streak_length").alias("days"),
        )
    )
    metrics = day_counts.unpivot(
        "currency", list(finding_names.values()), "finding", "days"
    ).unionByName(longest_streaks)
    ranked_df = top_n_per_key(
        metrics.filter("days > 0"),
        ["finding"],
        [F.desc("days"), F.asc("currency")],
        count,
        "finding_rank",
    )
    return ranked_df.select("finding", "finding_rank", "currency", "days")


def find_breach_episodes(
    positions: DataFrame, limits: Limits = DESK_LIMITS
) -> DataFrame:
    """Return runs of consecutive days on which a currency breached the same limit, with each run's peak breach."""
    excess = F.col("excess")
    daily_df = positions.select(
        *DAY_KEY,
        excess_over_limit(F.col("closing_position_usd"), limits).alias("excess")
    )
    breach_days = with_state_runs(
        daily_df, F.when(excess > 0, "long").when(excess < 0, "short")
    )
    peak_sort_key = F.struct(-F.abs(excess), "snapshot_date")
    return breach_days.groupBy("currency", F.col("run_start").alias("start_date")).agg(
        F.max("snapshot_date").alias("end_date"),
        F.max("state").alias("direction"),
        F.count("*").alias("day_count"),
        F.min_by(excess, peak_sort_key).alias("peak_breach_usd"),
        F.min_by("snapshot_date", peak_sort_key).alias("peak_date"),
        F.bool_or("is_last_day").alias("is_open"),
    )


def largest_counterparties(trades: DataFrame, count: int = 5) -> DataFrame:
    """Return each currency's top ``count`` counterparties by absolute net USD exposure in confirmed ``trades``."""
    valid_trades = trades.filter(
        F.col("currency").isNotNull() & F.col("side").isin(BUY, SELL)
    )
    # Compute the currency total as a separate grouping set, ranked first, so the trades are scanned only once.
    exposures = valid_trades.groupingSets(
        [["currency", "counterparty"], ["currency"]], "currency", "counterparty"
    ).agg(
        total(signed_usd()).alias("net_usd"),
        total("usd_equivalent").alias("gross_usd"),
        F.count("usd_equivalent").alias("trade_count"),
        F.grouping("counterparty").alias("is_total"),
    )
    order_cols = [
        F.desc("is_total"),
        F.abs("net_usd").desc(),
        F.asc_nulls_last("counterparty"),
    ]
    currency_net = F.max_by("net_usd", "is_total").over(Window.partitionBy("currency"))
    return (
        top_n_per_key(
            exposures.filter("trade_count > 0"), ["currency"], order_cols, count + 1
        )
        .select(
            "currency",
            (F.col("rank") - 1).alias("exposure_rank"),
            "counterparty",
            "net_usd",
            "gross_usd",
            "trade_count",
            currency_net.alias("currency_net_usd"),
        )
        .filter(F.col("exposure_rank") > 0)
    )


def daily_dashboard(positions: DataFrame, limits: Limits = DESK_LIMITS) -> DataFrame:
    """Return daily desk metrics: gross long and short exposure, breaches, reconciliation breaks and idle currencies."""
    closing = F.col("closing_position_usd")
    return positions.groupBy("snapshot_date").agg(
        F.count("*").alias("currency_count"),
        total(F.when(closing > 0, closing)).alias("long_usd"),
        total(F.when(closing < 0, closing)).alias("short_usd"),
        F.count_if(closing > limits.long).alias("long_breaches"),
        F.count_if(closing < limits.short).alias("short_breaches"),
        F.count_if(divergence() != 0).alias("break_count"),
        F.count_if(F.col("confirmed_trade_count") == 0).alias("idle_count"),
    )
