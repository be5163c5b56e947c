"""Daily net open positions, calculated from each currency's first official opening balance and its confirmed trades.

The official snapshot defines the calendar. Its amounts are retained as ``snapshot_*`` columns to avoid a second
join during reconciliation.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squarebook.functions.money import TOTAL, zero_if_null
from squarebook.operators.daily_series import (
    DAY_KEY,
    date_window,
    join_by_day,
    cumulative_date_window,
)
from squarebook.operators.trades import aggregate_daily_flows

FLOW_COLUMNS = ["net_buys_usd", "net_sells_usd", "confirmed_trade_count"]
AMOUNT_COLUMNS = [
    "opening_position_usd",
    "net_buys_usd",
    "net_sells_usd",
    "closing_position_usd",
]
POSITION_COLUMNS = [*DAY_KEY, *AMOUNT_COLUMNS, "confirmed_trade_count"]


class ClosedDayPolicy(Enum):
    """Policy for handling trades dated on a non-trading day."""

    IGNORE = "ignore"  # Exclude them from positions and report zero flows for the day
    APPLY = "apply"  # Apply them as on a trading day
    ROLL = "roll"  # Leave the day's closing balance unchanged and add them to the next opening balance


def select_official_figures(snapshot_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the snapshot amounts, aliased to avoid collisions with computed columns, plus any ``extra_cols``."""
    return snapshot_df.select(
        *DAY_KEY,
        F.col("is_trading_day").eqNullSafe(True).alias("is_trading_day"),
        F.col("opening_position_usd").alias("snapshot_opening"),
        F.col("net_buys_usd").alias("snapshot_net_buys"),
        F.col("net_sells_usd").alias("snapshot_net_sells"),
        F.col("closing_position_usd").alias("snapshot_closing"),
        *extra_cols,
    )


def with_official_figures(positions_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Join the snapshot amounts to ``positions_df`` if they are missing, as they are in the published table."""
    return (
        positions_df
        if "snapshot_closing" in positions_df.columns
        else join_by_day(positions_df, select_official_figures(snapshot_df))
    )


def join_to_calendar(flows_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Every snapshot row with that day's flows, 0 where there are none. Flows off the calendar are left out."""
    daily_df = join_by_day(
        select_official_figures(snapshot_df),
        flows_df.withColumnRenamed("trade_date", "snapshot_date"),
    )
    return daily_df.withColumns({name: zero_if_null(name) for name in FLOW_COLUMNS})


def first_opening(within: Sequence[str] = ()) -> Column:
    """Return the official opening balance on the currency's earliest date, which seeds its running balance."""
    return F.first("snapshot_opening").over(cumulative_date_window(within=within))


def net_flow() -> Column:
    """Return daily buys minus sells."""
    return F.col("net_buys_usd") - F.col("net_sells_usd")


def carry_forward(
    daily_df: DataFrame,
    closed_day_policy: ClosedDayPolicy = ClosedDayPolicy.IGNORE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add opening and closing balances to daily flows. A null first opening makes all the currency's balances null.

    Carrying each closing balance into the next day is equivalent to a running sum, so one window is enough.
    Balances are computed separately for each group of the ``within`` columns.
    """
    is_trading_day = F.col("is_trading_day")
    if closed_day_policy is ClosedDayPolicy.IGNORE:
        flow_cols = ("net_buys_usd", "net_sells_usd")
        daily_df = daily_df.withColumns(
            {
                name: F.when(is_trading_day, F.col(name)).otherwise(0)
                for name in flow_cols
            }
        )
    daily_df = daily_df.withColumn(
        "_after_flows",
        first_opening(within)
        + F.sum(net_flow()).over(cumulative_date_window(within=within)),
    )
    closing = F.col("_after_flows")
    opening = closing - net_flow()
    if closed_day_policy is ClosedDayPolicy.ROLL:
        closing = F.when(is_trading_day, closing).otherwise(opening)
    balances = {
        "opening_position_usd": opening.cast(TOTAL),
        "closing_position_usd": closing.cast(TOTAL),
    }
    return daily_df.withColumns(balances).drop("_after_flows")


def compute_daily_positions(
    trades_df: DataFrame,
    snapshot_df: DataFrame,
    closed_day_policy: ClosedDayPolicy = ClosedDayPolicy.IGNORE,
) -> DataFrame:
    """Compute one position per snapshot row from confirmed trades, retaining the official amounts."""
    return carry_forward(
        join_to_calendar(aggregate_daily_flows(trades_df), snapshot_df),
        closed_day_policy,
    )


def with_seed_opening(daily_df: DataFrame) -> DataFrame:
    """Add ``seed_opening_usd``: the official opening balance on each currency's first day, otherwise null."""
    is_first_day = F.row_number().over(date_window()) == 1
    return daily_df.withColumn(
        "seed_opening_usd", F.when(is_first_day, F.col("snapshot_opening"))
    )


def carry_forward_one_step(daily_df: DataFrame) -> DataFrame:
    """Carry the seed balance forward to the second day only. This legacy logic is kept for migration checks."""
    seed = F.col("seed_opening_usd")
    opening = F.col("opening_position_usd")
    closing = F.when(F.col("is_trading_day"), opening + net_flow()).otherwise(opening)
    return (
        with_seed_opening(daily_df)
        .withColumn(
            "opening_position_usd",
            F.coalesce(seed, F.lag(seed + net_flow()).over(date_window())).cast(TOTAL),
        )
        .withColumn("closing_position_usd", closing.cast(TOTAL))
        .drop("seed_opening_usd")
    )


def find_off_calendar_flows(trades_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Return the daily flows of confirmed trades that are excluded from positions, with the exclusion reason."""
    calendar_df = select_official_figures(snapshot_df).select(
        F.col("snapshot_date").alias("trade_date"), "currency", "is_trading_day"
    )
    currencies_df = snapshot_df.select(
        "currency", F.lit(True).alias("is_known")
    ).distinct()
    reason = (
        F.when(F.col("trade_date").isNull() | F.col("currency").isNull(), "missing_key")
        .when(F.col("is_known").isNull(), "unknown_currency")
        .when(F.col("is_trading_day").isNull(), "date_not_in_calendar")
        .when(~F.col("is_trading_day"), "non_trading_day")
    )
    return (
        aggregate_daily_flows(trades_df)
        .join(calendar_df, ["trade_date", "currency"], "left")
        .filter(~F.col("is_trading_day").eqNullSafe(True))
        .join(currencies_df, "currency", "left")
        .select(
            "trade_date",
            "currency",
            reason.alias("reason"),
            F.col("confirmed_trade_count").alias("trade_count"),
            zero_if_null("net_buys_usd").alias("buys_usd"),
            zero_if_null("net_sells_usd").alias("sells_usd"),
        )
    )
