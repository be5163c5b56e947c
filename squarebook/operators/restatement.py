"""Incremental restatement of daily positions for new trade versions, without rescanning all trades.

Each new version reverses the previous version's flows and applies its own. Balances are then recomputed from the
corrected flows to identify the days that changed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.money import difference, usd_for_side, zero_if_null, total
from squarebook.operators.daily_series import DAY_KEY, join_by_day
from squarebook.operators.positions import AMOUNT_COLUMNS, FLOW_COLUMNS, carry_forward
from squarebook.operators.trades import is_confirmed
from squarebook.policy import BUY, SELL

_BOOKING_FIELDS = ("trade_date", "currency", "side", "status", "usd_equivalent")


def select_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming versions that are new or supersede the existing version, which is added as ``_replaced``.

    Both inputs must be staged and have one row per trade.
    """
    replaced_df = existing_df.select(
        "trade_ref", F.struct(*_BOOKING_FIELDS, "ingested_at").alias("_replaced")
    )
    is_newer = F.col("_replaced").isNull() | (
        F.col("_replaced.ingested_at") < F.col("ingested_at")
    )
    return incoming_df.join(replaced_df, "trade_ref", "left").filter(is_newer)


def with_previous_version(versions_df: DataFrame, step_col: str) -> DataFrame:
    """Add the previous version as ``_replaced``. Assumes few steps and at most one version per trade per step."""
    previous_version = F.lag(F.struct(*_BOOKING_FIELDS)).over(
        Window.partitionBy("trade_ref").orderBy(step_col)
    )
    return versions_df.withColumn("_replaced", previous_version)


def compute_flow_deltas(versions_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the flow deltas between each version and its ``_replaced`` version by date, currency and ``extra_keys``."""

    def build_weighted_booking(prefix: str, weight: int) -> Column:
        return F.struct(
            *(F.col(prefix + name).alias(name) for name in _BOOKING_FIELDS),
            F.lit(weight).alias("weight"),
        )

    return (
        versions_df.select(
            *extra_keys,
            F.inline(
                F.array(
                    build_weighted_booking("", 1),
                    build_weighted_booking("_replaced.", -1),
                )
            ),
        )
        .filter(is_confirmed())
        .groupBy(F.col("trade_date").alias("snapshot_date"), "currency", *extra_keys)
        .agg(
            total(usd_for_side(BUY) * F.col("weight")).alias("net_buys_usd_change"),
            total(usd_for_side(SELL) * F.col("weight")).alias("net_sells_usd_change"),
            F.sum("weight").alias("confirmed_trade_count_change"),
        )
    )


def restate_positions(positions_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Apply :func:`compute_flow_deltas` output and return the changed positions, with old values in ``_before``."""
    position_values = F.struct(*AMOUNT_COLUMNS, "confirmed_trade_count")
    adjusted_df = (
        join_by_day(positions_df, deltas_df)
        .withColumn("_before", position_values)
        .withColumns(
            {
                name: F.col(name) + zero_if_null(f"{name}_change")
                for name in FLOW_COLUMNS
            }
        )
    )
    return (
        carry_forward(adjusted_df)
        .filter(position_values != F.col("_before"))
        .select(*positions_df.columns, "_before")
    )


def describe_restatement(restated_df: DataFrame) -> DataFrame:
    """Report the changes to buys, sells and closing balances in the output of :func:`restate_positions`."""
    return restated_df.select(
        *DAY_KEY,
        difference("net_buys_usd", "_before.net_buys_usd").alias("buys_change_usd"),
        difference("net_sells_usd", "_before.net_sells_usd").alias("sells_change_usd"),
        F.col("_before.closing_position_usd").alias("old_closing"),
        F.col("closing_position_usd").alias("new_closing"),
    ).filter(
        "buys_change_usd != 0 OR sells_change_usd != 0 OR old_closing IS DISTINCT FROM new_closing"
    )
