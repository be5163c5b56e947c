"""Reconciliation breaks: mismatches between computed and official positions, or between consecutive daily balances."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.money import TOTAL, difference, total
from squarebook.operators.daily_series import DAY_KEY, date_window, with_state_runs
from squarebook.operators.positions import net_flow

# Break types for a closing balance mismatch against the snapshot, and for a discontinuity in computed balances.
CLOSING_BREAKS = (
    "opening_and_flows_break",
    "closing_and_flows_break",
    "opening_break",
    "closing_break",
)
CHAIN_BREAK = "integrity_chain_break"

# Maps reconciliation field names to position table columns.
_FIGURES = {
    "opening": "opening_position_usd",
    "net_buys": "net_buys_usd",
    "net_sells": "net_sells_usd",
    "closing": "closing_position_usd",
}


def divergence() -> Column:
    """Return the computed closing balance minus the official closing balance."""
    return difference("closing_position_usd", "snapshot_closing")


def break_type() -> Column:
    """Classify a break by which amounts differ from the snapshot. Nulls never count as mismatches."""
    mismatches = {
        name: F.col(computed_col) != F.col(f"snapshot_{name}")
        for name, computed_col in _FIGURES.items()
    }
    flow_break_type = (
        F.when(mismatches["opening"], "opening_and_flows_break")
        .when(mismatches["closing"], "closing_and_flows_break")
        .otherwise("flows_break")
    )
    balance_break_type = (
        F.when(mismatches["opening"], "opening_break")
        .when(mismatches["closing"], "closing_break")
        .otherwise("snapshot_unknown")
    )
    return F.when(
        mismatches["net_buys"] | mismatches["net_sells"], flow_break_type
    ).otherwise(balance_break_type)


def reconcile(positions_df: DataFrame, tolerance: Decimal | int = 0) -> DataFrame:
    """Return one row per mismatch of closing balance vs. snapshot, or of opening balance vs. previous closing.

    Differences up to ``tolerance`` are ignored. Both checks run in a single pass over ``positions_df``. Snapshot
    columns are null for the second kind of mismatch (chain breaks).
    """

    def build_break_struct(amount: Column, type_col: Column) -> Column:
        return F.struct(amount.alias("divergence_usd"), type_col.alias("break_type"))

    candidate_breaks = F.array(
        build_break_struct(divergence(), break_type()),
        build_break_struct(F.col("break_amount"), F.lit(CHAIN_BREAK)),
    )
    is_snapshot_break = F.col("break_type") != CHAIN_BREAK
    amount_cols = []
    for name, computed_col in _FIGURES.items():
        amount_cols.append(F.col(computed_col).alias(f"computed_{name}"))
        amount_cols.append(
            F.when(is_snapshot_break, F.col(f"snapshot_{name}")).alias(
                f"snapshot_{name}"
            )
        )
    return (
        _with_previous_day(positions_df)
        .select("*", F.inline(candidate_breaks))
        .filter(F.abs("divergence_usd") > tolerance)
        .select(*DAY_KEY, *amount_cols, "divergence_usd", "break_type")
    )


def summarise_breaks(breaks_df: DataFrame) -> DataFrame:
    """Return each break with a count of that break and all later ones for the same currency."""
    latest_first_window = Window.partitionBy("currency").orderBy(
        F.desc("snapshot_date"), F.desc("break_type")
    )
    return breaks_df.select(
        "currency",
        *_break_columns(),
        F.col("divergence_usd").alias("divergence_amount"),
        F.row_number().over(latest_first_window).cast("long").alias("days_affected"),
    )


def find_first_breaks(breaks_df: DataFrame) -> DataFrame:
    """Return the earliest break and the total break count for each currency."""
    first_break = F.min_by(
        F.struct(*_break_columns(), "divergence_usd"),
        F.struct("snapshot_date", "break_type"),
    )
    per_currency_df = breaks_df.groupBy("currency").agg(
        first_break.alias("first"), F.count("*").alias("break_count")
    )
    return per_currency_df.select("currency", "first.*", "break_count")


def count_break_types(positions_df: DataFrame) -> DataFrame:
    """Count days and sum absolute divergence by currency and break type, including days whose closings match."""
    return positions_df.groupBy("currency", break_type().alias("break_type")).agg(
        F.count("*").alias("day_count"),
        total(F.abs(divergence())).alias("abs_divergence_usd"),
    )


def find_divergence_episodes(positions_df: DataFrame) -> DataFrame:
    """Return runs of consecutive days on which a currency's closing balance differs from the snapshot."""
    divergence_runs_df = with_state_runs(positions_df, F.when(divergence() != 0, True))
    return divergence_runs_df.groupBy(
        "currency", F.col("run_start").alias("start_date")
    ).agg(
        F.max("snapshot_date").alias("end_date"),
        F.count("*").alias("days_affected"),
        F.min_by(divergence(), "snapshot_date").alias("first_divergence_usd"),
        F.max(F.abs(divergence())).alias("max_abs_divergence_usd"),
        F.bool_or("is_last_day").alias("is_open"),
    )


def find_chain_breaks(positions_df: DataFrame) -> DataFrame:
    """Return rows of any position table whose opening differs from the previous closing, even across date gaps."""
    return (
        _with_previous_day(positions_df)
        .filter(F.col("break_amount") != 0)
        .select(
            *DAY_KEY,
            "previous_date",
            "gap_days",
            "opening_position_usd",
            "previous_closing",
            "break_amount",
        )
    )


def find_overnight_breaks(positions_df: DataFrame) -> DataFrame:
    """Return the chain breaks between consecutive calendar days."""
    return (
        find_chain_breaks(positions_df)
        .filter(F.col("gap_days") == 1)
        .select(
            F.col("snapshot_date").alias("break_date"),
            "currency",
            F.col("opening_position_usd").alias("opening_today"),
            F.col("previous_closing").alias("closing_yesterday"),
            "break_amount",
        )
    )


def find_equation_breaks(positions_df: DataFrame) -> DataFrame:
    """Return rows that are incomplete, violate closing = opening + buys - sells, or have flows on a non-trading day."""
    has_flows = (F.col("net_buys_usd") != 0) | (F.col("net_sells_usd") != 0)
    finding = (
        F.when(F.col("difference_usd").isNull(), "incomplete")
        .when(F.col("difference_usd") != 0, "equation_break")
        .when(
            has_flows & ~F.col("is_trading_day").eqNullSafe(True), "flows_on_closed_day"
        )
    )
    return (
        positions_df.withColumn(
            "expected_closing", (F.col("opening_position_usd") + net_flow()).cast(TOTAL)
        )
        .withColumn(
            "difference_usd", difference("closing_position_usd", "expected_closing")
        )
        .select(
            *DAY_KEY,
            finding.alias("finding"),
            "expected_closing",
            "closing_position_usd",
            "difference_usd",
        )
        .filter(F.col("finding").isNotNull())
    )


def _with_previous_day(positions_df: DataFrame) -> DataFrame:
    lagged_df = positions_df.withColumns(
        {
            "previous_date": F.lag("snapshot_date").over(date_window()),
            "previous_closing": F.lag("closing_position_usd").over(date_window()),
        }
    )
    return lagged_df.withColumns(
        {
            "gap_days": F.datediff("snapshot_date", "previous_date"),
            "break_amount": difference("opening_position_usd", "previous_closing"),
        }
    )


def _break_columns() -> list[Column]:
    return [
        F.col("snapshot_date").alias("break_date"),
        F.col("computed_closing").alias("expected_position"),
        F.col("snapshot_closing").alias("actual_snapshot_position"),
    ]
