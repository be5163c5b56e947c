"""Daily net open positions under each calendar policy, and the model run that publishes them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators import holidays
from squarebook.operators.daily_series import DAY_KEY
from squarebook.operators.positions import (
    AMOUNT_COLUMNS,
    FLOW_COLUMNS,
    POSITION_COLUMNS,
    ClosedDayPolicy,
    carry_forward_one_step,
    compute_daily_positions,
    find_off_calendar_flows,
    with_seed_opening,
)
from squarebook.operators.restatement import describe_restatement
from squarebook.plans.merges import merge_lookback, merged_trades_table
from squarebook.plans.models import (
    build_models,
    check_unpublished,
    compute_control_totals,
)
from squarebook.plans.position_book import Restatement
from squarebook.plans.publishing import publish, publish_positions
from squarebook.plans.staging import stage_input
from squarebook.queries.desk import DeskInputs
from squarebook.queries.period import FIRST_DAY, LAST_WEEK_START, TODAY
from squarebook.session import new_run_folder


def staged_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast the official daily positions to their declared schema, quarantining rows that cannot be cast."""
    return stage_input(
        spark, data_dir, "daily_nop_snapshot", out_dir or new_run_folder(spark)
    )


def densified_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running position's inputs: zero-filled flows per calendar day and each currency's seed opening."""
    daily_flows = with_seed_opening(DeskInputs(spark, data_dir).days())
    return daily_flows.select(
        *DAY_KEY, "is_trading_day", "seed_opening_usd", *FLOW_COLUMNS
    )


def computed_nop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each currency's daily position: its first official opening position plus cumulative trading-day flows."""
    return publish_positions(
        DeskInputs(spark, data_dir).positions(), out_dir or new_run_folder(spark)
    )


def computed_nop_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily positions with every trade applied on its trade date, including weekends."""
    return (
        DeskInputs(spark, data_dir)
        .positions(ClosedDayPolicy.APPLY)
        .select(POSITION_COLUMNS)
    )


def computed_nop_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy position table, which carries the opening position forward by one day only."""
    return carry_forward_one_step(DeskInputs(spark, data_dir).days()).select(
        POSITION_COLUMNS
    )


def holiday_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = FIRST_DAY,
    last: date = TODAY,
) -> DataFrame:
    """Publish each currency's business calendar, built from the public holidays of its countries."""
    desk = DeskInputs(spark, data_dir)
    calendar = holidays.build_business_calendar(
        desk.table("currency_countries"), desk.table("public_holidays"), first, last
    )
    return publish("business_calendar", calendar, out_dir or new_run_folder(spark))


def holiday_aware_nop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily positions treating public holidays as non-trading days, with a count of ignored trades."""
    desk = DeskInputs(spark, data_dir)
    countries = desk.table("currency_countries")
    public_holidays = desk.table("public_holidays")
    calendar = holidays.mark_holidays_non_trading(
        desk.snapshot, countries, public_holidays
    )
    is_trading_day = F.col("is_trading_day")
    return compute_daily_positions(desk.trades, calendar).select(
        *DAY_KEY,
        is_trading_day.alias("is_business_day"),
        *AMOUNT_COLUMNS,
        F.when(is_trading_day, 0)
        .otherwise(F.col("confirmed_trade_count"))
        .alias("ignored_trade_count"),
    )


def off_calendar_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed flows excluded from positions because their date is a non-trading day or not in the calendar."""
    desk = DeskInputs(spark, data_dir)
    return find_off_calendar_flows(desk.trades, desk.snapshot)


def nop_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Store the positions as of ``since``, apply later trade versions, and report the earlier days that changed."""
    desk = DeskInputs(spark, data_dir)
    restated = Restatement(spark, out_dir or new_run_folder(spark), since).update(
        desk.dated_blotter, desk.snapshot
    )
    return describe_restatement(restated.filter(F.col("snapshot_date") < since.date()))


def nop_model_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Build and publish all ten models, and return each one's row count and control total.

    With ``incremental``, the confirmed trades are merged using a seven-day lookback instead of being rebuilt.
    """
    out_dir = out_dir or new_run_folder(spark)
    merged_trades = None
    blotter = stage_input(
        spark, data_dir, "trade_blotter", out_dir, keep=["ingested_on"]
    )
    snapshot = stage_input(spark, data_dir, "daily_nop_snapshot", out_dir)
    if incremental:
        table = merged_trades_table(spark, out_dir)
        merge_lookback(table, blotter)
        merged_trades = table.read()
    return compute_control_totals(
        build_models(
            blotter.drop("ingested_on"), snapshot, out_dir, merged_trades=merged_trades
        )
    )


def data_quality_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the fifteen data quality checks on the models and store the results. With ``strict``, raise if any fails."""
    desk = DeskInputs(spark, data_dir)
    report = check_unpublished(
        desk.blotter, desk.snapshot, out_dir or new_run_folder(spark)
    )
    if strict:
        report.raise_if_failed()
    return report.results
