"""Cross-query invariants: results computed in different ways must reconcile."""

import pytest
from pyspark.sql import DataFrame

from squarebook.operators.alert_history import find_cooldown_violations
from squarebook.queries import lateness, ledger, positions, risk, streams, trades
from squarebook.queries.desk import DeskInputs
from tests.support.awkward import EdgeCaseGenerator
from tests.support.compare import values
from tests.support.rows import deliver


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("awkward")
    deliver(input_dir, **EdgeCaseGenerator(seed=5).tables())
    return str(input_dir)


def total(df: DataFrame, expression: str):
    return df.selectExpr(f"sum({expression})").first()[0]


def test_position_and_off_calendar_buys_sum_to_confirmed_buys(spark, data_dir):
    position_buys = total(positions.computed_nop(spark, data_dir), "net_buys_usd")
    off_calendar_buys = total(positions.off_calendar_flows(spark, data_dir), "buys_usd")
    assert position_buys + off_calendar_buys == total(
        trades.daily_trade_flows(spark, data_dir), "net_buys_usd"
    )


def test_confirmed_trade_counts_match_across_queries(spark, data_dir):
    confirmed_count = trades.confirmed_trades(spark, data_dir).count()
    changes_df = trades.confirmed_trades_retracting_merge(spark, data_dir)
    drift_count = trades.incremental_drift_audit(spark, data_dir).count()
    assert (
        total(trades.ingestion_row_counts(spark, data_dir), "confirmed_rows")
        == confirmed_count
    )
    assert (
        total(changes_df, "int(action = 'insert') - int(action = 'delete')")
        == confirmed_count
    )
    assert (
        trades.confirmed_trades_incremental(spark, data_dir).count() - drift_count
        == confirmed_count
    )


def test_delta_entries_sum_to_confirmed_flows(spark, data_dir):
    delta_totals_df = (
        streams.blotter_delta_stream(spark, data_dir)
        .groupBy("trade_date", "currency")
        .sum("amount_usd")
    )
    flows_df = trades.daily_trade_flows(spark, data_dir).selectExpr(
        "trade_date",
        "currency",
        "coalesce(net_buys_usd, 0) - coalesce(net_sells_usd, 0)",
    )
    assert [row for row in values(delta_totals_df) if row[2]] == [
        row for row in values(flows_df.dropna()) if row[2]
    ]


def test_point_in_time_final_closings_match_computed_positions(spark, data_dir):
    final_closings = values(
        lateness.nop_as_known_daily(spark, data_dir),
        "snapshot_date",
        "currency",
        "final_closing",
    )
    assert final_closings == values(
        positions.computed_nop(spark, data_dir),
        "snapshot_date",
        "currency",
        "closing_position_usd",
    )


def test_streaks_cover_every_idle_day(spark, data_dir):
    streak_days = total(risk.zero_trade_streaks(spark, data_dir), "streak_length")
    assert streak_days == total(
        risk.desk_daily_dashboard(spark, data_dir), "idle_count"
    )


def test_last_intraday_closing_matches_live_position(spark, data_dir):
    daily_closings = values(
        ledger.intraday_position_range(spark, data_dir),
        "currency",
        "publish_date",
        "closing_usd",
    )
    live_positions = values(
        streams.live_position_stream(spark, data_dir), "currency", "position_usd"
    )
    assert {currency: closing for currency, _, closing in daily_closings} == dict(
        live_positions
    )


def test_alert_log_passes_cooldown_audit_after_removing_violations(spark, data_dir):
    alerts_df = DeskInputs(spark, data_dir).table("alert_events")
    cleaned_df = alerts_df.join(
        find_cooldown_violations(alerts_df),
        ["alert_type", "currency", "triggered_at"],
        "left_anti",
    )
    assert (
        cleaned_df.count() < alerts_df.count()
        and find_cooldown_violations(cleaned_df).isEmpty()
    )
