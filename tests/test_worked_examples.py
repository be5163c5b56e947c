"""Test report outputs against manually calculated expected values."""

from decimal import Decimal

from squarebook.queries import lateness, ledger, positions, risk, streams, trades
from tests.support.compare import values
from tests.support.rows import (
    at,
    day,
    deliver,
    make_ledger_event,
    message,
    on,
    make_trade,
)

REPORTED_SNAPSHOTS = [
    day("03-03", closing=2_000_000, confirmed_trade_count=None),
    day("03-04", closing=2_000_001),
    day("03-05", closing=-1_500_001),
    day("03-03", closing=None, currency="BBB"),
    day("03-04", closing=None, currency="BBB", confirmed_trade_count=1),
    day("03-05", closing=None, currency="BBB"),
]


def test_rounding_drift(spark, inputs):
    drifted_trades = [
        make_trade("T1", usd=100, rate=3.0, usd_equivalent="33.34"),
        make_trade("T2", side="SELL", usd_equivalent=98),
    ]
    other_trades = [
        make_trade("T3", usd_equivalent=100),
        make_trade("T4", usd=2**31, currency=None),
        make_trade("T5", status="pending"),
    ]
    deliver(inputs, trade_blotter=drifted_trades + other_trades)
    assert values(trades.usd_rounding_drift(spark, inputs)) == [
        (None, 1, 0, 0, 0, None, 1),
        ("AAA", 3, 3, 2, Decimal("-1.99"), 2, 0),
    ]


def test_lookback_sizing(spark, inputs):
    initially_undated_versions = [
        make_trade("T3", trade_date=None),
        make_trade("T3", "03-08 10:00"),
    ]
    versions = [
        make_trade("T1"),
        make_trade("T1"),
        make_trade("T1", "03-08 00:00", status=None),
        make_trade("T2", "03-02 23:59"),
    ]
    deliver(inputs, trade_blotter=versions + initially_undated_versions)
    assert values(lateness.lookback_sizing(spark, inputs)) == [
        (-1, 1, 0, 0.25),
        (0, 1, 0, 0.5),
        (5, 0, 2, 1.0),
    ]


def test_late_impact_by_day(spark, inputs):
    late_trades = [
        make_trade("T1", "03-07 00:00"),
        make_trade("T2", "03-09", 30, side="SELL"),
        make_trade("T3", "03-08", 5, side=None),
    ]
    deliver(
        inputs,
        trade_blotter=[
            *late_trades,
            make_trade("T4", "03-08", None),
            make_trade("in time", "03-06 23:59"),
        ],
    )
    assert values(lateness.late_impact_by_day(spark, inputs)) == [
        ("AAA", on("03-03"), 100, 30, 65, 4, 6)
    ]


def test_limit_days(spark, inputs):
    deliver(inputs, daily_nop_snapshot=REPORTED_SNAPSHOTS)
    expected = [
        ("AAA", 3, 1, 1, 2_000_001, -1_500_001, 2),
        ("BBB", 3, 0, 0, None, None, 2),
    ]
    assert values(risk.limit_days(spark, inputs)) == expected


def test_key_findings(spark, inputs):
    deliver(inputs, daily_nop_snapshot=REPORTED_SNAPSHOTS)
    assert values(risk.key_findings(spark, inputs)) == [
        ("days_above_long_limit", 1, "AAA", 1),
        ("days_below_short_limit", 1, "AAA", 1),
        ("idle_days", 1, "AAA", 2),
        ("idle_days", 2, "BBB", 2),
        ("longest_idle_streak", 1, "AAA", 2),
        ("longest_idle_streak", 2, "BBB", 1),
    ]


def test_message_schema_drift(spark, inputs):
    # The message bodies are synthetic, and the last two are deliberately invalid.
    first_message = message(
        1, '{"amount_usd": 1, "counterparty": null, "desk": {"currency": "x"}}'
    )
    other_messages = [
        message(2, '{"amount_usd": "1", "desk": {}}', "03-04"),
        message(3, '{"a": 1, "a": 1}'),
        message(4, "[1]"),
    ]
    deliver(inputs, trade_messages=[first_message, first_message, *other_messages])
    first_ts, last_ts = at("03-03 10:00"), at("03-04")
    assert values(ledger.message_schema_drift(spark, inputs)) == [
        ("amount_usd", "number", 1, first_ts, first_ts, True),
        ("amount_usd", "string", 1, last_ts, last_ts, False),
        ("counterparty", "null", 1, first_ts, first_ts, True),
        ("desk", "object", 2, first_ts, last_ts, False),
    ]


def test_densified_flows(spark, inputs):
    versions = [
        make_trade("T1"),
        make_trade("T2", usd=30, side="SELL"),
        make_trade("off the calendar", trade_date="03-04"),
    ]
    deliver(
        inputs,
        daily_nop_snapshot=[day("03-02", opening=5), day("03-03", opening=9)],
        trade_blotter=versions,
    )
    assert values(positions.densified_flows(spark, inputs)) == [
        (on("03-02"), "AAA", False, 5, 0, 0, 0),
        (on("03-03"), "AAA", True, None, 100, 30, 2),
    ]


def test_desk_daily_dashboard(spark, inputs):
    snapshots = [
        day("03-03", 2_000_000),
        day("03-03", -7, closing=-7, currency="BBB"),
        day("03-03", None, currency="CCC"),
    ]
    deliver(inputs, daily_nop_snapshot=snapshots, trade_blotter=[make_trade("T1")])
    assert values(risk.desk_daily_dashboard(spark, inputs)) == [
        (on("03-03"), 3, 2_000_100, -7, 1, 0, 1, 2)
    ]


def test_ingest_lag_by_window(spark, inputs):
    time_pairs = [("10:00", "09:59"), ("10:04:59", "10:03:58"), ("10:05", "10:05:01")]
    events = [
        make_ledger_event(seq, f"03-03 {publish_time}", event_ts=f"03-03 {event_time}")
        for seq, (publish_time, event_time) in enumerate(time_pairs)
    ]
    deliver(inputs, trades_ledger=events)
    assert values(streams.ingest_lag_sla_stream(spark, inputs)) == [
        (at("03-03 10:00"), 2, 1, 0, 61_000_000),
        (at("03-03 10:05"), 1, 0, 1, -1_000_000),
    ]


def test_trade_states(spark, inputs):
    reopened_events = [
        make_ledger_event(9),
        make_ledger_event(1, "03-04", -100, event_type="reversal"),
        make_ledger_event(2, "03-04", 5, event_type="amendment"),
    ]
    partial_reversal_events = [
        make_ledger_event(3, trade_id="T2"),
        make_ledger_event(
            4, usd=-60, trade_id="T2", event_type="reversal", currency="B"
        ),
    ]
    deliver(inputs, trades_ledger=reopened_events + partial_reversal_events)
    assert values(streams.trade_state_stream(spark, inputs)) == [
        ("T1", "AAA", "open", 5, 3, 1, at("03-04")),
        ("T2", "B", "reversed", 40, 2, 0, at("03-03 10:00")),
    ]


def test_intraday_percentile_limits_are_exact_positions_beyond_double_precision(
    spark, inputs
):
    large_amount = Decimal("1234567890123456.78")
    cent = Decimal("0.01")
    events = [
        make_ledger_event(0, usd=large_amount),
        *(make_ledger_event(seq, usd=cent) for seq in range(1, 201)),
        make_ledger_event(999, currency="BBB"),
    ]
    deliver(inputs, trades_ledger=events)
    assert values(ledger.intraday_percentile_limits(spark, inputs)) == [
        (
            "AAA",
            201,
            large_amount,
            large_amount + 2 * cent,
            large_amount + 198 * cent,
            large_amount + 2,
        ),
        ("BBB", 1, 100, 100, 100, 100),
    ]
