import json
from datetime import timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest

from squarebook.operators import alert_history, alerts
from squarebook.operators.positions import compute_daily_positions
from squarebook.operators.trades import get_confirmed_trades
from squarebook.plans.alerting import AlertManager
from squarebook.plans.outbox import webhook_sender
from squarebook.policy import CARRY_FORWARD_ALERT, LIMIT_ALERT, STALE_ALERT
from squarebook.queries.alerts import carry_forward_alerts
from squarebook.sources.schemas import ALERT_EVENTS, ALERT_STATE, BIGINT, TEXT, schema
from tests.support.compare import values
from tests.support.rows import (
    at,
    blotter,
    day,
    deliver,
    create_df,
    snapshot,
    make_trade,
)
from tests.support.stops import stopping_at

NOW = at("03-10 12:00")
COOLDOWN = timedelta(minutes=30)


def make_carry_forward_alerts(*currencies: str):
    rows = [
        day(date, opening=1, currency=currency)
        for currency in currencies
        for date in ("03-03", "03-04")
    ]
    return alerts.check_carry_forward(snapshot(*rows))


def create_alert_state_df(**last_triggered):
    rows = [
        {"currency": currency, "last_triggered_at": timestamp}
        for currency, timestamp in last_triggered.items()
    ]
    return create_df(
        ALERT_STATE, [{"alert_type": CARRY_FORWARD_ALERT, **row} for row in rows]
    )


def create_alert_events_df(*events: tuple):
    rows = [
        dict(zip(("currency", "triggered_at", "payload"), event)) for event in events
    ]
    return create_df(
        ALERT_EVENTS, [{"alert_type": CARRY_FORWARD_ALERT, **row} for row in rows]
    )


def test_run_writes_payloads_and_messages_for_all_three_checks(spark, folder):
    snapshot_df = snapshot(
        day("03-03", opening=2_000_000, closing="0.50"),
        *(day(f"03-{day_of_month:02d}") for day_of_month in range(4, 11)),
        day("03-10", opening=-1_600_000, currency="BBB"),
    )
    trades_df = get_confirmed_trades(
        blotter(make_trade("T1", usd="1234.5"), make_trade("T2", usd=None, side=None))
    )
    fired_df = AlertManager(spark, folder).run(
        compute_daily_positions(trades_df, snapshot_df), trades_df, snapshot_df, NOW
    )
    alerts_by_key = {(row.alert_type, row.currency): row for row in fired_df.collect()}

    assert {key: row.message.split("\n") for key, row in alerts_by_key.items()} == {
        (LIMIT_ALERT, "AAA"): [
            "*🚨 POSITION LIMIT BREACH — AAA*",
            "Date: 2025-03-10",
            "Current NOP: `2001234.50 USD`",
            "",
            "*Last 3 trades:*",
            "- `2025-03-03` — null `null` USD (ref `T2`)",
            "- `2025-03-03` — BUY `1234.50` USD (ref `T1`)",
        ],
        (LIMIT_ALERT, "BBB"): [
            "*🚨 POSITION LIMIT BREACH — BBB*",
            "Date: 2025-03-10",
            "Current NOP: `-1600000.00 USD`",
            "",
            "*No recent trades found.*",
        ],
        (CARRY_FORWARD_ALERT, "AAA"): [
            "*⚠️ CARRY-FORWARD BREAK — AAA*",
            "Date: 2025-03-04",
            "Opening today: `0.00`",
            "Closing yesterday: `0.50`",
            "Break amount: `-0.50`",
        ],
        (STALE_ALERT, "AAA"): [
            "*ℹ️ STALE POSITION — AAA*",
            "No confirmed trades for `7` consecutive business days.",
            "Streak: `2025-03-04` → `2025-03-10`",
            "The desk may be carrying a static open position.",
        ],
    }
    assert json.loads(alerts_by_key[LIMIT_ALERT, "AAA"].payload) == {
        "currency": "AAA",
        "snapshot_date": "2025-03-10",
        "current_position": 2001234.5,
        "breach_amount": 1234.5,
        "last_3_trades": [
            {
                "trade_ref": "T2",
                "trade_date": "2025-03-03",
                "side": None,
                "usd_equivalent": None,
            },
            {
                "trade_ref": "T1",
                "trade_date": "2025-03-03",
                "side": "BUY",
                "usd_equivalent": 1234.5,
            },
        ],
    }


def test_per_currency_limits_apply_without_suppressing_desk_limit_alerts(spark, folder):
    closings = {"usual": 3_000_000, "unusual": 0, "new": 3_000_000}
    positions_df = snapshot(
        *(
            day("03-10", closing=closing, currency=name)
            for name, closing in closings.items()
        )
    )
    limit_rows = [
        {"currency": name, "short_limit_usd": 10, "long_limit_usd": 4_000_000}
        for name in ("usual", "unusual")
    ]
    limits_df = create_df(
        schema(currency=TEXT, short_limit_usd=BIGINT, long_limit_usd=BIGINT), limit_rows
    )
    manager = AlertManager(spark, folder)
    trades_df = get_confirmed_trades(blotter())
    fired_df = manager.raise_alerts(
        alerts.check_dynamic_limits(positions_df, trades_df, NOW.date(), limits_df), NOW
    )
    assert values(
        alerts.DYNAMIC_LIMIT_FORMAT.figures(fired_df),
        "currency",
        "breach_amount",
        "long_limit_usd",
    ) == [
        ("new", 1_000_000, 2_000_000),
        ("unusual", -10, 4_000_000),
    ]
    assert (
        manager.raise_alerts(
            alerts.check_limits(positions_df, trades_df, NOW.date()), NOW
        ).count()
        == 2
    )


def test_alert_fires_again_exactly_when_cooldown_expires(spark, folder):
    state_df = create_alert_state_df(
        due=NOW - COOLDOWN, cooling=NOW - COOLDOWN + timedelta(microseconds=1)
    )
    candidates_df = make_carry_forward_alerts("due", "cooling", "new")

    def raise_alerts_at(now):
        return values(
            AlertManager(spark, folder, earlier_state=state_df).raise_alerts(
                candidates_df, now
            ),
            "currency",
        )

    assert raise_alerts_at(NOW) == ["due", "new"]
    assert raise_alerts_at(NOW) == []
    assert raise_alerts_at(NOW + COOLDOWN) == ["cooling", "due", "new"]
    assert AlertManager(spark, folder).current_log().count() == 5


def test_first_run_requires_no_existing_log_or_state(spark, inputs, folder):
    deliver(inputs, daily_nop_snapshot=[day("03-03"), day("03-04", opening=1)])
    assert values(carry_forward_alerts(spark, inputs, folder), "break_amount") == [1]
    assert carry_forward_alerts(spark, inputs, folder).isEmpty()


def test_log_preserves_history_without_duplicate_keys(spark, folder):
    log_df = create_alert_events_df(
        ("AAA", NOW, "logged before a stop"), ("BBB", NOW - COOLDOWN, None)
    )
    AlertManager(spark, folder, earlier_log=log_df).raise_alerts(
        make_carry_forward_alerts("AAA", "BBB"), NOW
    )
    logged = values(
        AlertManager(spark, folder).current_log(), "currency", "triggered_at"
    )
    assert logged == [("AAA", NOW), ("BBB", NOW - COOLDOWN), ("BBB", NOW)]


@pytest.mark.parametrize("table", ["alert_outbox", "alert_events", "alert_state"])
def test_restart_after_crash_records_alert_exactly_once(spark, folder, table):
    with stopping_at(table):
        AlertManager(spark, folder).raise_alerts(make_carry_forward_alerts("AAA"), NOW)

    manager = AlertManager(spark, folder)
    manager.raise_alerts(make_carry_forward_alerts("AAA"), NOW + timedelta(minutes=1))
    (triggered_at,) = values(manager.outbox.read(), "triggered_at")
    assert (
        values(manager.current_log(), "triggered_at")
        == values(manager.current_state(), "last_triggered_at")
        == [triggered_at]
    )


def test_recovery_repairs_missing_and_stale_state(spark, folder):
    log_df = create_alert_events_df(("behind", NOW), ("missing", NOW), ("ahead", NOW))
    state_df = create_alert_state_df(
        behind=NOW - COOLDOWN, ahead=NOW + COOLDOWN, silent=NOW
    )
    manager = AlertManager(spark, folder, log_df, state_df)
    assert values(manager.recover_state(), "finding") == [
        "ahead",
        "behind",
        "missing_state",
        "no_events",
    ]
    assert values(manager.recover_state(), "finding") == [
        "ahead",
        "in_step",
        "in_step",
        "no_events",
    ]


def test_suppressed_alerts_do_not_restart_the_cooldown():
    log_df = create_alert_events_df(
        *(("AAA", NOW + timedelta(minutes=minutes)) for minutes in (0, 20, 30, 59.999))
    )
    assert values(
        alert_history.find_cooldown_violations(log_df), "blocked_by", "seconds_since"
    ) == [
        (NOW, 1200),
        (NOW + COOLDOWN, 1799),
    ]


def test_log_summary_parses_only_unquoted_top_level_numbers():
    payloads = [
        '{"break_amount": -7.125}',
        '{"break_amount": "99"}',
        '{"x": {"break_amount": 99}}',
        "{",
        None,
    ]
    log_df = create_alert_events_df(
        *(
            ("AAA", NOW + timedelta(days=offset), payload)
            for offset, payload in enumerate(payloads)
        )
    )
    assert values(
        alert_history.summarise_log(log_df), "worst_value", "without_measure"
    ) == [(Decimal("7.13"), 4)]


def test_webhook_sender_posts_message_as_json():
    with patch("urllib.request.urlopen") as urlopen:
        # The URL is a placeholder; urlopen is mocked, so no request is sent.
        webhook_sender("https://chat.example/hook")("🚨 text")
    request = urlopen.call_args.args[0]
    assert (request.get_method(), json.loads(request.data)) == (
        "POST",
        {"text": "🚨 text"},
    )
