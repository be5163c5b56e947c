"""Tests for the alert outbox, using synthetic trades and messages and a fake sender that only writes files."""

import uuid
from pathlib import Path

from squarebook.plans.outbox import Outbox
from squarebook.policy import BACKLOG_ALERT, LIMIT_ALERT, LIVE_LIMIT_ALERT
from squarebook.queries.alerts import alert_dispatch
from squarebook.queries.catalogue import build_sql
from squarebook.queries.period import NOW
from squarebook.sources import schemas
from tests.support.compare import assert_matches_sql, create_duckdb_connection, values
from tests.support.rows import (
    at,
    body,
    day,
    deliver,
    make_ledger_event,
    create_df,
    message,
    make_trade,
)
from tests.support.stops import stopping_at

EXPECTED_NOTIFICATIONS = [
    (LIVE_LIMIT_ALERT, "AAA", NOW, 7, False),
    (LIMIT_ALERT, "AAA", NOW, 100, False),
    (BACKLOG_ALERT, None, at("03-03 10:05"), 60, False),
    (BACKLOG_ALERT, None, at("03-03 10:20"), 120, False),
]


def write_alert_triggering_inputs(input_dir: str) -> None:
    deliver(
        input_dir,
        daily_nop_snapshot=[day("06-30", opening=2_000_000)],
        trade_blotter=[make_trade("T1", trade_date="06-30")],
        trades_ledger=[make_ledger_event(1, NOW, 2_000_007)],
        trade_messages=[
            message(1, body(), "03-03 10:03:59.5", acked_at="03-03 10:11"),
            message(2, body(), "03-03 10:18", acked_at="03-03 10:21"),
        ],
    )


def test_sample_notifications_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    notifications_df = alert_dispatch(spark, str(data_dir)).drop("message", "delivered")
    assert_matches_sql(
        notifications_df,
        create_duckdb_connection(data_dir),
        build_sql("notice_figures"),
    )


def test_dispatch_enqueues_alerts_once_after_crash_and_applies_late_data(
    spark, inputs, folder
):
    write_alert_triggering_inputs(inputs)
    with stopping_at("alert_outbox", committed=True):
        alert_dispatch(spark, inputs, folder)
    assert (
        values(alert_dispatch(spark, inputs, folder).drop("message"))
        == EXPECTED_NOTIFICATIONS
    )

    deliver(inputs, trades_ledger=[make_ledger_event(2, "06-30 22:50", 2_000_001)])
    notifications_df = alert_dispatch(spark, inputs, folder)
    assert values(notifications_df.drop("message")) == [
        (LIVE_LIMIT_ALERT, "AAA", at("06-30 22:50"), 1, False),
        *EXPECTED_NOTIFICATIONS[1:],
    ]
    assert all(
        part in values(notifications_df)[0][4]
        for part in ("AAA", "2025-06-30 22:50:00", "`1.00 USD`")
    )


def test_live_limit_and_backlog_notifications_share_one_commit(spark, inputs, folder):
    write_alert_triggering_inputs(inputs)
    alert_dispatch(spark, inputs, folder)
    outbox = Outbox(spark, folder)
    alert_types_per_commit = [
        set(values(outbox.read_commits([commit]), "alert_type"))
        for commit in outbox.commits()
    ]
    assert alert_types_per_commit == [{LIMIT_ALERT}, {LIVE_LIMIT_ALERT, BACKLOG_ALERT}]


def test_mirror_writes_only_changes_and_preserves_sent_notifications_and_other_types(
    spark, folder
):
    def create_notifications_df(alert_type: str, messages_by_currency: dict):
        common_fields = {"triggered_at": NOW, "alert_type": alert_type}
        return create_df(
            schemas.NOTICES,
            [
                {**common_fields, "currency": currency, "message": text}
                for currency, text in messages_by_currency.items()
            ],
        )

    outbox = Outbox(spark, folder)
    outbox.mirror(
        LIVE_LIMIT_ALERT,
        create_notifications_df(LIVE_LIMIT_ALERT, {"A": "sent", "B": "sent too"}),
    )
    outbox.deliver(len)
    outbox.post(create_notifications_df(LIMIT_ALERT, {"A": "other type"}))
    outbox.mirror(
        LIVE_LIMIT_ALERT,
        create_notifications_df(
            LIVE_LIMIT_ALERT, {None: "same", "C": "old", "D": "withdrawn"}
        ),
    )
    outbox.mirror(
        LIVE_LIMIT_ALERT,
        create_notifications_df(
            LIVE_LIMIT_ALERT, {None: "same", "A": "late", "C": "reworded", "E": "new"}
        ),
    )
    assert set(values(outbox.read_commits([outbox.last()]), "message")) == {
        "reworded",
        "new",
        None,
    }
    assert values(outbox.waiting(), "message") == [
        "new",
        "other type",
        "reworded",
        "same",
    ]

    outbox.mirror(LIVE_LIMIT_ALERT, create_notifications_df(LIVE_LIMIT_ALERT, {}))
    assert values(outbox.notices(), "message") == ["other type", "sent", "sent too"]


def test_duplicate_rows_and_null_keys_do_not_affect_notifications(
    spark, inputs, folder
):
    write_alert_triggering_inputs(inputs)
    deliver(
        inputs,
        daily_nop_snapshot=[
            day("06-30", opening=2_000_000),
            day("06-30", currency=None),
        ],
        trade_blotter=[
            make_trade("T1", trade_date="06-30"),
            make_trade(None, trade_date=None),
            make_trade("T2", currency=None),
        ],
        trade_messages=[message(2, body(), "03-03 10:18", acked_at="03-03 10:21")],
    )
    assert (
        values(alert_dispatch(spark, inputs, folder).drop("message"))
        == EXPECTED_NOTIFICATIONS
    )


def test_failed_notification_stays_pending_and_retry_sends_no_duplicates(
    spark, inputs, folder, tmp_path
):
    sent_dir = tmp_path / "sent"
    sent_dir.mkdir()

    def send(text: str) -> None:
        Path(sent_dir, uuid.uuid4().hex).write_text(text, encoding="utf-8")

    def send_with_live_alert_failure(text: str) -> None:
        if "LIVE" in text:
            raise OSError("chat is down")
        send(text)

    write_alert_triggering_inputs(inputs)
    assert values(
        alert_dispatch(spark, inputs, folder, send=send_with_live_alert_failure),
        "delivered",
    ) == [False, True, True, True]
    outbox = Outbox(spark, folder)
    assert values(outbox.waiting(), "alert_type", "error") == [
        (LIVE_LIMIT_ALERT, "OSError: chat is down")
    ]
    assert outbox.deliver(send_with_live_alert_failure) == 1
    assert (
        values(alert_dispatch(spark, inputs, folder, send=send), "delivered")
        == [True] * 4
    )
    assert sorted(
        file.read_text(encoding="utf-8") for file in sent_dir.iterdir()
    ) == values(outbox.read(), "message")
