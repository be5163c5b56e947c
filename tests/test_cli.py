import pytest

from squarebook.cli import FAILED, OK, WEBHOOK_VARIABLE, main
from squarebook.plans.alerting import AlertManager
from squarebook.plans.golden_record import GoldenRecord
from squarebook.policy import LIMIT_ALERT
from squarebook.queries.catalogue import all_queries
from squarebook.streaming.limit_watch import LimitMonitor
from tests.support.compare import values
from tests.support.rows import (
    BLOTTER_HEADER,
    SNAPSHOT_HEADER,
    at,
    blotter,
    body,
    day,
    deliver,
    make_ledger_event,
    message,
    on,
    make_trade,
    make_trade_line,
)


@pytest.fixture(autouse=True)
def commands_use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("squarebook.cli.build_session", lambda: spark)


@pytest.mark.parametrize("kind", [[], ["--merge"]])
def test_close_from_csv_exports_triggers_limit_alert(
    spark, tmp_path, folder, capsys, kind
):
    blotter_path = tmp_path / "trades.csv"
    snapshot_path = tmp_path / "days.csv"
    blotter_path.write_text(
        "\n".join(
            [
                BLOTTER_HEADER,
                make_trade_line(),
                make_trade_line(trade_ref="T2", status="void"),
            ]
        )
    )
    snapshot_path.write_text(
        f"{SNAPSHOT_HEADER}\n2025-03-03,AAA,true,2000000,0,0,2000000,0"
    )

    assert (
        main(
            [
                "close",
                "--files",
                str(blotter_path),
                str(snapshot_path),
                "--out",
                folder,
                "--strict",
                *kind,
            ]
        )
        == FAILED
    )
    assert main(["alerts", "--out", folder, "--now", "2025-03-03T19:00+01:00"]) == OK
    assert values(AlertManager(spark, folder).current_state()) == [
        (LIMIT_ALERT, "AAA", at("03-03 18:00"))
    ]
    assert "Current NOP: `2000100.00 USD`" in capsys.readouterr().out


def test_monitor_includes_overnight_trades_after_next_day_restart(
    inputs, folder, capsys
):
    deliver(
        inputs,
        daily_nop_snapshot=[day("03-03"), day("03-04")],
        trade_blotter=[make_trade("T1")],
    )
    main(["monitor", "--data", inputs, "--out", folder, "--now", "2025-03-03T00:00"])
    deliver(inputs, trade_blotter=[make_trade("T2", "03-03 23:20", 2_000_000)])
    main(["monitor", "--data", inputs, "--out", folder, "--now", "2025-03-04T00:20"])
    assert capsys.readouterr().out.count("Current NOP: `2000100.00 USD`") == 3


def test_send_option_requires_webhook(folder, monkeypatch):
    monkeypatch.delenv(WEBHOOK_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=WEBHOOK_VARIABLE):
        main(["alerts", "--out", folder, "--send"])


def test_ingest_triggers_alert_when_position_breaches_limit(
    spark, inputs, folder, capsys
):
    for message_id, expected_alerts in ((1, []), (2, [(2, 1_000_000)])):
        deliver(
            inputs, trade_messages=[message(message_id, body(amount_usd="1500000"))]
        )
        assert main(["ingest", "--data", inputs, "--out", folder]) == OK
        assert (
            values(LimitMonitor(spark, folder).alerts(), "event_seq", "breach_amount")
            == expected_alerts
        )
    assert (
        main(
            ["dispatch", "--data", inputs, "--out", folder, "--now", "2025-03-03T11:00"]
        )
        == OK
    )
    stdout = capsys.readouterr().out
    assert stdout.count("LIVE LIMIT BREACH — AAA") == stdout.count("QUEUE BACKLOG") == 1


def test_freeze_fails_when_pre_cutoff_event_arrives_late(spark, inputs, folder):
    for message_id, expected_exit_code in ((1, OK), (2, FAILED)):
        deliver(inputs, trade_messages=[message(message_id, body())])
        assert main(["ingest", "--data", inputs, "--out", folder]) == OK
        assert (
            main(["freeze", "--out", folder, "--day", "2025-03-03"])
            == expected_exit_code
        )
    assert values(GoldenRecord(spark, folder).history.read()) == [
        (on("03-03"), "AAA", 100, 1)
    ]


def test_dead_letter_replay_preserves_frozen_eod_position(spark, inputs, folder):
    deliver(
        inputs, trade_messages=[message(1, body()), message(2, body(amount_usd='"5"'))]
    )
    repair = {
        "message_id": 2,
        "repaired_at": "03-04 09:00",
        "approved": True,
        "body": body(amount_usd="5"),
    }
    deliver(inputs, dead_letter_repairs=[repair])
    freeze_command = ["freeze", "--day", "2025-03-03"]
    for command in (
        ["ingest", "--data", inputs],
        freeze_command,
        ["replay", "--data", inputs],
        freeze_command,
    ):
        assert main([*command, "--out", folder]) == OK
    assert values(
        GoldenRecord(spark, folder).reconciliation.read(), "eod_position_usd", "gap_usd"
    ) == [(100, 5)]


def test_freeze_is_rejected_before_cutoff(folder):
    with pytest.raises(SystemExit, match="before its cutoff"):
        main(["freeze", "--out", folder, "--day", "9999-01-01"])


def test_drift_reports_missing_input_column(spark, data_root, inputs, capsys):
    assert main(["drift", "--data", str(data_root / "sf0.001")]) == OK
    blotter(make_trade("T1")).drop("status").write.parquet(
        f"{inputs}/trade_blotter.parquet"
    )
    assert main(["drift", "--data", inputs]) == FAILED
    assert "trade_blotter: status missing" in capsys.readouterr().out


def test_query_reads_parameters_from_cli_options(spark, inputs, folder):
    deliver(inputs, trades_ledger=[make_ledger_event(1)])
    assert (
        main(
            [
                "query",
                "position_as_of",
                "--data",
                inputs,
                "--dates",
                "2025-03-05",
                "--save",
                folder,
            ]
        )
        == OK
    )
    assert values(spark.read.parquet(folder), "valid_date", "position_usd") == [
        (on("03-05"), 100)
    ]


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
