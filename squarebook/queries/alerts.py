"""Alerting jobs, and reports on the alert log and the cooldown state."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators import alert_history, alerts
from squarebook.operators.dynamic_limits import compute_percentile_limits
from squarebook.plans.alerting import EVENT_KEY, AlertManager
from squarebook.plans.outbox import Sender
from squarebook.policy import BACKLOG_ALERT, LIVE_LIMIT_ALERT
from squarebook.queries.desk import DeskInputs
from squarebook.queries.ledger import queue_backlog_monitor
from squarebook.queries.period import NOW, TODAY
from squarebook.queries.streams import limit_alert_stream
from squarebook.session import new_run_folder
from squarebook.sources.inputs import read_optional_input, stream_input
from squarebook.streaming.monitoring import ScheduledMonitor
from squarebook.tuning import cached, run_concurrently


def alert_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Run all three checks with the cooldown applied, log the triggered alerts, and return them with their payloads."""
    desk = DeskInputs(spark, data_dir)
    return _run_alert_checks(desk, _create_alert_manager(desk, out_dir), now).select(
        *EVENT_KEY, "event_date", "payload"
    )


def alert_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Run all three checks and return the chat messages written to the outbox."""
    desk = DeskInputs(spark, data_dir)
    return _run_alert_checks(desk, _create_alert_manager(desk, out_dir), now).select(
        *alerts.ALERT_KEY, "message"
    )


def alert_state_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Run all three checks and return the new cooldown state, each row marked as inserted, updated or kept."""
    desk = DeskInputs(spark, data_dir)
    alert_manager = _create_alert_manager(desk, out_dir)
    _run_alert_checks(desk, alert_manager, now)
    return alert_manager.explained_state()


def alert_dispatch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = NOW,
    send: Sender | None = None,
) -> DataFrame:
    """Write desk alerts, live limit alerts and queue backlog notifications to the outbox, and return its contents.

    Without ``send`` this is a dry run that returns all messages without sending them.
    """
    desk, out_dir = DeskInputs(spark, data_dir), out_dir or new_run_folder(spark)
    alert_manager = _create_alert_manager(desk, out_dir)
    _, live_alerts = run_concurrently(
        spark,
        lambda: _run_alert_checks(desk, alert_manager, now),
        lambda: limit_alert_stream(spark, data_dir, out_dir),
    )
    outbox = alert_manager.outbox
    backlog = alerts.build_backlog_notifications(
        queue_backlog_monitor(spark, data_dir, now=now)
    )
    outbox.mirror(
        [LIVE_LIMIT_ALERT, BACKLOG_ALERT],
        alerts.build_live_limit_notifications(live_alerts).unionByName(backlog),
    )
    if send:
        outbox.deliver(send)
    return outbox.notices().select(
        *alerts.ALERT_KEY, "triggered_at", "measure", "message", "delivered"
    )


def scheduled_monitoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = NOW,
    first_day: date = TODAY,
) -> DataFrame:
    """Execute every five-minute run due since the start of ``first_day``, and return all triggered alerts."""
    monitor = ScheduledMonitor(
        spark,
        f"{out_dir or new_run_folder(spark)}/monitoring",
        datetime.combine(first_day, time()),
    )
    monitor.catch_up(
        stream_input(spark, data_dir, "trade_blotter"),
        DeskInputs(spark, data_dir).snapshot,
        now,
    )
    return monitor.desk.outbox.notices().select(*EVENT_KEY, "event_date", "measure")


def position_limit_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Alert on today's positions that breach the long or short limit, listing the last three trades for each."""
    desk = DeskInputs(spark, data_dir)
    with cached(desk.trades) as trades:
        breaches = alerts.check_limits(desk.positions(), trades, now.date())
        return _extract_limit_figures(
            _create_alert_manager(desk, out_dir).raise_alerts(breaches, now),
            alerts.LIMIT_FORMAT,
        )


def own_limit_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Alert on today's positions that breach their currency's dynamic limits, even if within the desk's limits.

    The dynamic limits are the 1st and 99th percentiles of the currency's computed closing positions before today.
    Currencies with insufficient history fall back to the desk's limits.
    """
    desk = DeskInputs(spark, data_dir)
    with cached(desk.trades) as trades, cached(desk.positions()) as positions:
        dynamic_limits = compute_percentile_limits(
            positions, now.date(), tail_percent=1
        )
        breaches = alerts.check_dynamic_limits(
            positions, trades, now.date(), dynamic_limits
        )
        return _extract_limit_figures(
            _create_alert_manager(desk, out_dir).raise_alerts(breaches, now),
            alerts.DYNAMIC_LIMIT_FORMAT,
        )


def carry_forward_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Alert on currencies whose official opening position differs from the previous day's close."""
    desk = DeskInputs(spark, data_dir)
    triggered_alerts = _create_alert_manager(desk, out_dir).raise_alerts(
        alerts.check_carry_forward(desk.snapshot), now
    )
    return alerts.CARRY_FORWARD_FORMAT.figures(triggered_alerts)


def stale_position_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Alert on currencies with no confirmed trades for five or more consecutive days in the last sixteen days."""
    desk = DeskInputs(spark, data_dir)
    triggered_alerts = _create_alert_manager(desk, out_dir).raise_alerts(
        alerts.check_stale(desk.days(), now.date()), now
    )
    return alerts.STALE_FORMAT.figures(triggered_alerts)


def alert_state_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover the cooldown state from the alert log, and return the findings per alert type and currency."""
    return _create_alert_manager(DeskInputs(spark, data_dir), out_dir).recover_state()


def alert_cooldown_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged alerts that the thirty-minute cooldown should have suppressed."""
    return alert_history.find_cooldown_violations(
        DeskInputs(spark, data_dir).table("alert_events")
    )


def alert_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the alert log by type and currency, including the worst value found in the payloads."""
    return alert_history.summarise_log(
        DeskInputs(spark, data_dir).table("alert_events")
    )


def _run_alert_checks(
    desk: DeskInputs, alert_manager: AlertManager, now: datetime
) -> DataFrame:
    with cached(desk.trades) as trades:
        return alert_manager.run(desk.positions(), trades, desk.snapshot, now)


def _extract_limit_figures(
    triggered_alerts: DataFrame, kind: alerts.AlertFormat
) -> DataFrame:
    trade_refs = F.array_join("last_3_trades.trade_ref", ",")
    return (
        kind.figures(triggered_alerts)
        .withColumn("last_trade_refs", trade_refs)
        .drop("last_3_trades")
    )


def _create_alert_manager(desk: DeskInputs, out_dir: str | None) -> AlertManager:
    """Create an alert manager. The log and state inputs don't exist before the first alert, so they default to empty."""
    log, state = (
        read_optional_input(desk.spark, desk.data_dir, name)
        for name in ("alert_events", "alert_state")
    )
    return AlertManager(desk.spark, out_dir or new_run_folder(desk.spark), log, state)
