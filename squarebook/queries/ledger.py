"""Batch reports over the ledger and the message queue."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators import delivery, ledger, ledger_audit, messages
from squarebook.plans.golden_record import GoldenRecord
from squarebook.queries.desk import DeskInputs
from squarebook.queries.period import FIRST_DAY, LAST_FROZEN_DAY, MONTH_ENDS, NOW, TODAY
from squarebook.session import new_run_folder


def eod_golden_record(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = FIRST_DAY,
    last: date = TODAY,
) -> DataFrame:
    """Freeze each currency's end-of-day positions that are not yet frozen, and return the full golden record."""
    golden_record = GoldenRecord(spark, out_dir or new_run_folder(spark))
    golden_record.freeze(DeskInputs(spark, data_dir).ledger, first, last)
    return golden_record.history.read()


def batch_stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = LAST_FROZEN_DAY,
) -> DataFrame:
    """Report whether each currency's live position equals the golden record for ``day`` plus subsequent events."""
    events = DeskInputs(spark, data_dir).ledger
    golden_record = GoldenRecord(spark, out_dir or new_run_folder(spark))
    golden_record.freeze(events, day, day)
    return golden_record.reconcile(events, day).drop("event_count")


def position_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return each month end's point-in-time position as of that month end and every later one."""
    return ledger.compute_point_in_time_positions(
        DeskInputs(spark, data_dir).ledger, dates
    )


def intraday_position_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's opening, high, low and closing position, to reveal breaches not visible at the close."""
    return ledger.compute_intraday_ranges(DeskInputs(spark, data_dir).ledger)


def intraday_percentile_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's limits as the approximate 1st and 99th percentiles of its position after each event."""
    return ledger.estimate_intraday_limits(DeskInputs(spark, data_dir).ledger)


def retroactive_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amendments and reversals that arrived after the end-of-day record for their trade date was frozen."""
    return ledger_audit.find_corrections_after_freeze(
        DeskInputs(spark, data_dir).ledger
    )


def ledger_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order, orphaned or duplicate events, and reversals that leave a residual balance."""
    return ledger_audit.find_sequence_issues(DeskInputs(spark, data_dir).ledger)


def blotter_ledger_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that differ between the batch blotter and the streaming ledger, with the likely cause."""
    desk = DeskInputs(spark, data_dir)
    return ledger_audit.reconcile_with_blotter(desk.ledger, desk.blotter)


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median and tail publishing latency."""
    return delivery.daily_delay_percentiles(DeskInputs(spark, data_dir).ledger)


def queue_backlog_monitor(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, now: datetime = NOW
) -> DataFrame:
    """Return each five-minute check with unacknowledged messages, comparing the oldest message's age with the SLA."""
    return delivery.queue_backlog(
        DeskInputs(spark, data_dir).table("trade_messages"),
        datetime.combine(first, time()),
        now,
    )


def queue_backlog_incidents(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, now: datetime = NOW
) -> DataFrame:
    """Group consecutive delivery SLA breaches into incidents, so that operations are paged once per incident."""
    return delivery.find_backlog_incidents(
        queue_backlog_monitor(spark, data_dir, first, now), now
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types observed in messages, including when each was first and last seen."""
    return messages.profile_json_fields(
        DeskInputs(spark, data_dir).table("trade_messages")
    )
