"""Streaming jobs that process all available data. Reusing ``out_dir`` resumes from the previous run."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from squarebook.functions.money import difference
from squarebook.operators.messages import get_latest_repairs, review_dead_letters
from squarebook.operators.positions import POSITION_COLUMNS
from squarebook.queries.period import LAST_FROZEN_DAY, NOW
from squarebook.session import new_run_folder
from squarebook.sources.inputs import read_input, read_optional_input, stream_input
from squarebook.sources.schemas import DEAD_LETTER_REPAIRS
from squarebook.streaming import aggregates
from squarebook.streaming.blotter import DeltaLedger, update_position_book
from squarebook.streaming.ingest import MessageLedger, ingest_and_reconcile_positions
from squarebook.streaming.limit_watch import LimitMonitor


def ledger_ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the message stream and return the ledger, which holds every valid message exactly once."""
    return _ingest_messages(spark, data_dir, out_dir).events.read()


def ledger_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the message stream and return the messages that violate the trade schema, with the rejection reason."""
    return (
        _ingest_messages(spark, data_dir, out_dir)
        .dead_letters.read()
        .drop("ordering_key")
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Replay manually repaired and approved dead letters into the ledger, and return every dead letter's outcome.

    Without a ``dead_letter_repairs`` table, all dead letters are treated as unreviewed and none are replayed.
    """
    ledger = _ingest_messages(spark, data_dir, out_dir)
    repairs = read_optional_input(spark, data_dir, "dead_letter_repairs")
    if repairs is None:
        repairs = spark.createDataFrame([], DEAD_LETTER_REPAIRS)
    ledger.replay(repairs, now)
    return review_dead_letters(
        ledger.dead_letters.read(), get_latest_repairs(repairs, now), ledger.replayed()
    )


def positions_from_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = LAST_FROZEN_DAY,
) -> DataFrame:
    """Ingest raw messages into the ledger and return each currency's live and end-of-day position.

    Both reflect the current ledger. The golden record for ``day`` is frozen only once, so if a pre-cutoff message
    arrives in a later run, the table ``eod_reconciliation`` shows what is missing from the record.
    """
    report = ingest_and_reconcile_positions(
        stream_input(spark, data_dir, "trade_messages"),
        out_dir or new_run_folder(spark),
        day,
    )
    eod_position = difference("live_position_usd", "post_cutoff_usd").alias(
        "eod_position_usd"
    )
    return report.select(
        "currency",
        "live_position_usd",
        "event_count",
        eod_position,
        "post_cutoff_events",
    )


def live_position_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each currency's live position as the sum of all its ledger events."""
    return aggregates.track_live_positions(
        _read_ledger_stream(spark, data_dir), out_dir or new_run_folder(spark)
    ).read()


def trade_state_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each trade's net amount and whether it is open or reversed as of its latest event."""
    return aggregates.track_trade_states(
        _read_ledger_stream(spark, data_dir), out_dir or new_run_folder(spark)
    ).read()


def ingest_lag_sla_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track publishing latency against the sixty-second SLA in five-minute windows."""
    return aggregates.track_publishing_delay(
        _read_ledger_stream(spark, data_dir), out_dir or new_run_folder(spark)
    ).read()


def limit_alert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit position-limit alerts from the ledger stream, at most one per currency every thirty minutes."""
    monitor = LimitMonitor(spark, out_dir or new_run_folder(spark))
    monitor.watch(_read_ledger_stream(spark, data_dir))
    return monitor.alerts()


def nop_micro_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply new trade versions to the stored daily positions, and return the updated table."""
    blotter = stream_input(spark, data_dir, "trade_blotter")
    snapshot = read_input(spark, data_dir, "daily_nop_snapshot")
    position_book = update_position_book(
        blotter, snapshot, out_dir or new_run_folder(spark)
    )
    return position_book.positions.read().select(POSITION_COLUMNS)


def blotter_delta_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the stream of trade versions to signed deltas that retract each old booking and apply the new one."""
    delta_ledger = DeltaLedger(spark, out_dir or new_run_folder(spark))
    delta_ledger.follow(stream_input(spark, data_dir, "trade_blotter"))
    return delta_ledger.entries()


def _read_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "trades_ledger")


def _ingest_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> MessageLedger:
    ledger = MessageLedger(spark, out_dir or new_run_folder(spark))
    ledger.ingest(stream_input(spark, data_dir, "trade_messages"))
    return ledger
