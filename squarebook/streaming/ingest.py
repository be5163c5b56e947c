"""Ingest queue messages into the ledger, with validation, dead-letter handling and replay."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.functions.clock import calendar_day, moment
from squarebook.operators.lookup import prefilter_by_keys
from squarebook.operators.messages import (
    get_latest_repairs,
    dead_letters,
    deduplicate_messages,
    select_valid_events,
    validate_messages,
)
from squarebook.plans.golden_record import GoldenRecord
from squarebook.sources.layouts import BY_PUBLICATION_DAY
from squarebook.sources.tables import Table
from squarebook.streaming.live_ledger import LiveLedger
from squarebook.streaming.runner import run_stream
from squarebook.tuning import cached

_MESSAGE_COLUMNS = ["message_id", "ordering_key", "publish_time", "body"]


class MessageLedger(LiveLedger):
    """A ledger fed from the message queue. Each message is appended exactly once, to ``events`` or ``dead_letters``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.folder = folder
        self.dead_letters = Table(
            spark, f"{folder}/dead_letters", layout=BY_PUBLICATION_DAY
        )

    def ingest(
        self,
        messages: DataFrame,
        every: timedelta | None = None,
        after_batch: Callable[[], object] | None = None,
    ) -> None:
        """Consume the ``messages`` stream. The ``after_batch`` callback can be used to update downstream tables."""

        def process_batch(batch: DataFrame, label: str) -> None:
            with cached(validate_messages(deduplicate_messages(batch))) as validated:
                self.events.append(
                    _drop_redeliveries(self.events, select_valid_events(validated)),
                    label,
                )
                self.dead_letters.append(
                    _drop_redeliveries(self.dead_letters, dead_letters(validated)),
                    label,
                )
            if after_batch:
                after_batch()

        run_stream(
            messages.select(_MESSAGE_COLUMNS),
            self.folder,
            "ingest",
            process_batch,
            every,
        )

    def open_dead_letters(self) -> DataFrame:
        """Return the dead letters that have not been replayed into the ledger."""
        return self.dead_letters.read().join(self.replayed(), "message_id", "left_anti")

    def replayed(self) -> DataFrame:
        """Return the events created by replaying dead letters."""
        dead_letter_ids = self.dead_letters.read().select("message_id")
        return prefilter_by_keys(self.events.read(), dead_letter_ids).join(
            dead_letter_ids, "message_id", "left_semi"
        )

    def replay(self, repairs: DataFrame, now: datetime) -> DataFrame:
        """Replay open dead letters approved by operations staff into the ledger and return the appended events.

        Only each message's latest row in ``repairs`` (message_id, repaired_at, approved, body) as of ``now`` is used,
        and only if approved. The repaired body is validated as usual; if it still fails, the dead letter stays open.
        The publish time is ``now``, when the event became known, so frozen end-of-day records still reconcile. Dead
        letters are retained for auditing, and replay is idempotent.
        """
        approved = (
            get_latest_repairs(repairs, now)
            .filter("approved")
            .select("message_id", "body")
        )
        to_replay = approved.join(self.open_dead_letters(), "message_id", "left_semi")
        appended = self.events.append(
            select_valid_events(
                validate_messages(to_replay.withColumn("publish_time", moment(now)))
            )
        )
        if self.positions.exists():
            self.update_positions()
        return appended


def ingest_and_reconcile_positions(
    messages: DataFrame, folder: str, day: date
) -> DataFrame:
    """Drain the queue into the ledger, freeze the golden record for ``day``, and reconcile it with live positions."""
    ledger = MessageLedger(messages.sparkSession, folder)
    record = GoldenRecord(messages.sparkSession, folder)
    ledger.ingest(messages, after_batch=ledger.update_positions)
    events = ledger.events.read()
    record.freeze(events, day, day)
    return record.reconcile(events, day, live=ledger.update_positions())


def _drop_redeliveries(table: Table, df: DataFrame) -> DataFrame:
    """Drop redeliveries, however late, by anti-joining against the table instead of keeping every ID in memory.

    A redelivery keeps its original publish time, so the scan is pruned to the batch's publish dates and ID range.
    """
    if not table.exists():
        return df
    message_id = F.col("message_id")
    published_on = F.col("publish_time").cast("date")
    min_id, max_id, days = df.agg(
        F.min(message_id), F.max(message_id), F.collect_set(published_on)
    ).first()
    months = [calendar_day(month) for month in {day.replace(day=1) for day in days}]
    date_filter = F.col("published_in").isin(months) & F.col("published_on").isin(
        [*map(calendar_day, days)]
    )
    return df.join(
        table.read(date_filter & message_id.between(min_id, max_id)),
        "message_id",
        "left_anti",
    )
