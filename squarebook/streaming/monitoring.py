"""Production monitoring: periodically ingest new trade versions, update positions and check for alerts."""

from collections.abc import Iterator
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.functions.clock import MICROSECOND, calendar_day
from squarebook.operators.monitoring import (
    RunSchedule,
    compute_alerts_for_runs,
    get_latest_versions_by_run,
)
from squarebook.operators.trades import CONFIRMED_COLUMNS, filter_by_ingestion_time
from squarebook.plans.alerting import AlertManager
from squarebook.plans.position_book import PositionBook
from squarebook.policy import MONITORING_INTERVAL
from squarebook.sources.layouts import BY_INGESTION_DAY
from squarebook.sources.tables import Table
from squarebook.streaming.runner import run_stream
from squarebook.tuning import cached


class ScheduledMonitor:
    """Runs at interval ``every`` from ``first_run``. Each run sees only the versions ingested by its scheduled time.

    Each blotter file is read by a single call. Rows visible to the next run are applied directly to the ``book``,
    regardless of age; later rows are staged in the ``inbox`` until their run. The time of the last completed run is
    committed atomically with its alerts, so a crash cannot leave the two inconsistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        first_run: datetime,
        every: timedelta = MONITORING_INTERVAL,
    ):
        self.folder = base_dir
        self.first_run = first_run
        self.every = every
        self.inbox = Table(
            spark, f"{base_dir}/monitored_versions", layout=BY_INGESTION_DAY
        )
        self.book = PositionBook(spark, f"{base_dir}/monitored_book")
        self.desk = AlertManager(spark, base_dir)

    def catch_up(self, blotter: DataFrame, snapshot: DataFrame, now: datetime) -> None:
        """Drain the ``blotter`` stream and execute all pending runs due by ``now``, in one pass per day."""
        due_schedules = list(self._due(now))
        is_resumed = self.book.positions.exists()
        if due_schedules:
            self._take_in(blotter, snapshot, due_schedules[0].first)
            if is_resumed:
                self.book.follow_calendar(snapshot)
        for schedule in due_schedules:
            self._advance_book(snapshot, schedule.first)
            positions = self.book.positions.read()
            trades = self.book.trades.read()
            state = self.desk.settled_state()
            with cached(
                get_latest_versions_by_run(
                    self._waiting(schedule.first, schedule.last), schedule
                )
            ) as versions:
                alerts = compute_alerts_for_runs(
                    schedule, positions, trades, versions, snapshot, state
                )
                self.desk.record(alerts, monitored_through=schedule.last.isoformat())
        if last_run := self.last_run():
            self._advance_book(snapshot, last_run)
            self.desk.settled_state()

    def last_run(self) -> datetime | None:
        """Return the scheduled time of the last completed run, or None if there is none."""
        last_run_iso = self.desk.outbox.notes().get("monitored_through")
        return datetime.fromisoformat(last_run_iso) if last_run_iso else None

    def _due(self, now: datetime) -> Iterator[RunSchedule]:
        start = (
            last_run + self.every if (last_run := self.last_run()) else self.first_run
        )
        while start <= now:
            schedule = RunSchedule(
                start,
                self.every,
                (min(now, datetime.combine(start, time.max)) - start) // self.every + 1,
            )
            yield schedule
            start = schedule.last + self.every

    def _take_in(
        self, blotter: DataFrame, snapshot: DataFrame, next_run: datetime
    ) -> None:
        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            self.book.apply(
                filter_by_ingestion_time(batch_df, end=next_run + MICROSECOND),
                snapshot,
                batch_label,
            )
            self.inbox.append(
                filter_by_ingestion_time(batch_df, start=next_run + MICROSECOND),
                batch_label,
            )

        run_stream(
            blotter.select(CONFIRMED_COLUMNS), self.folder, "monitoring", process_batch
        )

    def _waiting(self, after: datetime, through: datetime) -> DataFrame:
        partition_filter = F.col("ingested_on").between(
            calendar_day(after.date()), calendar_day(through.date())
        )
        return filter_by_ingestion_time(
            self.inbox.read(partition_filter),
            after + MICROSECOND,
            through + MICROSECOND,
        )

    def _advance_book(self, snapshot: DataFrame, through: datetime) -> None:
        watermark = datetime.fromisoformat(
            self.book.trades.notes().get("inbox_through", datetime.min.isoformat())
        )
        versions = self._waiting(watermark, through)
        if versions.isEmpty():
            self.book.follow_trades(snapshot)
        else:
            self.book.apply(
                versions, snapshot, notes={"inbox_through": through.isoformat()}
            )
