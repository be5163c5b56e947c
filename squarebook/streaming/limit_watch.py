"""Position-limit alerts from the live ledger.

Whether an event triggers an alert depends on all events published before it, which may arrive late. Each batch
therefore replays each affected currency from its earliest new event. For in-order events that is just the batch
itself; a late event also replays all subsequent events and retracts any alerts that are no longer valid.
"""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from squarebook.functions.clock import calendar_day, interval
from squarebook.operators.ledger import (
    EVENT_ORDER,
    POSITION_EVENT_COLUMNS,
    limit_alerts,
)
from squarebook.operators.lookup import lookup_join
from squarebook.operators.messages import to_ledger_schema
from squarebook.policy import ALERT_COOLDOWN, DESK_LIMITS, Limits
from squarebook.sources.layouts import BY_MONTH_AND_CURRENCY, BY_TRIGGER_DAY
from squarebook.sources.tables import KeyedTable, Notes, Table
from squarebook.streaming.live_ledger import LiveLedger
from squarebook.streaming.runner import run_stream
from squarebook.tuning import cached

_MAX_PER_CURRENCY_PREDICATES = 32


class LimitMonitor:
    """Maintains the alert log and a copy of the ledger with only the columns needed to recompute alerts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: Limits = DESK_LIMITS,
        cooldown: timedelta = ALERT_COOLDOWN,
    ):
        self.folder = folder
        self.limits = limits
        self.cooldown = cooldown
        self._seen = LiveLedger(spark, f"{folder}/limit_watch", BY_MONTH_AND_CURRENCY)
        self._log = KeyedTable(
            spark, f"{folder}/limit_alerts", ["event_seq"], BY_TRIGGER_DAY
        )

    def watch(self, ledger: DataFrame, every: timedelta | None = None) -> None:
        """Consume the ``ledger`` stream."""
        run_stream(
            ledger.select(POSITION_EVENT_COLUMNS),
            self.folder,
            "limit_watch",
            self._apply,
            every,
        )

    def catch_up(self, events: Table) -> None:
        """Process new commits from a message ledger's ``events`` table, as an alternative to streaming."""
        for commit in events.commits(after=self._log.notes().get("through", 0)):
            appended = to_ledger_schema(events.read_commits([commit])).select(
                POSITION_EVENT_COLUMNS
            )
            self._apply(appended, f"append_{commit.number}", {"through": commit.number})

    def has_run(self) -> bool:
        """Return whether any batch has been processed."""
        return self._log.exists()

    def alerts(self) -> DataFrame:
        """Return the current alerts, excluding retracted ones."""
        return self._log.read()

    def _apply(self, batch: DataFrame, label: str, notes: Notes = None) -> None:
        events, event_count = self._store(batch, label)
        if self._log.exists() and not events.isEmpty():
            self._revise(events, label, notes)
        else:
            self._log.upsert(
                limit_alerts(
                    events, self.limits, self.cooldown, event_count=event_count
                ),
                label,
                notes,
            )

    def _store(self, batch: DataFrame, label: str) -> tuple[DataFrame, int | None]:
        """Append the batch and return the written events with their count from the commit metadata, if recorded."""
        observation = Observation()
        observed_batch = batch.observe(observation, F.count("*").alias("event_count"))
        events = self._seen.events.append(
            observed_batch, label, notes=lambda _: observation.get
        )
        return events, self._seen.events.find(label).notes.get("event_count")

    def _revise(self, events: DataFrame, label: str, notes: Notes) -> None:
        starts = events.groupBy("currency").agg(F.min("publish_time").alias("since"))
        start_dates = starts.select(
            "currency",
            (F.col("since") - interval(self.cooldown)).cast("date").alias("day"),
        )
        scan_bounds = (
            start_dates.orderBy("day").limit(_MAX_PER_CURRENCY_PREDICATES + 1).collect()
        )
        recent_events = lookup_join(
            self._seen.events.read(_build_scan_filter(scan_bounds)),
            starts,
            ["currency"],
            EVENT_ORDER,
        )
        is_recent = F.col("triggered_on") >= calendar_day(scan_bounds[0].day)
        # A currency has at most one alert per cooldown, so this join has no hot key.
        recent_alerts = self._log.read(is_recent).join(starts, "currency")

        to_replay = recent_events.filter("publish_time >= since")
        with cached(to_replay), cached(
            self._state_before(to_replay, recent_alerts.filter("triggered_at < since"))
        ) as state:
            with_state = lookup_join(to_replay, state, ["currency"], EVENT_ORDER)
            recomputed = limit_alerts(
                with_state,
                self.limits,
                self.cooldown,
                F.col("opening"),
                F.col("last_fired"),
            )
            existing_alert_keys = recent_alerts.filter("triggered_at >= since").select(
                "event_seq"
            )
            alert_changes = recomputed.join(existing_alert_keys, "event_seq", "full")
            self._log.upsert(
                alert_changes, label, notes, delete_if=F.col("triggered_at").isNull()
            )

    def _state_before(
        self, to_replay: DataFrame, earlier_alerts: DataFrame
    ) -> DataFrame:
        """Return each currency's position and last alert time before its events in ``to_replay``."""
        last_fired = earlier_alerts.groupBy("currency").agg(
            F.max("triggered_at").alias("last_fired")
        )
        return (
            to_replay.groupBy("currency")
            .agg(F.sum("amount_usd").alias("replayed"))
            .join(self._seen.update_positions(), "currency")
            .join(last_fired, "currency", "left")
            .select(
                "currency",
                (F.col("position_usd") - F.col("replayed")).alias("opening"),
                "last_fired",
            )
        )


def _build_scan_filter(scan_bounds: list[Row]) -> Column:
    """Build a filter with separate date bounds for the longest-lookback currencies, so the rest scan less data."""

    def published_since(day: date) -> Column:
        start_date = calendar_day(day)
        return (F.col("published_in") >= F.trunc(start_date, "month")) & (
            F.col("published_on") >= start_date
        )

    predicates = [
        (F.col("currency") == row.currency) & published_since(row.day)
        for row in scan_bounds
    ]
    return reduce(
        or_,
        [
            *predicates,
            *(
                published_since(row.day)
                for row in scan_bounds[_MAX_PER_CURRENCY_PREDICATES:]
            ),
        ],
    )
