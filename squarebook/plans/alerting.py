"""Alert pipeline: run the checks, apply the cooldown, write the outbox and the log, and update the cooldown state."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators.alert_history import compare_state_with_log
from squarebook.operators.alerts import (
    ALERT_KEY,
    upsert_cooldown_state,
    check_carry_forward,
    check_limits,
    check_stale,
    apply_cooldown,
)
from squarebook.plans.outbox import Outbox
from squarebook.policy import (
    ALERT_COOLDOWN,
    DESK_LIMITS,
    DESK_STALENESS_RULE,
    Limits,
    StalenessRule,
)
from squarebook.sources.schemas import ALERT_EVENTS, ALERT_STATE
from squarebook.sources.tables import Table
from squarebook.tuning import materialised, run_concurrently

EVENT_KEY = ["triggered_at", *ALERT_KEY]


class AlertManager:
    """Manages the message ``outbox``, the alert ``log`` and the cooldown ``state``, each created on first use.

    ``earlier_log`` and ``earlier_state`` seed those tables when they are created, and are ignored afterwards.

    The outbox write is a run's commit point. The log and state are derived from it under the run's label, and the next
    run first completes whichever write is missing, so an interrupted run can neither lose nor duplicate an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        earlier_log: DataFrame | None = None,
        earlier_state: DataFrame | None = None,
        cooldown: timedelta = ALERT_COOLDOWN,
    ):
        self.outbox = Outbox(spark, folder)
        self.log = Table(spark, f"{folder}/alert_events", ALERT_EVENTS)
        self.state = Table(spark, f"{folder}/alert_state", ALERT_STATE)
        self.cooldown = cooldown
        self._earlier_log = earlier_log
        self._earlier_state = earlier_state

    def run(
        self,
        positions: DataFrame,
        trades: DataFrame,
        snapshot: DataFrame,
        now: datetime,
        limits: Limits = DESK_LIMITS,
        staleness_rule: StalenessRule = DESK_STALENESS_RULE,
    ) -> DataFrame:
        """Run all three checks on the computed ``positions`` and their confirmed ``trades``; return the fired alerts.

        The carry-forward check uses the official ``snapshot``, since computed positions cannot have such breaks.
        """
        today = now.date()
        # Two checks reuse these positions, and neither needs data older than the staleness lookback.
        recent_positions = positions.filter(
            F.col("snapshot_date")
            >= today - timedelta(days=staleness_rule.lookback_days)
        )
        with materialised(recent_positions):
            alerts = (
                check_limits(recent_positions, trades, today, limits)
                .unionByName(check_carry_forward(snapshot))
                .unionByName(check_stale(recent_positions, today, staleness_rule))
            )
            return self.raise_alerts(alerts, now)

    def raise_alerts(self, alerts: DataFrame, now: datetime) -> DataFrame:
        """Record and return the ``alerts`` that are not in cooldown at ``now``, without sending them."""
        return self.record(
            apply_cooldown(alerts, self.settled_state(), now, self.cooldown)
        )

    def record(self, fired_alerts: DataFrame, **notes: object) -> DataFrame:
        """Store and return alerts already filtered against :meth:`settled_state`, with ``notes`` as commit metadata."""
        stored_alerts = self.outbox.post(
            fired_alerts, {"last_run": self.outbox.next_number(), **notes}
        )
        self._finish_last_run()
        return stored_alerts

    def settled_state(self) -> DataFrame:
        """Complete any partially written run, then return the cooldown state."""
        self._finish_last_run()
        return self.current_state()

    def current_state(self) -> DataFrame:
        """Return the last trigger time for each alert type and currency."""
        return _read_or_fallback(self.state, self._earlier_state)

    def explained_state(self) -> DataFrame:
        """Return the stored state with audit columns showing what the last run or recovery did to each row."""
        return Table(self.state.spark, self.state.path).read()

    def current_log(self) -> DataFrame:
        """Return every alert that has fired."""
        return _read_or_fallback(self.log, self._earlier_log)

    def recover_state(self) -> DataFrame:
        """Restore missing or outdated state rows from the log, and return the comparison result for each key."""
        return self.state.replace(
            compare_state_with_log(self.current_state(), self.current_log())
        )

    def _finish_last_run(self) -> None:
        if run_number := self.outbox.notes().get("last_run"):
            fired_alerts = self.outbox.read_commits([self.outbox.commit(run_number)])
            label = f"run_{run_number}"
            steps = (
                partial(step, fired_alerts, label)
                for step in (self._add_to_log, self._advance_state)
            )
            run_concurrently(self.outbox.spark, *steps)

    def _add_to_log(self, fired_alerts: DataFrame, label: str) -> None:
        if self.log.find(label):
            return
        log = self.current_log()
        recent_events = log.filter(
            F.col("triggered_at") >= fired_alerts.agg(F.min("triggered_at")).scalar()
        )
        new_events = fired_alerts.join(recent_events, EVENT_KEY, "left_anti").select(
            ALERT_EVENTS.fieldNames()
        )
        self.log.append(
            new_events if self.log.exists() else log.unionByName(new_events), label
        )

    def _advance_state(self, fired_alerts: DataFrame, label: str) -> None:
        if not self.state.find(label):
            self.state.replace(
                upsert_cooldown_state(self.current_state(), fired_alerts), label
            )


def _read_or_fallback(table: Table, fallback: DataFrame | None) -> DataFrame:
    return table.read() if fallback is None or table.exists() else fallback
