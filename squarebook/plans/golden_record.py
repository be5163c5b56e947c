"""The official end-of-day record: point-in-time positions as of each day's cutoff, never restated."""

import logging
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators.ledger import (
    compute_end_of_day_positions,
    reconcile_live_positions,
    live_positions,
)
from squarebook.policy import END_OF_DAY
from squarebook.sources.tables import Commit, Table

logger = logging.getLogger(__name__)


class GoldenRecord:
    """Append-only history of frozen end-of-day positions. Each commit is labelled with the date range it covers."""

    def __init__(self, spark: SparkSession, folder: str, cutoff: time = END_OF_DAY):
        self.history = Table(spark, f"{folder}/eod_positions")
        self.reconciliation = Table(spark, f"{folder}/eod_reconciliation")
        self.cutoff = cutoff

    def freeze(self, ledger: DataFrame, start_date: date, end_date: date) -> None:
        """Append positions for dates in the inclusive range that are not yet frozen, one pass per contiguous range."""
        for range_start, range_end in self._missing_ranges(start_date, end_date):
            positions = compute_end_of_day_positions(
                ledger, range_start, range_end, self.cutoff
            )
            self.history.append(
                positions.sortWithinPartitions("as_of_date"),
                f"{range_start}_{range_end}",
            )

    def on(self, day: date) -> DataFrame:
        """Return the end-of-day positions for ``day``, or raise ``LookupError`` if it is not frozen."""
        commit = self._frozen().get(day)
        if commit is None:
            raise LookupError(f"{day} is not frozen in {self.history.path}")
        return self.history.read_commits([commit]).filter(F.col("as_of_date") == day)

    def reconcile(
        self, ledger: DataFrame, day: date, live: DataFrame | None = None
    ) -> DataFrame:
        """Reconcile the frozen positions for ``day`` with ``live``, then store and return the per-currency report.

        A currency reconciles if later events explain the difference. It fails if, for example, an event timestamped
        before the cutoff reached the ledger after the freeze.
        """
        live = live_positions(ledger) if live is None else live
        comparison = reconcile_live_positions(
            self.on(day), live, ledger, datetime.combine(day, self.cutoff)
        )
        report = self.reconciliation.replace(comparison)
        if failure_count := report.filter("NOT reconciled").count():
            logger.warning(
                "%d currencies do not reconcile with %s; see %s",
                failure_count,
                day,
                self.reconciliation.path,
            )
        return report

    def _frozen(self) -> dict[date, Commit]:
        ranges = (
            (commit, map(date.fromisoformat, commit.label.split("_")))
            for commit in self.history.commits()
        )
        return {
            day: commit for commit, bounds in ranges for day in _date_range(*bounds)
        }

    def _missing_ranges(
        self, start_date: date, end_date: date
    ) -> Iterator[tuple[date, date]]:
        frozen_dates = self._frozen()
        for is_frozen, group in groupby(
            _date_range(start_date, end_date), lambda day: day in frozen_dates
        ):
            if not is_frozen:
                days = list(group)
                yield days[0], days[-1]


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
