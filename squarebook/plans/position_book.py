"""Incrementally update stored daily positions from new trade versions.

Only the currencies affected by the new versions are recomputed, and only the days whose positions change
are written.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators.daily_series import DAY_KEY
from squarebook.operators.lookup import prefilter_by_keys
from squarebook.operators.positions import (
    compute_daily_positions,
    select_official_figures,
)
from squarebook.operators.restatement import compute_flow_deltas, restate_positions
from squarebook.operators.trades import (
    CONFIRMED_COLUMNS,
    filter_by_ingestion_time,
    filter_confirmed,
    stage_trades,
)
from squarebook.plans.merges import cutoff_label, newer_than_stored
from squarebook.sources.tables import KeyedTable, Notes
from squarebook.tuning import cached, checkpoint_reliably


def positions_table(
    spark: SparkSession, folder: str, name: str = "positions"
) -> KeyedTable:
    """Return a daily positions table for one job in this module. Sharing it between jobs would double-count trades."""
    return KeyedTable(spark, f"{folder}/{name}", ["currency", "snapshot_date"])


class PositionBook:
    """Maintains the latest version of every trade, regardless of status, and the daily positions derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.trades = KeyedTable(spark, f"{folder}/current_trades", ["trade_ref"])
        self.positions = positions_table(spark, folder)

    def apply(
        self,
        versions: DataFrame,
        snapshot: DataFrame,
        label: str = "",
        notes: Notes = None,
    ) -> None:
        """Upsert blotter rows in any order and update the positions, ignoring rows no newer than the stored version."""
        if not self.trades.find(label):
            with newer_than_stored(self.trades, versions) as newer_versions:
                self.trades.upsert(newer_versions, label, notes)
        self.follow_trades(snapshot)

    def follow_calendar(self, snapshot: DataFrame) -> None:
        """Rebuild the positions from the stored trades if ``snapshot`` has changed since they were built."""
        if _fingerprint(snapshot) != self.positions.notes().get("calendar"):
            self._rebuild(snapshot)

    def follow_trades(self, snapshot: DataFrame) -> None:
        """Apply each trade commit to the positions exactly once.

        Each commit records the rows it replaced, so an interrupted run loses no changes.
        """
        if not self.positions.exists():
            self._rebuild(snapshot)
        elif pending_commits := self.trades.commits(
            after=self.positions.notes()["through"]
        ):
            with cached(
                compute_flow_deltas(self.trades.read_commits(pending_commits))
            ) as deltas:
                affected = self.positions.read_for(deltas.select("currency"))
                self.positions.upsert(
                    restate_positions(affected, deltas),
                    notes={"through": pending_commits[-1].number},
                )

    def _rebuild(self, snapshot: DataFrame) -> None:
        positions = compute_daily_positions(
            filter_confirmed(self.trades.read()), snapshot
        )
        metadata = {
            "through": self.trades.last().number,
            "calendar": _fingerprint(snapshot),
        }
        self.positions.replace(positions, notes=metadata)


class Restatement:
    """Maintains the baseline ``trades`` as of ``since``, and their ``positions`` restated with later versions."""

    def __init__(self, spark: SparkSession, folder: str, since: datetime):
        self.since = since
        self.trades = KeyedTable(spark, f"{folder}/trades_as_known", ["trade_ref"])
        self.positions = positions_table(spark, folder, "restated_positions")

    def update(self, blotter: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Update the positions from the full ``blotter``, and return those that differ from the baseline at ``since``.

        The baseline is built once, and rebuilt only if the calendar or the rows before ``since`` have changed.
        """
        self._store_known(filter_by_ingestion_time(blotter, end=self.since))
        baseline_label = (
            f"trades_{self.trades.last().number}_calendar_{_fingerprint(snapshot)}"
        )
        baseline = self.positions.replace(
            compute_daily_positions(filter_confirmed(self.trades.read()), snapshot),
            baseline_label,
        )

        incoming = filter_by_ingestion_time(blotter, start=self.since)
        with newer_than_stored(self.trades, incoming) as versions, cached(
            compute_flow_deltas(versions)
        ) as deltas:
            if self.positions.last().label == baseline_label:
                return self.positions.upsert(
                    _restate_affected_currencies(baseline, deltas)
                )
            restated = checkpoint_reliably(
                _restate_affected_currencies(baseline, deltas)
            )
        # Newer versions can also revert a previously restated day to its baseline values.
        updated_positions = baseline.join(restated, DAY_KEY, "left_anti").unionByName(
            restated.drop("_before")
        )
        self.positions.upsert(updated_positions.subtract(self.positions.read()))
        return restated

    def _store_known(self, baseline_records: DataFrame) -> None:
        cutoff = cutoff_label(self.since)
        metadata = self.trades.notes()
        if (
            metadata.get("cutoff") == cutoff
            and metadata["rows"] == baseline_records.count()
        ):
            return
        latest = F.max_by(F.struct(CONFIRMED_COLUMNS), "ingested_at").alias("current")
        baseline_trades = (
            baseline_records.groupBy("trade_ref")
            .agg(latest, F.count("*").alias("_rows"))
            .select("current.*", "_rows")
        )

        def build_metadata(written: DataFrame) -> dict:
            return {
                "cutoff": cutoff,
                "rows": written.agg(F.sum("_rows")).first()[0] or 0,
            }

        self.trades.replace(stage_trades(baseline_trades), notes=build_metadata)


def _fingerprint(snapshot: DataFrame) -> int | None:
    """Return a 64-bit hash of the official figures. It is independent of row order, so it needs no shuffle."""
    figures = select_official_figures(snapshot)
    # xxhash64 skips nulls, so include a null indicator for each column.
    return figures.agg(
        F.bit_xor(F.xxhash64(*figures.columns, *map(F.isnull, figures.columns)))
    ).first()[0]


def _restate_affected_currencies(positions: DataFrame, deltas: DataFrame) -> DataFrame:
    return restate_positions(
        prefilter_by_keys(positions, deltas.select("currency")), deltas
    )
