"""Streaming jobs over trade versions: daily positions in micro-batches, and signed entries for an additive ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators.running import previous
from squarebook.operators.trades import CONFIRMED_COLUMNS, VERSION_KEY
from squarebook.operators.versions import (
    derive_bookings,
    delta_entries,
    deduplicate_versions,
)
from squarebook.plans.position_book import PositionBook
from squarebook.sources.tables import KeyedTable
from squarebook.streaming.runner import run_stream
from squarebook.tuning import cached


def update_position_book(
    blotter: DataFrame, snapshot: DataFrame, folder: str
) -> PositionBook:
    """Apply the trade versions received since the last scheduled run to the stored positions, then stop."""
    book = PositionBook(blotter.sparkSession, folder)
    had_positions = book.positions.exists()
    versions = blotter.select(CONFIRMED_COLUMNS)
    run_stream(
        versions,
        folder,
        "position_book",
        lambda batch, label: book.apply(batch, snapshot, label),
    )
    # This must run after the stream finishes, because a rebuild would double-count a partially applied batch.
    if had_positions:
        book.follow_calendar(snapshot)
    return book


class DeltaLedger:
    """Signed entries that keep an additive ledger in sync with the blotter's corrections and reversals.

    The table holds one row per trade version with its booking and its entries, so both are updated atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.versions = KeyedTable(spark, f"{folder}/blotter_entries", VERSION_KEY)

    def follow(self, blotter: DataFrame, every: timedelta | None = None) -> None:
        """Consume the ``blotter`` stream."""
        run_stream(
            derive_bookings(blotter), self.folder, "blotter_entries", self._apply, every
        )

    def entries(self) -> DataFrame:
        """Return all current ledger entries."""
        return self.versions.read().select(*VERSION_KEY, F.inline("entries"))

    def _apply(self, batch: DataFrame, label: str) -> None:
        incoming = batch.withColumn("is_new", F.lit(True))
        if not self.versions.exists():
            self._write_entries(incoming, label)
            return
        stored = self.versions.read_for(batch.select("trade_ref")).select(
            *batch.columns, F.lit(False).alias("is_new")
        )
        history = (
            incoming.union(stored)
            .groupBy(batch.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        with cached(history):
            self._write_entries(history, label)

    def _write_entries(self, history: DataFrame, label: str) -> None:
        """Upsert new versions and their successors, as an out-of-order version changes what its successor retracts."""
        changed = deduplicate_versions(
            history, before=previous("booking", "is_new")
        ).filter("is_new OR before.is_new")
        entries = delta_entries(F.col("booking"), F.col("before.booking"))
        self.versions.upsert(
            changed.select(*VERSION_KEY, "booking", entries.alias("entries")), label
        )
