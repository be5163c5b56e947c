"""A persisted ledger and the live positions derived from it."""

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators.ledger import merge_live_positions, live_positions
from squarebook.sources.layouts import BY_PUBLICATION_DAY, Layout
from squarebook.sources.tables import KeyedTable, Table


class LiveLedger:
    """An append-only ``events`` table and per-currency ``positions``, updated incrementally from new events."""

    def __init__(
        self, spark: SparkSession, base_dir: str, layout: Layout = BY_PUBLICATION_DAY
    ):
        self.events = Table(spark, f"{base_dir}/ledger", layout=layout)
        self.positions = KeyedTable(spark, f"{base_dir}/ledger_positions", ["currency"])

    def update_positions(self) -> DataFrame:
        """Apply unprocessed event commits to the positions exactly once and return the current positions."""
        if pending_commits := self.events.commits(
            after=self.positions.notes().get("through", 0)
        ):
            updates = live_positions(self.events.read_commits(pending_commits))
            if self.positions.exists():
                updates = merge_live_positions(
                    self.positions.read().join(updates, "currency", "left_semi"),
                    updates,
                )
            self.positions.upsert(
                updates, notes={"through": pending_commits[-1].number}
            )
        return self.positions.read()
