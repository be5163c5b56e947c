"""Table partitioning, clustering and sort order, chosen for partition pruning and data skipping."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Physical table layout. ``columns`` defines stored, SQL-derived columns; the first is the partition column.

    Rows are clustered into files by ``together``, as far as file size allows, and each file is sorted by ``order``.
    Dates are used throughout, because Spark skips Parquet row groups by date but not by ``timestamp_ntz``.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    together: Sequence[str] = ()
    order: Sequence[str] = ()

    @property
    def partition(self) -> list[str]:
        """The partition column as a list, empty if the table is unpartitioned."""
        return list(self.columns)[:1]

    def arrange(self, df: DataFrame, rebalance: bool = False) -> DataFrame:
        """Apply the layout to ``df`` for writing. ``rebalance`` balances file sizes even without clustering keys."""
        if self.columns:
            df = df.withColumns(
                {name: F.expr(expression) for name, expression in self.columns.items()}
            )
        if self.together or rebalance:
            df = df.hint("rebalance", *self.together)
        return (
            df.sortWithinPartitions(*self.partition, *self.order) if self.order else df
        )


_TRADE_MONTH = {"trade_month": "trunc(trade_date, 'month')"}
_PUBLICATION = {
    "published_in": "trunc(date(publish_time), 'month')",
    "published_on": "date(publish_time)",
}

FLAT = Layout()
BY_INGESTION_DAY = Layout(
    {"ingested_on": "date(ingested_at)"}, together=["ingested_on"]
)
# Partitioning by date and currency would create small files. Sorted monthly partitions skip just as much data.
BY_TRADE_DATE = Layout(
    _TRADE_MONTH, together=["trade_date"], order=["trade_date", "currency"]
)
BY_TRADE_MONTH_AND_REF = Layout(_TRADE_MONTH, order=["trade_ref"])
BY_PUBLICATION_DAY = Layout(_PUBLICATION, order=["published_on"])
BY_MONTH_AND_CURRENCY = Layout(_PUBLICATION, order=["currency", "published_on"])
BY_TRIGGER_DAY = Layout(
    {
        "triggered_in": "trunc(date(triggered_at), 'month')",
        "triggered_on": "date(triggered_at)",
    },
    order=["triggered_on"],
)
