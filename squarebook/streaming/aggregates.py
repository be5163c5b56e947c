"""Streaming aggregations over the ledger, each materialized as a table.

Spark partially aggregates each micro-batch before the shuffle and keeps the totals in its state store; updated rows
are upserted. There is deliberately no watermark, because late events must never be dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from squarebook.operators.delivery import delay_by_interval
from squarebook.operators.ledger import live_positions, trade_states
from squarebook.sources.tables import KeyedTable
from squarebook.streaming.runner import run_stream

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def track_live_positions(
    ledger: DataFrame, folder: str, every: timedelta | None = None
) -> KeyedTable:
    """Maintain the ``live_positions`` table: the sum of all event amounts per currency."""
    return _track_aggregate(
        live_positions(ledger), folder, "live_positions", "currency", every
    )


def track_trade_states(
    ledger: DataFrame, folder: str, every: timedelta | None = None
) -> KeyedTable:
    """Maintain the ``trade_states`` table: each trade's net amount and whether it is open or reversed.

    The state is unbounded, with one row per trade, so it is stored in RocksDB instead of on the executor heap.
    """
    return _track_aggregate(
        trade_states(ledger),
        folder,
        "trade_states",
        "trade_id",
        every,
        _ROCKSDB_STATE_SETTINGS,
    )


def track_publishing_delay(
    ledger: DataFrame, folder: str, every: timedelta | None = None
) -> KeyedTable:
    """Maintain the ``publishing_delay`` table: latency against the delivery target per monitoring interval."""
    return _track_aggregate(
        delay_by_interval(ledger), folder, "publishing_delay", "interval_start", every
    )


def _track_aggregate(
    aggregated_df: DataFrame,
    folder: str,
    name: str,
    key: str,
    every: timedelta | None,
    settings: dict | None = None,
) -> KeyedTable:
    table = KeyedTable(aggregated_df.sparkSession, f"{folder}/{name}", [key])

    def upsert_batch(batch: DataFrame, label: str) -> None:
        if table.find(label):
            # This batch is already committed, but Spark saves its state only when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(batch, label)

    run_stream(
        aggregated_df,
        folder,
        name,
        upsert_batch,
        every,
        mode="update",
        settings=settings,
    )
    return table
