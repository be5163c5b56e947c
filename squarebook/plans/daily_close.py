"""End-to-end daily close, from delivered CSV files to validated and reconciled positions."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators.close_history import HISTORY_KEY, close_history
from squarebook.operators.feeds import BLOTTER_FEED, LINE_KEY, SNAPSHOT_FEED
from squarebook.plans.alerting import AlertManager
from squarebook.plans.deliveries import (
    deduplicated_trades_table,
    delivered_trades_table,
    find_first_changed_date,
    upsert_deduplicated_trades,
    merge_deliveries,
    aggregate_by_delivery_date,
)
from squarebook.plans.loading import FeedTables, load_snapshot, load_trades
from squarebook.plans.models import QualityReport, build_models, check_models
from squarebook.plans.publishing import read_published
from squarebook.sources.csv_files import read_delivered_lines
from squarebook.sources.tables import KeyedTable, Table
from squarebook.tuning import run_concurrently


@dataclass(frozen=True)
class CloseResult:
    """The models built by one close, keyed by name, and their data quality report."""

    models: dict[str, DataFrame]
    quality: QualityReport


def close_from_lines(
    blotter_lines: DataFrame, snapshot_lines: DataFrame, folder: str
) -> CloseResult:
    """Load both feeds, then build, publish and validate the models from all data loaded under ``folder``.

    Idempotent: a rerun produces the same tables.
    """
    blotter, snapshot = _load_feeds(blotter_lines, snapshot_lines, folder)
    models = build_models(blotter, snapshot, folder, tie_break=LINE_KEY)
    return CloseResult(models, check_models(models, folder))


def close_new_deliveries(
    blotter_lines: DataFrame, snapshot_lines: DataFrame, folder: str
) -> CloseResult | None:
    """Close all open delivery dates, merging trades within the lookback window. Return ``None`` if none are open.

    Tables are published as of the latest date, and :func:`history_table` records the results of each date's close.
    If files arrive for a closed date, that date and all later ones are reprocessed. The history is written last, with
    metadata on the input it covers, so the next call completes an interrupted run. Both the merge and the checks
    shuffle only the trades affected by these dates.
    """
    spark = blotter_lines.sparkSession
    trades = delivered_trades_table(spark, folder)
    history = history_table(spark, folder)
    blotter, snapshot = _load_feeds(blotter_lines, snapshot_lines, folder)
    snapshot_records = FeedTables(spark, folder, SNAPSHOT_FEED).raw.read()

    closed_counts = history.notes().get("records", {})
    dates = blotter_lines.union(snapshot_lines).select("delivered_on")
    records = blotter.select("delivered_on", "line_no").union(
        snapshot_records.select("delivered_on", "line_no")
    )
    current_counts = closed_counts | aggregate_by_delivery_date(
        dates.unionByName(records, allowMissingColumns=True), F.count("line_no")
    )
    first_open_date = find_first_changed_date(closed_counts, current_counts)
    if first_open_date is None and history.exists():
        return None

    run_dates = sorted(
        day for day in map(date.fromisoformat, current_counts) if day >= first_open_date
    )
    deduplicated = deduplicated_trades_table(spark, folder)
    is_incremental = deduplicated.exists()
    versions = merge_deliveries(
        trades,
        blotter,
        report_from=(first_open_date or date.max) if is_incremental else date.min,
    )
    upsert_deduplicated_trades(deduplicated, versions)
    models = build_models(
        blotter, snapshot, folder, LINE_KEY, trades.read(), deduplicated.read()
    )
    result = CloseResult(
        models,
        check_models(
            models, folder, versions.select("trade_ref") if is_incremental else None
        ),
    )
    metadata = {
        "records": current_counts,
        "positions": Table(spark, f"{folder}/computed_nop").last().number,
    }
    history.upsert(
        close_history(
            trades.read(), versions.filter("was_merged"), snapshot_records, run_dates
        ),
        notes=metadata,
    )
    return result


def history_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of per-currency figures reported and restated by each close in :func:`close_new_deliveries`."""
    return KeyedTable(spark, f"{folder}/close_history", HISTORY_KEY)


def read_drop_folder(
    spark: SparkSession, drop_folder: str, day: date | None = None
) -> list[DataFrame]:
    """Read both feeds' lines from ``<drop_folder>/<date>/<branch>/<feed>.csv``, for one ``day`` or all dates."""
    return [
        read_delivered_lines(spark, drop_folder, feed.name, day)
        for feed in (BLOTTER_FEED, SNAPSHOT_FEED)
    ]


def close_from_files(
    spark: SparkSession, drop_folder: str, folder: str, day: date | None = None
) -> CloseResult:
    """Run the close on the lines returned by :func:`read_drop_folder`."""
    return close_from_lines(*read_drop_folder(spark, drop_folder, day), folder)


def alert_on_last_close(spark: SparkSession, folder: str, now: datetime) -> DataFrame:
    """Run the alert checks on the output of the latest close, full or incremental, and return the fired alerts."""
    positions = Table(spark, f"{folder}/computed_nop")
    snapshot = read_published(spark, folder, SNAPSHOT_FEED.name)
    was_merged = (
        positions.exists()
        and history_table(spark, folder).notes().get("positions")
        == positions.last().number
    )
    trades = (
        delivered_trades_table(spark, folder)
        if was_merged
        else Table(spark, f"{folder}/confirmed_trades")
    )
    return AlertManager(spark, folder).run(
        positions.read(), trades.read(), snapshot, now
    )


def _load_feeds(
    blotter_lines: DataFrame, snapshot_lines: DataFrame, folder: str
) -> list[DataFrame]:
    return run_concurrently(
        blotter_lines.sparkSession,
        lambda: load_trades(blotter_lines, folder),
        lambda: load_snapshot(snapshot_lines, folder),
    )
