"""CSV feed queries: loading, quarantine, schema drift and the file-based daily close."""

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators.daily_series import DAY_KEY
from squarebook.operators.feeds import (
    BLOTTER_FEED,
    SNAPSHOT_FEED,
    Feed,
    detect_header_drift,
)
from squarebook.operators.positions import AMOUNT_COLUMNS, with_official_figures
from squarebook.operators.reconciliation import divergence
from squarebook.plans.daily_close import (
    close_from_lines,
    close_new_deliveries,
    history_table,
)
from squarebook.plans.deliveries import delivered_trades_table, merge_deliveries
from squarebook.plans.loading import FeedTables, load_snapshot, load_trades
from squarebook.session import new_run_folder
from squarebook.sources.inputs import read_input

_LINE_TABLES = {
    BLOTTER_FEED.name: "blotter_csv_lines",
    SNAPSHOT_FEED.name: "snapshot_csv_lines",
}


def load_trade_blotter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the trade files, quarantine invalid lines, and return the typed raw table."""
    return load_trades(
        _read_feed_lines(spark, data_dir, BLOTTER_FEED),
        out_dir or new_run_folder(spark),
    ).drop("delivered_on")


def blotter_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the trade files and return the quarantined lines with their rejection reasons."""
    return _load_quarantined_lines(spark, data_dir, out_dir, BLOTTER_FEED)


def load_nop_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the position files and publish the official snapshot: the latest valid record per date and currency."""
    return load_snapshot(
        _read_feed_lines(spark, data_dir, SNAPSHOT_FEED),
        out_dir or new_run_folder(spark),
    )


def snapshot_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the position files and return the quarantined lines with their rejection reasons."""
    return _load_quarantined_lines(spark, data_dir, out_dir, SNAPSHOT_FEED)


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing or reordered columns in each delivered file, compared with its feed's expected header."""
    blotter_drift, snapshot_drift = (
        detect_header_drift(_read_feed_lines(spark, data_dir, feed), feed)
        for feed in (BLOTTER_FEED, SNAPSHOT_FEED)
    )
    return blotter_drift.unionByName(snapshot_drift)


def file_drop_incremental_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the trade files, apply a lookback merge for each delivery, and return the resulting confirmed trades."""
    out_dir = out_dir or new_run_folder(spark)
    table = delivered_trades_table(spark, out_dir)
    merge_deliveries(
        table, load_trades(_read_feed_lines(spark, data_dir, BLOTTER_FEED), out_dir)
    )
    return table.read()


def nop_close_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full daily close from the files, and return each position alongside the reported closing position."""
    lines = [
        _read_feed_lines(spark, data_dir, feed)
        for feed in (BLOTTER_FEED, SNAPSHOT_FEED)
    ]
    models = close_from_lines(*lines, out_dir or new_run_folder(spark)).models
    positions = with_official_figures(models["computed_nop"], models["staged_snapshot"])
    return positions.select(
        *DAY_KEY,
        *AMOUNT_COLUMNS,
        "snapshot_closing",
        divergence().alias("divergence_usd")
    )


def nop_close_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close each open delivery date using the merged trades, and return each close's new and restated positions."""
    out_dir = out_dir or new_run_folder(spark)
    close_new_deliveries(
        *(
            _read_feed_lines(spark, data_dir, feed)
            for feed in (BLOTTER_FEED, SNAPSHOT_FEED)
        ),
        out_dir
    )
    return history_table(spark, out_dir).read()


def _read_feed_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_input(spark, data_dir, _LINE_TABLES[feed.name])


def _load_quarantined_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    tables = FeedTables(spark, out_dir or new_run_folder(spark), feed)
    tables.load(_read_feed_lines(spark, data_dir, feed))
    return tables.quarantine.read()
