"""Trade blotter queries: staging, deduplication, confirmed trades, incremental merges and data quality."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators import blotter_health, versions
from squarebook.operators.trades import (
    aggregate_daily_flows,
    deduplicate_trades,
    filter_by_ingestion_time,
    stage_trades,
)
from squarebook.plans.merges import (
    cutoff_label,
    merge_in_runs,
    merge_lookback,
    merged_trades_table,
)
from squarebook.plans.publishing import publish, publish_confirmed_trades
from squarebook.plans.staging import stage_input
from squarebook.queries.desk import DeskInputs
from squarebook.queries.period import MERGE_CUTOFFS
from squarebook.session import new_run_folder


def staged_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast raw trades to the declared schema and recompute the USD value from amount and rate."""
    return stage_trades(
        stage_input(spark, data_dir, "trade_blotter", out_dir or new_run_folder(spark))
    )


def deduped_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each trade, dropping trades whose latest version has no status."""
    return deduplicate_trades(DeskInputs(spark, data_dir).blotter)


def deduped_trades_status_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's latest version that has a status, so an update without one does not drop the trade."""
    return versions.get_latest_with_status(DeskInputs(spark, data_dir).blotter).select(
        "trade_ref",
        "trade_date",
        "currency",
        "side",
        "usd_equivalent",
        "status",
        "ingested_at",
        "skipped_versions",
    )


def confirmed_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the trades whose latest version is confirmed, after checking that their key is unique and non-null."""
    return publish_confirmed_trades(
        DeskInputs(spark, data_dir).trades, out_dir or new_run_folder(spark)
    )


def daily_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed buys, sells and trade counts by trade date and currency."""
    return aggregate_daily_flows(DeskInputs(spark, data_dir).trades)


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail of every trade: each version's validity period and what it changed."""
    return versions.build_version_history(DeskInputs(spark, data_dir).blotter)


def confirmed_trades_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = MERGE_CUTOFFS,
) -> DataFrame:
    """Return confirmed trades after an upsert-only lookback merge at each of ``cutoffs`` and one over all rows."""
    blotter = DeskInputs(spark, data_dir).dated_blotter
    table = merged_trades_table(spark, out_dir or new_run_folder(spark))
    for cutoff in cutoffs:
        merge_lookback(
            table,
            filter_by_ingestion_time(blotter, end=cutoff),
            label=cutoff_label(cutoff),
        )
    merge_lookback(table, blotter)
    return table.read()


def confirmed_trades_retracting_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = MERGE_CUTOFFS,
) -> DataFrame:
    """Return the inserts, updates and deletes each run applies to keep confirmed trades equal to a full rebuild."""
    table = merged_trades_table(
        spark, out_dir or new_run_folder(spark), "merged_trades_with_deletes"
    )
    return merge_in_runs(table, DeskInputs(spark, data_dir).dated_blotter, cutoffs)


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MERGE_CUTOFFS
) -> DataFrame:
    """Find stale trades that the upsert-only merge retains although they are no longer confirmed."""
    return versions.find_merge_drift(DeskInputs(spark, data_dir).blotter, cutoffs)


def data_quality_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every trade version that violates a business rule, one row per failed rule."""
    desk = DeskInputs(spark, data_dir)
    failures = blotter_health.find_rule_failures(desk.blotter, desk.snapshot)
    return publish("rule_failures", failures, out_dir or new_run_folder(spark))


def ingestion_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per ingestion date by outcome: duplicate, superseded, missing status, confirmed or other."""
    return blotter_health.reconcile_row_counts(DeskInputs(spark, data_dir).blotter)


def usd_rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between source and recomputed USD values, and amounts that overflow 32 bits, per currency."""
    return blotter_health.stored_usd_drift(DeskInputs(spark, data_dir).blotter)


def blotter_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw blotter column: null count, approximate distinct count and maximum string length."""
    return blotter_health.profile_columns(DeskInputs(spark, data_dir).blotter)
