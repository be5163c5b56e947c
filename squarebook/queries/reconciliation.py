"""Reconciliation of computed positions against the official snapshot, and snapshot consistency checks."""

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators import reconciliation
from squarebook.operators.positions import ClosedDayPolicy
from squarebook.plans.publishing import (
    publish,
    publish_break_summary,
    publish_reconciliation,
)
from squarebook.queries.desk import DeskInputs
from squarebook.session import new_run_folder


def nop_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the continuity of computed positions, then publish classified closing breaks against the snapshot."""
    breaks = reconciliation.reconcile(DeskInputs(spark, data_dir).positions())
    return publish_reconciliation(breaks, out_dir or new_run_folder(spark))


def nop_reconciliation_rolled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the snapshot and chain breaks that arise when non-trading-day trades roll into the next opening."""
    breaks = reconciliation.reconcile(
        DeskInputs(spark, data_dir).positions(ClosedDayPolicy.ROLL)
    )
    return publish(
        "nop_reconciliation_rolled", breaks, out_dir or new_run_folder(spark)
    )


def reconciliation_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each break's expected and reported position, and the number of breaks from that date onward."""
    summary = reconciliation.summarise_breaks(
        reconciliation.reconcile(DeskInputs(spark, data_dir).positions())
    )
    return publish_break_summary(summary, out_dir or new_run_folder(spark))


def root_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each currency's first break, where its divergence from the snapshot began."""
    return reconciliation.find_first_breaks(
        reconciliation.reconcile(DeskInputs(spark, data_dir).positions())
    )


def break_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive divergent days into episodes to show how long each break persisted."""
    return reconciliation.find_divergence_episodes(
        DeskInputs(spark, data_dir).positions()
    )


def break_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days by currency and break type, including days on which only opening positions or flows differ."""
    return reconciliation.count_break_types(DeskInputs(spark, data_dir).positions())


def integrity_check_rolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose opening position differs from the previous close due to rolled-forward non-trading-day trades."""
    return reconciliation.find_overnight_breaks(
        DeskInputs(spark, data_dir).positions(ClosedDayPolicy.ROLL)
    )


def snapshot_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows whose opening position differs from the last reported close, including across date gaps."""
    return reconciliation.find_chain_breaks(DeskInputs(spark, data_dir).snapshot)


def snapshot_equation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows that are incomplete, do not balance, or report flows on a non-trading day."""
    return reconciliation.find_equation_breaks(DeskInputs(spark, data_dir).snapshot)
