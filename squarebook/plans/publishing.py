"""Publish result tables using write-audit-publish: a new version replaces the old only after passing its audit."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators.positions import POSITION_COLUMNS
from squarebook.operators.quality import AcceptedValues, Check, NotNull, Unique, require
from squarebook.operators.reconciliation import CLOSING_BREAKS
from squarebook.sources.layouts import BY_TRADE_DATE, FLAT, Layout
from squarebook.sources.tables import Table


def publish(
    name: str,
    df: DataFrame,
    folder: str,
    checks: Sequence[Check] = (),
    layout: Layout = FLAT,
) -> DataFrame:
    """Overwrite the table ``<folder>/<name>`` with ``df`` and return the stored rows, or raise if ``checks`` fail."""
    audit = partial(require, name, checks=checks) if checks else None
    return Table(df.sparkSession, f"{folder}/{name}", layout=layout).replace(
        df, audit=audit
    )


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest published version of the table ``name``."""
    return Table(spark, f"{folder}/{name}").read()


def publish_confirmed_trades(trades: DataFrame, folder: str) -> DataFrame:
    """Publish ``confirmed_trades``, laid out by date and currency. ``trade_ref`` must be unique and non-null."""
    return publish(
        "confirmed_trades",
        trades,
        folder,
        [NotNull("trade_ref"), Unique("trade_ref")],
        BY_TRADE_DATE,
    )


def publish_positions(positions: DataFrame, folder: str) -> DataFrame:
    """Publish ``computed_nop``."""
    return publish("computed_nop", positions.select(POSITION_COLUMNS), folder)


def publish_reconciliation(breaks: DataFrame, folder: str) -> DataFrame:
    """Publish ``nop_reconciliation``, provided that every break has an amount and none is a chain break.

    A chain break is an opening position that differs from the previous computed closing, which always indicates a bug.
    """
    checks = [NotNull("divergence_usd"), AcceptedValues("break_type", CLOSING_BREAKS)]
    return publish("nop_reconciliation", breaks, folder, checks)


def publish_break_summary(summary: DataFrame, folder: str) -> DataFrame:
    """Publish ``reconciliation_summary``."""
    return publish("reconciliation_summary", summary, folder)
