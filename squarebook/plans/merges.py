"""Incremental merges that keep the confirmed trades table up to date without a full rebuild."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.functions.clock import moment
from squarebook.functions.findings import first_true_condition_name
from squarebook.operators.restatement import select_newer_versions
from squarebook.operators.trades import (
    get_confirmed_trades,
    get_current_bookings,
    filter_by_ingestion_time,
    is_confirmed,
)
from squarebook.policy import MERGE_LOOKBACK
from squarebook.sources.layouts import BY_TRADE_MONTH_AND_REF
from squarebook.sources.tables import KeyedTable
from squarebook.tuning import cached


def merged_trades_table(
    spark: SparkSession, folder: str, name: str = "merged_trades"
) -> KeyedTable:
    """Return a target table for the merges in this module. Each merge strategy needs its own table."""
    return KeyedTable(spark, f"{folder}/{name}", ["trade_ref"], BY_TRADE_MONTH_AND_REF)


def lookback_start(watermark: datetime, lookback: timedelta) -> datetime:
    """Return the earliest ingestion time a merge accepts. An empty table's ``watermark`` is ``datetime.min``."""
    return watermark - min(lookback, watermark - datetime.min)


def cutoff_label(cutoff: datetime) -> str:
    """Return the commit label for a run up to ``cutoff``.

    Each such run must be applied only once: replaying it after later runs would restore outdated versions.
    """
    return f"before_{cutoff:%Y%m%dT%H%M%S.%f}"


def merge_lookback(
    table: KeyedTable,
    blotter: DataFrame,
    lookback: timedelta = MERGE_LOOKBACK,
    label: str = "",
) -> None:
    """Upsert the confirmed trades ingested no more than ``lookback`` before the table's high watermark.

    Nothing is deleted, so a trade that is later reversed keeps its last merged row. The time filter can be applied
    before the deduplication shuffle, because a trade's latest version passes it whenever any version does. The
    watermark is saved in each commit's metadata, so existing rows are never scanned.
    """
    watermark = datetime.fromisoformat(
        table.notes().get("newest", datetime.min.isoformat())
    )

    def build_metadata(written: DataFrame) -> dict:
        return {
            "newest": max(
                watermark, written.agg(F.max("ingested_at")).first()[0] or watermark
            ).isoformat()
        }

    table.upsert(
        get_confirmed_trades(
            filter_by_ingestion_time(blotter, start=lookback_start(watermark, lookback))
        ),
        label,
        build_metadata,
    )


@contextmanager
def newer_than_stored(table: KeyedTable, blotter: DataFrame) -> Iterator[DataFrame]:
    """Yield the latest version of each trade in ``blotter`` that is new or supersedes its row in ``table``.

    Within the ``with`` block, ``blotter`` is read only once.
    """
    incoming = get_current_bookings(blotter)
    if not table.exists():
        yield select_newer_versions(incoming, incoming.limit(0))
        return
    with cached(incoming):
        yield select_newer_versions(
            incoming, table.read_for(incoming.select("trade_ref"))
        )


def merge_with_deletes(
    table: KeyedTable,
    blotter: DataFrame,
    since: datetime | None = None,
    label: str = "",
) -> DataFrame:
    """Update ``table`` to match a full rebuild from ``blotter``, and return the applied changes.

    Only trades with a version ingested at or after ``since`` are processed; pass the previous run's cutoff.
    """
    if existing_commit := table.find(label):
        return _describe_changes(table.read_commits([existing_commit]))
    with newer_than_stored(
        table, filter_by_ingestion_time(blotter, start=since)
    ) as newer_versions:
        return _describe_changes(
            table.upsert(
                _filter_effective_changes(newer_versions),
                label,
                delete_if=~is_confirmed(),
            )
        )


def merge_in_runs(
    table: KeyedTable, blotter: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Merge with deletes up to each of ``cutoffs``, then merge the remainder, and return the changes by ``run_no``.

    Runs are labelled by the input they covered. Later versions extend the last run, which reports its net changes.
    Late-arriving versions from before the last cutoff change the input of earlier runs, so all runs are reprocessed.
    """
    last_cutoff = max(cutoffs, default=datetime.min)
    closed_count, total_count = blotter.agg(
        F.count_if(F.col("ingested_at") < moment(last_cutoff)), F.count("*")
    ).first()
    labels = [f"{cutoff_label(cutoff)}_of_{closed_count}" for cutoff in cutoffs]
    if labels and table.exists() and not table.find(labels[0]):
        table.replace(table.read().limit(0))

    runs = [
        merge_with_deletes(
            table, filter_by_ingestion_time(blotter, end=cutoff), since, label
        )
        for (since, cutoff), label in zip(pairwise([None, *cutoffs]), labels)
    ]
    last_run = merge_with_deletes(
        table, blotter, last_cutoff, f"all_{total_count}_after_{closed_count}"
    )
    if (
        len(
            last_run_commits := table.commits(
                after=table.find(labels[-1]).number if labels else 0
            )
        )
        > 1
    ):
        last_run = _describe_changes(
            _collapse_changes(table.read_commits(last_run_commits))
        )
    numbered_runs = (
        run.select(F.lit(run_no).alias("run_no"), "*")
        for run_no, run in enumerate([*runs, last_run], 1)
    )
    return reduce(DataFrame.unionByName, numbered_runs)


def _filter_effective_changes(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("_replaced").isNotNull() | is_confirmed())


def _collapse_changes(changes: DataFrame) -> DataFrame:
    """Collapse several commits into one net change per trade, from the first before-image to the last after-image."""
    net_changes = changes.groupBy("trade_ref").agg(
        F.max_by(
            F.struct("status", "usd_equivalent", "ingested_at"), "_revision"
        ).alias("version"),
        F.min_by("_replaced", "_revision").alias("_replaced"),
    )
    return _filter_effective_changes(
        net_changes.select("trade_ref", "version.*", "_replaced")
    )


def _describe_changes(changes: DataFrame) -> DataFrame:
    has_previous = F.col("_replaced").isNotNull()
    return changes.select(
        "trade_ref",
        first_true_condition_name(
            delete=~is_confirmed(), update=has_previous, insert=~has_previous
        ).alias("action"),
        F.col("_replaced.usd_equivalent").alias("old_usd"),
        F.when(is_confirmed(), F.col("usd_equivalent")).alias("new_usd"),
        F.col("_replaced.ingested_at").alias("old_ingested_at"),
        F.when(is_confirmed(), F.col("ingested_at")).alias("new_ingested_at"),
    )
