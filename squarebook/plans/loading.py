"""Load delivered CSV files into raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators.feeds import (
    BLOTTER_FEED,
    LINE_KEY,
    SNAPSHOT_FEED,
    Feed,
    filter_valid_records,
    validate_records,
    get_latest_snapshot_records,
    rejected,
)
from squarebook.operators.lookup import prefilter_by_keys
from squarebook.plans.publishing import publish
from squarebook.sources.layouts import BY_INGESTION_DAY, FLAT
from squarebook.sources.tables import Table
from squarebook.tuning import cached


def load_trades(lines: DataFrame, folder: str) -> DataFrame:
    """Load trade file ``lines`` and return all valid trade records loaded so far."""
    tables = FeedTables(lines.sparkSession, folder, BLOTTER_FEED)
    tables.load(lines)
    return tables.raw.read()


def load_snapshot(lines: DataFrame, folder: str) -> DataFrame:
    """Load position file ``lines`` and publish the latest record per date and currency as the snapshot."""
    tables = FeedTables(lines.sparkSession, folder, SNAPSHOT_FEED)
    tables.load(lines)
    return publish(
        SNAPSHOT_FEED.name, get_latest_snapshot_records(tables.raw.read()), folder
    )


class FeedTables:
    """The ``raw`` and ``quarantine`` tables of one feed. Every delivered record is written to exactly one of them."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        self.feed = feed
        layout = BY_INGESTION_DAY if "ingested_at" in feed.required else FLAT
        self.raw = Table(spark, f"{folder}/raw_{feed.name}", layout=layout)
        self.quarantine = Table(spark, f"{folder}/{feed.name}_quarantine")

    def load(self, lines: DataFrame) -> None:
        """Validate and append the ``lines`` not already in either table, so reruns and restarts are idempotent."""
        with cached(
            validate_records(lines, self.feed, skip=self._loaded_among(lines))
        ) as validated:
            self.raw.append(filter_valid_records(validated))
            self.quarantine.append(rejected(validated))

    def _loaded_among(self, lines: DataFrame) -> DataFrame | None:
        loaded_keys = [
            table.read().select(LINE_KEY)
            for table in (self.raw, self.quarantine)
            if table.exists()
        ]
        return (
            prefilter_by_keys(
                reduce(DataFrame.union, loaded_keys),
                lines.select("file_name").distinct(),
            )
            if loaded_keys
            else None
        )
