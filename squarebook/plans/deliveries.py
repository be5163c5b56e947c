"""Merge delivered trade files within the lookback window, with the same result as one merge per delivery date.

Any backlog is processed in a single pass. This works because the lookback cutoff never moves backwards, so a record
can only be merged on the day it becomes its trade's latest version. The cutoff can be derived from those records
alone, since a record newer than every row in the table is always merged.
"""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squarebook.functions.clock import calendar_day
from squarebook.operators.feeds import LINE_KEY
from squarebook.operators.lookup import prefilter_by_keys
from squarebook.operators.ranking import latest_per_key
from squarebook.operators.trades import CONFIRMED_COLUMNS, is_confirmed, stage_trades
from squarebook.plans.merges import lookback_start
from squarebook.policy import MERGE_LOOKBACK
from squarebook.sources.layouts import BY_TRADE_DATE
from squarebook.sources.tables import KeyedTable
from squarebook.tuning import checkpoint_reliably


def delivered_trades_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the confirmed trades table maintained by :func:`merge_deliveries`."""
    return KeyedTable(
        spark, f"{folder}/merged_deliveries", ["trade_ref"], BY_TRADE_DATE
    )


def deduplicated_trades_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each trade's latest delivered version, maintained by :func:`upsert_deduplicated_trades`."""
    return KeyedTable(spark, f"{folder}/deduplicated_deliveries", ["trade_ref"])


def aggregate_by_delivery_date(df: DataFrame, agg_expr: Column) -> dict[str, object]:
    """Collect ``agg_expr`` per delivery date, keyed by ISO date string. Only one row per date reaches the driver."""
    return dict(
        df.groupBy(F.col("delivered_on").cast("string")).agg(agg_expr).collect()
    )


def find_first_changed_date(
    previous: Mapping[str, object], current: Mapping[str, object]
) -> date | None:
    """Return the earliest delivery date in ``current`` whose value differs from ``previous``, if any."""
    return min(
        (
            date.fromisoformat(day)
            for day, value in current.items()
            if previous.get(day) != value
        ),
        default=None,
    )


def merge_deliveries(
    table: KeyedTable,
    records: DataFrame,
    lookback: timedelta = MERGE_LOOKBACK,
    report_from: date = date.max,
) -> DataFrame:
    """Update ``table`` to match a date-by-date merge of all loaded CSV ``records`` into an empty table.

    Each commit's metadata holds the record count and the latest merged ingestion time per date. Processing restarts at
    the earliest date with new files, so late files are treated as if they arrived on time, regardless of later merges.

    Returns every version that was ever its trade's latest, with ``delivered_on`` and a ``was_merged`` flag. The result
    covers at least the trades with a record delivered on or after that date or ``report_from``, whichever is earlier.
    """
    counts = aggregate_by_delivery_date(records, F.count("*"))
    metadata = table.notes()
    first_changed_date = find_first_changed_date(metadata.get("records", {}), counts)
    is_pending = F.col("delivered_on") >= calendar_day(
        min(first_changed_date or date.max, report_from)
    )
    if table.exists():
        records = prefilter_by_keys(
            records, records.filter(is_pending).select("trade_ref")
        )
    superseding = checkpoint_reliably(_select_superseding_records(records))

    pending_max_times = aggregate_by_delivery_date(
        superseding.filter(is_pending & is_confirmed()),
        F.max("ingested_at").cast("string"),
    )
    merged_max_times = {
        day: ts
        for day, ts in metadata.get("newest", {}).items()
        if day < str(first_changed_date or date.max)
    }
    max_times = merged_max_times | pending_max_times
    flagged = stage_trades(superseding).withColumn(
        "_in_time", is_confirmed() & _is_within_lookback(max_times, lookback)
    )
    if first_changed_date or not table.exists():
        # A late-arriving file can undo a merge by advancing a later date's cutoff or superseding that date's record.
        changes = latest_per_key(
            flagged, ["trade_ref"], ["_in_time", "delivered_on"]
        ).select(*CONFIRMED_COLUMNS, "_in_time")
        table.upsert(
            changes,
            notes={"records": counts, "newest": max_times},
            delete_if=~F.col("_in_time"),
        )
    return flagged.withColumnRenamed("_in_time", "was_merged")


def upsert_deduplicated_trades(table: KeyedTable, versions: DataFrame) -> None:
    """Upsert each trade's latest version from the output of :func:`merge_deliveries`. A null status deletes the trade.

    No lookback applies, so the result is equivalent to deduplicating all loaded records.
    """
    latest_versions = latest_per_key(versions, ["trade_ref"], ["delivered_on"]).select(
        CONFIRMED_COLUMNS
    )
    table.upsert(latest_versions, delete_if=F.col("status").isNull())


def _select_superseding_records(records: DataFrame) -> DataFrame:
    """Return the records that became their trade's latest version on their delivery date."""
    order_cols = ["ingested_at", *LINE_KEY]
    # Deduplicating by trade and delivery date bounds each window partition by the number of dates.
    daily_latest = latest_per_key(records, ["trade_ref", "delivered_on"], order_cols)
    running_max = F.max(F.struct(order_cols)).over(
        Window.partitionBy("trade_ref").orderBy("delivered_on")
    )
    return (
        daily_latest.withColumn("takes_over", F.struct(order_cols) == running_max)
        .filter("takes_over")
        .select(*CONFIRMED_COLUMNS, "delivered_on")
    )


def _is_within_lookback(max_times: Mapping[str, str], lookback: timedelta) -> Column:
    """Return a condition that is true for records ingested at or after their delivery date's lookback cutoff.

    ``max_times`` holds the latest ingestion time of each date's confirmed superseding records. A date's cutoff is the
    high watermark over all earlier dates, minus ``lookback``.
    """
    days = sorted(max_times)
    prior_watermarks = accumulate(
        (datetime.fromisoformat(max_times[day]) for day in days),
        max,
        initial=datetime.min,
    )
    cutoffs = ",".join(
        f"{day}={lookback_start(watermark, lookback)}"
        for day, watermark in zip(days, prior_watermarks)
    )
    cutoff_by_date = F.str_to_map(F.lit(cutoffs), F.lit(","), F.lit("=")).cast(
        "map<string, timestamp_ntz>"
    )
    return F.col("ingested_at") >= cutoff_by_date[F.col("delivered_on").cast("string")]
