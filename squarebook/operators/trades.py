"""Confirmed trades and daily flows derived from the blotter, which holds every received version of every trade."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squarebook.functions.clock import calendar_day, moment
from squarebook.functions.money import TOTAL, usd_for_side, usd_value
from squarebook.operators.ranking import latest_per_key
from squarebook.policy import BUY, CONFIRMED, SELL

VERSION_KEY = ["trade_ref", "ingested_at"]
CONFIRMED_COLUMNS = [
    "trade_ref",
    "trade_date",
    "currency",
    "side",
    "amount_local",
    "rate",
    "status",
    "usd_equivalent",
    "ingested_at",
]


def is_confirmed(status_col: str = "status") -> Column:
    """Return whether the status is exactly 'confirmed'. A null status evaluates to false."""
    return F.col(status_col).eqNullSafe(CONFIRMED)


def recomputed_usd() -> Column:
    """Compute a trade version's USD value from its local amount and rate."""
    return usd_value(F.col("amount_local"), F.col("rate"))


def stage_trades(blotter_df: DataFrame) -> DataFrame:
    """Recompute ``usd_equivalent``, since the source value is often off by a few cents."""
    return blotter_df.withColumn("usd_equivalent", recomputed_usd())


def filter_by_ingestion_time(
    blotter_df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the versions ingested from ``start`` (inclusive) to ``end`` (exclusive). Both bounds are optional.

    Spark cannot skip Parquet row groups on a ``timestamp_ntz`` filter. To enable partition pruning on a large
    blotter, partition it by an ``ingested_on`` column holding the date of ``ingested_at``.
    """
    if "ingested_on" in blotter_df.columns:
        start_date = (start or datetime.min).date()
        end_date = (end or datetime.max).date()
        blotter_df = blotter_df.filter(
            F.col("ingested_on").between(
                calendar_day(start_date), calendar_day(end_date)
            )
        )
    if start is not None:
        blotter_df = blotter_df.filter(F.col("ingested_at") >= moment(start))
    if end is not None:
        blotter_df = blotter_df.filter(F.col("ingested_at") < moment(end))
    return blotter_df


def get_current_versions(
    blotter_df: DataFrame, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each trade, using ``tiebreak_cols`` to break ties on ``ingested_at``."""
    return latest_per_key(blotter_df, ["trade_ref"], ["ingested_at", *tiebreak_cols])


def get_current_bookings(blotter_df: DataFrame) -> DataFrame:
    """Return ``CONFIRMED_COLUMNS`` for the latest staged version of each trade, with any status including null."""
    return stage_trades(get_current_versions(blotter_df)).select(CONFIRMED_COLUMNS)


def deduplicate_trades(
    blotter_df: DataFrame, tiebreak_cols: Sequence[str] = (), stage_first: bool = False
) -> DataFrame:
    """Return the latest staged record per trade, excluding trades whose latest version has a null status.

    ``stage_first`` computes the USD value before the shuffle. This reduces shuffle size for jobs that use neither
    amount nor rate downstream, and increases it for jobs that keep them.
    """
    has_status = F.col("status").isNotNull()
    if stage_first:
        return get_current_versions(stage_trades(blotter_df), tiebreak_cols).filter(
            has_status
        )
    return stage_trades(
        get_current_versions(blotter_df, tiebreak_cols).filter(has_status)
    )


def filter_confirmed(trades_df: DataFrame) -> DataFrame:
    """Filter deduplicated trades to those with a confirmed status."""
    return trades_df.filter(is_confirmed()).select(CONFIRMED_COLUMNS)


def get_confirmed_trades(
    blotter_df: DataFrame, tiebreak_cols: Sequence[str] = (), stage_first: bool = False
) -> DataFrame:
    """Return the trades whose latest version is confirmed. Only these affect positions."""
    return filter_confirmed(deduplicate_trades(blotter_df, tiebreak_cols, stage_first))


def aggregate_daily_flows(trades_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate buys, sells (both positive), trade count and any ``extra_aggs`` by trade date and currency."""
    return trades_df.groupBy("trade_date", "currency").agg(
        F.sum(usd_for_side(BUY)).cast(TOTAL).alias("net_buys_usd"),
        F.sum(usd_for_side(SELL)).cast(TOTAL).alias("net_sells_usd"),
        F.count("*").alias("confirmed_trade_count"),
        *extra_aggs,
    )
