"""Operators over the full version history of trades."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squarebook.functions.clock import moment
from squarebook.functions.money import AMOUNT, zero_if_null, signed_usd
from squarebook.operators.running import (
    WindowMeasure,
    following,
    previous,
    sum_after,
    sum_before,
    with_running_measures,
)
from squarebook.operators.slices import Slices
from squarebook.operators.trades import VERSION_KEY, is_confirmed, stage_trades
from squarebook.policy import CONFIRMED

AUDITED_FIELDS = ("amount_local", "currency", "rate", "side", "status", "trade_date")


def deduplicate_versions(blotter_df: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Deduplicate trade versions and compute ``measures`` per trade in ingestion order."""
    return with_running_measures(
        blotter_df,
        Slices.of(blotter_df, ["trade_ref"], ["ingested_at"]),
        distinct=True,
        **measures
    )


def build_version_history(blotter_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each version's validity interval and the audited fields it changed."""
    versions_df = deduplicate_versions(
        blotter_df.select(*VERSION_KEY, *AUDITED_FIELDS),
        earlier_versions=sum_before(F.lit(1)),
        before=previous(*AUDITED_FIELDS),
        after=following("ingested_at"),
    )
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
        for name in AUDITED_FIELDS
    ]
    return versions_df.select(
        "trade_ref",
        (F.col("earlier_versions") + 1).alias("version_no"),
        F.col("ingested_at").alias("valid_from"),
        F.col("after.ingested_at").alias("valid_to"),
        "status",
        F.col("before.status").alias("previous_status"),
        F.when(F.col("before").isNotNull(), F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def get_latest_with_status(blotter_df: DataFrame) -> DataFrame:
    """Return each trade's latest staged version with a non-null status, and the count of later null-status versions."""
    has_status = F.col("status").isNotNull()
    versions_df = deduplicate_versions(
        blotter_df,
        skipped_versions=sum_after(F.lit(1)),
        later_statuses=sum_after(has_status.cast("int")),
    )
    return stage_trades(
        versions_df.filter(has_status & (F.col("later_statuses") == 0)).drop(
            "later_statuses"
        )
    )


def derive_bookings(blotter_df: DataFrame) -> DataFrame:
    """Derive each row's ``booking`` struct (currency, date, signed amount), or null if unconfirmed or incomplete."""
    staged_df = stage_trades(blotter_df).withColumn("amount_usd", signed_usd())
    fields = ["currency", "trade_date", "amount_usd"]
    is_bookable = is_confirmed()
    for name in fields:
        is_bookable &= F.col(name).isNotNull()
    return staged_df.select(
        *VERSION_KEY, F.when(is_bookable, F.struct(*fields)).alias("booking")
    )


def delta_entries(booking: Column, previous_booking: Column) -> Column:
    """Return an array of signed ledger entries that retract ``previous_booking`` and apply ``booking`` if it changed."""

    def build_entry(entry_type: str, source_booking: Column, amount: Column) -> Column:
        fields = [
            source_booking[name].alias(name) for name in ("currency", "trade_date")
        ]
        entry_array = F.array(
            F.struct(
                F.lit(entry_type).alias("entry"), *fields, amount.alias("amount_usd")
            )
        )
        return F.when(
            source_booking.isNotNull() & ~booking.eqNullSafe(previous_booking),
            entry_array,
        ).otherwise(F.array())

    retraction = build_entry(
        "retract", previous_booking, -previous_booking["amount_usd"]
    )
    return F.concat(retraction, build_entry("apply", booking, booking["amount_usd"]))


def find_merge_drift(
    blotter_df: DataFrame, merge_cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return trades that are no longer confirmed but are retained by upsert-only merges at ``merge_cutoffs``."""
    version_struct = F.struct(
        "ingested_at",
        "status",
        "trade_date",
        "currency",
        "side",
        "amount_local",
        "rate",
    )
    versions_at_cutoffs = [
        F.max_by(
            version_struct,
            F.when(F.col("ingested_at") < moment(cutoff), F.col("ingested_at")),
        )
        for cutoff in sorted(merge_cutoffs, reverse=True)
    ]
    trades_df = blotter_df.groupBy("trade_ref").agg(
        F.coalesce(
            *(
                F.when(version["status"] == CONFIRMED, version)
                for version in versions_at_cutoffs
            )
        ).alias("kept"),
        F.max_by("status", "ingested_at").alias("current_status"),
        F.max("ingested_at").alias("changed_at"),
    )
    drifted_df = trades_df.filter(
        F.col("kept").isNotNull() & ~is_confirmed("current_status")
    )
    return stage_trades(
        drifted_df.select("trade_ref", "current_status", "changed_at", "kept.*")
    ).select(
        "trade_ref",
        "trade_date",
        "currency",
        F.col("ingested_at").alias("kept_ingested_at"),
        "current_status",
        "changed_at",
        zero_if_null(signed_usd()).cast(AMOUNT).alias("overstated_usd"),
    )
