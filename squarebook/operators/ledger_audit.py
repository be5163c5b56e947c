"""Trade-level audit checks for the ledger."""

from datetime import time
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squarebook.functions.clock import reporting_date
from squarebook.functions.findings import true_condition_names
from squarebook.functions.money import TOTAL, zero_if_null, signed_usd, total
from squarebook.operators.ledger import EVENT_ORDER
from squarebook.operators.running import (
    max_before,
    min_overall,
    sum_before,
    with_running_measures,
)
from squarebook.operators.slices import Slices
from squarebook.operators.trades import get_current_bookings, is_confirmed
from squarebook.policy import AMENDMENT, CONFIRMATION, END_OF_DAY, EVENT_TYPES, REVERSAL

ROUNDING_TOLERANCE_USD = Decimal("0.05")


def find_sequence_issues(ledger: DataFrame) -> DataFrame:
    """Validate each trade's event sequence and return one row per event and issue found."""
    content_columns = ["trade_id", "event_type", "amount_usd", "event_ts"]
    events = ledger.select(*content_columns, *EVENT_ORDER)
    trade_slices = Slices.of(events, ["trade_id"], EVENT_ORDER)
    # A duplicated event can only be a hot key if its trade is one, so skip skew detection when no trade is hot.
    content_slices = (
        Slices.of(events, content_columns, EVENT_ORDER)
        if trade_slices.any_hot
        else Slices(content_columns, EVENT_ORDER)
    )

    event_type = F.col("event_type")
    events_with_history = with_running_measures(
        events,
        trade_slices,
        earlier_events=sum_before(F.lit(1)),
        earlier_usd=sum_before(F.col("amount_usd")),
        earlier_confirmations=sum_before((event_type == CONFIRMATION).cast("int")),
        latest_emitted=max_before(F.col("event_ts")),
    )
    issues = true_condition_names(
        out_of_order=F.col("latest_emitted") > F.col("event_ts"),
        orphan=event_type.isin(AMENDMENT, REVERSAL)
        & (F.col("earlier_confirmations") == 0),
        duplicate=F.col("earlier_copies") > 0,
        residual=(event_type == REVERSAL)
        & (F.col("earlier_usd") + F.col("amount_usd") != 0),
    )
    return with_running_measures(
        events_with_history, content_slices, earlier_copies=sum_before(F.lit(1))
    ).select(
        "event_seq",
        F.explode(issues).alias("issue"),
        "trade_id",
        (F.col("earlier_events") + 1).alias("event_no"),
    )


def find_corrections_after_freeze(
    ledger: DataFrame, cutoff: time = END_OF_DAY
) -> DataFrame:
    """Return amendments and reversals published after their trade date's cutoff, with the original confirmation."""
    events = ledger.filter(F.col("event_type").isin(*EVENT_TYPES)).withColumn(
        "reported_on", reporting_date(F.col("publish_time"), cutoff)
    )
    is_confirmation = F.col("event_type") == CONFIRMATION
    candidates = events.filter(
        is_confirmation | (F.col("reported_on") > F.col("trade_date"))
    )
    first_confirmation = min_overall(
        F.when(is_confirmation, F.struct(*EVENT_ORDER, "amount_usd"))
    )
    return (
        with_running_measures(
            candidates,
            Slices.of(ledger, ["trade_id"], EVENT_ORDER),
            original=first_confirmation,
        )
        .filter(~is_confirmation)
        .select(
            "event_seq",
            "trade_id",
            "currency",
            "event_type",
            "trade_date",
            "amount_usd",
            "reported_on",
            F.datediff("reported_on", "trade_date").alias("days_after_trade"),
            F.col("original.event_seq").alias("original_event_seq"),
            F.col("original.amount_usd").alias("original_amount_usd"),
        )
    )


def reconcile_with_blotter(ledger: DataFrame, blotter: DataFrame) -> DataFrame:
    """Return trades whose signed USD amount differs between the current blotter version and the ledger total."""
    blotter_amounts = get_current_bookings(blotter).select(
        "trade_ref",
        "status",
        zero_if_null(F.when(is_confirmed(), signed_usd())).alias("blotter_usd"),
    )
    ledger_totals = ledger.groupBy(F.col("trade_id").alias("trade_ref")).agg(
        total("amount_usd").alias("ledger_usd")
    )
    outcome = (
        F.when(F.col("blotter_usd").isNull(), "missing_in_blotter")
        .when(F.col("ledger_usd").isNull(), "missing_in_ledger")
        .when(~is_confirmed(), "not_confirmed")
        .when(F.abs("difference_usd") <= ROUNDING_TOLERANCE_USD, "rounding")
        .otherwise("amount_mismatch")
    )
    return (
        blotter_amounts.join(ledger_totals, "trade_ref", "full")
        .withColumn(
            "difference_usd",
            (zero_if_null("blotter_usd") - zero_if_null("ledger_usd")).cast(TOTAL),
        )
        .filter(F.col("difference_usd") != 0)
        .select(
            "trade_ref",
            outcome.alias("outcome"),
            "blotter_usd",
            "ledger_usd",
            "difference_usd",
        )
    )
