"""Validate raw queue messages against the trade schema, repair rejected messages, and monitor schema drift."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squarebook.functions.clock import EPOCH, moment
from squarebook.functions.findings import (
    prevent_filter_pushdown,
    first_true_condition_name,
)
from squarebook.functions.json_text import (
    exact_amount,
    explode_members,
    json_type,
    member,
    number_text,
    string_value,
    with_members,
)
from squarebook.functions.money import AMOUNT
from squarebook.functions.typed_text import (
    DATE_PATTERN,
    TIME_PATTERN,
    cast_if_matches,
    strict_cast,
)
from squarebook.operators.ranking import latest_per_key
from squarebook.policy import EVENT_TYPES
from squarebook.sources.schemas import BIGINT, DATE, TIMESTAMP

EVENT_FIELDS = [
    "trade_id",
    "event_type",
    "currency",
    "amount_usd",
    "trade_date",
    "counterparty",
    "event_ts",
]
# Listed in validation order.
REQUIRED_FIELDS = [name for name in EVENT_FIELDS if name != "counterparty"]
EXPECTED_TYPES = {
    **{name: ["string"] for name in EVENT_FIELDS},
    "amount_usd": ["number"],
    "counterparty": ["string", "null"],
}

_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}\.\d{{3}}Z"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages. Redeliveries are identical rows, so they can be combined map-side before the shuffle."""
    return messages.distinct()


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``body`` into typed event fields, adding the ``reason`` and failing ``field`` for invalid messages."""
    is_object = F.col("members").isNotNull()
    field = F.when(
        is_object,
        first_true_condition_name(
            **{name: F.col(name).isNull() for name in REQUIRED_FIELDS}
        ),
    )
    reason = first_true_condition_name(
        not_json_object=~is_object,
        bad_value=member(F.col("field")).isNotNull(),
        missing_field=F.col("field").isNotNull(),
    )
    return (
        _with_typed_fields(messages)
        .withColumn("field", field)
        .select(
            *messages.columns,
            *EVENT_FIELDS,
            prevent_filter_pushdown(reason).alias("reason"),
            "field",
        )
    )


def select_valid_events(validated: DataFrame) -> DataFrame:
    """Return the valid ledger events from the output of :func:`validate_messages`."""
    return validated.filter(F.col("reason").isNull()).select(
        "message_id", *EVENT_FIELDS, "publish_time"
    )


def to_ledger_schema(events: DataFrame) -> DataFrame:
    """Convert :func:`select_valid_events` output to the ledger schema, using the message ID as the sequence number."""
    return events.withColumnRenamed("message_id", "event_seq")


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return the messages rejected by :func:`validate_messages`, with the columns needed to investigate them."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select(
        "message_id", "publish_time", "reason", "field", "body", "ordering_key"
    )


def get_latest_repairs(repairs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest repair for each message that operations staff saved at or before ``as_of``."""
    return latest_per_key(
        repairs.filter(F.col("repaired_at") <= moment(as_of)),
        ["message_id"],
        ["repaired_at"],
    )


def review_dead_letters(
    rejected: DataFrame, repairs: DataFrame, replayed: DataFrame
) -> DataFrame:
    """Determine each dead letter's ``outcome`` from the current ``repairs`` and the ``replayed`` events.

    Replayed messages include their event fields. Other messages get a ``suggested_body`` for staff to approve if
    fixing their format errors would make them valid.
    """
    suggestions = validate_messages(repair_format_errors(rejected)).filter(
        F.col("reason").isNull()
    )
    is_replayed = F.col("publish_time").isNotNull()
    is_approved = F.col("approved")
    outcome = first_true_condition_name(
        replayed=is_replayed,
        still_invalid=is_approved,
        withheld=~is_approved,
        undecided=F.col("repaired_at").isNotNull(),
        not_investigated=F.lit(True),
    )
    return (
        rejected.select("message_id", "reason", "field")
        .join(repairs.drop("body"), "message_id", "left")
        .join(replayed, "message_id", "left")
        .join(suggestions.select("message_id", "body"), "message_id", "left")
        .withColumns(
            {"outcome": outcome, "suggested_body": F.when(~is_replayed, F.col("body"))}
        )
        .select(
            "message_id",
            "reason",
            "field",
            "outcome",
            *EVENT_FIELDS,
            "publish_time",
            "suggested_body",
        )
    )


def repair_format_errors(rejected: DataFrame) -> DataFrame:
    """Return each dead letter's ``message_id`` and a new ``body`` with unambiguous format errors fixed.

    Handles an event type with the wrong case or padding, a quoted plain amount, a numeric yyyyMMdd date, a timestamp
    in epoch seconds, and a missing trade ID that the publisher set as the ordering key. Ambiguous values, such as
    03/06/2025 or "1.250,00", leave the new body invalid for operations staff to investigate.
    """
    iso_date = F.regexp_replace(
        number_text(_get_json_field("trade_date")),
        r"\A(\d{4})(\d\d)(\d\d)\z",
        "$1-$2-$3",
    )
    epoch_seconds = cast_if_matches(
        number_text(_get_json_field("event_ts")), r"\d{10}", BIGINT
    )
    repaired = {
        "trade_id": F.when(_get_json_field("trade_id").isNull(), F.col("ordering_key")),
        "event_type": F.lower(F.trim(string_value(_get_json_field("event_type")))),
        "amount_usd": strict_cast(string_value(_get_json_field("amount_usd")), AMOUNT),
        "trade_date": strict_cast(iso_date, DATE),
        "event_ts": moment(EPOCH) + F.make_dt_interval(secs=epoch_seconds),
    }
    fields = [
        F.coalesce(name, repaired[name]).alias(name) if name in repaired else name
        for name in EVENT_FIELDS
    ]
    body = F.to_json(
        F.struct(*fields), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    )
    return _with_typed_fields(rejected).select("message_id", body.alias("body"))


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level field name and JSON type: count, first and last seen times, and whether it is expected."""
    parsed = with_members(
        deduplicate_messages(messages.select("message_id", "publish_time", "body")),
        "body",
    )
    is_expected = F.lit(False)
    for name, types in EXPECTED_TYPES.items():
        is_expected |= (F.col("member") == name) & F.col("json_type").isin(types)
    return (
        explode_members(parsed.select("publish_time", "members"))
        .groupBy("member", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn("is_expected", is_expected)
    )


def _with_typed_fields(messages: DataFrame) -> DataFrame:
    """Add the body's ``members`` and the typed event fields, which are null for missing or invalid JSON values."""
    text = {name: string_value(_get_json_field(name)) for name in EVENT_FIELDS}
    typed_fields = {
        "trade_id": F.nullif(text["trade_id"], F.lit("")),
        "event_type": F.when(text["event_type"].isin(*EVENT_TYPES), text["event_type"]),
        "currency": F.nullif(text["currency"], F.lit("")),
        "amount_usd": exact_amount(number_text(_get_json_field("amount_usd"))),
        "trade_date": strict_cast(text["trade_date"], DATE),
        "counterparty": text["counterparty"],
        "event_ts": cast_if_matches(text["event_ts"], _TIMESTAMP_PATTERN, TIMESTAMP),
    }
    raw_fields = {f"_sent_{name}": member(name) for name in EVENT_FIELDS}
    return (
        with_members(messages, "body").withColumns(raw_fields).withColumns(typed_fields)
    )


def _get_json_field(name: str) -> Column:
    """Return the column holding a field's raw JSON value in the output of :func:`_with_typed_fields`."""
    return F.col(f"_sent_{name}")
