"""Declared schemas for the trading desk's inputs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from squarebook.functions.money import AMOUNT, TOTAL

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BIGINT = LongType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRADE_BLOTTER = schema(
    trade_ref=TEXT,
    trade_date=DATE,
    value_date=DATE,
    currency=TEXT,
    side=TEXT,
    amount_local=DecimalType(18, 3),
    rate=DoubleType(),
    usd_equivalent=AMOUNT,
    counterparty=TEXT,
    trader=TEXT,
    status=TEXT,
    notes=TEXT,
    ingested_at=TIMESTAMP,
)

DAILY_NOP_SNAPSHOT = schema(
    snapshot_date=DATE,
    currency=TEXT,
    is_trading_day=BooleanType(),
    opening_position_usd=AMOUNT,
    net_buys_usd=AMOUNT,
    net_sells_usd=AMOUNT,
    closing_position_usd=AMOUNT,
    confirmed_trade_count=BIGINT,
)

TRADES_LEDGER = schema(
    event_seq=BIGINT,
    trade_id=TEXT,
    event_type=TEXT,
    currency=TEXT,
    amount_usd=AMOUNT,
    trade_date=DATE,
    counterparty=TEXT,
    event_ts=TIMESTAMP,
    publish_time=TIMESTAMP,
)

TRADE_MESSAGES = schema(
    message_id=BIGINT,
    ordering_key=TEXT,
    publish_time=TIMESTAMP,
    acked_at=TIMESTAMP,
    body=TEXT,
)
DEAD_LETTER_REPAIRS = schema(
    message_id=BIGINT, repaired_at=TIMESTAMP, approved=BooleanType(), body=TEXT
)
CSV_LINES = schema(file_name=TEXT, line_no=BIGINT, delivered_on=DATE, line=TEXT)
ALERT_EVENTS = schema(
    triggered_at=TIMESTAMP, alert_type=TEXT, currency=TEXT, payload=TEXT
)
ALERT_STATE = schema(alert_type=TEXT, currency=TEXT, last_triggered_at=TIMESTAMP)
NOTICES = schema(
    triggered_at=TIMESTAMP,
    alert_type=TEXT,
    currency=TEXT,
    event_date=DATE,
    measure=TOTAL,
    payload=TEXT,
    message=TEXT,
)
CURRENCY_COUNTRIES = schema(currency=TEXT, country=TEXT)
PUBLIC_HOLIDAYS = schema(country=TEXT, holiday_date=DATE, holiday_name=TEXT)

INPUT_TABLES = {
    "trade_blotter": TRADE_BLOTTER,
    "daily_nop_snapshot": DAILY_NOP_SNAPSHOT,
    "trades_ledger": TRADES_LEDGER,
    "trade_messages": TRADE_MESSAGES,
    "dead_letter_repairs": DEAD_LETTER_REPAIRS,
    "blotter_csv_lines": CSV_LINES,
    "snapshot_csv_lines": CSV_LINES,
    "alert_events": ALERT_EVENTS,
    "alert_state": ALERT_STATE,
    "currency_countries": CURRENCY_COUNTRIES,
    "public_holidays": PUBLIC_HOLIDAYS,
}
