"""Builders for test input rows. Dates are given as "MM-DD" and timestamps as "MM-DD HH:MM", all in 2025."""

import json
import uuid
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from squarebook.operators.lookup import BROADCAST_BYTES_SETTING
from squarebook.operators.slices import SLICE_ROWS_SETTING
from squarebook.sources import schemas

LARGE_SCALE_SETTINGS = {
    SLICE_ROWS_SETTING: "2",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

BLOTTER_HEADER = ",".join(schemas.TRADE_BLOTTER.fieldNames())
SNAPSHOT_HEADER = ",".join(schemas.DAILY_NOP_SNAPSHOT.fieldNames())


def on(text: str) -> date:
    return date.fromisoformat(f"2025-{text}")


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2025-{text}")


def make_trade(
    ref: str,
    ingested_at: str | datetime = "03-03 10:00",
    usd: float | str | None = 100,
    **fields,
) -> dict:
    """Build a trade version. Defaults to a confirmed buy of AAA on Monday 3 March at a rate of 1."""
    defaults = {
        "trade_date": "03-03",
        "currency": "AAA",
        "side": "BUY",
        "rate": 1.0,
        "status": "confirmed",
    }
    return {
        "trade_ref": ref,
        "ingested_at": ingested_at,
        "amount_local": usd,
        **defaults,
        **fields,
    }


def day(
    as_of_date: str | date, opening=0, buys=0, sells=0, closing=0, **fields
) -> dict:
    """Build an official snapshot row. Defaults to AAA, with Monday to Friday as trading days."""
    as_of_date = on(as_of_date) if isinstance(as_of_date, str) else as_of_date
    return {
        "snapshot_date": as_of_date,
        "currency": "AAA",
        "is_trading_day": as_of_date.weekday() < 5,
        "opening_position_usd": opening,
        "net_buys_usd": buys,
        "net_sells_usd": sells,
        "closing_position_usd": closing,
        "confirmed_trade_count": 0,
        **fields,
    }


def make_ledger_event(
    seq: int,
    published_at: str | datetime = "03-03 10:00",
    usd: float | str = 100,
    **fields,
) -> dict:
    """Build a ledger event. Defaults to a confirmation of trade T1 in AAA with no publish delay."""
    defaults = {
        "trade_id": "T1",
        "event_type": "confirmation",
        "currency": "AAA",
        "trade_date": "03-03",
    }
    return {
        "event_seq": seq,
        "amount_usd": usd,
        "event_ts": published_at,
        "publish_time": published_at,
        **defaults,
        **fields,
    }


def body(**members: str | None) -> str:
    """Build a message body from valid defaults. ``members`` overrides fields with raw JSON; ``None`` omits a field."""
    defaults = {
        "trade_id": "T1",
        "event_type": "confirmation",
        "currency": "AAA",
        "amount_usd": 100,
        "trade_date": "2025-03-03",
        "event_ts": "2025-03-03T10:00:00.000Z",
    }
    serialized = {name: json.dumps(value) for name, value in defaults.items()} | members
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in serialized.items() if text is not None
        )
        + "}"
    )


def message(
    message_id: int,
    payload: str | None,
    published_at: str | datetime = "03-03 10:00",
    **fields,
) -> dict:
    return {
        "message_id": message_id,
        "body": payload,
        "publish_time": published_at,
        **fields,
    }


def make_csv_file_rows(file_name: str, *lines: str | None) -> list[dict]:
    """Build one numbered row per line of a CSV file. ``file_name`` must start with the delivery date."""
    metadata = {
        "file_name": file_name,
        "delivered_on": date.fromisoformat(file_name.split("/")[0]),
    }
    return [
        {**metadata, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_trade_line(**fields: str) -> str:
    """Build a trade CSV line from valid defaults, overriding the given fields with raw text."""
    default_line = "T1,2025-03-03,2025-03-05,AAA,BUY,100,1,100,Bank,trd1,confirmed,,2025-03-03 10:00:00"
    return ",".join(
        (
            dict(zip(BLOTTER_HEADER.split(","), default_line.split(","))) | fields
        ).values()
    )


def create_df(schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def blotter(*rows: dict) -> DataFrame:
    return create_df(schemas.TRADE_BLOTTER, rows)


def snapshot(*rows: dict) -> DataFrame:
    return create_df(schemas.DAILY_NOP_SNAPSHOT, rows)


def ledger(*rows: dict) -> DataFrame:
    return create_df(schemas.TRADES_LEDGER, rows)


def messages(*rows: dict) -> DataFrame:
    return create_df(schemas.TRADE_MESSAGES, rows)


def create_csv_lines_df(*files: list[dict]) -> DataFrame:
    return create_df(schemas.CSV_LINES, [line for file in files for line in file])


def deliver(input_dir: str | Path, **tables: Iterable[dict]) -> None:
    """Append the given rows to each named input table under ``input_dir`` as one new Parquet file."""
    for name, rows in tables.items():
        table_dir = Path(input_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(schemas.INPUT_TABLES[name], rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    typed_rows = [
        {name: _cast_value(value, schema[name].dataType) for name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def _cast_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and data_type == schemas.DATE:
        return on(value)
    if isinstance(value, str) and data_type == schemas.TIMESTAMP:
        return at(value)
    return value
