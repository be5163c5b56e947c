"""A small synthetic trading dataset of edge cases, including deliberately malformed messages and CSV lines.

The data is skewed: one trade, one currency and one file each account for about a third of their table. It also has
duplicate rows, nulls in every nullable column, and timestamps and amounts near the jobs' cutoffs and limits.
"""

import csv
import io
import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from squarebook.policy import CARRY_FORWARD_ALERT, EVENT_TYPES, LIMIT_ALERT, STALE_ALERT
from squarebook.queries.period import FIRST_DAY, NOW, TODAY
from tests.support.rows import (
    BLOTTER_HEADER,
    SNAPSHOT_HEADER,
    body,
    make_csv_file_rows,
    on,
)

DAYS = [
    FIRST_DAY + timedelta(days=offset) for offset in range((TODAY - FIRST_DAY).days + 1)
]
EDGE_DAYS = [
    on(text)
    for text in "03-09 03-31 05-01 05-15 06-01 06-15 06-16 06-23 06-27 06-30".split()
]
EDGE_TIMES = [
    time(0),
    time(2, 30),
    time(17, 30),
    time(18),
    time(18, 0, 0, 1),
    time(23, 59, 59, 999_999),
]
OFF_CALENDAR_DAYS = [date(2024, 12, 31), on("07-04")]

TRADED_CURRENCIES = ["AAA", "AAA", "AAA", "BBB", "BBB.B1", "CCC", "É€", "DDD", "EEE"]
LISTED_CURRENCIES = [*sorted(set(TRADED_CURRENCIES)), "IDLE"]
ALERT_TYPES = [LIMIT_ALERT, CARRY_FORWARD_ALERT, STALE_ALERT, "retired_check"]


class EdgeCaseGenerator:
    """Generate all input tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "trade_blotter": self.blotter(),
            "daily_nop_snapshot": self.snapshot(),
            "trades_ledger": self.ledger(),
            "trade_messages": self.messages(),
            "blotter_csv_lines": self.csv_lines(
                "trade_blotter", BLOTTER_HEADER, self.blotter()
            ),
            "snapshot_csv_lines": self.csv_lines(
                "daily_nop_snapshot", SNAPSHOT_HEADER, self.corrected_snapshot()
            ),
            "alert_events": self.alert_log(),
            "alert_state": self.alert_state(),
            "currency_countries": self.countries(),
            "public_holidays": self.holidays(),
            "dead_letter_repairs": self.repairs(),
        }
        return {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.9 else self.pick(*edge_cases)

    def day(self) -> date:
        return self.pick(*self.pick(DAYS, DAYS, EDGE_DAYS))

    def moment(self) -> datetime:
        random_time = time(
            self.random.randrange(24),
            self.random.randrange(60),
            self.random.randrange(60),
        )
        return datetime.combine(
            self.mostly(self.day(), *OFF_CALENDAR_DAYS),
            self.pick(random_time, self.pick(*EDGE_TIMES)),
        )

    def amount(self, upper_bound: int) -> Decimal:
        return Decimal(self.random.randrange(upper_bound * 100)).scaleb(-2)

    def trade_id(self) -> str:
        return self.pick(
            "HOT", f"T{self.random.randrange(400)}", f"t{self.random.randrange(100)} "
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 20)
            + rows[:1] * (len(rows) // 2)
        )

    def blotter(self) -> list[dict]:
        version_keys = dict.fromkeys(
            (self.trade_id(), self.moment()) for _ in range(1200)
        )
        return self.with_copies([self.version(*key) for key in version_keys])

    def version(self, trade_ref: str, ingested_at: datetime) -> dict:
        trade_date = ingested_at.date() - timedelta(
            days=self.pick(-1, 0, 0, 0, 3, 4, 20)
        )
        return {
            "trade_ref": trade_ref,
            "trade_date": self.mostly(trade_date, None, *OFF_CALENDAR_DAYS),
            "value_date": self.mostly(trade_date, None),
            "currency": self.mostly(
                self.pick(*TRADED_CURRENCIES), None, "aaa", "AAA ", ""
            ),
            "side": self.mostly(self.pick("BUY", "SELL"), None, "buy", "HOLD"),
            "amount_local": self.mostly(
                self.amount(3_000_000), None, 0, -self.amount(1000), 2**31, -(2**31)
            ),
            # Dividing by an odd rate never gives an exact half cent, where SQL's floating-point rounding is unreliable.
            "rate": self.mostly(
                self.pick(1.0, 3.0, 7.0),
                None,
                0.0,
                -3.0,
                1e-300,
                float("inf"),
                float("nan"),
            ),
            "usd_equivalent": self.mostly(self.amount(1000), None),
            "counterparty": self.mostly(
                f"Bank {self.random.randrange(9)}", None, "", 'Öl, "Gas" & Söhne'
            ),
            "trader": self.mostly("trd1", None),
            "status": self.mostly(
                self.pick("confirmed", "confirmed", "confirmed", "reversed"),
                None,
                "CONFIRMED",
                "",
            ),
            "notes": self.pick(None, "", "手动 🙂"),
            "ingested_at": ingested_at,
        }

    def snapshot(self) -> list[dict]:
        rows = []
        for currency in LISTED_CURRENCIES:
            closing = Decimal(self.pick(0, 2_000_000, -1_500_000, 2_500_000))
            for snapshot_date in self.pick(DAYS, DAYS, DAYS, DAYS[40:], DAYS[:-8]):
                opening = self.mostly(
                    closing, closing + Decimal("0.01"), 2_000_000, -1_500_000
                )
                buys, sells = (self.pick(0, self.amount(400_000)) for _ in range(2))
                closing = opening + buys - sells
                fields = {
                    "is_trading_day": snapshot_date.weekday() < 5,
                    "opening_position_usd": opening,
                    "net_buys_usd": buys,
                    "net_sells_usd": sells,
                    "closing_position_usd": self.mostly(closing, closing, closing + 1),
                    "confirmed_trade_count": self.pick(0, 0, 0, 0, 2),
                }
                fields = {
                    name: self.mostly(value, value, value, None)
                    for name, value in fields.items()
                }
                rows += self.mostly(
                    [{"snapshot_date": snapshot_date, "currency": currency, **fields}],
                    [],
                )
        return rows

    def corrected_snapshot(self) -> list[dict]:
        return self.snapshot() + self.random.sample(self.snapshot(), 200)

    def ledger(self) -> list[dict]:
        events = []
        for event_seq in self.random.sample(range(-100, 10_000), 900):
            publish_time = self.moment()
            delay = timedelta(seconds=self.pick(-5, 0, 1, 60, 60.000001, 90_000))
            events.append(
                {
                    "event_seq": event_seq,
                    "trade_id": self.trade_id(),
                    "event_type": self.mostly(self.pick(*EVENT_TYPES), "Reversal"),
                    "currency": self.pick(*TRADED_CURRENCIES),
                    "amount_usd": self.pick(500_000, 500_000, self.amount(900_000))
                    * self.pick(1, -1),
                    "trade_date": publish_time.date()
                    - timedelta(days=self.pick(-2, 0, 0, 1, 35)),
                    "counterparty": self.mostly("Bank", None),
                    "event_ts": publish_time - delay,
                    "publish_time": publish_time,
                }
            )
        return events + [
            {**retried, "event_seq": retried["event_seq"] + 20_000}
            for retried in events[:60]
        ]

    def messages(self) -> list[dict]:
        rows = []
        for message_id in range(400):
            publish_time = self.moment()
            rows.append(
                {
                    "message_id": message_id,
                    "ordering_key": self.mostly(self.trade_id(), None),
                    "publish_time": publish_time,
                    "acked_at": publish_time
                    + timedelta(seconds=self.pick(-1, 0, 5, 300, 4000, 900_000)),
                    "body": self.body(),
                }
            )
        rows[1]["acked_at"] = None
        return self.with_copies(rows)

    def repairs(self) -> list[dict]:
        repair_keys = dict.fromkeys(
            (self.random.randrange(420), self.moment()) for _ in range(500)
        )
        return self.with_copies(
            [
                {
                    "message_id": message_id,
                    "repaired_at": repaired_at,
                    "approved": self.pick(True, False, None),
                    "body": self.body(),
                }
                for message_id, repaired_at in repair_keys
            ]
        )

    def body(self) -> str | None:
        members = {
            "event_type": json.dumps(self.pick(*EVENT_TYPES)),
            "currency": json.dumps(
                self.pick(*TRADED_CURRENCIES), ensure_ascii=self.pick(True, False)
            ),
            "amount_usd": self.mostly(
                str(self.amount(9000) - 4500), "1.5e3", "0.001", '"12.50"', "1e16"
            ),
            "counterparty": self.pick('"Bank \\"A\\""', "null", "7", None),
            "extra": self.pick(None, "true", '{"currency": "ZZZ"}', "[1, 2]"),
        }
        if self.random.random() < 0.25:
            name = self.pick(
                "trade_id",
                "event_type",
                "currency",
                "amount_usd",
                "trade_date",
                "event_ts",
            )
            members[name] = self.pick(None, "null", '""', "true", '"2025-02-30"', "{}")
        text = body(**members)
        return self.mostly(
            text,
            None,
            "",
            text[:-9],
            f"[{text}]",
            f"{text} x",
            f'{text[:-1]}, "currency": "BBB"}}',
        )

    def csv_lines(self, feed: str, header: str, records: list[dict]) -> list[dict]:
        expected = header.split(",")
        layouts = [expected] * 8 + [
            expected[::-1],
            [*expected, "desk"],
            expected[:-1],
            ["", *expected, expected[0]],
        ]
        files = [
            (f"{self.day()}/b{index}/{feed}.csv", columns, [])
            for index, columns in enumerate(layouts)
        ]
        for record in records:
            _, columns, lines = self.pick(
                files[0], self.pick(*files), self.pick(*files)
            )
            lines.append(self.csv_line([record.get(name) for name in columns], header))
        rows = [
            row
            for name, columns, lines in files
            for row in make_csv_file_rows(name, ",".join(columns), *lines)
        ]
        for branch, invalid_header in (("null", None), ("empty", ""), ("broken", '"')):
            rows += make_csv_file_rows(
                f"{TODAY}/{branch}/{feed}.csv",
                invalid_header,
                files[0][2][0],
                "one field",
            )
        return rows

    def csv_line(self, fields: list, header: str) -> str | None:
        fields = [
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
            for value in fields
        ]
        index = self.random.randrange(len(fields))
        fields[index] = self.mostly(
            fields[index], "", " 1", "1,5", "1.23456", "2025-02-30", "2025-3-1", "yes"
        )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        line = buffer.getvalue()
        return self.mostly(
            line, line, line, None, "", header, line[:25], f"{line},more", f'"{line}'
        )

    def alert_log(self) -> list[dict]:
        payloads_by_key = {}
        for _ in range(500):
            random_key = (self.pick(*ALERT_TYPES), self.pick(*LISTED_CURRENCIES))
            alert_type, currency = self.pick(
                (LIMIT_ALERT, "AAA"), random_key, random_key
            )
            triggered_at = NOW - timedelta(
                minutes=5 * self.random.randrange(400), microseconds=self.pick(0, 0, 1)
            )
            value = self.mostly(
                str(self.amount(900) - 450), "null", '"12"', "1e30", "0.125"
            )
            metric = self.pick("breach_amount", "break_amount", "streak_length")
            payload = self.mostly(
                f'{{"{metric}": {value}}}',
                None,
                "{",
                '{"nested": {"breach_amount": 1e6}}',
            )
            payloads_by_key[triggered_at, alert_type, currency] = payload
        columns = ("triggered_at", "alert_type", "currency", "payload")
        return [
            dict(zip(columns, (*key, payload)))
            for key, payload in payloads_by_key.items()
        ]

    def alert_state(self) -> list[dict]:
        ages = [
            timedelta(minutes=30),
            timedelta(minutes=30, microseconds=-1),
            timedelta(days=1),
            timedelta(hours=-1),
        ]
        keys = self.random.sample(
            [
                (alert_type, currency)
                for alert_type in ALERT_TYPES
                for currency in [*LISTED_CURRENCIES, "GONE"]
            ],
            24,
        )
        return [
            {
                "alert_type": alert_type,
                "currency": currency,
                "last_triggered_at": NOW - self.pick(*ages),
            }
            for alert_type, currency in keys
        ]

    def countries(self) -> list[dict]:
        return [
            {
                "currency": self.pick(*TRADED_CURRENCIES, "ZZZ"),
                "country": self.pick(*"ABCa", None),
            }
            for _ in range(20)
        ]

    def holidays(self) -> list[dict]:
        return [
            {
                "country": self.pick(*"ABCD"),
                "holiday_date": self.day(),
                "holiday_name": self.pick("Feast", None),
            }
            for _ in range(40)
        ]
