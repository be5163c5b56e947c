from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import functions as F

from squarebook.functions.clock import elapsed, interval_start, reporting_date
from squarebook.operators.trades import stage_trades
from tests.support.compare import values
from tests.support.rows import at, blotter, make_ledger_event, ledger, on, make_trade


def compute_usd_equivalents(amount_rate_pairs: list[tuple]) -> list[Decimal | None]:
    rows = [
        make_trade(f"{index:05d}", usd=amount, rate=rate)
        for index, (amount, rate) in enumerate(amount_rate_pairs)
    ]
    return [
        usd
        for _, usd in values(
            stage_trades(blotter(*rows)), "trade_ref", "usd_equivalent"
        )
    ]


def test_half_cents_round_away_from_zero_despite_floating_point_error():
    amount_rate_pairs = [
        ("1.15", 10.0),
        ("-1.15", 10.0),
        ("1.005", 1.0),
        ("0.285", -1.0),
        ("0.004", 1.0),
    ]
    assert compute_usd_equivalents(amount_rate_pairs) == [
        Decimal(text) for text in ("0.12", "-0.12", "1.01", "-0.29", "0.00")
    ]


def test_large_amounts_preserve_precision():
    assert compute_usd_equivalents([("999999999999999.994", 1.0)]) == [
        Decimal("999999999999999.99")
    ]


def test_usd_equivalent_is_rounded_only_once():
    amount_rate_pairs = [
        ("1.000", 200.000000001),
        ("999999999999999.999", 0.3333333333333333),
        ("0.001", 3.3e-19),
    ]
    assert compute_usd_equivalents(amount_rate_pairs) == [
        Decimal(text) for text in ("0.00", "3000000000000000.30", "3030303030303030.30")
    ]


def test_usd_equivalent_is_null_on_invalid_input_or_overflow():
    assert (
        compute_usd_equivalents(
            [
                (None, 2.0),
                (5, None),
                (5, 0.0),
                (5, float("nan")),
                (5, 1e-300),
                (10**14, 0.001),
            ]
        )
        == [None] * 6
    )


def test_usd_equivalents_match_decimal_arithmetic():
    rng = Random(0)
    rates = [2.0, 8.0, 0.4, 1678.75, 1.4929, 4131.29, -3.6751, 1 / 7, -1e6 / 7]
    amounts = [
        Decimal(rng.randrange(10 ** rng.randint(1, 17))).scaleb(-3) for _ in range(3000)
    ]
    amount_rate_pairs = [(amount, rng.choice(rates)) for amount in amounts]
    expected = [
        (amount / Decimal(str(rate))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount, rate in amount_rate_pairs
    ]
    assert compute_usd_equivalents(amount_rate_pairs) == expected


def test_reporting_date_cutoff_is_inclusive():
    events_df = ledger(
        make_ledger_event(1, "03-09 18:00"),
        make_ledger_event(2, "03-09 18:00:00.000001"),
        make_ledger_event(3, "03-10 00:00"),
    )
    dates_df = events_df.select(
        "event_seq", reporting_date(F.col("publish_time"), time(18))
    )
    assert values(dates_df) == [(1, on("03-09")), (2, on("03-10")), (3, on("03-10"))]


def test_interval_start_is_inclusive_and_handles_pre_epoch_timestamps():
    events_df = ledger(
        make_ledger_event(1, "03-09 02:30"),
        make_ledger_event(2, "03-09 02:34:59.9"),
        make_ledger_event(3, datetime(1969, 12, 31, 23, 59)),
    )
    starts_df = events_df.select(
        "event_seq", interval_start(F.col("publish_time"), timedelta(minutes=5))
    )
    assert values(starts_df) == [
        (1, at("03-09 02:30")),
        (2, at("03-09 02:30")),
        (3, datetime(1969, 12, 31, 23, 55)),
    ]


def test_elapsed_time_ignores_dst_transition_in_session_time_zone():
    events_df = ledger(make_ledger_event(1, "03-09 04:00", event_ts="03-09 01:00"))
    assert values(
        events_df.select(
            elapsed(F.col("event_ts"), F.col("publish_time"), timedelta(hours=1))
        )
    ) == [3]
