"""Position tests on sample data from Thursday 6 March to Tuesday 11 March, with Sunday missing from the calendar."""

import pytest

from squarebook.operators import holidays, lateness
from squarebook.operators.positions import (
    ClosedDayPolicy,
    carry_forward_one_step,
    compute_daily_positions,
    find_off_calendar_flows,
    join_to_calendar,
)
from squarebook.operators.trades import get_confirmed_trades, aggregate_daily_flows
from squarebook.sources.schemas import CURRENCY_COUNTRIES, PUBLIC_HOLIDAYS
from tests.support.compare import values
from tests.support.rows import blotter, day, create_df, on, snapshot, make_trade

DAILY_SNAPSHOTS = [
    day("03-06", opening=1000, buys=100),
    day("03-07", buys=1),
    day("03-08"),
    day("03-10"),
    day("03-11"),
]
TRADES = [
    make_trade("plain", "03-06 10:00", 100, trade_date="03-06"),
    make_trade("late", "03-11 00:00", 40, trade_date="03-07", side="SELL"),
    make_trade("just in time", "03-10 23:59", 1, trade_date="03-07"),
    make_trade("saturday", "03-08 10:00", 20, trade_date="03-08"),
    make_trade("sunday", "03-09 10:00", 5, trade_date="03-09"),
    make_trade("undone", "03-07 10:00", 70, trade_date="03-07"),
    make_trade("undone", "03-10 10:00", 70, trade_date="03-07", status="reversed"),
    make_trade("elsewhere", "03-06 10:00", 7, trade_date="03-06", currency="ZZZ"),
    make_trade("undated", "03-06 10:00", 8, trade_date=None),
]


@pytest.fixture
def trades():
    return get_confirmed_trades(blotter(*TRADES))


@pytest.fixture
def calendar():
    return snapshot(*DAILY_SNAPSHOTS)


def collect_by_date(df, *columns):
    return [row[1:] for row in values(df, "snapshot_date", *columns)]


def collect_balances(positions_df):
    return collect_by_date(positions_df, "opening_position_usd", "closing_position_usd")


@pytest.mark.parametrize(
    "closed_days, from_saturday",
    [
        (ClosedDayPolicy.IGNORE, [(1061, 1061), (1061, 1061), (1061, 1061)]),
        (ClosedDayPolicy.APPLY, [(1061, 1081), (1081, 1081), (1081, 1081)]),
        (ClosedDayPolicy.ROLL, [(1061, 1061), (1081, 1081), (1081, 1081)]),
    ],
)
def test_balances_follow_closed_day_policy(
    trades, calendar, closed_days, from_saturday
):
    assert collect_balances(compute_daily_positions(trades, calendar, closed_days)) == [
        (1000, 1100),
        (1100, 1061),
        *from_saturday,
    ]


def test_ignored_trade_is_counted_but_excluded_from_flows(trades, calendar):
    assert collect_by_date(
        compute_daily_positions(trades, calendar),
        "net_buys_usd",
        "confirmed_trade_count",
    )[2] == (0, 1)


def test_null_initial_opening_propagates_to_all_balances(trades):
    calendar_df = snapshot(day("03-05", opening=None), *DAILY_SNAPSHOTS)
    assert set(collect_balances(compute_daily_positions(trades, calendar_df))) == {
        (None, None)
    }


def test_positions_do_not_overflow_when_summing_large_amounts():
    large_trades = [
        make_trade(f"T{index}", usd=9 * 10**14, rate=0.1) for index in range(20)
    ]
    assert collect_balances(
        compute_daily_positions(
            get_confirmed_trades(blotter(*large_trades)), snapshot(day("03-03"))
        )
    ) == [(0, 18 * 10**16)]


def test_legacy_carry_forward_returns_null_after_second_day(trades, calendar):
    legacy_df = carry_forward_one_step(
        join_to_calendar(aggregate_daily_flows(trades), calendar)
    )
    assert collect_balances(legacy_df) == [
        (1000, 1100),
        (1100, 1061),
        *[(None, None)] * 3,
    ]


def test_off_calendar_flows_are_reported_with_reason(trades, calendar):
    assert values(find_off_calendar_flows(trades, calendar), "reason", "buys_usd") == [
        ("date_not_in_calendar", 5),
        ("missing_key", 8),
        ("non_trading_day", 20),
        ("unknown_currency", 7),
    ]


def test_trade_is_late_after_more_than_three_calendar_days(trades):
    assert values(
        lateness.late_trades(trades), "trade_ref", "days_late", "net_nop_impact_usd"
    ) == [("late", 4, -40)]


def test_late_sell_overstates_all_subsequent_closings(trades, calendar):
    assert collect_by_date(
        lateness.compute_misstatement(trades, calendar), "misstatement_usd"
    ) == [(0,), *[(40,)] * 4]
    gaps_df = lateness.attribute_flow_gaps(trades, calendar)
    assert values(gaps_df, "snapshot_date", "flow_gap_usd", "cause") == [
        (on("03-07"), -40, "late_trades")
    ]


def test_point_in_time_closings_use_only_versions_ingested_by_each_date(calendar):
    closings_df = lateness.compute_point_in_time_closings(blotter(*TRADES), calendar)
    known_closings, final_closings = zip(
        *collect_by_date(closings_df, "known_closing", "final_closing")
    )
    assert known_closings == (1100, 1170, 1170, 1101, 1061)
    assert final_closings == (1100, 1061, 1061, 1061, 1061)


def test_holiday_in_any_currency_country_is_non_trading_day(trades, calendar):
    countries_df = create_df(
        CURRENCY_COUNTRIES,
        [{"currency": "AAA", "country": country} for country in ("X", "X", "Y", None)],
    )
    holidays_df = create_df(
        PUBLIC_HOLIDAYS,
        [{"country": country, "holiday_date": "03-07"} for country in ("X", "X", "Z")],
    )

    adjusted_calendar_df = holidays.mark_holidays_non_trading(
        calendar, countries_df, holidays_df
    )
    assert collect_balances(compute_daily_positions(trades, adjusted_calendar_df))[
        -1
    ] == (1100, 1100)

    calendar_rows = values(
        holidays.build_business_calendar(
            countries_df, holidays_df, on("03-06"), on("03-10")
        )
    )
    assert calendar_rows[0] == ("AAA", on("03-06"), 0, True, None)
    assert calendar_rows[1] == ("AAA", on("03-07"), 1, False, on("03-06"))
    assert calendar_rows[4] == ("AAA", on("03-10"), 0, True, on("03-06"))
