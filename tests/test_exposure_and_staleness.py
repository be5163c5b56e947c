from decimal import Decimal

import pytest

from squarebook.operators import dynamic_limits, exposure, staleness
from squarebook.operators.trades import get_confirmed_trades, stage_trades
from tests.support.compare import values
from tests.support.rows import blotter, day, on, snapshot, make_trade


def create_closing_positions_df(*amounts):
    snapshot_rows = (
        day(f"03-{day_of_month:02d}", closing=amount, is_trading_day=True)
        for day_of_month, amount in enumerate(amounts, start=1)
    )
    return snapshot(*snapshot_rows)


def create_activity_df(pattern: str):
    """Build a snapshot from one character per day, starting 1 March: '.' idle, 'x' traded, '?' null count, ' ' no row."""
    trade_counts = {".": 0, "x": 1, "?": None}
    day_symbols = (
        (day_of_month, symbol)
        for day_of_month, symbol in enumerate(pattern, start=1)
        if symbol != " "
    )
    return snapshot(
        *(
            day(f"03-{day_of_month:02d}", confirmed_trade_count=trade_counts[symbol])
            for day_of_month, symbol in day_symbols
        )
    )


def test_position_equal_to_limit_is_not_a_breach():
    breaches_df = exposure.find_limit_breaches(
        create_closing_positions_df(
            2_000_000, "2000000.01", -1_500_000, -1_600_000, None
        )
    )
    assert values(breaches_df, "breach_amount") == [-100_000, Decimal("0.01")]


def test_breach_episode_ends_when_direction_changes():
    episodes_df = exposure.find_breach_episodes(
        create_closing_positions_df(
            2_000_005, 2_000_009, 2_000_009, -1_500_001, None, -1_500_002
        )
    )
    assert values(
        episodes_df,
        "start_date",
        "direction",
        "day_count",
        "peak_breach_usd",
        "peak_date",
        "is_open",
    ) == [
        (on("03-01"), "long", 3, 9, on("03-02"), False),
        (on("03-04"), "short", 1, -1, on("03-04"), False),
        (on("03-06"), "short", 1, -2, on("03-06"), True),
    ]


def test_breach_context_returns_latest_three_trades_as_of_breach_date():
    trades_df = blotter(
        *(make_trade(ref, trade_date="03-02") for ref in "ABCD"),
        make_trade("AA", "03-03 11:00", trade_date="03-02"),
        make_trade("E", trade_date="03-03"),
        make_trade("ahead", trade_date="03-09"),
        make_trade("undated", trade_date=None),
    )
    context_df = exposure.breach_context(
        create_closing_positions_df(3_000_000, 3_000_000, 0, 3_000_000),
        get_confirmed_trades(trades_df),
    )
    assert values(context_df, "snapshot_date", "trade_rank", "trade_ref") == [
        (on("03-01"), 0, None),
        *(
            (on("03-02"), rank, ref)
            for rank, ref in enumerate(["AA", "D", "C"], start=1)
        ),
        *(
            (on("03-04"), rank, ref)
            for rank, ref in enumerate(["E", "AA", "D"], start=1)
        ),
    ]


@pytest.mark.parametrize("stage_first", [False, True])
def test_breach_context_deduplicates_trades_and_ranks_nulls_last(stage_first):
    versions_df = blotter(
        *[make_trade("twice", trade_date="03-01", rate=8.0)] * 2,
        make_trade("twice", "03-01 09:00", trade_date="03-01", rate=float("nan")),
        make_trade(None, trade_date="03-01", rate=0.0),
        make_trade("untimed", None, trade_date="03-01", side=None),
        make_trade("blanked", trade_date="03-01"),
        make_trade("blanked", "03-04 10:00", trade_date="03-01", status=None),
        make_trade("no currency", trade_date="03-01", currency=None),
    )
    snapshot_df = snapshot(
        day("03-02", closing=3_000_000), day("03-02", closing=3_000_000, currency=None)
    )
    trades_df = get_confirmed_trades(versions_df, stage_first=stage_first)
    assert values(
        exposure.breach_context(snapshot_df, trades_df),
        "currency",
        "trade_rank",
        "trade_ref",
        "usd_equivalent",
    ) == [
        (None, 0, None, None),
        ("AAA", 1, "twice", Decimal("12.50")),
        ("AAA", 2, None, None),
        ("AAA", 3, "untimed", 100),
    ]
    assert values(
        exposure.breach_context(snapshot_df, trades_df.limit(0)), "trade_rank"
    ) == [0, 0]
    assert exposure.breach_context(snapshot(), trades_df).isEmpty()


def test_currency_total_includes_counterparties_outside_top_n():
    trades_df = blotter(
        make_trade("T1", usd=50, counterparty=None),
        make_trade("T2", usd=60, counterparty="B", side="SELL"),
        make_trade("T3", usd=10, counterparty="B"),
        make_trade("T4", usd=1, counterparty="C"),
    )
    assert values(
        exposure.largest_counterparties(stage_trades(trades_df), count=2)
    ) == [
        ("AAA", 1, "B", -50, 70, 2, 1),
        ("AAA", 2, None, 50, 50, 1, 1),
    ]


def test_missing_dates_do_not_end_or_extend_idle_streak():
    streaks_df = staleness.find_idle_streaks(create_activity_df("..  .x.?.."))
    assert values(streaks_df, "streak_start", "streak_length") == [
        (on("03-01"), 3),
        (on("03-07"), 1),
        (on("03-09"), 2),
    ]


def test_lookback_window_truncates_streak_until_below_stale_threshold():
    activity_df = create_activity_df("......" + "x" * 14)
    flagged = values(
        staleness.backtest_stale_rule(activity_df), "as_of_date", "streak_length"
    )
    assert (flagged[0], flagged[1], flagged[-1]) == (
        (on("03-05"), 5),
        (on("03-06"), 6),
        (on("03-17"), 5),
    )
    assert values(staleness.find_stale_streaks(activity_df, on("03-17"))) == [
        ("AAA", on("03-02"), on("03-06"), 5)
    ]
    assert staleness.find_stale_streaks(activity_df, on("03-18")).isEmpty()


def test_explain_streaks_identifies_late_and_missed_trades():
    trades_df = blotter(
        make_trade("T1", "03-20 10:00", trade_date="03-08"),
        make_trade("T2", "03-14 10:00", trade_date="03-14"),
    )
    streaks_df = staleness.explain_streaks(
        create_activity_df(".....x.....x....."), get_confirmed_trades(trades_df)
    )
    assert values(streaks_df, "streak_start", "hidden_usd", "cause") == [
        (on("03-01"), 0, "no_trading"),
        (on("03-07"), 100, "late_trades"),
        (on("03-13"), 100, "missed_trades"),
    ]


def test_percentile_limits_are_observed_closing_positions():
    limits_df = dynamic_limits.compute_percentile_limits(
        create_closing_positions_df(*range(21, 0, -1), 2, 1, 3_000_000),
        recent_from=on("03-22"),
    )
    assert values(limits_df) == [("AAA", 21, 2, 20, 3, 2, 1)]


def test_any_change_breaches_volatility_limits_when_variance_is_zero():
    limits_df = dynamic_limits.compute_volatility_limits(
        create_closing_positions_df(*["1234567.89"] * 21, "1234567.90")
    )
    assert values(
        limits_df, "snapshot_date", "lower_limit_usd", "upper_limit_usd", "breach"
    ) == [
        (on("03-21"), 1234567.89, 1234567.89, "none"),
        (on("03-22"), 1234567.89, 1234567.89, "above"),
    ]


@pytest.mark.parametrize("outlier", [300_001, 10**12])
def test_robust_smoothing_clips_outliers_to_current_limit(outlier):
    limits_df = dynamic_limits.compute_robust_smoothing_limits(
        create_closing_positions_df(0, outlier, 0)
    )
    assert values(
        limits_df, "snapshot_date", "lower_limit_usd", "upper_limit_usd", "breach"
    ) == [
        (on("03-02"), -300_000, 300_000, "above"),
        (on("03-03"), -330_000, 390_000, "none"),
    ]
