from squarebook.operators import blotter_health, versions
from squarebook.operators.trades import (
    get_confirmed_trades,
    aggregate_daily_flows,
    deduplicate_trades,
)
from tests.support.compare import assert_same_rows, values
from tests.support.rows import at, blotter, day, on, snapshot, make_trade

TRADE_VERSIONS = [
    make_trade("amended", "03-03 09:00", usd=10, status="pending"),
    make_trade("amended", "03-03 11:00", usd=30),
    make_trade("amended", "03-03 11:00", usd=30),
    make_trade("blanked", "03-03 09:00", usd=50),
    make_trade("blanked", "03-04 09:00", usd=50, status=None),
    make_trade("blanked", "03-04 09:00", usd=50, status=None),
    make_trade("reversed", "03-03 09:00", usd=70),
    make_trade("reversed", "03-04 09:00", usd=70, status="reversed"),
    make_trade("shouted", "03-04 09:00", status="CONFIRMED"),
]


def test_deduplication_uses_latest_version_without_fallback():
    assert values(deduplicate_trades(blotter(*TRADE_VERSIONS)), "trade_ref") == [
        "amended",
        "reversed",
        "shouted",
    ]
    assert values(
        get_confirmed_trades(blotter(*TRADE_VERSIONS)), "trade_ref", "usd_equivalent"
    ) == [("amended", 30)]


def test_deduplication_is_order_independent_and_idempotent():
    deduplicated_df = deduplicate_trades(blotter(*TRADE_VERSIONS))
    assert_same_rows(
        deduplicate_trades(blotter(*reversed(TRADE_VERSIONS))), deduplicated_df
    )
    assert_same_rows(deduplicate_trades(deduplicated_df), deduplicated_df)


def test_fallback_skips_null_status_versions_and_counts_each_once():
    latest_df = versions.get_latest_with_status(
        blotter(*TRADE_VERSIONS, make_trade("never", status=None))
    )
    assert values(latest_df, "trade_ref", "status", "skipped_versions") == [
        ("amended", "confirmed", 0),
        ("blanked", "confirmed", 1),
        ("reversed", "reversed", 0),
        ("shouted", "CONFIRMED", 0),
    ]


def test_version_history_lists_changed_fields():
    history_df = versions.build_version_history(
        blotter(
            *TRADE_VERSIONS[:3],
            make_trade("amended", "03-05 08:00", usd=30, notes="again")
        )
    )
    assert values(
        history_df, "version_no", "valid_to", "previous_status", "changed_fields"
    ) == [
        (1, at("03-03 11:00"), None, None),
        (2, at("03-05 08:00"), "pending", "amount_local,status"),
        (3, None, "confirmed", ""),
    ]


def test_daily_flows_count_invalid_sides_but_exclude_their_amounts():
    trades_df = blotter(
        make_trade("T1", usd=100),
        make_trade("T2", usd=30, side="SELL"),
        make_trade("T3", usd=9, side="buy"),
        make_trade("T4", rate=0.0, currency=None),
    )
    assert values(aggregate_daily_flows(get_confirmed_trades(trades_df))) == [
        (on("03-03"), None, None, 0, 1),
        (on("03-03"), "AAA", 100, 30, 3),
    ]


def test_row_count_reconciliation_accounts_for_every_raw_row():
    assert values(blotter_health.reconcile_row_counts(blotter(*TRADE_VERSIONS))) == [
        (on("03-03"), 5, 1, 3, 0, 1, 0),
        (on("03-04"), 4, 1, 0, 1, 0, 2),
    ]


def test_version_can_fail_multiple_validation_rules():
    trades_df = blotter(
        make_trade("T1", "03-03 09:00", usd=0, rate=float("inf"), side=None),
        make_trade("T1", "03-03 10:00", currency="aaa"),
        make_trade("T2"),
    )
    assert values(
        blotter_health.find_rule_failures(trades_df, snapshot(day("03-03"))),
        "rule",
        "is_current",
    ) == [
        ("bad_amount", False),
        ("bad_rate", False),
        ("bad_side", False),
        ("unknown_currency", True),
    ]
