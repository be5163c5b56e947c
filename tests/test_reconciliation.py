from decimal import Decimal

import pytest

from squarebook.operators import reconciliation
from squarebook.operators.positions import POSITION_COLUMNS, with_official_figures
from squarebook.operators.quality import DataQualityError
from squarebook.plans.publishing import publish_reconciliation, read_published
from tests.support.compare import values
from tests.support.rows import day, on, snapshot

# Maps official (opening, buys, sells, closing) to the expected break type, given computed values (10, 1, 0, 11).
BREAK_TYPES = {
    (9, 2, 0, 11): "opening_and_flows_break",
    (10, 2, 0, 12): "closing_and_flows_break",
    (10, 2, 1, 11): "flows_break",
    (9, 1, 0, 10): "opening_break",
    (10, 1, 0, 12): "closing_break",
    (10, None, 0, 12): "closing_break",
    (10, 1, 0, 11): "snapshot_unknown",
    (None, None, None, None): "snapshot_unknown",
}


def join_computed_with_official(computed_rows: list[dict], official_rows: list[dict]):
    return with_official_figures(
        snapshot(*computed_rows).select(POSITION_COLUMNS), snapshot(*official_rows)
    )


def compare_flat_position_with_closings(*closings):
    dates = [f"03-{day_of_month:02d}" for day_of_month in range(1, len(closings) + 1)]
    return join_computed_with_official(
        [day(date) for date in dates],
        [day(date, closing=closing) for date, closing in zip(dates, closings)],
    )


def test_classifies_break_types():
    computed_rows = [
        day("03-03", 10, 1, 0, 11, currency=str(figures)) for figures in BREAK_TYPES
    ]
    official_rows = [
        day("03-03", *figures, currency=str(figures)) for figures in BREAK_TYPES
    ]
    break_counts_df = reconciliation.count_break_types(
        join_computed_with_official(computed_rows, official_rows)
    )
    assert dict(values(break_counts_df, "currency", "break_type")) == {
        str(key): label for key, label in BREAK_TYPES.items()
    }


def test_one_cent_difference_is_a_break_unless_within_tolerance():
    positions_df = compare_flat_position_with_closings(0, "0.01", None, 5)
    assert values(reconciliation.reconcile(positions_df), "divergence_usd") == [
        -5,
        Decimal("-0.01"),
    ]
    assert values(
        reconciliation.reconcile(positions_df, tolerance=Decimal("0.01")),
        "divergence_usd",
    ) == [-5]


def test_breaks_report_days_affected_and_group_into_episodes():
    positions_df = compare_flat_position_with_closings(0, 4, -9, None, 4)
    breaks_df = reconciliation.reconcile(positions_df)

    summary_df = reconciliation.summarise_breaks(breaks_df)
    assert values(summary_df, "break_date", "days_affected") == [
        (on("03-02"), 3),
        (on("03-03"), 2),
        (on("03-05"), 1),
    ]
    assert values(reconciliation.find_first_breaks(breaks_df)) == [
        ("AAA", on("03-02"), 0, 4, -4, 3)
    ]
    assert values(reconciliation.find_divergence_episodes(positions_df)) == [
        ("AAA", on("03-02"), on("03-03"), 2, -4, 9, False),
        ("AAA", on("03-05"), on("03-05"), 1, -4, 4, True),
    ]


def test_chain_breaks_span_date_gaps_but_overnight_breaks_do_not():
    snapshot_df = snapshot(
        day("03-01", closing=5),
        day("03-02", 6),
        day("03-05", 2, closing=None),
        day("03-06", 9),
    )
    assert values(
        reconciliation.find_chain_breaks(snapshot_df), "gap_days", "break_amount"
    ) == [(1, 1), (3, 2)]
    assert values(reconciliation.find_overnight_breaks(snapshot_df)) == [
        (on("03-02"), "AAA", 6, 5, 1)
    ]


def test_snapshot_rows_are_checked_against_balance_equation():
    snapshot_df = snapshot(
        day("03-03", 1, 2, 1, 2),
        day("03-04", 1, 2, 1, 3),
        day("03-05", None),
        day("03-08", 0, 1, 1, 0),
    )
    assert values(
        reconciliation.find_equation_breaks(snapshot_df), "snapshot_date", "finding"
    ) == [
        (on("03-04"), "equation_break"),
        (on("03-05"), "incomplete"),
        (on("03-08"), "flows_on_closed_day"),
    ]


def test_reconciliation_with_carry_forward_break_is_not_published(spark, folder):
    publish_reconciliation(
        reconciliation.reconcile(compare_flat_position_with_closings(7)), folder
    )

    discontinuous_rows = [day("03-03"), day("03-04", opening=1, closing=1)]
    with pytest.raises(DataQualityError, match="break_type"):
        publish_reconciliation(
            reconciliation.reconcile(
                join_computed_with_official(discontinuous_rows, discontinuous_rows)
            ),
            folder,
        )
    assert values(
        read_published(spark, folder, "nop_reconciliation"), "divergence_usd"
    ) == [-7]
