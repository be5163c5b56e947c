import pytest

from squarebook.operators.quality import (
    AcceptedValues,
    DataQualityError,
    NotNull,
    ObservedChecks,
    Unique,
    run_checks,
)
from squarebook.operators.trades import filter_confirmed
from squarebook.plans.models import (
    CONTROL_COLUMNS,
    build_models,
    check_unpublished,
    compute_control_totals,
)
from squarebook.plans.publishing import publish_confirmed_trades, read_published
from squarebook.queries.positions import nop_model_run
from tests.support.compare import values
from tests.support.rows import blotter, day, deliver, on, snapshot, make_trade
from tests.support.stops import stopping_at


def test_each_check_type_counts_only_its_own_failures():
    df = blotter(
        *[make_trade("T1")] * 3,
        *[make_trade(None, status=None)] * 2,
        make_trade("T2", status="Confirmed", side="SELL"),
    )
    checks = [
        NotNull("trade_ref"),
        Unique("trade_ref"),
        AcceptedValues("status", ("confirmed",)),
        Unique("notes"),
    ]
    assert values(run_checks({"rows": df}, {"rows": checks})) == [
        ("rows", "notes", "unique", 0, True),
        ("rows", "status", "accepted_values", 1, False),
        ("rows", "trade_ref", "not_null", 2, False),
        ("rows", "trade_ref", "unique", 1, False),
    ]


def test_report_indicates_whether_all_checks_passed(folder):
    snapshot_df = snapshot(day("03-03"))
    assert check_unpublished(blotter(make_trade("T1")), snapshot_df, folder).passed

    report = check_unpublished(
        blotter(make_trade("T1", status="void")), snapshot_df, folder
    )
    assert not report.passed and report.results.count() == 15
    with pytest.raises(DataQualityError, match="deduped_trades.status"):
        report.raise_if_failed()


def test_staging_checks_include_duplicates_and_superseded_versions(folder):
    trades_df = blotter(
        *[make_trade("T1", trade_date=None)] * 2,
        make_trade("T1", "03-04 10:00"),
        make_trade("T2", None, trade_date=None),
        make_trade("T3", trade_date=None, status=None),
        *[make_trade(None)] * 2,
    )
    snapshot_df = snapshot(
        *[day("03-03", closing=None)] * 2,
        day("03-04", currency=None),
        day("03-05", snapshot_date=None),
    )
    failed_checks_df = check_unpublished(trades_df, snapshot_df, folder).results.filter(
        "NOT passed"
    )
    assert values(failed_checks_df, "model", "column_name", "failures") == [
        ("confirmed_trades", "trade_date", 1),
        ("confirmed_trades", "trade_ref", 1),
        ("daily_trade_flows", "trade_date", 1),
        ("deduped_trades", "trade_ref", 1),
        ("staged_snapshot", "closing_position_usd", 2),
        ("staged_snapshot", "currency", 1),
        ("staged_snapshot", "snapshot_date", 1),
        ("staged_trades", "ingested_at", 1),
        ("staged_trades", "trade_date", 4),
        ("staged_trades", "trade_ref", 2),
    ]


@pytest.mark.parametrize(
    "versions", [[], [make_trade("T1", trade_date=None, status="pending")]]
)
def test_all_checks_are_reported_when_downstream_models_are_empty(folder, versions):
    report = check_unpublished(blotter(*versions), snapshot(), folder)
    assert values(report.results, "failures") == [0] * 14 + [len(versions)]


@pytest.mark.parametrize("reads, trusted", [(1, {NotNull("trade_ref"): 1}), (2, {})])
def test_recomputed_partitions_do_not_double_count_failures(spark, reads, trusted):
    df = blotter(make_trade("T1"), make_trade("T1"), make_trade(None))
    checks = [NotNull("trade_ref"), Unique("trade_ref")]
    observed = ObservedChecks(df, checks)
    # Simulate a task retry: a Cartesian product recomputes each partition for every partition on the other side.
    observed.rows.crossJoin(
        spark.range(reads, numPartitions=reads).hint("shuffle_replicate_nl")
    ).collect()
    assert observed.failures() == trusted
    assert values(
        run_checks({"rows": df}, {"rows": checks}, observed={"rows": observed}),
        "failures",
    ) == [1, 1]


def test_trades_with_duplicate_keys_are_not_published(spark, folder):
    publish_confirmed_trades(
        filter_confirmed(blotter(make_trade("T1"), make_trade("T2", trade_date=None))),
        folder,
    )
    with pytest.raises(DataQualityError, match="unique"):
        publish_confirmed_trades(
            filter_confirmed(blotter(make_trade("T3"), make_trade("T3"))), folder
        )
    published_df = read_published(spark, folder, "confirmed_trades")
    assert values(published_df, "trade_ref", "trade_month") == [
        ("T1", on("03-01")),
        ("T2", None),
    ]


def test_rerun_after_interruption_publishes_each_model_once(spark, folder):
    trades_df = blotter(
        make_trade("T1", usd=100),
        make_trade("T2", "03-09 10:00", usd=40),
        make_trade("T3", usd=5, status="pending"),
    )
    snapshot_df = snapshot(day("03-03", 0, 100, 0, 100), day("03-04", 100, 0, 0, 100))
    with stopping_at("nop_reconciliation"):
        build_models(trades_df, snapshot_df, folder)

    assert values(
        compute_control_totals(build_models(trades_df, snapshot_df, folder))
    ) == [
        ("computed_nop", 2, 280),
        ("confirmed_trades", 2, 140),
        ("daily_trade_flows", 1, 140),
        ("deduped_trades", 3, 145),
        ("integrity_check", 0, 0),
        ("late_trade_impact", 1, 40),
        ("nop_reconciliation", 2, 80),
        ("reconciliation_summary", 2, 80),
        ("staged_snapshot", 2, 200),
        ("staged_trades", 3, 145),
    ]
    assert values(
        read_published(spark, folder, "computed_nop"), "closing_position_usd"
    ) == [140, 140]
    assert all(spark.catalog.tableExists(name) for name in CONTROL_COLUMNS)
    assert values(spark.sql("SELECT trade_ref FROM late_trade_impact")) == ["T2"]


def test_incremental_run_builds_on_merged_trades(spark, inputs, folder):
    deliver(
        inputs,
        daily_nop_snapshot=[day("03-03")],
        trade_blotter=[make_trade("T1", usd=100)],
    )
    nop_model_run(spark, inputs, folder, incremental=True)
    deliver(
        inputs,
        trade_blotter=[
            make_trade("T1", "03-04 10:00", status="reversed"),
            make_trade("T2", "03-04 10:00", usd=5),
        ],
    )
    nop_model_run(spark, inputs, folder, incremental=True)
    assert values(spark.table("computed_nop"), "closing_position_usd") == [105]
