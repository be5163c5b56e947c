"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from squarebook.operators.exposure import CONTEXT_FIELDS
from squarebook.operators.feeds import (
    BLOTTER_FEED,
    filter_valid_records,
    validate_records,
)
from squarebook.operators.messages import (
    repair_format_errors,
    select_valid_events,
    validate_messages,
)
from squarebook.operators.trades import filter_by_ingestion_time
from squarebook.queries import ledger, positions, reconciliation, risk, trades
from squarebook.queries.desk import DeskInputs
from squarebook.session import session_settings
from tests.support.compare import assert_same_rows
from tests.support.rows import at

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query, scans, shuffles",
    [
        (trades.staged_trades, 1, 0),
        (trades.deduped_trades, 1, 1),
        (trades.trade_version_history, 1, 1),
        (trades.daily_trade_flows, 1, 2),
        (positions.computed_nop_all_days, 2, 3),
        (reconciliation.root_breaks, 2, 3),
        (reconciliation.break_episodes, 2, 3),
        (reconciliation.snapshot_chain_breaks, 1, 1),
        (risk.zero_trade_streaks, 2, 3),
        (risk.counterparty_exposure, 1, 3),
        (risk.percentile_limits, 1, 1),
        (ledger.ledger_sequence_audit, 1, 1),
        (ledger.position_as_of, 1, 2),
        (ledger.queue_backlog_monitor, 1, 4),
    ],
)
def test_plan_scans_each_input_once_without_joins_or_python_udfs(
    spark, data_dir, plan_of, query, scans, shuffles
):
    plan = plan_of(query(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
    assert not re.search("Join|Cartesian|SinglePartition|Python|Arrow", plan)


def test_superseded_versions_and_unused_columns_are_pruned_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(trades.daily_trade_flows(spark, data_dir))
    before_first_shuffle = plan.rsplit("Exchange", 1)[1]
    assert "WindowGroupLimit" in before_first_shuffle
    assert not re.search("notes|counterparty|trader|value_date", before_first_shuffle)


def test_breach_context_shuffles_usd_amounts_and_flat_columns(spark, data_dir, plan_of):
    context_df = risk.limit_breach_context(spark, data_dir)
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)\nArguments: (.*)",
        plan_of(context_df, "formatted"),
    )
    currency_shuffle_inputs = [
        columns
        for columns, keys in shuffles
        if re.search(r"\(currency#\d+, \d+\)", keys)
    ]
    assert not any(
        re.search(r"\b(amount_local|rate)#", columns) for columns, _ in shuffles
    )
    assert {"currency", "_place", *CONTEXT_FIELDS} in [
        set(re.findall(r"(\w+)#", columns)) for columns in currency_shuffle_inputs
    ]

    context_df.collect()
    final_plan = plan_of(context_df).split("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("- Exchange")) == (2, 5)
    assert "Broadcast" not in final_plan


def test_staging_prunes_unused_columns(spark, data_dir, plan_of):
    assert "notes" not in plan_of(
        trades.staged_trades(spark, data_dir).select("trade_ref"), "formatted"
    )


def test_ingestion_time_filter_prunes_blotter_partitions(
    spark, data_dir, folder, plan_of
):
    blotter_df = DeskInputs(spark, data_dir).blotter.filter(
        "ingested_at >= '2025-06-20'"
    )
    blotter_df.selectExpr("*", "date(ingested_at) AS ingested_on").write.parquet(
        folder, partitionBy="ingested_on"
    )
    recent_df = filter_by_ingestion_time(
        spark.read.parquet(folder), start=at("06-26 12:00")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*ingested_on#\d+ >= 2025-06-26", plan_of(recent_df)
    )
    assert_same_rows(
        recent_df.drop("ingested_on"),
        filter_by_ingestion_time(blotter_df, start=at("06-26 12:00")),
    )


def test_parser_codegen_stays_within_jit_method_size_limit(spark, data_dir, plan_of):
    desk_inputs = DeskInputs(spark, data_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            filter_valid_records(
                validate_records(desk_inputs.table("blotter_csv_lines"), BLOTTER_FEED)
            ),
            validate_records(desk_inputs.table("blotter_csv_lines"), BLOTTER_FEED),
            select_valid_events(validate_messages(desk_inputs.table("trade_messages"))),
            repair_format_errors(desk_inputs.table("trade_messages")),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")
            )
            assert max(map(int, method_sizes)) <= JIT_HUGE_METHOD_LIMIT
