from squarebook.operators.quality import NotNull, Unique, run_checks
from squarebook.plans.deliveries import deduplicated_trades_table
from squarebook.plans.publishing import read_published
from squarebook.queries.feeds import nop_close_incremental
from squarebook.sources.tables import Table
from tests.support.compare import assert_same_rows, values
from tests.support.rows import (
    BLOTTER_HEADER,
    SNAPSHOT_HEADER,
    make_csv_file_rows,
    deliver,
    on,
    make_trade_line,
)
from tests.support.stops import stopping_at


def test_incremental_close_preserves_history_and_counts_restatements(
    spark, inputs, folder
):
    snapshot_lines = [
        "2025-03-03,AAA,true,0,100,0,100,1",
        "2025-03-04,AAA,true,100,0,0,100,0",
    ]
    deliver(
        inputs,
        blotter_csv_lines=make_csv_file_rows(
            "2025-03-04/b/trades", BLOTTER_HEADER, make_trade_line()
        ),
        snapshot_csv_lines=make_csv_file_rows(
            "2025-03-04/b/days", SNAPSHOT_HEADER, *snapshot_lines
        ),
    )
    first_close = (on("03-04"), "AAA", on("03-04"), 100, 100, 0, 1, 0, 0)
    assert values(nop_close_incremental(spark, inputs, folder)) == [first_close]

    amended_line = make_trade_line(
        amount_local="130", ingested_at="2025-03-05 10:00:00"
    )
    off_calendar_line = make_trade_line(trade_ref="T2", trade_date="2025-04-01")
    second_batch = make_csv_file_rows(
        "2025-03-05/b/trades", BLOTTER_HEADER, amended_line, off_calendar_line
    )
    deliver(
        inputs,
        blotter_csv_lines=second_batch
        + make_csv_file_rows("2025-03-07/b/trades", BLOTTER_HEADER),
    )
    with stopping_at("close_history"):
        nop_close_incremental(spark, inputs, folder)
    assert values(nop_close_incremental(spark, inputs, folder)) == [
        first_close,
        (on("03-05"), "AAA", on("03-04"), 130, 100, 30, 2, 2, 2),
        (on("03-07"), "AAA", on("03-04"), 130, 100, 30, 2, 2, 0),
    ]
    assert values(
        read_published(spark, folder, "nop_reconciliation"), "divergence_usd"
    ) == [30, 30]
    for table_name, partition_prefix in (
        ("merged_deliveries", "/trade_month="),
        ("raw_trade_blotter", "/ingested_on="),
    ):
        assert all(
            partition_prefix in file
            for file in Table(spark, f"{folder}/{table_name}").read().inputFiles()
        )


def test_incremental_quality_checks_use_latest_trade_versions_and_match_full_refresh(
    spark, inputs, folder
):
    invalid_status_lines = [
        make_trade_line(trade_ref=ref, status="odd")
        for ref in ("untouched", "mended", "blanked", "outdated")
    ]
    deliver(
        inputs,
        blotter_csv_lines=make_csv_file_rows(
            "2025-03-04/b/trades",
            BLOTTER_HEADER,
            make_trade_line(),
            *invalid_status_lines,
        ),
        snapshot_csv_lines=make_csv_file_rows(
            "2025-03-04/b/days", SNAPSHOT_HEADER, "2025-03-03,AAA,true,0,100,0,100,1"
        ),
    )
    nop_close_incremental(spark, inputs, folder)

    second_batch = [
        make_trade_line(
            trade_ref="mended", status="pending", ingested_at="2025-03-05 10:00:00"
        ),
        make_trade_line(
            trade_ref="blanked", status="", ingested_at="2025-03-05 10:00:00"
        ),
        make_trade_line(trade_ref="outdated", ingested_at="2025-03-01 10:00:00"),
        make_trade_line(
            trade_ref="beyond the lookback", ingested_at="2025-01-01 10:00:00"
        ),
    ]
    deliver(
        inputs,
        blotter_csv_lines=make_csv_file_rows(
            "2025-03-05/b/trades", BLOTTER_HEADER, *second_batch
        ),
    )
    with stopping_at("deduplicated_deliveries"):
        nop_close_incremental(spark, inputs, folder)
    assert_same_rows(
        nop_close_incremental(spark, inputs, folder),
        nop_close_incremental(spark, inputs, f"{folder}2"),
    )
    assert_same_rows(
        *(
            read_published(spark, output_dir, "quality_results")
            for output_dir in (folder, f"{folder}2")
        )
    )
    assert values(
        deduplicated_trades_table(spark, folder).read(), "trade_ref", "status"
    ) == [
        ("T1", "confirmed"),
        ("beyond the lookback", "confirmed"),
        ("mended", "pending"),
        ("outdated", "odd"),
        ("untouched", "odd"),
    ]


def test_unique_check_covers_changed_keys_and_row_checks_cover_all_rows(spark):
    df = spark.sql(
        "VALUES ('old', NULL), ('changed', 1), ('changed', 2) AS rows(key, amount)"
    )
    changed_keys_df = spark.sql("SELECT 'changed' AS key")
    results_df = run_checks(
        {"rows": df}, {"rows": [Unique("key"), NotNull("amount")]}, changed_keys_df
    )
    assert values(results_df, "test", "failures") == [("not_null", 1), ("unique", 1)]
