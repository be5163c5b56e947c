import pytest

from squarebook.operators.feeds import (
    BLOTTER_FEED,
    filter_valid_records,
    validate_records,
)
from squarebook.operators.positions import compute_daily_positions
from squarebook.operators.restatement import describe_restatement
from squarebook.operators.trades import get_confirmed_trades
from squarebook.operators.versions import find_merge_drift
from squarebook.plans.deliveries import merge_deliveries
from squarebook.plans.merges import (
    merge_in_runs,
    merge_lookback,
    merge_with_deletes,
    merged_trades_table,
)
from squarebook.plans.position_book import Restatement
from squarebook.queries.catalogue import all_queries, build_sql
from squarebook.tuning import checkpoint_reliably
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    values,
)
from tests.support.rows import (
    BLOTTER_HEADER,
    at,
    blotter,
    make_csv_file_rows,
    day,
    create_csv_lines_df,
    on,
    snapshot,
    make_trade,
    make_trade_line,
)
from tests.support.stops import stopping_at

CUTOFF = at("03-21 00:00")
TRADES_BEFORE_CUTOFF = [
    make_trade("kept", "03-20 10:00", 1),
    make_trade("amended", usd=10),
    make_trade("reversed", usd=100),
]
TRADES_AFTER_CUTOFF = [
    make_trade("amended", "03-22 10:00", 20, trade_date="03-04"),
    make_trade("reversed", "03-22 10:00", 100, status="reversed"),
    make_trade("new", "03-22 10:00", 1000),
    make_trade("fleeting", "03-22 10:00"),
    make_trade("fleeting", "03-22 11:00", status=None),
]


@pytest.fixture
def table(spark, folder):
    return merged_trades_table(spark, folder)


def read_usd_by_trade_ref(table) -> dict:
    return dict(values(table.read(), "trade_ref", "usd_equivalent"))


def test_lookback_merge_covers_exactly_seven_days_and_never_deletes(table):
    boundary_trades = [
        make_trade("on the edge", "03-13 10:00", 7),
        make_trade("too old", "03-13 09:59:59", 8),
    ]
    merge_lookback(table, blotter(*TRADES_BEFORE_CUTOFF))
    for _ in range(2):
        merge_lookback(
            table,
            blotter(*TRADES_BEFORE_CUTOFF, *TRADES_AFTER_CUTOFF, *boundary_trades),
        )
        assert read_usd_by_trade_ref(table) == {
            "kept": 1,
            "amended": 20,
            "reversed": 100,
            "new": 1000,
            "on the edge": 7,
        }


def test_drift_audit_finds_stale_rows_left_by_lookback_merge():
    drift_df = find_merge_drift(
        blotter(*TRADES_BEFORE_CUTOFF, *TRADES_AFTER_CUTOFF), [CUTOFF]
    )
    assert values(drift_df, "trade_ref", "current_status", "overstated_usd") == [
        ("reversed", "reversed", 100)
    ]


def test_merge_with_deletes_matches_full_rebuild_after_interruption(table):
    full_blotter_df = blotter(*TRADES_BEFORE_CUTOFF, *TRADES_AFTER_CUTOFF)
    merge_with_deletes(table, blotter(*TRADES_BEFORE_CUTOFF))
    with stopping_at("merged_trades"):
        merge_with_deletes(table, full_blotter_df, CUTOFF)
    assert read_usd_by_trade_ref(table) == {"kept": 1, "amended": 10, "reversed": 100}

    changes_df = merge_with_deletes(table, full_blotter_df, CUTOFF)
    assert values(changes_df, "trade_ref", "action", "old_usd", "new_usd") == [
        ("amended", "update", 10, 20),
        ("new", "insert", None, 1000),
        ("reversed", "delete", 100, None),
    ]
    assert merge_with_deletes(table, full_blotter_df).isEmpty()
    assert_same_rows(table.read(), get_confirmed_trades(full_blotter_df))


def test_open_run_reports_net_changes_when_extended_and_rerun(table):
    latest_trades = [
        make_trade("amended", "03-23 10:00", 30),
        make_trade("new", "03-23 10:00", status="reversed"),
    ]
    merge_in_runs(table, blotter(*TRADES_BEFORE_CUTOFF, *TRADES_AFTER_CUTOFF), [CUTOFF])
    for _ in range(2):
        changes_df = merge_in_runs(
            table,
            blotter(*TRADES_BEFORE_CUTOFF, *TRADES_AFTER_CUTOFF, *latest_trades),
            [CUTOFF],
        )
        assert values(
            changes_df.filter("run_no = 2"), "trade_ref", "action", "old_usd", "new_usd"
        ) == [
            ("amended", "update", 10, 30),
            ("reversed", "delete", 100, None),
        ]
    assert read_usd_by_trade_ref(table) == {"kept": 1, "amended": 30}


DELIVERIES = {
    "03-03/b1": [("A", "03-02 10:00", "1")],
    "03-10/b1": [("A", "03-02 10:00", "2"), ("B", "03-10 10:00", "3")],
    "03-17/b1": [
        ("A", "03-03 09:00", "4"),
        ("B", "03-09 10:00", "5"),
        ("C", "03-03 10:00", "6"),
    ],
    "03-17/b2": [("D", "03-16 10:00", "7"), ("E", "03-01 10:00", "8")],
}


@pytest.mark.parametrize(
    "arrivals",
    [[[0, 1, 2, 3]], [[0], [1, 2], [3], []], [[0, 1, 3], [2]], [[2, 3], [0, 1]]],
)
def test_merge_deliveries_is_independent_of_file_arrival_order(table, arrivals):
    def make_delivery_rows(name: str, records: list[tuple]) -> list[dict]:
        lines = (
            make_trade_line(
                trade_ref=ref, ingested_at=f"2025-{timestamp}:00", amount_local=usd
            )
            for ref, timestamp, usd in records
        )
        return make_csv_file_rows(f"2025-{name}", BLOTTER_HEADER, *lines)

    files = [make_delivery_rows(*entry) for entry in DELIVERIES.items()]
    arrived_file_names = []
    valid_df = checkpoint_reliably(
        filter_valid_records(
            validate_records(create_csv_lines_df(*files), BLOTTER_FEED)
        )
    )
    for file_indices in arrivals:
        arrived_file_names += [files[index][0]["file_name"] for index in file_indices]
        merge_deliveries(
            table, valid_df.filter(valid_df.file_name.isin(arrived_file_names))
        )
    assert read_usd_by_trade_ref(table) == {"A": 2, "B": 3, "C": 6, "D": 7}


def test_restated_positions_match_full_rebuild_after_each_update(spark, folder):
    snapshot_df = snapshot(day("03-02"), day("03-03"), day("03-04"))
    job = Restatement(spark, folder, CUTOFF)
    restated_rows = [
        (on("03-03"), "AAA", 890, 0, 111, 1001),
        (on("03-04"), "AAA", 20, 0, 111, 1021),
    ]
    reverting_trades = [
        *({**row, "ingested_at": "03-23 10:00"} for row in TRADES_BEFORE_CUTOFF),
        make_trade("new", "03-23 10:00", status=None),
    ]
    for later_trades, expected in (
        (TRADES_AFTER_CUTOFF, restated_rows),
        (TRADES_AFTER_CUTOFF, restated_rows),
        (TRADES_AFTER_CUTOFF + reverting_trades, []),
    ):
        full_blotter_df = blotter(*TRADES_BEFORE_CUTOFF, *later_trades)
        assert (
            values(describe_restatement(job.update(full_blotter_df, snapshot_df)))
            == expected
        )
        assert_same_rows(
            job.positions.read(),
            compute_daily_positions(get_confirmed_trades(full_blotter_df), snapshot_df),
        )


@pytest.mark.parametrize(
    "names",
    [
        [
            "confirmed_trades_incremental",
            "confirmed_trades_retracting_merge",
            "file_drop_incremental_merge",
        ],
        ["nop_restatement", "nop_micro_batch"],
    ],
)
def test_jobs_sharing_output_directory_use_separate_tables(
    spark, data_root, folder, names
):
    data_dir = data_root / "sf0.001"
    for name in names:
        assert_matches_sql(
            all_queries()[name](spark, str(data_dir), folder),
            create_duckdb_connection(data_dir),
            build_sql(name),
        )
