"""A blotter partitioned by ingestion date must produce the same rows and columns as an unpartitioned one."""

import pytest

from squarebook.queries.catalogue import all_queries, build_sql
from squarebook.queries.desk import DeskInputs
from tests.support.awkward import EDGE_DAYS, EdgeCaseGenerator
from tests.support.compare import assert_matches_sql, create_duckdb_connection
from tests.support.rows import deliver

# All other queries read the blotter only through ``DeskInputs.blotter``.
QUERIES_WITH_CUSTOM_READER = [
    "staged_trades",
    "confirmed_trades_incremental",
    "confirmed_trades_retracting_merge",
    "nop_restatement",
    "nop_model_run",
    "nop_micro_batch",
    "blotter_delta_stream",
    "scheduled_monitoring",
]


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory) -> tuple[str, str]:
    flat_dir, partitioned_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("flat", "partitioned")
    )
    generator = EdgeCaseGenerator(seed=5)
    blotter_rows = [
        row for row in generator.blotter() if row["ingested_at"].date() in EDGE_DAYS
    ]
    snapshot_rows = generator.snapshot()
    deliver(flat_dir, trade_blotter=blotter_rows, daily_nop_snapshot=snapshot_rows)
    deliver(partitioned_dir, daily_nop_snapshot=snapshot_rows)
    blotter_df = DeskInputs(spark, flat_dir).blotter.selectExpr(
        "*", "date(ingested_at) AS ingested_on"
    )
    blotter_df.write.parquet(
        f"{partitioned_dir}/trade_blotter.parquet", partitionBy="ingested_on"
    )
    return flat_dir, partitioned_dir


def test_partitioned_blotter_matches_unpartitioned_blotter(spark, layouts):
    flat_dir, partitioned_dir = layouts
    assert_matches_sql(
        DeskInputs(spark, partitioned_dir).blotter,
        create_duckdb_connection(flat_dir),
        "FROM trade_blotter",
    )


@pytest.mark.parametrize("name", QUERIES_WITH_CUSTOM_READER)
def test_query_on_partitioned_input_matches_reference_sql(spark, layouts, name):
    flat_dir, partitioned_dir = layouts
    assert_matches_sql(
        all_queries()[name](spark, partitioned_dir),
        create_duckdb_connection(flat_dir),
        build_sql(name),
    )
