"""Run each job to completion, add input and rerun it twice. Most jobs must then match a single run over all input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest

from squarebook.queries.catalogue import all_queries, has_sql, build_sql
from tests.support.awkward import EdgeCaseGenerator
from tests.support.compare import assert_matches_sql, create_duckdb_connection, values
from tests.support.rows import deliver

JOBS = {
    name: job
    for name, job in all_queries().items()
    if "out_dir" in signature(job).parameters and has_sql(name)
}

# Late-arriving data must not change these columns once written. An empty tuple means all columns.
FROZEN_COLUMNS_BY_JOB = {
    "eod_golden_record": (),
    "scheduled_monitoring": (),
    "batch_stream_reconciliation": ("currency", "eod_position_usd"),
}
# These jobs return the alerts fired by the current run, and the cooldown suppresses all alerts on a rerun.
JOBS_WITH_ALERT_SUPPRESSION = {
    "alert_messages",
    "alert_run",
    "carry_forward_alerts",
    "own_limit_alerts",
    "position_limit_alerts",
    "stale_position_alerts",
}


def split_into_two_batches(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split rows into two batches regardless of time order, keeping each file's lines in the same batch."""
    file_names = sorted({row["file_name"] for row in rows if "file_name" in row})
    if file_names:
        return tuple(
            [row for row in rows if row["file_name"] in file_names[start::2]]
            for start in (0, 1)
        )
    return rows[0::2], rows[1::2]


@pytest.fixture(scope="module")
def resumptions(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    batches_by_table = {
        name: split_into_two_batches(rows)
        for name, rows in EdgeCaseGenerator(seed=4).tables().items()
    }
    tmp_dir = tmp_path_factory.mktemp("resumed")

    def check_resumed_job(name: str) -> None:
        input_dir = f"{tmp_dir}/{name}/in"
        output_dir = f"{tmp_dir}/{name}/out"
        deliver(
            input_dir,
            **{
                table: first_batch
                for table, (first_batch, _) in batches_by_table.items()
            },
        )
        initial_df = JOBS[name](spark, input_dir, output_dir)
        deliver(
            input_dir,
            **{
                table: second_batch
                for table, (_, second_batch) in batches_by_table.items()
            },
        )
        resumed_df, rerun_df = (
            JOBS[name](spark, input_dir, output_dir) for _ in range(2)
        )
        if name in FROZEN_COLUMNS_BY_JOB:
            assert (
                values(initial_df, *FROZEN_COLUMNS_BY_JOB[name])
                == values(resumed_df, *FROZEN_COLUMNS_BY_JOB[name])
                == values(rerun_df, *FROZEN_COLUMNS_BY_JOB[name])
            )
        elif name in JOBS_WITH_ALERT_SUPPRESSION:
            assert rerun_df.isEmpty()
        elif name == "alert_state_upsert":
            assert values(rerun_df) == [
                (*row[:-1], "kept") for row in values(resumed_df)
            ]
        elif name == "alert_state_recovery":
            assert {"behind", "missing_state"}.isdisjoint(values(rerun_df, "finding"))
        elif name == "confirmed_trades_incremental":
            # By design, a lookback merge skips rows older than its lookback window and never deletes.
            assert values(rerun_df.drop("rate")) == values(resumed_df.drop("rate"))
            assert set(values(initial_df, "trade_ref")) < set(
                values(resumed_df, "trade_ref")
            )
        else:
            for result_df in (resumed_df, rerun_df):
                assert_matches_sql(
                    result_df, create_duckdb_connection(input_dir), build_sql(name)
                )

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check_resumed_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS)
def test_resumed_job_returns_expected_results(resumptions, name):
    resumptions[name].result()
