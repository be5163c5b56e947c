"""Check how often jobs scan and shuffle their largest table, using metrics from the Spark event log."""

import json
import subprocess
import sys
from collections import defaultdict
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from tests.support import measured_jobs


@dataclass(frozen=True)
class Stage:
    scanned: int
    shuffled: int
    steps: frozenset[str]


@pytest.fixture(scope="module")
def stages(data_root, tmp_path_factory, pytestconfig) -> dict[str, list[Stage]]:
    """Run the measured jobs in a subprocess and return their stage metrics, keyed by job name."""
    work_dir = tmp_path_factory.mktemp("measured")
    command = [
        sys.executable,
        "-m",
        measured_jobs.__name__,
        str(data_root / "sf0.01"),
        str(work_dir),
    ]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=900)
    (event_log_path,) = work_dir.glob("local-*")
    job_by_stage_id = {}
    stages_by_job = defaultdict(list)
    with event_log_path.open(encoding="utf-8") as log_file:
        for event in map(json.loads, log_file):
            stage_info = event.get("Stage Info")
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage_id[stage_info["Stage ID"]] = event["Properties"].get(
                    "measured"
                )
            elif event["Event"] == "SparkListenerStageCompleted":
                metrics = {
                    accumulable["Name"]: accumulable["Value"]
                    for accumulable in stage_info["Accumulables"]
                }
                records_read = metrics.get("internal.metrics.input.recordsRead", 0)
                shuffle_records_written = metrics.get(
                    "internal.metrics.shuffle.write.recordsWritten", 0
                )
                operators = frozenset(
                    json.loads(rdd["Scope"])["name"]
                    for rdd in stage_info["RDD Info"]
                    if "Scope" in rdd
                )
                stages_by_job[job_by_stage_id[stage_info["Stage ID"]]].append(
                    Stage(records_read, shuffle_records_written, operators)
                )
    return stages_by_job


def count_table_rows(data_root, table: str) -> int:
    return pq.read_metadata(data_root / "sf0.01" / f"{table}.parquet").num_rows


@pytest.mark.parametrize(
    "job", ["nop_model_run", "nop_close_from_files", "alert_run", "late_arrival_risk"]
)
def test_trades_are_deduplicated_once(stages, data_root, job):
    row_count = count_table_rows(
        data_root,
        "blotter_csv_lines" if job == "nop_close_from_files" else "trade_blotter",
    )
    assert (
        sum(
            "WindowGroupLimit" in stage.steps and stage.shuffled > 0.6 * row_count
            for stage in stages[job]
        )
        == 1
    )


def test_restatement_scans_unpartitioned_blotter_twice(stages, data_root):
    assert (
        sum(
            stage.scanned >= count_table_rows(data_root, "trade_blotter")
            for stage in stages["nop_restatement"]
        )
        == 2
    )


def test_dispatch_scans_ledger_once_for_storage_and_once_for_alerts(stages, data_root):
    assert (
        sum(
            stage.scanned == count_table_rows(data_root, "trades_ledger")
            for stage in stages["alert_dispatch"]
        )
        == 2
    )


def test_data_quality_run_scans_each_input_once(stages, data_root):
    blotter_count = count_table_rows(data_root, "trade_blotter")
    snapshot_count = count_table_rows(data_root, "daily_nop_snapshot")
    assert (
        blotter_count + snapshot_count
        <= sum(stage.scanned for stage in stages["data_quality_run"])
        < blotter_count + 2 * snapshot_count
    )


@pytest.mark.parametrize(
    "job", [*measured_jobs.INCREMENTAL_JOBS, measured_jobs.READING_CHANGED_TRADES]
)
def test_small_batch_avoids_full_table_shuffle_with_broadcast_disabled(
    stages, data_root, job
):
    assert (
        0
        < max(stage.shuffled for stage in stages[job])
        < count_table_rows(data_root, "trade_blotter") / 4
    )
