"""Run jobs in a dedicated Spark session with event logging: ``python -m tests.support.measured_jobs DATA SCRATCH``."""

import sys

from squarebook.operators.lookup import BROADCAST_BYTES_SETTING
from squarebook.plans.position_book import PositionBook
from squarebook.queries.catalogue import all_queries
from squarebook.queries.desk import DeskInputs
from squarebook.session import CHECKPOINT_SETTING, build_session, session_settings

FULL_BLOTTER_JOBS = [
    "nop_model_run",
    "nop_close_from_files",
    "alert_run",
    "late_arrival_risk",
    "nop_restatement",
    "alert_dispatch",
    "data_quality_run",
]
INCREMENTAL_JOBS = [
    "nop_micro_batch",
    "blotter_delta_stream",
    "confirmed_trades_retracting_merge",
]
READING_CHANGED_TRADES = "reading_changed_trades"


def run(data_dir: str, scratch_dir: str) -> None:
    settings = {
        CHECKPOINT_SETTING: f"{scratch_dir}/shared",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": scratch_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session("local[4]", settings)
    jobs = all_queries()

    def run_measured_job(name: str, *paths: str) -> None:
        spark.sparkContext.setLocalProperty("measured", name)
        result_df = jobs[name](spark, *paths)
        if name in FULL_BLOTTER_JOBS:
            result_df.collect()
        spark.sparkContext.setLocalProperty("measured", None)

    for name in FULL_BLOTTER_JOBS:
        run_measured_job(name, data_dir)

    desk_inputs = DeskInputs(spark, data_dir)
    input_dir = f"{scratch_dir}/in"
    output_dir = f"{scratch_dir}/out"
    desk_inputs.snapshot.write.parquet(f"{input_dir}/daily_nop_snapshot.parquet")
    desk_inputs.blotter.write.parquet(f"{input_dir}/trade_blotter.parquet")
    for name in INCREMENTAL_JOBS:
        jobs[name](spark, input_dir, output_dir)
    amended_df = desk_inputs.blotter.filter("hash(trade_ref) % 500 = 0")
    amended_df = amended_df.selectExpr(
        "* EXCEPT (ingested_at)", "TIMESTAMP_NTZ '2025-07-01' AS ingested_at"
    )
    amended_df.dropDuplicates(["trade_ref"]).write.parquet(
        f"{input_dir}/trade_blotter.parquet", mode="append"
    )
    with session_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        for name in INCREMENTAL_JOBS:
            run_measured_job(name, input_dir, output_dir)
        spark.sparkContext.setLocalProperty("measured", READING_CHANGED_TRADES)
        PositionBook(spark, output_dir).trades.read().collect()
    spark.stop()


if __name__ == "__main__":
    run(*sys.argv[1:])
