"""Point-in-time results for a series of close runs, computed for all runs at once."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.clock import calendar_day
from squarebook.functions.money import zero_if_null
from squarebook.operators.daily_series import DAY_KEY
from squarebook.operators.feeds import LINE_KEY
from squarebook.operators.positions import (
    FLOW_COLUMNS,
    carry_forward,
    select_official_figures,
)
from squarebook.operators.ranking import latest_per_key
from squarebook.operators.reconciliation import divergence
from squarebook.operators.restatement import compute_flow_deltas, with_previous_version
from squarebook.operators.trades import aggregate_daily_flows

HISTORY_KEY = ["run_date", "currency"]


def close_history(
    trades: DataFrame,
    merged_versions: DataFrame,
    snapshot_records: DataFrame,
    runs: Sequence[date],
) -> DataFrame:
    """Return one row per currency and close run. ``runs`` must include every delivery date from its earliest onwards.

    ``trades`` holds the confirmed trades after the last run, and ``merged_versions`` all merged versions of the trades
    these runs changed. Each run's flows are the final flows minus later deltas, which avoids scanning trades per run.
    """
    # Include the day before the first run as a baseline for detecting that run's restatements.
    run_dates = [
        calendar_day(day)
        for day in (min(runs, default=date.max) - timedelta(days=1), *runs)
    ]
    days = _days_by_run(
        aggregate_daily_flows(trades), merged_versions, snapshot_records, run_dates
    )
    days = days.withColumn(
        "trade_count",
        F.sum("confirmed_trade_count").over(Window.partitionBy(HISTORY_KEY)),
    )
    reported_days = days.filter(F.col("reported").isNotNull()).select("*", "reported.*")
    positions = carry_forward(reported_days, within=["run_date"])

    closing = F.struct("closing_position_usd")
    previous_run_closing = F.lag(closing).over(
        Window.partitionBy(DAY_KEY).orderBy("run_date")
    )
    day_metrics = F.struct(
        "snapshot_date", "closing_position_usd", "snapshot_closing", "divergence_usd"
    )
    return (
        positions.withColumns(
            {
                "is_restated": closing != previous_run_closing,
                "divergence_usd": divergence(),
            }
        )
        .filter(F.col("run_date") > run_dates[0])
        .groupBy(*HISTORY_KEY, "trade_count")
        .agg(
            F.max_by(day_metrics, "snapshot_date").alias("last_day"),
            F.count_if(F.col("divergence_usd") != 0).alias("break_count"),
            F.count_if("is_restated").alias("restated_days"),
        )
        .select(
            *HISTORY_KEY, "last_day.*", "trade_count", "break_count", "restated_days"
        )
    )


def _days_by_run(
    flows: DataFrame,
    merged_versions: DataFrame,
    snapshot_records: DataFrame,
    run_dates: Sequence[Column],
) -> DataFrame:
    """Return flows and the latest ``reported`` values as of each run, for each day with flows or a snapshot record."""
    deltas = compute_flow_deltas(
        with_previous_version(merged_versions, "delivered_on"), "delivered_on"
    )
    deltas = deltas.filter(F.col("delivered_on") > run_dates[0])
    reports = select_official_figures(
        latest_per_key(snapshot_records, [*DAY_KEY, "delivered_on"], LINE_KEY),
        "delivered_on",
    )

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        value_columns = [
            column for column in df.columns if column not in (*DAY_KEY, "delivered_on")
        ]
        return df.select(*DAY_KEY, F.struct("delivered_on", *value_columns).alias(name))

    # The collected arrays are bounded: each day has at most one delta and one report per delivery date.
    days = (
        flows.withColumnRenamed("trade_date", "snapshot_date")
        .unionByName(pack_as_struct(deltas, "change"), allowMissingColumns=True)
        .unionByName(pack_as_struct(reports, "report"), allowMissingColumns=True)
        .repartition("currency")
        .groupBy(DAY_KEY)
        .agg(
            *(zero_if_null(F.max(name)).alias(name) for name in FLOW_COLUMNS),
            F.collect_list("change").alias("changes"),
            F.sort_array(F.collect_list("report"), asc=False).alias("reports"),
        )
        .withColumn("run_date", F.explode(F.array(*run_dates)))
    )
    run_date = F.col("run_date")
    later_deltas = F.filter("changes", lambda delta: delta.delivered_on > run_date)
    flows_as_of_run = [
        F.aggregate(
            later_deltas[f"{name}_change"], F.col(name), lambda acc, delta: acc - delta
        ).alias(name)
        for name in FLOW_COLUMNS
    ]
    latest_report = F.get(
        F.filter("reports", lambda report: report.delivered_on <= run_date), 0
    )
    return days.select(
        *DAY_KEY, run_date, *flows_as_of_run, latest_report.alias("reported")
    )
