"""Evaluate the alert checks for many evenly spaced runs on one day in a single batch.

Runs are numbered from 0. Rather than being recomputed for every run, a finding is computed only at runs where a new
trade version affects its currency, and is valid from ``run`` (inclusive) to ``until`` (exclusive). The cooldown is
applied by iterating over these intervals.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.clock import MICROSECOND, elapsed, interval, moment
from squarebook.functions.money import zero_if_null
from squarebook.operators import alerts
from squarebook.operators.daily_series import DAY_KEY
from squarebook.operators.exposure import find_limit_breaches
from squarebook.operators.lookup import lookup_join, prefilter_by_keys
from squarebook.operators.ranking import latest_per_key
from squarebook.operators.restatement import compute_flow_deltas, with_previous_version
from squarebook.operators.trades import CONFIRMED_COLUMNS, is_confirmed, stage_trades
from squarebook.policy import (
    ALERT_COOLDOWN,
    CONTEXT_TRADES,
    DESK_LIMITS,
    DESK_STALENESS_RULE,
    Limits,
    StalenessRule,
)
from squarebook.tuning import checkpoint_reliably


@dataclass(frozen=True)
class RunSchedule:
    """A schedule of ``count`` runs on one day, starting at ``first`` and spaced ``every`` apart."""

    first: datetime
    every: timedelta
    count: int

    @property
    def last(self) -> datetime:
        """The time of the last run."""
        return self.first + self.every * (self.count - 1)

    def time_of(self, run: Column) -> Column:
        """Return the scheduled time of ``run``."""
        return moment(self.first) + interval(self.every) * run

    def first_from(self, timestamp: Column) -> Column:
        """Return the first run at or after ``timestamp``, or 0 if it is null."""
        return F.greatest(
            elapsed(
                moment(self.first - self.every + MICROSECOND), timestamp, self.every
            ),
            F.lit(0),
        )

    def next_of(self, *keys: str) -> Column:
        """Return the next ``run`` among rows with the same ``keys``, or ``count`` if there is none."""
        return F.lead("run", 1, self.count).over(
            Window.partitionBy(*keys).orderBy("run")
        )


def get_latest_versions_by_run(blotter: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Assign each version to the first ``run`` at or after its ingestion, and keep the latest per trade and run."""
    versions = blotter.withColumn("run", schedule.first_from(F.col("ingested_at")))
    return stage_trades(
        latest_per_key(versions, ["trade_ref", "run"], ["ingested_at"])
    ).select(*CONFIRMED_COLUMNS, "run")


def compute_alerts_for_runs(
    schedule: RunSchedule,
    positions: DataFrame,
    trades: DataFrame,
    new_versions: DataFrame,
    snapshot: DataFrame,
    state: DataFrame,
    limits: Limits = DESK_LIMITS,
    stale_rule: StalenessRule = DESK_STALENESS_RULE,
    cooldown: timedelta = ALERT_COOLDOWN,
) -> DataFrame:
    """Return the alerts that fire during ``schedule``, each with its payload and message as of ``triggered_at``.

    ``positions``, the current versions of all ``trades`` and the cooldown ``state`` are as of the first run.
    ``new_versions`` is the output of :func:`get_latest_versions_by_run` for versions ingested after that run.
    """
    baseline = trades.select(*CONFIRMED_COLUMNS, F.lit(0).cast("long").alias("run"))
    history = with_previous_version(
        prefilter_by_keys(baseline, new_versions.select("trade_ref")).unionByName(
            new_versions
        ),
        "run",
    )
    changes = checkpoint_reliably(compute_flow_deltas(history.filter("run > 0"), "run"))

    def get_fired_alerts(
        findings: DataFrame, alert_format: alerts.AlertFormat
    ) -> DataFrame:
        return _apply_cooldown(
            findings,
            state.filter(F.col("alert_type") == alert_format.alert_type),
            schedule,
            cooldown,
        )

    breaches = checkpoint_reliably(
        get_fired_alerts(
            _find_limit_breaches(positions, changes, schedule, limits),
            alerts.LIMIT_FORMAT,
        )
    )
    context = _get_context_trades(breaches, baseline, new_versions, schedule)
    breaks = alerts.get_latest_breaks(snapshot).withColumns(
        {"run": F.lit(0), "until": F.lit(schedule.count)}
    )
    streaks = _find_stale_positions(positions, changes, schedule, stale_rule)
    return (
        alerts.LIMIT_FORMAT.render(
            alerts.with_trade_context(breaches, context, "run"), "triggered_at"
        )
        .unionByName(
            alerts.CARRY_FORWARD_FORMAT.render(
                get_fired_alerts(breaks, alerts.CARRY_FORWARD_FORMAT), "triggered_at"
            )
        )
        .unionByName(
            alerts.STALE_FORMAT.render(
                get_fired_alerts(streaks, alerts.STALE_FORMAT), "triggered_at"
            )
        )
    )


def _find_limit_breaches(
    positions: DataFrame, changes: DataFrame, schedule: RunSchedule, limits: Limits
) -> DataFrame:
    """Find limit breaches in today's closing position, applying each run's changes to trading days through today."""
    day = F.col("snapshot_date")
    today = schedule.first.date()
    net_change = F.col("net_buys_usd_change") - F.col("net_sells_usd_change")
    deltas = (
        changes.join(
            positions.filter(F.col("is_trading_day") & (day <= today)),
            DAY_KEY,
            "left_semi",
        )
        .groupBy("currency", "run")
        .agg(F.sum(net_change).alias("moved"))
    )
    initial_closings = positions.filter(day == today).select(
        *DAY_KEY, F.lit(0).alias("run"), "closing_position_usd"
    )
    running_window = Window.partitionBy("currency").orderBy("run")
    closing = F.first("closing_position_usd").over(running_window) + zero_if_null(
        F.sum("moved").over(running_window)
    )
    closings = initial_closings.unionByName(
        deltas, allowMissingColumns=True
    ).withColumns(
        {
            "snapshot_date": F.lit(today),
            "closing_position_usd": closing,
            "until": schedule.next_of("currency"),
        }
    )
    return find_limit_breaches(closings, limits, "run", "until")


def _find_stale_positions(
    positions: DataFrame, changes: DataFrame, schedule: RunSchedule, rule: StalenessRule
) -> DataFrame:
    """Find stale-position streaks, recomputing them at each run that changes a trade count in the lookback window."""
    today = schedule.first.date()
    is_recent = F.col("snapshot_date").between(
        today - timedelta(days=rule.lookback_days), today
    )
    count_change = F.col("confirmed_trade_count_change")
    changes = changes.filter(is_recent & (count_change != 0))
    runs_with_changes = changes.groupBy("currency").agg(
        F.collect_set("run").alias("runs")
    )
    cumulative_change = zero_if_null(
        F.sum(count_change).over(Window.partitionBy(DAY_KEY).orderBy("run"))
    )
    daily_counts = (
        positions.filter(is_recent)
        .join(runs_with_changes, "currency", "left")
        .withColumn(
            "run",
            F.explode(
                F.array_append(F.coalesce("runs", F.array()), F.lit(0).cast("long"))
            ),
        )
        .join(changes, [*DAY_KEY, "run"], "left")
        .select(
            "snapshot_date",
            # Use a composite key so that each (currency, run) pair is treated as a separate series.
            F.struct(
                "currency", "run", schedule.next_of(*DAY_KEY).alias("until")
            ).alias("currency"),
            (F.col("confirmed_trade_count") + cumulative_change).alias(
                "confirmed_trade_count"
            ),
        )
    )
    return alerts.get_latest_streaks(daily_counts, today, rule).select(
        "currency.*", *alerts.STALE_FORMAT.members
    )


def _apply_cooldown(
    findings: DataFrame, state: DataFrame, schedule: RunSchedule, cooldown: timedelta
) -> DataFrame:
    """Return one row per finding and ``run`` at which it fires. Assumes at most one finding per currency and run."""
    cooldown_runs = F.lit(-(-cooldown // schedule.every))
    first_eligible_run = schedule.first_from(
        F.col("last_triggered_at") + interval(cooldown)
    )

    def append_fired_runs(acc: Column, finding: Column) -> Column:
        next_run = F.greatest(
            finding.run, first_eligible_run, F.array_max(acc) + cooldown_runs
        )
        return F.when(
            next_run < finding.until,
            F.concat(acc, F.sequence(next_run, finding.until - 1, cooldown_runs)),
        ).otherwise(acc)

    fired_runs = F.aggregate(
        "findings", F.array().cast("array<long>"), append_fired_runs
    )
    run = F.col("fired_in")
    active_findings = F.filter(
        "findings", lambda finding: (finding.run <= run) & (run < finding.until)
    )
    detail_columns = [
        name for name in findings.columns if name not in ("currency", "run")
    ]
    return (
        findings.groupBy("currency")
        .agg(
            F.sort_array(F.collect_list(F.struct("run", *detail_columns))).alias(
                "findings"
            )
        )
        .join(state, "currency", "left")
        .select("currency", "findings", F.explode(fired_runs).alias("fired_in"))
        .select("currency", run, F.inline(active_findings))
        .select(
            "currency",
            run.alias("run"),
            schedule.time_of(run).alias("triggered_at"),
            *detail_columns
        )
    )


def _get_context_trades(
    breaches: DataFrame,
    baseline: DataFrame,
    new_versions: DataFrame,
    schedule: RunSchedule,
) -> DataFrame:
    """Return confirmed trades that were current at each breach's ``run``, including its currency's most recent ones."""
    first_updates = new_versions.groupBy("trade_ref").agg(F.min("run").alias("until"))
    prefiltered_trades = prefilter_by_keys(baseline, breaches.select("currency"))
    versions = (
        lookup_join(
            prefiltered_trades, first_updates, ["trade_ref"], ["ingested_at"], "left"
        )
        .fillna({"until": schedule.count})
        .unionByName(new_versions.withColumn("until", schedule.next_of("trade_ref")))
        .filter(is_confirmed() & (F.col("trade_date") <= schedule.first.date()))
        .withColumnRenamed("run", "since")
    )
    # Only the most recent versions per validity interval can appear in an alert, which bounds join rows per currency.
    candidates = latest_per_key(
        versions, ["currency", "since", "until"], alerts.RECENCY_ORDER, CONTEXT_TRADES
    )
    return candidates.join(breaches.select("currency", "run"), "currency").filter(
        "since <= run AND run < until"
    )
