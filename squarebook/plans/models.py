"""Build, publish, validate and compute control totals for the ten models, from staged trades to the break summary."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squarebook.functions.money import total
from squarebook.operators.lateness import late_trades
from squarebook.operators.positions import (
    compute_daily_positions,
    with_official_figures,
)
from squarebook.operators.quality import (
    AcceptedValues,
    DataQualityError,
    NotNull,
    ObservedChecks,
    Unique,
    describe_failed_checks,
    run_checks,
)
from squarebook.operators.reconciliation import (
    find_overnight_breaks,
    reconcile,
    summarise_breaks,
)
from squarebook.operators.trades import (
    CONFIRMED_COLUMNS,
    aggregate_daily_flows,
    deduplicate_trades,
    filter_confirmed,
    stage_trades,
)
from squarebook.plans import publishing
from squarebook.policy import CONFIRMED, STATUSES
from squarebook.tuning import cached, checkpoint_reliably

logger = logging.getLogger(__name__)

# Models materialised as tables. The others are views.
PUBLISHERS = {
    "confirmed_trades": publishing.publish_confirmed_trades,
    "computed_nop": publishing.publish_positions,
    "nop_reconciliation": publishing.publish_reconciliation,
    "reconciliation_summary": publishing.publish_break_summary,
}

MODEL_CHECKS = {
    "staged_trades": [
        NotNull("trade_ref"),
        NotNull("trade_date"),
        NotNull("ingested_at"),
    ],
    "staged_snapshot": [
        NotNull("snapshot_date"),
        NotNull("currency"),
        NotNull("closing_position_usd"),
    ],
    "deduped_trades": [
        NotNull("trade_ref"),
        Unique("trade_ref"),
        AcceptedValues("status", STATUSES),
    ],
    "confirmed_trades": [
        NotNull("trade_ref"),
        NotNull("trade_date"),
        Unique("trade_ref"),
        AcceptedValues("status", (CONFIRMED,)),
    ],
    "daily_trade_flows": [NotNull("trade_date")],
    "nop_reconciliation": [NotNull("divergence_usd")],
}

CONTROL_COLUMNS = {
    "staged_trades": "usd_equivalent",
    "staged_snapshot": "closing_position_usd",
    "deduped_trades": "usd_equivalent",
    "confirmed_trades": "usd_equivalent",
    "daily_trade_flows": "net_buys_usd",
    "late_trade_impact": "net_nop_impact_usd",
    "computed_nop": "closing_position_usd",
    "integrity_check": "break_amount",
    "nop_reconciliation": "divergence_usd",
    "reconciliation_summary": "divergence_amount",
}


@dataclass(frozen=True)
class QualityReport:
    """The stored results of all data quality checks, and a description of each failure."""

    results: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed

    def raise_if_failed(self) -> None:
        """Raise :class:`DataQualityError` if any check failed."""
        if self.failed:
            raise DataQualityError("; ".join(self.failed))


def define_models(
    blotter: DataFrame,
    snapshot: DataFrame,
    tie_break: Sequence[str] = (),
    materialise: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Return all models by name, in dependency order.

    If ``materialise`` is given, downstream models build on the result of ``materialise(name, df)``.
    """
    models = {}

    def add_model(name: str, df: DataFrame) -> DataFrame:
        models[name] = materialise(name, df) if materialise else df
        return models[name]

    add_model("staged_trades", stage_trades(blotter))
    add_model("staged_snapshot", snapshot)
    deduplicated = add_model("deduped_trades", deduplicate_trades(blotter, tie_break))
    trades = add_model("confirmed_trades", filter_confirmed(deduplicated))
    add_model("daily_trade_flows", aggregate_daily_flows(trades))
    add_model("late_trade_impact", late_trades(trades))
    positions = add_model("computed_nop", compute_daily_positions(trades, snapshot))
    add_model("integrity_check", find_overnight_breaks(positions))
    breaks = add_model(
        "nop_reconciliation", reconcile(with_official_figures(positions, snapshot))
    )
    add_model("reconciliation_summary", summarise_breaks(breaks))
    return models


def build_models(
    blotter: DataFrame,
    snapshot: DataFrame,
    folder: str,
    tie_break: Sequence[str] = (),
    merged_trades: DataFrame | None = None,
    deduplicated_trades: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Publish the table models under ``folder``, and register all ten models as temporary views under their names.

    If incrementally maintained ``merged_trades`` are given, confirmed trades are not rebuilt from the blotter.
    If ``deduplicated_trades`` with the same columns are also given, the blotter is not shuffled at all.
    """

    def materialise(name: str, df: DataFrame) -> DataFrame:
        if name == "deduped_trades":
            # The view keeps all columns. Later models, checks and control totals share one pass over those they need.
            df.createOrReplaceTempView(name)
            return (
                checkpoint_reliably(df.select(CONFIRMED_COLUMNS))
                if deduplicated_trades is None
                else deduplicated_trades
            )
        if name == "confirmed_trades" and merged_trades is not None:
            df = merged_trades
        elif name in PUBLISHERS:
            df = PUBLISHERS[name](df, folder)
        df.createOrReplaceTempView(name)
        return df

    return define_models(blotter, snapshot, tie_break, materialise)


def check_models(
    models: Mapping[str, DataFrame],
    folder: str,
    changed_keys: DataFrame | None = None,
    observed: Mapping[str, ObservedChecks] | None = None,
) -> QualityReport:
    """Run all declared checks with :func:`run_checks` and publish the results. Failures are logged, not raised."""
    results = publishing.publish(
        "quality_results",
        run_checks(models, MODEL_CHECKS, changed_keys, observed),
        folder,
    )
    report = QualityReport(results, describe_failed_checks(results))
    for description in report.failed:
        logger.warning("data quality: %s", description)
    return report


def check_unpublished(
    blotter: DataFrame, snapshot: DataFrame, folder: str
) -> QualityReport:
    """Validate the models built from these inputs without publishing them, reading each input only once."""
    observed = {}

    def observe(name: str, df: DataFrame) -> DataFrame:
        observed[name] = ObservedChecks(df, MODEL_CHECKS[name])
        return observed[name].rows

    staged = observe("staged_trades", stage_trades(blotter.select(CONFIRMED_COLUMNS)))
    models = define_models(staged, observe("staged_snapshot", snapshot))
    with cached(models["deduped_trades"]), cached(models["daily_trade_flows"]):
        # Every checked model feeds the reconciliation, so computing it reads both inputs and populates both caches.
        observe("nop_reconciliation", models["nop_reconciliation"]).select().write.save(
            format="noop", mode="overwrite"
        )
        return check_models(models, folder, observed=observed)


def compute_control_totals(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's row count and the sum of its control column, for comparing runs."""

    def aggregate_model(name: str) -> DataFrame:
        control_total = total(CONTROL_COLUMNS[name]).alias("control_total")
        return models[name].agg(
            F.lit(name).alias("model"), F.count("*").alias("row_count"), control_total
        )

    return reduce(DataFrame.unionByName, map(aggregate_model, CONTROL_COLUMNS))
