"""Late-arriving trades: frequency, impact on reports, and late-arrival risk by counterparty."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.operators import lateness
from squarebook.operators.late_risk import LateRiskModel, get_first_trade_versions
from squarebook.queries.desk import DeskInputs
from squarebook.queries.period import LATENESS_TRAINING_CUTOFF
from squarebook.tuning import checkpoint_reliably


def late_trade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed trades that arrived more than three days late, with the flow missing from on-time reports."""
    return lateness.late_trades(DeskInputs(spark, data_dir).trades)


def late_impact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flow missing from reports due to late trades, by day and currency."""
    return lateness.late_totals_by_day(late_trade_impact(spark, data_dir))


def nop_misstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the misstatement of each day's closing position if late trades were never processed."""
    desk = DeskInputs(spark, data_dir)
    return lateness.compute_misstatement(desk.trades, desk.snapshot)


def break_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each day's flow difference from the snapshot to late trades, rounding, or neither."""
    desk = DeskInputs(spark, data_dir)
    return lateness.attribute_flow_gaps(desk.trades, desk.snapshot)


def nop_as_known_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's point-in-time closing position as of that night, alongside the current corrected value."""
    desk = DeskInputs(spark, data_dir)
    return lateness.compute_point_in_time_closings(desk.blotter, desk.snapshot)


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from trade date to arrival, for tuning the lateness threshold and lookback."""
    return lateness.count_arrival_delays(DeskInputs(spark, data_dir).blotter)


def late_arrival_risk(
    spark: SparkSession, data_dir: str, learn_before: date = LATENESS_TRAINING_CUTOFF
) -> DataFrame:
    """Train on trades dated before ``learn_before``; return late-arrival probability and actual outcome for the rest."""
    arrivals = get_first_trade_versions(DeskInputs(spark, data_dir).blotter)
    arrivals = checkpoint_reliably(
        arrivals.select("trade_ref", "trade_date", "counterparty", "was_late")
    )
    is_training = F.col("trade_date") < learn_before
    model = LateRiskModel.fit(arrivals.filter(is_training))
    return model.score(arrivals.filter(~is_training)).select(
        "trade_ref", "was_late", "late_probability"
    )
