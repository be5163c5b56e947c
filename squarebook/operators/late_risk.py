"""Estimate each counterparty's risk of late-arriving trades, so that operations can prioritize confirmations.

The model is beta-binomial: each counterparty has its own late probability, drawn from a prior centred on the desk's
overall late rate. The prior's mean and dispersion are both estimated from the training trades (empirical Bayes), so
the data determine how far the estimate for a counterparty with few trades is shrunk towards the overall rate.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squarebook.functions.clock import days_late
from squarebook.operators.lookup import lookup_join
from squarebook.operators.ranking import earliest_per_key
from squarebook.policy import LATE_AFTER_DAYS
from squarebook.tuning import checkpoint_reliably

_CORRELATION_RANGE = (1e-6, 0.9)


def get_first_trade_versions(
    blotter_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return each trade's first version, of any status, with ``was_late``. Excludes those with a null trade date."""
    earliest_df = earliest_per_key(blotter_df, ["trade_ref"], ["ingested_at"]).filter(
        F.col("trade_date").isNotNull()
    )
    return earliest_df.withColumn("was_late", days_late() > late_after_days)


@dataclass(frozen=True)
class LateRiskModel:
    """Fitted ``late_probability`` per ``feature`` value, with the overall late rate as a fallback for unseen values."""

    feature: str
    probabilities: DataFrame
    overall_share: float

    @classmethod
    def fit(
        cls, training_df: DataFrame, feature: str = "counterparty"
    ) -> "LateRiskModel":
        """Fit on the output of :func:`get_first_trade_versions`. All sums are exact, so the fit is deterministic."""
        counts_df = training_df.groupBy(feature).agg(
            F.count("*").alias("trades"), F.count_if("was_late").alias("late")
        )
        counts_df = checkpoint_reliably(counts_df)
        prior_mean, prior_weight = _fit_prior(counts_df)
        posterior_mean = (F.col("late") + prior_mean * prior_weight) / (
            F.col("trades") + prior_weight
        )
        return cls(
            feature,
            counts_df.select(feature, posterior_mean.alias("late_probability")),
            prior_mean,
        )

    def score(self, trades_df: DataFrame) -> DataFrame:
        """Add ``late_probability`` to ``trades_df``. Null and unseen feature values get the overall late rate."""
        scored_df = lookup_join(
            trades_df,
            self.probabilities,
            [self.feature],
            spread_by=["trade_ref"],
            how="left",
        )
        return scored_df.fillna({"late_probability": self.overall_share})


def _fit_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Return the prior's mean and its weight in trades, using the ANOVA estimator of intraclass correlation."""
    moments_df = counts_df.selectExpr(
        "count(*)",
        "sum(trades)",
        "sum(late)",
        "sum(CAST(trades AS DECIMAL(18, 0)) * trades)",
        "sum(CAST(late / trades * late AS DECIMAL(28, 9)))",
    )
    num_groups, num_trades, num_late, sum_sq_sizes, weighted_sum_sq = (
        float(value or 0) for value in moments_df.first()
    )
    late_rate = num_late / num_trades if num_trades else 0.0
    if num_groups < 2 or num_trades == num_groups or late_rate in (0.0, 1.0):
        return late_rate, 1.0
    mean_sq_between = (weighted_sum_sq - num_late * late_rate) / (num_groups - 1)
    mean_sq_within = (num_late - weighted_sum_sq) / (num_trades - num_groups)
    adjusted_group_size = (num_trades - sum_sq_sizes / num_trades) / (num_groups - 1)
    correlation = (mean_sq_between - mean_sq_within) / (
        mean_sq_between + (adjusted_group_size - 1) * mean_sq_within
    )
    min_correlation, max_correlation = _CORRELATION_RANGE
    return late_rate, 1 / min(max(correlation, min_correlation), max_correlation) - 1
