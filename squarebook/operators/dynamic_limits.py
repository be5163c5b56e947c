"""Dynamic position limits derived from each currency's history, as an alternative to fixed desk-wide limits."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.money import exceeds_limits, zero_if_null
from squarebook.operators.daily_series import DAY_KEY, date_window
from squarebook.policy import DESK_LIMITS, Limits

# Floating-point tolerance: a closing position breaches a limit only if it exceeds it by more than half a cent.
_HALF_CENT = 0.005

# Fallback band when there is no training data, in units of a currency's scale.
_DEFAULT_BAND = (-2.0, 2.0)


def select_observations(positions_df: DataFrame) -> DataFrame:
    """Select the observations used to fit limits: non-null closing positions on trading days."""
    is_valid = F.col("is_trading_day") & F.col("closing_position_usd").isNotNull()
    return positions_df.filter(is_valid).select(*DAY_KEY, "closing_position_usd")


def compute_percentile_limits(
    positions_df: DataFrame,
    recent_from: date,
    tail_percent: int = 5,
    min_days: int = 20,
    limits: Limits = DESK_LIMITS,
) -> DataFrame:
    """Compute exact percentile limits per currency from positions before ``recent_from``, and count breaches since."""
    closing = F.col("closing_position_usd")
    is_recent = F.col("is_recent")
    window = Window.partitionBy("currency")
    ranked_df = (
        select_observations(positions_df)
        .withColumn("is_recent", F.col("snapshot_date") >= recent_from)
        .withColumn("place", F.row_number().over(window.orderBy(is_recent, closing)))
        .withColumn("history_days", F.count_if(~is_recent).over(window))
        .filter(F.col("history_days") >= min_days)
    )

    def get_percentile(percent: int) -> Column:
        return F.max(
            F.when(
                F.col("place") == F.ceil(F.col("history_days") * percent / 100), closing
            )
        ).over(window)

    bounds = {
        "short_limit_usd": get_percentile(tail_percent),
        "long_limit_usd": get_percentile(100 - tail_percent),
    }
    limits_df = ranked_df.withColumns(bounds)
    is_within_bounds = closing.between(
        F.col("short_limit_usd"), F.col("long_limit_usd")
    )
    return limits_df.groupBy(
        "currency", "history_days", "short_limit_usd", "long_limit_usd"
    ).agg(
        F.count_if(is_recent).alias("recent_days"),
        F.count_if(is_recent & ~is_within_bounds).alias("own_breaches"),
        F.count_if(is_recent & exceeds_limits(closing, limits)).alias(
            "global_breaches"
        ),
    )


def compute_volatility_limits(
    positions_df: DataFrame, lookback_days: int = 20, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute limits as the mean +/- ``num_stddevs`` standard deviations of the prior ``lookback_days`` positions."""
    rolling_window = date_window().rowsBetween(-lookback_days, -1)
    stats_df = select_observations(positions_df).withColumns(
        {
            "place": F.row_number().over(date_window()),
            "mean": F.avg("closing_position_usd").over(rolling_window).cast("double"),
            "reach": F.stddev_samp("closing_position_usd").over(rolling_window)
            * num_stddevs,
        }
    )
    mean, half_width = F.col("mean"), F.col("reach")
    bounds = {
        "lower_limit_usd": mean - half_width,
        "upper_limit_usd": mean + half_width,
    }
    return _flag_breaches(
        stats_df.filter(F.col("place") > lookback_days).withColumns(bounds)
    )


def compute_robust_smoothing_limits(
    positions_df: DataFrame,
    alpha: float = 0.1,
    spread_multiplier: float = 3.0,
    initial_spread: float = 100_000.0,
    min_spread: float = 10_000.0,
) -> DataFrame:
    """Compute limits around an exponentially smoothed level.

    Each closing position is clipped to the limits before it updates the level and spread, so a single outlier cannot
    distort them. This recurrence cannot be expressed as a window function, so each currency's positions are
    collected into an array and folded in date order. The array size is bounded by the number of dates.
    """

    def update_state(acc: Column, observation: Column) -> Column:
        level, spread = acc.level, acc.spread
        lower = level - spread_multiplier * spread
        upper = level + spread_multiplier * spread
        clipped = F.least(F.greatest(observation.closing.cast("double"), lower), upper)
        return F.struct(
            ((1 - alpha) * level + alpha * clipped).alias("level"),
            F.greatest(
                F.lit(min_spread), (1 - alpha) * spread + alpha * F.abs(clipped - level)
            ).alias("spread"),
            F.array_append(
                acc.bounds, F.struct(lower.alias("lower"), upper.alias("upper"))
            ).alias("bounds"),
        )

    series = F.sort_array(
        F.collect_list(
            F.struct("snapshot_date", F.col("closing_position_usd").alias("closing"))
        )
    )
    remaining_days = F.slice("days", 2, F.size("days"))
    initial_state = F.struct(
        F.col("days")[0].closing.cast("double").alias("level"),
        F.lit(float(initial_spread)).alias("spread"),
        F.array().cast("array<struct<lower double, upper double>>").alias("bounds"),
    )
    bounds = F.aggregate(
        remaining_days, initial_state, update_state, lambda acc: acc.bounds
    )
    return _flag_breaches(
        select_observations(positions_df)
        .groupBy("currency")
        .agg(series.alias("days"))
        .select(
            "currency",
            F.inline(F.arrays_zip(remaining_days, bounds)).alias("day", "bounds"),
        )
        .select(
            "currency",
            "day.snapshot_date",
            "day.closing",
            "bounds.lower",
            "bounds.upper",
        )
        .toDF(
            "currency",
            "snapshot_date",
            "closing_position_usd",
            "lower_limit_usd",
            "upper_limit_usd",
        )
    )


def predict_closing_bands(
    positions_df: DataFrame,
    training_cutoff: date,
    coverage: float = 0.9,
    prior_days: int = 3,
) -> DataFrame:
    """Compute a prediction interval with the target ``coverage`` for each closing position from ``training_cutoff`` on.

    Daily changes are modelled as a per-currency scale times a distribution shared by all currencies. The scale is the
    currency's expanding mean absolute change, shrunk towards the desk mean with a weight of ``prior_days`` days. The
    distribution's quantiles are fitted on changes before ``training_cutoff``. To avoid look-ahead bias, each interval
    only uses data from earlier dates.
    """
    is_training = F.col("snapshot_date") < training_cutoff
    changes_df = (
        select_observations(positions_df)
        .withColumn("last_closing", F.lag("closing_position_usd").over(date_window()))
        .filter(F.col("last_closing").isNotNull())
        .withColumn("move", F.col("closing_position_usd") - F.col("last_closing"))
    )
    desk_scale = float(
        changes_df.filter(is_training).agg(F.avg(F.abs("move"))).first()[0] or 1
    )

    window = date_window().rowsBetween(Window.unboundedPreceding, -1)
    abs_change_sum = zero_if_null(F.sum(F.abs("move")).over(window)).cast("double")
    num_days = F.count("*").over(window)
    scaled_df = changes_df.withColumn(
        "scale", (abs_change_sum + prior_days * desk_scale) / (num_days + prior_days)
    )

    # Quantize so that the exact percentile uses bounded memory and does not depend on row order. The asinh grid is
    # logarithmic away from zero, so it handles changes of any magnitude.
    quantized = F.sinh(F.round(F.asinh(F.col("move") / F.col("scale")), 3))
    tail = (1 - coverage) / 2
    low, high = (
        scaled_df.filter(is_training)
        .agg(F.percentile(quantized, [tail, 1 - tail]))
        .first()[0]
        or _DEFAULT_BAND
    )

    return scaled_df.filter(~is_training).select(
        *DAY_KEY,
        "closing_position_usd",
        (F.col("last_closing") + F.col("scale") * low).alias("lower_usd"),
        (F.col("last_closing") + F.col("scale") * high).alias("upper_usd"),
    )


def _flag_breaches(limits_df: DataFrame) -> DataFrame:
    closing = F.col("closing_position_usd")
    breach = (
        F.when(closing - F.col("upper_limit_usd") > _HALF_CENT, "above")
        .when(F.col("lower_limit_usd") - closing > _HALF_CENT, "below")
        .otherwise("none")
    )
    return limits_df.select(
        *DAY_KEY, closing, "lower_limit_usd", "upper_limit_usd", breach.alias("breach")
    )
