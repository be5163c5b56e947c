"""Windows and joins over tables with one row per currency and date.

Each currency has one row per day regardless of trade volume, so partition size is bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DAY_KEY = ["snapshot_date", "currency"]


def date_window(
    date_col: str = "snapshot_date", within: Sequence[str] = ()
) -> WindowSpec:
    """Return a window partitioned by currency and the ``within`` columns, ordered by ``date_col``."""
    return Window.partitionBy("currency", *within).orderBy(date_col)


def cumulative_date_window(
    date_col: str = "snapshot_date", within: Sequence[str] = ()
) -> WindowSpec:
    """Return a :func:`date_window` whose frame covers all rows up to and including the current row."""
    return date_window(date_col, within).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def join_by_day(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join two tables with at most one row per date and currency, partitioning the result by currency.

    A regular join would shuffle both sides by date and currency, and the date windows would shuffle the result again.
    A union followed by an aggregation produces the same rows with a single shuffle by currency.
    """
    union_df = left_df.withColumn("_is_day", F.lit(True)).unionByName(
        right_df, allowMissingColumns=True
    )
    agg_exprs = [
        F.max(name).alias(name) for name in union_df.columns if name not in DAY_KEY
    ]
    return (
        union_df.repartition("currency")
        .groupBy(DAY_KEY)
        .agg(*agg_exprs)
        .filter("_is_day")
        .drop("_is_day")
    )


def with_state_runs(daily_df: DataFrame, state: Column) -> DataFrame:
    """Label runs of consecutive rows with the same ``state`` (gaps and islands), dropping rows where it is null.

    Adds ``state``, ``run_start`` (the run's first date, which identifies it within the currency) and
    ``is_last_day`` (the currency has no later row). Missing dates neither end nor extend a run.
    """
    flagged_df = daily_df.withColumns(
        {
            "state": state,
            "_starts": ~state.eqNullSafe(F.lag(state).over(date_window())),
            "is_last_day": F.lead("snapshot_date").over(date_window()).isNull(),
        }
    )
    run_start = F.max(F.when(F.col("_starts"), F.col("snapshot_date"))).over(
        cumulative_date_window()
    )
    return (
        flagged_df.filter(F.col("state").isNotNull())
        .withColumn("run_start", run_start)
        .drop("_starts")
    )
