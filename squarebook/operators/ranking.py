"""Top-N, latest and earliest row selection per key.

Spark plans a filter on ``row_number`` as a window group limit before and after the shuffle, so each map task emits
only its local top N rows per key. A skewed key, even one with a third of the table, costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order_by``, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the ``n`` rows per key with the highest ``order_by`` values."""
    return top_n_per_key(
        df, keys, [F.desc_nulls_last(name) for name in order_by], n, "_rank"
    ).drop("_rank")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return top_n_per_key(
        df, keys, [F.asc_nulls_last(name) for name in order_by], 1, "_rank"
    ).drop("_rank")
