"""Skew-tolerant window calculations.

A standard window sends all rows of a key to one task. :func:`with_running_measures` partitions by key and slice
instead. It aggregates each slice of a hot key to one summary row, runs the same calculation over the summaries, and
merges the result back into the slice's rows. The table is shuffled once, as with a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squarebook.functions.money import zero_if_null
from squarebook.operators.slices import SLICE_COLUMN, Slices


@dataclass(frozen=True)
class _Frames:
    """An ordered window spec and its frames for preceding rows, following rows and the whole partition."""

    ordered: WindowSpec
    before: WindowSpec
    after: WindowSpec
    whole: WindowSpec

    @classmethod
    def over(cls, partition_by: Sequence[str], order_by: Sequence[str]) -> "_Frames":
        asc_window = Window.partitionBy(*partition_by).orderBy(*order_by)
        # A shrinking frame ending at "unbounded following" is quadratic, so use a growing frame in reverse order.
        desc_window = Window.partitionBy(*partition_by).orderBy(*map(F.desc, order_by))
        return cls(
            asc_window,
            before=asc_window.rowsBetween(Window.unboundedPreceding, -1),
            after=desc_window.rowsBetween(Window.unboundedPreceding, -1),
            whole=asc_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged.

    ``over`` applies the window function, ``summarise`` aggregates a slice's values (given their sort keys), and
    ``merge`` combines the result within a slice with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, _Frames], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the key's preceding rows, defaulting to 0."""
    return WindowMeasure(
        value,
        lambda v, frames: zero_if_null(F.sum(v).over(frames.before)),
        lambda v, _: F.sum(v),
        _add_carry,
    )


def sum_after(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the key's following rows, defaulting to 0."""
    return WindowMeasure(
        value,
        lambda v, frames: zero_if_null(F.sum(v).over(frames.after)),
        lambda v, _: F.sum(v),
        _add_carry,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null ``value`` in the key's preceding rows."""
    return WindowMeasure(
        value,
        lambda v, frames: F.max(v).over(frames.before),
        lambda v, _: F.max(v),
        F.greatest,
    )


def min_after(value: Column) -> WindowMeasure:
    """Return a measure for the minimum non-null ``value`` in the key's following rows."""
    return WindowMeasure(
        value,
        lambda v, frames: F.min(v).over(frames.after),
        lambda v, _: F.min(v),
        F.least,
    )


def min_overall(value: Column) -> WindowMeasure:
    """Return a measure for the minimum non-null ``value`` across all of the key's rows."""
    return WindowMeasure(
        value,
        lambda v, frames: F.min(v).over(frames.whole),
        lambda v, _: F.min(v),
        F.least,
    )


def previous(*columns: str) -> WindowMeasure:
    """Return a lag measure: a struct of ``columns`` from the previous row, or null on the key's first row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda v, frames: F.lag(v).over(frames.ordered),
        F.max_by,
        F.coalesce,
    )


def following(*columns: str) -> WindowMeasure:
    """Return a lead measure: a struct of ``columns`` from the next row, or null on the key's last row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda v, frames: F.lead(v).over(frames.ordered),
        F.min_by,
        F.coalesce,
    )


def with_running_measures(
    rows: DataFrame, slices: Slices, distinct: bool = False, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by ``slices.keys`` and ordered by ``slices.order``.

    If ``distinct`` is set, rows with the same key and order values are treated as duplicates and only one is kept.
    """
    if not slices.any_hot:
        return _apply_window_measures(
            rows, slices.keys, slices.order, distinct, measures
        )

    hot_df = slices.hot_rows(rows)
    sliced_df = slices.assign(rows)
    if distinct:
        # Duplicates always fall in the same slice, so remove them with partial aggregation before the shuffle.
        hot_df = hot_df.distinct()
        sliced_df = slices.other_rows(rows).unionByName(hot_df)

    slice_key = [*slices.keys, SLICE_COLUMN]
    sort_key = F.struct(*slices.order)
    cross_slice_frames = _Frames.over(slices.keys, [SLICE_COLUMN])
    summary_cols = [
        measure.summarise(measure.value, sort_key).alias(name)
        for name, measure in measures.items()
    ]
    cross_slice_cols = [
        measure.over(F.col(name), cross_slice_frames).alias(f"_{name}")
        for name, measure in measures.items()
    ]
    cross_slice_df = (
        hot_df.groupBy(slice_key)
        .agg(*summary_cols)
        .select(F.struct(slice_key).alias("_slice_key"), *cross_slice_cols)
    )
    merged_cols = [
        measure.merge(F.col(name), F.col(f"_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return (
        _apply_window_measures(sliced_df, slice_key, slices.order, distinct, measures)
        # Safe to broadcast: one row per hot key slice, bounded by MAX_SLICES.
        .join(
            F.broadcast(cross_slice_df),
            F.struct(slice_key) == F.col("_slice_key"),
            "left",
        ).select(*rows.columns, *merged_cols)
    )


def _apply_window_measures(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    distinct: bool,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    frames = _Frames.over(partition_by, order_by)
    if distinct:
        # The window sort already makes duplicates adjacent, so deduplication needs no extra shuffle.
        sort_key = F.struct(*order_by)
        is_duplicate = sort_key.eqNullSafe(F.lag(sort_key).over(frames.ordered))
        rows = (
            rows.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )
    return rows.withColumns(
        {
            name: measure.over(measure.value, frames)
            for name, measure in measures.items()
        }
    )


def _add_carry(within: Column, carried: Column) -> Column:
    return within + zero_if_null(carried)
