"""Apply a cooldown to a history of candidate alerts.

A row fires if the key's last *fired* row is at least one cooldown older, so each decision depends on the previous
one. Non-skewed keys are scanned sequentially. Hot keys are split into slices that are scanned in parallel, each
seeded with the last firing time before it. Those times are computed without a sequential scan of the whole key:

1. Each slice lists its candidate *routes*, which map each possible first firing to the resulting last firing.
2. Each route links to exactly one later route: the first that can be entered after its cooldown expires.
3. The selected routes form the chain that starts at the key's first route. There are usually few routes, so they
   are scanned sequentially. If there are too many for one task, pointer doubling traverses the chain with a number
   of joins that is logarithmic in its length.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.clock import EPOCH, MICROSECOND, elapsed, interval, moment
from squarebook.operators.ranking import earliest_per_key
from squarebook.operators.running import min_after, with_running_measures
from squarebook.operators.slices import SLICE_COLUMN, Slices
from squarebook.tuning import checkpoint_reliably, repartition_without_coalescing

_ROUTE_ORDER = ["enter_by", SLICE_COLUMN]
_SCAN_INPUT_COLUMNS = ["_is_first", "_enter", "_leave", "_opening"]
_NEVER_FIRED = -(1 << 62)


def with_blocked_by(df: DataFrame, slices: Slices, cooldown: timedelta) -> DataFrame:
    """Add ``blocked_by``: null if the row fires, else the time of the firing whose cooldown suppresses it.

    Rows are processed per non-null ``slices.keys`` in ``slices.order``, whose first column is the event time.
    Suppressed rows do not restart the cooldown, and a row exactly one cooldown after the last firing fires.
    """
    if cooldown <= timedelta(0):
        raise ValueError("the cooldown must be positive")
    length = cooldown // MICROSECOND
    event_time = elapsed(moment(EPOCH), F.col(slices.order[0]))

    source_df = df
    partition_cols = slices.keys
    fired_before = None
    if slices.any_hot:
        partition_cols = [*slices.keys, SLICE_COLUMN]
        fired_before = F.col("_fired_before")
        selected_routes = _resolve_routes(
            _build_candidate_routes(df, slices, event_time, length), slices, length
        )
        # Safe to broadcast: there is one row per hot-key slice, and the slice count is bounded by MAX_SLICES.
        source_df = slices.assign(df).join(
            F.broadcast(_firing_before_slice(selected_routes, slices)),
            partition_cols,
            "left",
        )
    scanned_df = _with_blocker(
        source_df,
        partition_cols,
        slices.order,
        length,
        event_time,
        event_time,
        fired_before,
    )
    blocked_by = moment(EPOCH) + interval(MICROSECOND) * F.col("_blocker")
    return scanned_df.select(*df.columns, blocked_by.alias("blocked_by"))


def _with_blocker(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    length: int,
    entry_time: Column,
    exit_time: Column,
    fired_before: Column | None = None,
) -> DataFrame:
    """Add ``_blocker``: the last fired row's ``exit_time``, or null if ``entry_time`` is at least ``length`` later.

    Spark sorts the rows and NumPy processes them one Arrow batch at a time, so no group has to fit in memory.
    """
    is_first = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        == 1
    )
    inputs = [
        is_first,
        entry_time,
        exit_time,
        F.coalesce(F.lit(fired_before), F.lit(_NEVER_FIRED)),
    ]
    sorted_df = df.withColumns(
        dict(zip(_SCAN_INPUT_COLUMNS, inputs))
    ).sortWithinPartitions(*partition_cols, *order_cols)
    return sorted_df.mapInArrow(
        partial(_scan_batches, length=length),
        df.schema.toNullable().add("_blocker", "long"),
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    prev_last_fired = _NEVER_FIRED
    for batch in filter(len, batches):
        is_first, entry_times, exit_times, fired_before = (
            np.asarray(batch[name]) for name in _SCAN_INPUT_COLUMNS
        )
        # Group 0 continues the last group of the previous batch.
        groups = np.cumsum(is_first)
        initial_last_fired = np.append(prev_last_fired, fired_before[is_first])
        fires = _compute_firing_mask(
            groups, entry_times, exit_times + length, initial_last_fired + length
        )
        fired_idx = np.maximum.accumulate(np.arange(len(batch)) * fires)
        last_fired = np.where(
            fires[fired_idx] & (groups[fired_idx] == groups),
            exit_times[fired_idx],
            initial_last_fired[groups],
        )
        prev_last_fired = last_fired[-1]
        yield batch.drop_columns(_SCAN_INPUT_COLUMNS).append_column(
            "_blocker", pa.array(last_fired, mask=fires)
        )


def _compute_firing_mask(
    groups: np.ndarray, times: np.ndarray, next_due: np.ndarray, first_due: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows that fire, using pointer doubling. Rows must be sorted by group and time."""
    end, sorted_times = len(times), np.sort(times)

    def encode_sort_key(group: np.ndarray, time: np.ndarray) -> np.ndarray:
        return group * (end + 1) + np.searchsorted(sorted_times, time)

    def find_first_due_row(group: np.ndarray, due: np.ndarray) -> np.ndarray:
        row_idx = np.searchsorted(sort_keys, encode_sort_key(group, due))
        return np.where(np.append(groups, -1)[row_idx] == group, row_idx, end)

    sort_keys = encode_sort_key(groups, times)
    fires = np.zeros(end + 1, bool)
    fires[find_first_due_row(np.arange(len(first_due)), first_due)] = True
    next_idx = np.append(find_first_due_row(groups, next_due), end)
    while (next_idx[fires] < end).any():
        fires[next_idx[fires]] = True
        next_idx = next_idx[next_idx]
    return fires[:end]


def _build_candidate_routes(
    df: DataFrame, slices: Slices, event_time: Column, length: int
) -> DataFrame:
    """Return each possible ``last_fired`` per hot-key slice, with its latest possible first firing (``enter_by``)."""
    slice_key = [*slices.keys, SLICE_COLUMN]

    def build_slice_routes(events: pa.Table) -> pa.Table:
        times = np.unique(events["at"].to_numpy())
        # If row i fires, row next_idx[i] fires next. Following the pointers to the end of the slice gives last_idx[i].
        next_idx = np.searchsorted(times, times + length)
        last_idx = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
        while not np.array_equal(advanced_idx := last_idx[last_idx], last_idx):
            last_idx = advanced_idx
        # A cooldown that began before the slice ends no later than one that begins on its first row.
        last_idx = last_idx[: next_idx[0] + 1]
        entry_idx = np.flatnonzero(np.append(last_idx[1:] != last_idx[:-1], True))
        key_table = events.select(slice_key).slice(0, len(entry_idx))
        return key_table.append_column("enter_by", [times[entry_idx]]).append_column(
            "last_fired", [times[last_idx[entry_idx]]]
        )

    events = repartition_without_coalescing(
        slices.hot_rows(df).select(*slice_key, event_time.alias("at")), *slice_key
    )
    route_schema = (
        events.select(*slice_key)
        .schema.toNullable()
        .add("enter_by", "long")
        .add("last_fired", "long")
    )
    return checkpoint_reliably(
        events.groupBy(*slice_key).applyInArrow(build_slice_routes, route_schema)
    )


def _resolve_routes(routes: DataFrame, slices: Slices, length: int) -> DataFrame:
    """Select the route that each key follows through each slice. Slices with no firings have no route."""
    if Slices.of(routes, slices.keys, _ROUTE_ORDER).any_hot:
        return _traverse_routes(_link_routes(routes, slices.keys, length), slices)
    scanned_df = _with_blocker(
        routes,
        slices.keys,
        _ROUTE_ORDER,
        length,
        F.col("enter_by"),
        F.col("last_fired"),
    )
    return scanned_df.filter(F.col("_blocker").isNull())


def _link_routes(routes: DataFrame, keys: list[str], length: int) -> DataFrame:
    """Add each route's ID (``route``) and its successor's ID (``next``, null at the end of the chain)."""
    routes = routes.select(*keys, F.struct(_ROUTE_ORDER).alias("route"), "last_fired")
    exits = routes.withColumns(
        {"at": F.col("last_fired") + length, "is_entry": F.lit(False)}
    )
    entries = routes.withColumns(
        {"at": F.col("route.enter_by"), "is_entry": F.lit(True)}
    )
    timeline = exits.unionByName(entries)
    slices = Slices.of(timeline, keys, ["at", "is_entry", "route"])
    linked_routes = with_running_measures(
        timeline, slices, next=min_after(F.when(F.col("is_entry"), F.col("route")))
    )
    return checkpoint_reliably(
        linked_routes.filter("NOT is_entry").select(*routes.columns, "next")
    )


def _traverse_routes(linked_routes: DataFrame, slices: Slices) -> DataFrame:
    """Return the routes reachable from each key's first route, using pointer doubling."""
    keys = slices.keys
    route_key = [*slices.keys, "route"]
    visited = earliest_per_key(linked_routes, keys, ["route"]).select(route_key)
    edges = linked_routes.filter(F.col("next").isNotNull()).select(*route_key, "next")
    # A chain has at most one route per slice, which bounds the number of iterations.
    for iteration in range(slices.most_fences.bit_length()):
        if iteration > 0:
            in_edges = edges.withColumnRenamed("next", "via")
            out_edges = edges.withColumnRenamed("route", "via")
            edges = checkpoint_reliably(
                in_edges.join(out_edges, [*keys, "via"]).drop("via")
            )
        successors = edges.join(visited, route_key, "left_semi").select(
            *keys, F.col("next").alias("route")
        )
        visited = checkpoint_reliably(
            visited.unionByName(successors).repartition(*route_key)
        )
    return linked_routes.join(visited, route_key, "left_semi").select(
        *keys, "route.*", "last_fired"
    )


def _firing_before_slice(selected_routes: DataFrame, slices: Slices) -> DataFrame:
    """Forward-fill each route's last firing time to later slices, up to and including the next route's slice."""
    next_route_slice = F.lead(SLICE_COLUMN).over(
        Window.partitionBy(*slices.keys).orderBy(SLICE_COLUMN)
    )
    first_slice = F.col(SLICE_COLUMN) + 1
    last_slice = F.coalesce("next_entered", F.size("_fences"))
    return (
        slices.with_fences(selected_routes.withColumn("next_entered", next_route_slice))
        .filter(first_slice <= last_slice)
        .withColumn(SLICE_COLUMN, F.explode(F.sequence(first_slice, last_slice)))
        .select(*slices.keys, SLICE_COLUMN, F.col("last_fired").alias("_fired_before"))
    )
