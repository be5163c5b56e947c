"""Tests for skew handling: hot keys must be distributed across tasks without changing results."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from squarebook.operators import running
from squarebook.operators.cooldown import with_blocked_by
from squarebook.operators.ledger import EVENT_ORDER
from squarebook.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    prefilter_by_keys,
)
from squarebook.operators.slices import SLICE_COLUMN, SLICE_ROWS_SETTING, Slices
from squarebook.session import session_settings
from squarebook.sources.schemas import BIGINT, TEXT, schema
from tests.support.compare import assert_same_rows, values
from tests.support.rows import at, make_ledger_event, create_df, ledger

SERIES_SCHEMA = schema(key=TEXT, place=BIGINT, amount=BIGINT)
COOLDOWN = timedelta(minutes=30)


def make_skewed_series(row_count: int) -> list[dict]:
    rng = Random(row_count)
    keys = (
        rng.choice(["hot", None, f"k{rng.randrange(row_count // 6)}"])
        for _ in range(row_count)
    )
    return [
        dict(key=key, place=index, amount=rng.choice([None, *range(-5, 9)]))
        for index, key in enumerate(keys)
    ]


def test_hot_key_slices_stay_below_twice_target_size(spark):
    df = create_df(SERIES_SCHEMA, make_skewed_series(30_000))
    with session_settings(spark, {SLICE_ROWS_SETTING: "500"}):
        slices = Slices.of(df, ["key"], ["place"])
    assert values(slices.hot_rows(df).select("key").distinct()) == [None, "hot"]
    slice_sizes = values(
        slices.assign(df).groupBy("key", SLICE_COLUMN).count(), "count"
    )
    assert sum(slice_sizes) == 30_000 and max(slice_sizes) < 1000


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(30_000).select((F.col("id") % 300).alias("key"), "id")
    with session_settings(spark, {SLICE_ROWS_SETTING: "500"}):
        assert not Slices.of(df, ["key"], ["id"]).any_hot


@pytest.mark.parametrize("copies", [0, 200])
def test_running_measures_match_python_reference(either_size, copies):
    series = make_skewed_series(240)
    df = create_df(SERIES_SCHEMA, series + series[:copies] + series[:1] * copies)
    result_rows = running.with_running_measures(
        df,
        Slices.of(df, ["key"], ["place"]),
        distinct=copies > 0,
        sum_before=running.sum_before(F.col("amount")),
        sum_after=running.sum_after(F.col("amount")),
        max_before=running.max_before(F.col("amount")),
        min_after=running.min_after(F.col("amount")),
        min_overall=running.min_overall(F.col("amount")),
        previous=running.previous("amount"),
        following=running.following("amount"),
    ).collect()

    assert sorted(row.place for row in result_rows) == list(range(240))
    for row in result_rows:
        preceding = [
            other["amount"] for other in series[: row.place] if other["key"] == row.key
        ]
        following = [
            other["amount"]
            for other in series[row.place + 1 :]
            if other["key"] == row.key
        ]
        preceding_non_null, current_non_null, following_non_null = (
            [x for x in amounts if x is not None]
            for amounts in (preceding, [row.amount], following)
        )
        assert (row.sum_before, row.sum_after) == (
            sum(preceding_non_null),
            sum(following_non_null),
        )
        assert (row.max_before, row.min_after) == (
            max(preceding_non_null, default=None),
            min(following_non_null, default=None),
        )
        assert row.min_overall == min(
            preceding_non_null + current_non_null + following_non_null, default=None
        )
        assert (row.previous, row.following) == (
            tuple(preceding[-1:]) or None,
            tuple(following[:1]) or None,
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(either_size, how):
    df = create_df(SERIES_SCHEMA, make_skewed_series(120))
    lookup_df = create_df(
        schema(key=TEXT, label=TEXT),
        [{"key": key, "label": "x"} for key in ("hot", "k1", "absent", None)],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], ["place"], how),
        df.join(lookup_df, "key", how),
    )


def test_prefilter_keeps_all_matches_with_few_false_positives_at_any_broadcast_threshold(
    spark,
):
    assert values(
        prefilter_by_keys(spark.range(100), spark.range(3).union(spark.range(3)))
    ) == [0, 1, 2]
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        filtered_df = prefilter_by_keys(spark.range(400_000), spark.range(200_000))
        true_positives, false_positives = filtered_df.selectExpr(
            "count_if(id < 200000)", "count_if(id >= 200000)"
        ).first()
    assert true_positives == 200_000 and false_positives < 100


@pytest.mark.parametrize(
    "slice_rows, minutes",
    [(10_000, 3000), (4, 3000), (60, 3000), (25, 100), (3, 100)],
    ids=[
        "one slice",
        "many short slices",
        "few long slices",
        "bursts within slices",
        "bursts across slices",
    ],
)
def test_cooldown_matches_python_reference(spark, slice_rows, minutes):
    rng = Random(slice_rows)
    publish_times = (
        at("03-09 00:00") + timedelta(minutes=rng.randrange(minutes))
        for _ in range(900)
    )
    events = [
        make_ledger_event(seq, publish_time, currency=rng.choice("AAAAAABC"))
        for seq, publish_time in enumerate(publish_times)
    ]
    events.append(make_ledger_event(900, at("03-09 00:00"), currency="alone"))

    expected, last_fired_at = {}, {}
    for row in sorted(events, key=lambda row: (row["publish_time"], row["event_seq"])):
        blocked_by = last_fired_at.get(row["currency"])
        if blocked_by is None or row["publish_time"] - blocked_by >= COOLDOWN:
            blocked_by, last_fired_at[row["currency"]] = None, row["publish_time"]
        expected[row["event_seq"]] = blocked_by

    conf_overrides = {
        SLICE_ROWS_SETTING: str(slice_rows),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, conf_overrides):
        events_df = ledger(*events)
        result_df = with_blocked_by(
            events_df, Slices.of(events_df, ["currency"], EVENT_ORDER), COOLDOWN
        )
        assert values(result_df, "event_seq", "blocked_by") == sorted(expected.items())
