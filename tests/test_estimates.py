"""Tests for queries with no SQL equivalent: check sketches against exact results and models on held-out dates."""

from bisect import bisect_left, bisect_right
from datetime import datetime, time, timedelta
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pytest

from squarebook.operators.dynamic_limits import predict_closing_bands
from squarebook.queries import lateness, ledger, risk, streams, trades
from squarebook.queries.catalogue import build_sql
from squarebook.queries.period import (
    LATENESS_TRAINING_CUTOFF,
    LIMITS_TRAINING_CUTOFF,
    NOW,
)
from tests.support.awkward import DAYS, EdgeCaseGenerator
from tests.support.compare import assert_matches_sql, create_duckdb_connection, values
from tests.support.rows import at, day, deliver, on, snapshot, make_trade


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    input_dir = tmp_path_factory.mktemp("awkward")
    deliver(input_dir, **EdgeCaseGenerator(seed=4).tables())
    return str(input_dir)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "built"])
def learnable_dir(request, data_root, tmp_path_factory) -> str:
    """Return a dataset path with predictive signal: lateness varies by counterparty and volatility by currency."""
    if request.param != "built":
        return str(data_root / request.param)
    rng = Random(0)
    trade_versions = []
    snapshot_rows = []
    for i in range(4000):
        counterparty = rng.choice([None, "", *"ABCDEFGH"])
        trade_date = rng.choice(DAYS)
        delay_days = (
            9
            if rng.random() < (0.6 if counterparty in ("A", "") else 0.03)
            else rng.choice([-1, 0, 3])
        )
        ingested_at = datetime.combine(
            trade_date + timedelta(days=delay_days), time(23, 59)
        )
        first_version = make_trade(
            f"T{i}",
            ingested_at,
            trade_date=trade_date if i % 50 else None,
            counterparty=counterparty,
        )
        trade_versions += [
            first_version,
            rng.choice(
                [
                    first_version,
                    {**first_version, "ingested_at": ingested_at + timedelta(days=30)},
                ]
            ),
        ]
    for currency, volatility in enumerate([0, 1, 100, 10_000, 1_000_000] * 8):
        closing_positions = accumulate(round(rng.gauss(0, volatility)) for _ in DAYS)
        for snapshot_date, closing in zip(DAYS, closing_positions):
            snapshot_rows.append(
                day(
                    snapshot_date,
                    closing=closing if rng.random() < 0.95 else None,
                    currency=str(currency),
                )
            )
    input_dir = tmp_path_factory.mktemp("learnable")
    deliver(input_dir, trade_blotter=trade_versions, daily_nop_snapshot=snapshot_rows)
    return str(input_dir)


def assert_near_quantile(estimate, sorted_values: list, quantile: float) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    target_rank = quantile * len(sorted_values)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank <= target_rank + tolerance
        and max_rank >= target_rank - tolerance
    )


def test_column_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    conn = create_duckdb_connection(data_dir)
    profile = trades.blotter_column_profile(spark, data_dir).collect()
    assert len(profile) == 13
    for row in profile:
        *exact_stats, distinct_count = conn.sql(f"""
            SELECT count(*), count(*) - count(x), max(if(typeof(x) = 'VARCHAR', length(x::TEXT), NULL)),
                   count(DISTINCT x)
            FROM (SELECT {row.column_name} AS x FROM trade_blotter)""").fetchall()[0]
        assert [row.row_count, row.null_count, row.max_length] == exact_stats
        assert row.distinct_estimate == pytest.approx(distinct_count, rel=0.05, abs=1)


def test_ingest_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    delays_sql = """SELECT publish_time::DATE, list_sort(list(epoch_us(publish_time) - epoch_us(event_ts)))
                FROM trades_ledger GROUP BY ALL"""
    delays_by_date = dict(create_duckdb_connection(data_dir).sql(delays_sql).fetchall())
    for row in ledger.ingest_lag_percentiles(spark, data_dir).collect():
        sorted_delays = delays_by_date.pop(row.publish_date)
        assert (row.event_count, row.max_delay_us) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        for estimate, quantile in (
            (row.p50_us, 0.5),
            (row.p95_us, 0.95),
            (row.p99_us, 0.99),
        ):
            assert_near_quantile(estimate, sorted_delays, quantile)
    assert not delays_by_date


def test_intraday_percentile_limits_are_within_rank_tolerance(spark, data_dir):
    amounts_sql = "SELECT currency, list(amount_usd ORDER BY publish_time, event_seq) FROM trades_ledger GROUP BY ALL"
    amounts_by_currency = dict(
        create_duckdb_connection(data_dir).sql(amounts_sql).fetchall()
    )
    for row in ledger.intraday_percentile_limits(spark, data_dir).collect():
        sorted_positions = sorted(accumulate(amounts_by_currency.pop(row.currency)))
        assert (row.event_count, row.min_usd, row.max_usd) == (
            len(sorted_positions),
            sorted_positions[0],
            sorted_positions[-1],
        )
        assert_near_quantile(row.short_limit_usd, sorted_positions, 0.01)
        assert_near_quantile(row.long_limit_usd, sorted_positions, 0.99)
    assert not amounts_by_currency


def test_replays_exactly_the_approved_valid_repairs(spark, data_dir):
    outcomes_df = streams.dead_letter_replay(spark, data_dir)
    dead_letters_sql = (
        f"SELECT message_id, reason, field FROM ({build_sql('ledger_dead_letters')})"
    )
    assert_matches_sql(
        outcomes_df.select("message_id", "reason", "field"),
        create_duckdb_connection(data_dir),
        dead_letters_sql,
    )

    conn = create_duckdb_connection(data_dir)
    approved_repairs = conn.sql(
        f"""SELECT message_id, NULL AS ordering_key, TIMESTAMP '{NOW}' AS publish_time, NULL AS acked_at, body
        FROM dead_letter_repairs SEMI JOIN ({dead_letters_sql}) USING (message_id) WHERE repaired_at <= TIMESTAMP '{NOW}'
        QUALIFY approved AND repaired_at = max(repaired_at) OVER (PARTITION BY message_id)"""
    )
    conn.from_arrow(approved_repairs.to_arrow_table()).create_view("trade_messages")
    replayed_df = outcomes_df.where("outcome = 'replayed'").drop(
        "reason", "field", "outcome", "suggested_body"
    )
    assert not replayed_df.isEmpty()
    assert_matches_sql(replayed_df, conn, build_sql("ledger_ingest_stream"))


def test_empty_tables_give_empty_results(spark, inputs):
    deliver(
        inputs,
        trade_blotter=[],
        daily_nop_snapshot=[],
        trades_ledger=[],
        trade_messages=[],
    )
    assert (
        values(trades.blotter_column_profile(spark, inputs).drop("column_name"))
        == [(0, 0, 0, None)] * 13
    )
    for query in (
        ledger.ingest_lag_percentiles,
        ledger.intraday_percentile_limits,
        streams.dead_letter_replay,
        lateness.late_arrival_risk,
        risk.learned_position_bands,
    ):
        assert query(spark, inputs).collect() == []


def compute_roc_auc(scored_pdf: pd.DataFrame) -> float:
    late_count = scored_pdf.was_late.sum()
    on_time_count = (~scored_pdf.was_late).sum()
    return (
        scored_pdf.late_probability.rank()[scored_pdf.was_late].sum()
        - late_count * (late_count + 1) / 2
    ) / (late_count * on_time_count)


def test_late_arrival_risk_meets_auc_and_calibration_targets_on_holdout(
    spark, learnable_dir
):
    first_versions_sql = (
        f"SELECT * FROM ({build_sql('trade_versions')}) WHERE version_no = 1"
    )
    conn = create_duckdb_connection(learnable_dir)
    result_df = lateness.late_arrival_risk(spark, learnable_dir)
    holdout_sql = f"{first_versions_sql} AND trade_date >= '{LATENESS_TRAINING_CUTOFF}'"
    labels_sql = f"SELECT trade_ref, days_late > 3 AS was_late FROM ({holdout_sql})"
    assert_matches_sql(result_df.drop("late_probability"), conn, labels_sql)

    training_sql = f"{first_versions_sql} AND trade_date < '{LATENESS_TRAINING_CUTOFF}'"
    (base_rate,) = conn.sql(
        f"SELECT avg((days_late > 3)::INT) FROM ({training_sql})"
    ).fetchall()[0]
    scored_pdf = result_df.toPandas()
    assert scored_pdf.late_probability.between(0, 1).all()
    assert compute_roc_auc(scored_pdf) >= 0.70
    assert scored_pdf.late_probability.mean() == pytest.approx(base_rate, abs=0.03)


def test_late_probability_shrinks_toward_base_rate_for_rare_and_unseen_counterparties(
    spark, inputs
):
    def make_trade_history(
        counterparty: str, late_count: int, on_time_count: int
    ) -> list[dict]:
        arrival_times = [
            at("03-03 10:00") + timedelta(days=delay_days)
            for delay_days in [9] * late_count + [0] * on_time_count
        ]
        return [
            make_trade(f"{counterparty}{n}", ingested_at, counterparty=counterparty)
            for n, ingested_at in enumerate(arrival_times)
        ]

    counterparties = ["slow", "quick", "once", "unseen", None]
    holdout_trades = [
        make_trade(str(name), "06-02 10:00", trade_date="06-02", counterparty=name)
        for name in counterparties
    ]
    deliver(
        inputs,
        trade_blotter=make_trade_history("slow", 40, 9)
        + make_trade_history("quick", 1, 49)
        + make_trade_history("once", 1, 0)
        + holdout_trades,
    )
    probabilities = dict(
        values(
            lateness.late_arrival_risk(spark, inputs), "trade_ref", "late_probability"
        )
    )
    assert probabilities["unseen"] == probabilities["None"] == pytest.approx(0.42)
    assert (
        probabilities["quick"] < 0.05
        and probabilities["slow"] > 0.75
        and 0.42 < probabilities["once"] < 0.9
    )


def compute_interval_score(
    closing: pd.Series, lower: pd.Series, upper: pd.Series
) -> float:
    return (
        upper - lower + 20 * np.maximum(0, np.maximum(lower - closing, closing - upper))
    ).mean()


def test_learned_bands_meet_holdout_coverage_and_outperform_pooled_baseline(
    spark, learnable_dir
):
    observations = create_duckdb_connection(learnable_dir).sql(f"""
        SELECT snapshot_date::TEXT AS day, currency, closing_position_usd::DOUBLE AS closing,
               lag(closing) OVER (PARTITION BY currency ORDER BY place) AS previous
        FROM ({build_sql("closing_observations")}) QUALIFY place > 1""")
    observations_pdf = observations.df()
    is_training = observations_pdf.day < str(LIMITS_TRAINING_CUTOFF)
    lower_delta, upper_delta = (observations_pdf.closing - observations_pdf.previous)[
        is_training
    ].quantile([0.05, 0.95])

    bands_pdf = risk.learned_position_bands(spark, learnable_dir).toPandas()
    holdout_pdf = observations_pdf[~is_training].merge(
        bands_pdf.assign(day=bands_pdf.snapshot_date.astype(str)), validate="one_to_one"
    )
    assert len(holdout_pdf) == len(bands_pdf) == (~is_training).sum()
    assert (
        0.82
        <= holdout_pdf.closing.between(
            holdout_pdf.lower_usd, holdout_pdf.upper_usd
        ).mean()
        <= 0.97
    )
    baseline_score = compute_interval_score(
        holdout_pdf.closing,
        holdout_pdf.previous + lower_delta,
        holdout_pdf.previous + upper_delta,
    )
    assert (
        compute_interval_score(
            holdout_pdf.closing, holdout_pdf.lower_usd, holdout_pdf.upper_usd
        )
        < baseline_score
    )


def test_predicted_bands_do_not_leak_same_day_or_future_data():
    def predict_bands(future_closing: int) -> list:
        rng = Random(0)
        closing_by_date = {
            snapshot_date: (
                rng.randrange(10_000) if snapshot_date < on("06-16") else future_closing
            )
            for snapshot_date in DAYS
        }
        snapshot_rows = [
            day(snapshot_date, closing=closing)
            for snapshot_date, closing in closing_by_date.items()
        ]
        new_currency_rows = [
            day(f"06-0{n}", closing=closing, currency="new")
            for n, closing in ((2, 0), (3, None), (4, 0))
        ]
        bands_df = predict_closing_bands(
            snapshot(*snapshot_rows, *new_currency_rows), LIMITS_TRAINING_CUTOFF
        )
        return values(
            bands_df.where("snapshot_date <= '2025-06-16'").drop("closing_position_usd")
        )

    assert predict_bands(0) == predict_bands(10**9)
    assert all(
        np.isfinite([lower, upper]).all() and lower <= upper
        for *_, lower, upper in predict_bands(0)
    )
