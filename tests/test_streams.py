"""Tests for the streaming jobs. Messages are synthetic, and the invalid ones are deliberately malformed."""

from datetime import timedelta
from itertools import product

import pytest

from squarebook.operators.messages import (
    EVENT_FIELDS,
    repair_format_errors,
    validate_messages,
)
from squarebook.plans.golden_record import GoldenRecord
from squarebook.queries import streams
from squarebook.queries.catalogue import build_sql
from squarebook.queries.ledger import message_schema_drift
from squarebook.session import session_settings
from squarebook.sources.inputs import BATCH_BYTES_SETTING, stream_input
from squarebook.sources.schemas import DEAD_LETTER_REPAIRS
from squarebook.streaming.aggregates import track_live_positions
from squarebook.streaming.ingest import MessageLedger
from tests.support.awkward import EdgeCaseGenerator
from tests.support.compare import assert_matches_sql, create_duckdb_connection, values
from tests.support.rows import (
    at,
    body,
    day,
    deliver,
    make_ledger_event,
    create_df,
    message,
    messages,
    make_trade,
)
from tests.support.stops import stopping_at


@pytest.mark.parametrize(
    "job, source, stop_at",
    [
        (streams.ledger_ingest_stream, "trade_messages", "dead_letters"),
        (streams.ledger_dead_letters, "trade_messages", "ledger"),
        (streams.live_position_stream, "trades_ledger", "live_positions"),
        (streams.trade_state_stream, "trades_ledger", "trade_states"),
        (streams.ingest_lag_sla_stream, "trades_ledger", "publishing_delay"),
        (streams.limit_alert_stream, "trades_ledger", "limit_alerts"),
        (streams.nop_micro_batch, "trade_blotter", "positions"),
        (streams.blotter_delta_stream, "trade_blotter", "blotter_entries"),
    ],
)
def test_output_is_independent_of_batching_arrival_order_and_restarts(
    spark, inputs, folder, job, source, stop_at
):
    tables = EdgeCaseGenerator(seed=2).tables()
    shuffled_rows = tables[source]
    deliver(
        inputs,
        daily_nop_snapshot=tables["daily_nop_snapshot"],
        **{source: shuffled_rows[0::3]},
    )
    job(spark, inputs, folder)

    deliver(inputs, **{source: shuffled_rows[1::3]})
    for committed in (False, True):
        with stopping_at(stop_at, committed):
            job(spark, inputs, folder)

    deliver(inputs, **{source: shuffled_rows[2::3]})
    assert_matches_sql(
        job(spark, inputs, folder),
        create_duckdb_connection(inputs),
        build_sql(job.__name__),
    )


def test_positions_from_messages_resumes_after_interruption(spark, inputs, folder):
    shuffled_rows = EdgeCaseGenerator(seed=3).tables()["trade_messages"]
    deliver(inputs, trade_messages=shuffled_rows[0::2])
    with stopping_at("ledger_positions"):
        streams.positions_from_messages(spark, inputs, folder)

    deliver(inputs, trade_messages=shuffled_rows[1::2])
    positions_df = streams.positions_from_messages(spark, inputs, folder)
    assert_matches_sql(
        positions_df,
        create_duckdb_connection(inputs),
        build_sql("positions_from_messages"),
    )


def test_late_message_updates_positions_but_not_frozen_golden_record(
    spark, inputs, folder
):
    for message_id in (1, 2):
        deliver(inputs, trade_messages=[message(message_id, body())])
        positions_df = streams.positions_from_messages(spark, inputs, folder)
    assert values(positions_df) == [("AAA", 200, 2, 200, 0)]
    assert values(
        GoldenRecord(spark, folder).reconciliation.read(),
        "eod_position_usd",
        "reconciled",
    ) == [(100, False)]


def test_single_run_processes_backlog_in_multiple_batches(spark, inputs, folder):
    for message_ids in ([1, 2], [2, 3], [1]):
        deliver(
            inputs,
            trade_messages=[message(message_id, body()) for message_id in message_ids],
        )
    ledger = MessageLedger(spark, folder)
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        ledger.ingest(stream_input(spark, inputs, "trade_messages"))
    assert len(ledger.events.commits()) == 3
    assert values(ledger.events.read(), "message_id") == [1, 2, 3]


def test_active_stream_output_is_readable_after_each_batch(spark, inputs, folder):
    deliver(inputs, trades_ledger=[make_ledger_event(1, usd=100)])
    table = track_live_positions(
        stream_input(spark, inputs, "trades_ledger"),
        folder,
        every=timedelta(seconds=0.1),
    )
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        assert values(table.read(), "position_usd") == [100]
        deliver(
            inputs,
            trades_ledger=[
                make_ledger_event(2, "03-01 00:00", -100, event_type="reversal")
            ],
        )
        query.processAllAvailable()
        assert values(table.read()) == [("AAA", 0, 2, at("03-03 10:00"))]
    finally:
        query.stop()


def test_late_event_retracts_alert_inside_its_suppression_window(spark, inputs, folder):
    deliver(inputs, trades_ledger=[make_ledger_event(1, "03-04 00:10", 2_000_001)])
    assert values(streams.limit_alert_stream(spark, inputs, folder), "event_seq") == [1]
    deliver(inputs, trades_ledger=[make_ledger_event(2, "03-03 23:50", 2_000_001)])
    assert values(streams.limit_alert_stream(spark, inputs, folder), "event_seq") == [2]
    deliver(
        inputs,
        trades_ledger=[
            make_ledger_event(3, "03-04 00:19"),
            make_ledger_event(4, "03-04 00:20"),
        ],
    )
    assert values(streams.limit_alert_stream(spark, inputs, folder), "event_seq") == [
        2,
        4,
    ]


def test_new_calendar_day_includes_previously_ingested_trades(spark, inputs, folder):
    deliver(
        inputs,
        daily_nop_snapshot=[day("03-03", opening=5)],
        trade_blotter=[make_trade("T1", trade_date="03-04")],
    )
    assert values(
        streams.nop_micro_batch(spark, inputs, folder), "closing_position_usd"
    ) == [5]
    deliver(inputs, daily_nop_snapshot=[day("03-04")])
    assert values(
        streams.nop_micro_batch(spark, inputs, folder), "closing_position_usd"
    ) == [5, 105]


def test_poison_messages_are_dead_lettered_without_failing_stream(
    spark, inputs, folder
):
    poison_bodies = [
        "[" * 100_000,
        '{"a":' * 100_000,
        '"' * 100_001,
        '\\"' * 100_000,
        "\x00",
        body(amount_usd="1e-999999999"),
        body(amount_usd="9" * 100_000),
        body(amount_usd="0." + "0" * 100_000 + "1"),
        body(event_ts='"9999-99-99T00:00:00.000Z"'),
    ]
    deliver(
        inputs,
        trade_messages=[
            message(message_id, text)
            for message_id, text in enumerate([body(), *poison_bodies])
        ],
    )
    assert values(
        streams.ledger_ingest_stream(spark, inputs, folder), "message_id"
    ) == [0]
    assert MessageLedger(spark, folder).dead_letters.read().count() == len(
        poison_bodies
    )


def test_accepts_valid_messages_with_deep_nesting_or_long_keys(spark, inputs, folder):
    nested_json = '[{"a":' * 2500 + "1" + "}]" * 2500
    long_key = "n" * 60_000
    valid_bodies = [
        body(extra=nested_json, counterparty='"B\\u00e9\\n"'),
        body(**{long_key: "null"}, amount_usd="-1.5e1"),
    ]
    invalid_bodies = [
        body(extra=nested_json[:-1]),
        body(extra=nested_json.replace("1", "01")),
        valid_bodies[0] + "x",
        valid_bodies[0][:-1] + ',"extra":1}',
    ]
    deliver(
        inputs,
        trade_messages=[
            message(message_id, text)
            for message_id, text in enumerate(valid_bodies + invalid_bodies)
        ],
    )
    events_df = streams.ledger_ingest_stream(spark, inputs, folder)
    assert values(events_df, "message_id", "amount_usd", "counterparty") == [
        (0, 100, "Bé\n"),
        (1, -15, None),
    ]
    assert values(streams.ledger_dead_letters(spark, inputs, folder), "reason") == [
        "not_json_object"
    ] * len(invalid_bodies)
    unexpected_df = message_schema_drift(spark, inputs).filter("NOT is_expected")
    assert values(unexpected_df, "member", "json_type", "message_count") == [
        ("extra", "array", 1),
        (long_key, "null", 1),
    ]


def test_repair_format_errors_recovers_intended_event():
    field_variants = {
        "trade_id": ['"T \\"é\\""', "null", None],
        "event_type": ['"reversal"', '"REVERSAL "'],
        "amount_usd": ["-9999999999999999.99", '"-9999999999999999.990"'],
        "trade_date": ['"2024-02-29"', "20240229"],
        "event_ts": ['"2025-03-09T02:30:00.000Z"', "1741487400"],
        "counterparty": ['"Bank\\n🙂"'],
    }
    bodies = [
        body(**dict(zip(field_variants, combination)))
        for combination in product(*field_variants.values())
    ]
    messages_df = messages(
        *(
            message(message_id, text, ordering_key='T "é"')
            for message_id, text in enumerate(bodies)
        )
    )
    (expected_event,) = values(
        validate_messages(messages_df).filter("reason IS NULL"), *EVENT_FIELDS
    )
    assert values(
        validate_messages(repair_format_errors(messages_df)), *EVENT_FIELDS
    ) == [expected_event] * len(bodies)


def make_repair_record(
    message_id: int,
    approved: bool | None,
    repaired_body: str | None = body(),
    saved: str = "03-04 09:00",
) -> dict:
    return {
        "message_id": message_id,
        "repaired_at": saved,
        "approved": approved,
        "body": repaired_body,
    }


def test_only_approved_repairs_are_replayed(spark, inputs, folder):
    malformed_messages = [message(message_id, "{") for message_id in range(2, 7)]
    deliver(
        inputs,
        trade_messages=[
            message(1, body()),
            *malformed_messages,
            message(7, body(amount_usd='"5"')),
        ],
    )
    assert set(
        values(streams.dead_letter_replay(spark, inputs, folder), "outcome")
    ) == {"not_investigated"}

    revoked_repairs = [
        make_repair_record(3, True),
        make_repair_record(3, False, saved="03-04 10:00"),
    ]
    other_repairs = [
        make_repair_record(1, True),
        make_repair_record(4, None),
        make_repair_record(5, True, "[]"),
        make_repair_record(6, True, saved="12-01"),
        make_repair_record(9, True),
    ]
    deliver(
        inputs,
        dead_letter_repairs=[
            make_repair_record(2, True),
            make_repair_record(2, True),
            *revoked_repairs,
            *other_repairs,
        ],
    )
    outcomes_df = streams.dead_letter_replay(spark, inputs, folder)
    assert values(
        outcomes_df.selectExpr(
            "message_id", "outcome", "amount_usd", "isnotnull(suggested_body) AS hint"
        )
    ) == [
        (2, "replayed", 100, False),
        (3, "withheld", None, False),
        (4, "undecided", None, False),
        (5, "still_invalid", None, False),
        (6, "not_investigated", None, False),
        (7, "not_investigated", None, True),
    ]
    assert values(MessageLedger(spark, folder).events.read(), "message_id") == [1, 2]


def test_repaired_dead_letter_updates_live_position_exactly_once(spark, inputs, folder):
    deliver(inputs, trade_messages=[message(1, body()), message(2, None)])
    ledger = MessageLedger(spark, folder)
    now = at("03-05 09:00")
    ledger.ingest(
        stream_input(spark, inputs, "trade_messages"),
        after_batch=ledger.update_positions,
    )
    repairs_df = create_df(
        DEAD_LETTER_REPAIRS, [make_repair_record(2, True, body(amount_usd="-7.5"))]
    )
    assert values(ledger.replay(repairs_df, now), "message_id", "publish_time") == [
        (2, now)
    ]
    assert (
        ledger.replay(repairs_df, now).isEmpty()
        and ledger.open_dead_letters().isEmpty()
    )
    assert values(ledger.positions.read(), "position_usd", "event_count") == [(92.5, 2)]


def test_old_redelivery_reads_only_matching_ledger_date(
    spark, inputs, folder, monkeypatch
):
    publish_dates = ["03-03", "03-04", "04-01", "05-01"]
    deliver(
        inputs,
        trade_messages=[
            message(message_id, body(), publish_date)
            for message_id, publish_date in enumerate(publish_dates)
        ],
    )
    ledger = MessageLedger(spark, folder)
    scanned_dfs = []
    ledger.ingest(stream_input(spark, inputs, "trade_messages"))

    original_read = ledger.events.read
    monkeypatch.setattr(
        ledger.events,
        "read",
        lambda where: scanned_dfs.append(original_read(where)) or scanned_dfs[-1],
    )
    deliver(
        inputs,
        trade_messages=[message(0, body(), "03-03"), message(9, body(), "05-02")],
    )
    ledger.ingest(stream_input(spark, inputs, "trade_messages"))
    assert values(*scanned_dfs, "message_id") == [0]
    assert values(original_read(), "message_id") == [0, 1, 2, 3, 9]
