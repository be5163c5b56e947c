from squarebook.operators.conforming import detect_schema_drift, split_by_schema
from squarebook.plans.publishing import read_published
from squarebook.queries.positions import staged_snapshot
from squarebook.sources.schemas import (
    BIGINT,
    DAILY_NOP_SNAPSHOT,
    DATE,
    TEXT,
    TIMESTAMP,
    schema,
)
from tests.support.compare import values
from tests.support.rows import at, create_df, on

DECLARED_SCHEMA = schema(trade_date=DATE, ingested_at=TIMESTAMP)


def test_rows_that_fail_casting_are_quarantined_unchanged():
    raw_rows = [
        ("2025-03-03", "2025-03-03T10:00:00.5"),
        (None, None),
        ("2025-13-01", "soon"),
    ]
    raw_df = create_df(
        schema(trade_date=TEXT, ingested_at=TEXT),
        [dict(zip(DECLARED_SCHEMA.names, row)) for row in raw_rows],
    )
    valid_df, quarantined_df = split_by_schema(raw_df, DECLARED_SCHEMA)
    assert values(valid_df) == [(None, None), (on("03-03"), at("03-03 10:00:00.5"))]
    assert values(quarantined_df) == [
        ("2025-13-01", "soon", ["trade_date", "ingested_at"])
    ]


def test_schema_drift_reports_retyped_missing_and_added_columns():
    assert detect_schema_drift(create_df(DECLARED_SCHEMA, []), DECLARED_SCHEMA) == {}
    drifted_df = create_df(schema(trade_date=TEXT, desk=BIGINT), [])
    assert detect_schema_drift(drifted_df, DECLARED_SCHEMA) == {
        "trade_date": "retyped",
        "ingested_at": "missing",
        "desk": "added",
    }


def test_staged_snapshot_casts_strings_and_quarantines_invalid_rows(
    spark, inputs, folder
):
    string_schema = schema(**dict.fromkeys(DAILY_NOP_SNAPSHOT.names, TEXT))
    raw_rows = [
        f"{snapshot_date},AAA,true,1.5,0,0,1.5,0".split(",")
        for snapshot_date in ("2025-03-03", "soon")
    ]
    raw_df = create_df(
        string_schema, [dict(zip(string_schema.names, row)) for row in raw_rows]
    )
    raw_df.write.parquet(f"{inputs}/daily_nop_snapshot.parquet")
    assert values(staged_snapshot(spark, inputs, folder)) == [
        (on("03-03"), "AAA", True, 1.5, 0, 0, 1.5, 0)
    ]
    quarantined_df = read_published(spark, folder, "unreadable_daily_nop_snapshot")
    assert values(quarantined_df, "snapshot_date", "unreadable") == [
        ("soon", ["snapshot_date"])
    ]
