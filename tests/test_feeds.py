"""Tests for CSV feed ingestion, using synthetic lines and deliberately corrupted records."""

import gzip
from pathlib import Path

import pytest

from squarebook.operators.feeds import (
    BLOTTER_FEED,
    SNAPSHOT_FEED,
    filter_valid_records,
    validate_records,
    detect_header_drift,
    get_latest_snapshot_records,
)
from squarebook.plans.daily_close import close_from_files
from squarebook.plans.loading import FeedTables
from squarebook.plans.publishing import read_published
from squarebook.queries.catalogue import build_sql
from squarebook.session import session_settings
from squarebook.sources.csv_files import read_delivered_lines, read_lines
from tests.support.compare import assert_matches_sql, create_duckdb_connection, values
from tests.support.rows import (
    BLOTTER_HEADER,
    SNAPSHOT_HEADER,
    make_csv_file_rows,
    create_csv_lines_df,
    on,
    make_trade_line,
)
from tests.support.stops import stopping_at

BLOTTER_FILE_PATH = "2025-03-03/b1/trade_blotter.csv"


def write_file(path: Path, *lines: str, line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())


def test_rejection_reason_is_first_failed_validation():
    expected_reasons = {
        make_trade_line(): None,
        make_trade_line(
            notes='"a, ""b"""', amount_local="-1.2500", value_date=""
        ): None,
        make_trade_line() + ",": "malformed",
        make_trade_line(notes='"open'): "malformed",
        make_trade_line(trade_ref='""', trade_date="soon"): "missing_field",
        make_trade_line(value_date="2025-02-30", rate="0"): "bad_date",
        BLOTTER_HEADER: "bad_date",
        make_trade_line(ingested_at="2025-03-03T10:00:00", rate="x"): "bad_timestamp",
        make_trade_line(usd_equivalent="1.005", rate=""): "bad_number",
        make_trade_line(rate=""): "zero_rate",
        make_trade_line(rate="-1"): "zero_rate",
    }
    validated_df = validate_records(
        create_csv_lines_df(
            make_csv_file_rows(
                BLOTTER_FILE_PATH, BLOTTER_HEADER, "", None, *expected_reasons
            )
        ),
        BLOTTER_FEED,
    )
    assert dict(values(validated_df, "line", "reason")) == expected_reasons


def test_fields_are_mapped_using_per_file_header():
    header = 'rate,desk,"trade_ref",ingested_at,trade_date,rate,notes'
    lines_df = create_csv_lines_df(
        make_csv_file_rows(BLOTTER_FILE_PATH, BLOTTER_HEADER, make_trade_line()),
        make_csv_file_rows(
            "2025-03-03/b2/t.csv",
            header,
            '2,x, T2,2025-03-03 10:00:00,2025-03-03,9,"say ""hi"""',
        ),
        make_csv_file_rows(
            "2025-03-03/b3/t.csv", None, make_trade_line(trade_ref="headless")
        ),
    )
    valid_df = filter_valid_records(validate_records(lines_df, BLOTTER_FEED))
    fields = values(valid_df, "trade_ref", "rate", "side", "notes")
    assert fields == [(" T2", 2, None, 'say "hi"'), ("T1", 1, "BUY", None)]


def test_rejected_correction_does_not_overwrite_valid_record():
    lines_df = create_csv_lines_df(
        make_csv_file_rows(
            "2025-03-03/b1/s.csv",
            SNAPSHOT_HEADER,
            "2025-03-03,AAA,1,1,0,0,1,0",
            "2025-03-03,AAA,TRUE,2,0,0,2,0",
        ),
        make_csv_file_rows(
            "2025-03-10/b1/s.csv", SNAPSHOT_HEADER, "2025-03-03,AAA,yes,3,0,0,3,0"
        ),
    )
    assert values(
        get_latest_snapshot_records(
            filter_valid_records(validate_records(lines_df, SNAPSHOT_FEED))
        ),
        "closing_position_usd",
    ) == [2]


def test_renamed_column_is_reported_as_missing_and_added_without_shifting_others():
    header = SNAPSHOT_HEADER.replace(
        "snapshot_date,currency", "currency,,snapshot_date"
    ).replace("is_trading", "open")
    drift_df = detect_header_drift(
        create_csv_lines_df(make_csv_file_rows("2025-03-03/b1/s.csv", header)),
        SNAPSHOT_FEED,
    )
    assert dict(values(drift_df, "column_name", "change")) == {
        "currency": "moved",
        "snapshot_date": "moved",
        "is_trading_day": "missing",
        "open_day": "added",
    }


@pytest.mark.parametrize("table", ["raw_trade_blotter", "trade_blotter_quarantine"])
def test_load_is_idempotent_after_crash_and_rerun(spark, folder, table):
    lines_df = create_csv_lines_df(
        make_csv_file_rows(
            BLOTTER_FILE_PATH,
            BLOTTER_HEADER,
            make_trade_line(),
            make_trade_line(),
            "cut",
        )
    )
    with stopping_at(table):
        FeedTables(spark, folder, BLOTTER_FEED).load(lines_df)
    for _ in range(2):
        FeedTables(spark, folder, BLOTTER_FEED).load(lines_df)

    tables = FeedTables(spark, folder, BLOTTER_FEED)
    assert (
        values(tables.raw.read(), "line_no"),
        values(tables.quarantine.read(), "line_no"),
    ) == ([2, 3], [4])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, either_size):
    file_name = "2025-03-03/Île +1/trade_blotter.csv"
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 300)]
    write_file(tmp_path / file_name, *lines, line_end="\r\n")
    write_file(tmp_path / "2025-03-10/b1/trade_blotter.csv", "another day")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual_rows = values(
            read_delivered_lines(spark, str(tmp_path), "trade_blotter", on("03-03"))
        )
    assert actual_rows == [
        (file_name, line_no, on("03-03"), line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_loads_gzipped_csv_with_byte_order_mark(spark, tmp_path):
    export_path = tmp_path / "export.csv.gz"
    export_path.write_bytes(
        gzip.compress(f"{BLOTTER_HEADER}\n{make_trade_line()}\n".encode("utf-8-sig"))
    )
    valid_df = filter_valid_records(
        validate_records(read_lines(spark, str(export_path), on("03-04")), BLOTTER_FEED)
    )
    assert values(valid_df, "trade_ref", "delivered_on") == [("T1", on("03-04"))]


def test_close_from_sample_csv_files_matches_reference_sql(
    spark, data_root, tmp_path, folder
):
    conn = create_duckdb_connection(data_root / "sf0.01")
    landing_dir = tmp_path / "drop"
    files_sql = """SELECT file_name, list(coalesce(line, '') ORDER BY line_no)
               FROM (FROM blotter_csv_lines UNION ALL FROM snapshot_csv_lines) GROUP BY ALL"""
    for file_name, lines in conn.sql(files_sql).fetchall():
        write_file(landing_dir / file_name, *lines)

    positions_df = (
        close_from_files(spark, str(landing_dir), folder)
        .models["computed_nop"]
        .drop("confirmed_trade_count")
    )
    expected_sql = f"SELECT * EXCLUDE (snapshot_closing, divergence_usd) FROM ({build_sql('nop_close_from_files')})"
    assert_matches_sql(positions_df, conn, expected_sql)


def test_close_recovers_from_crash_and_handles_redelivered_file(
    spark, tmp_path, folder
):
    landing_dir = tmp_path / "drop"
    blotter_lines = [
        BLOTTER_HEADER,
        make_trade_line(amount_local="1"),
        make_trade_line(amount_local="100"),
        "cut",
    ]
    write_file(landing_dir / BLOTTER_FILE_PATH, *blotter_lines)
    write_file(
        landing_dir / "2025-03-03/b1/daily_nop_snapshot.csv",
        SNAPSHOT_HEADER,
        "2025-03-03,AAA,true,5,0,0,5,0",
    )
    with stopping_at("computed_nop"):
        close_from_files(spark, str(landing_dir), folder)

    write_file(landing_dir / "2025-03-10/b1/trade_blotter.csv", *blotter_lines)
    assert close_from_files(spark, str(landing_dir), folder).quality.passed
    assert values(read_published(spark, folder, "computed_nop")) == [
        (on("03-03"), "AAA", 5, 100, 0, 105, 1)
    ]
    assert values(read_published(spark, folder, "reconciliation_summary")) == [
        ("AAA", on("03-03"), 105, 5, 100, 1)
    ]
    assert read_published(spark, folder, "quality_results").count() == 15
