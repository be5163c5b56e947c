"""Parse and validate the lines of delivered CSV files.

Line 1 of each file is its header. Fields are resolved by header name, so files may add, drop or reorder columns.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from squarebook.functions.csv_text import field_text, split_fields
from squarebook.functions.findings import (
    prevent_filter_pushdown,
    first_true_condition_name,
)
from squarebook.functions.typed_text import strict_cast
from squarebook.operators.daily_series import DAY_KEY
from squarebook.operators.lookup import lookup_join
from squarebook.operators.ranking import latest_per_key
from squarebook.sources.schemas import DAILY_NOP_SNAPSHOT, TRADE_BLOTTER
from squarebook.tuning import ensure_min_partitions

LINE_KEY = ["file_name", "line_no"]
_HEADER_LINE = 1

# Rejection reasons for fields that cannot be cast to their declared type, in order of precedence.
_TYPES_BY_REJECT_REASON = {
    "bad_date": DateType,
    "bad_timestamp": TimestampNTZType,
    "bad_flag": BooleanType,
    "bad_number": NumericType,
}


@dataclass(frozen=True)
class Feed:
    """Definition of an input feed: its expected schema, required columns and columns that must be positive."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    positive: tuple[str, ...] = ()


BLOTTER_FEED = Feed(
    "trade_blotter",
    TRADE_BLOTTER,
    ("trade_ref", "trade_date", "ingested_at"),
    positive=("rate",),
)
SNAPSHOT_FEED = Feed(
    "daily_nop_snapshot", DAILY_NOP_SNAPSHOT, ("snapshot_date", "currency")
)


def validate_records(
    lines_df: DataFrame, feed: Feed, skip: DataFrame | None = None
) -> DataFrame:
    """Parse each non-empty data line into typed columns and add a rejection ``reason``, which is null if it is valid.

    Lines whose file name and line number are in ``skip`` are excluded before parsing.
    """
    names = feed.schema.fieldNames()
    layouts_df = _parse_headers(lines_df).select(
        "file_name",
        F.array_size("header").alias("width"),
        F.array(
            *((F.array_position("header", name) - 1).cast("int") for name in names)
        ).alias("places"),
    )
    records_df = lines_df.filter(
        (F.col("line_no") != _HEADER_LINE) & (F.col("line") != "")
    )
    records_df = ensure_min_partitions(records_df)
    if skip is not None:
        records_df = records_df.join(skip, LINE_KEY, "left_anti")

    raw_cols = {name: F.col(f"{name}_text") for name in names}
    raw_exprs = {
        f"{name}_text": field_text(F.get("fields", F.col("places")[i]))
        for i, name in enumerate(names)
    }
    return (
        lookup_join(
            records_df, layouts_df, ["file_name"], spread_by=["line_no"], how="left"
        )
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns(raw_exprs)
        .withColumns(
            {
                field.name: strict_cast(raw_cols[field.name], field.dataType)
                for field in feed.schema
            }
        )
        .select(
            *LINE_KEY,
            "delivered_on",
            "line",
            prevent_filter_pushdown(_reject_reason(feed, raw_cols)).alias("reason"),
            *names,
        )
    )


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed records from the output of :func:`validate_records`."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "line")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine from the output of :func:`validate_records`."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "line"
    )


def get_latest_snapshot_records(snapshot_df: DataFrame) -> DataFrame:
    """Deduplicate valid records into the official snapshot, keeping the latest delivered per date and currency."""
    return latest_per_key(snapshot_df, DAY_KEY, ["delivered_on", *LINE_KEY]).select(
        DAILY_NOP_SNAPSHOT.fieldNames()
    )


def detect_header_drift(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Report added, missing and moved columns per file. Without a parseable header, all columns count as missing."""
    header_names = F.array_distinct(F.array_compact(F.transform("header", field_text)))
    actual = F.col("found")
    expected = F.lit(feed.schema.fieldNames())
    column_name = F.col("column_name")

    def get_relative_position(columns: Column, other_columns: Column) -> Column:
        return F.array_position(F.array_intersect(columns, other_columns), column_name)

    change = first_true_condition_name(
        added=~F.array_contains(expected, column_name),
        missing=~F.array_contains(actual, column_name),
        moved=get_relative_position(actual, expected)
        != get_relative_position(expected, actual),
    )
    return (
        lines_df.select("file_name")
        .distinct()
        .join(_parse_headers(lines_df), "file_name", "left")
        .withColumn("found", F.coalesce(header_names, F.array()))
        .withColumn("column_name", F.explode(F.array_union(expected, actual)))
        .select(
            F.lit(feed.name).alias("feed"),
            "file_name",
            column_name,
            change.alias("change"),
        )
        .filter(F.col("change").isNotNull())
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    header_lines_df = lines_df.filter(
        (F.col("line_no") == _HEADER_LINE) & (F.col("line") != "")
    )
    return header_lines_df.select(
        "file_name", split_fields(F.col("line")).alias("header")
    )


def _reject_reason(feed: Feed, raw_cols: dict[str, Column]) -> Column:
    """Return a record's first validation failure, based on its typed columns and their source text in ``raw_cols``."""

    def any_of(conditions: list[Column]) -> Column:
        return reduce(or_, conditions, F.lit(False))

    def has_cast_failure(data_type: type) -> Column:
        names = [
            field.name for field in feed.schema if isinstance(field.dataType, data_type)
        ]
        return any_of(
            [raw_cols[name].isNotNull() & F.col(name).isNull() for name in names]
        )

    return first_true_condition_name(
        malformed=~(F.array_size("fields") == F.col("width")).eqNullSafe(True),
        missing_field=any_of([raw_cols[name].isNull() for name in feed.required]),
        **{
            reason: has_cast_failure(data_type)
            for reason, data_type in _TYPES_BY_REJECT_REASON.items()
        },
        **{
            f"zero_{name}": ~(F.col(name) > 0).eqNullSafe(True)
            for name in feed.positive
        },
    )
