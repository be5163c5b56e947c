"""Conform external tables, such as database tables or CSVs read with inferred types, to a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squarebook.functions.findings import true_condition_names


def split_by_schema(
    df: DataFrame, schema: StructType, extra_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows cast to ``schema`` and invalid rows with their original values.

    Valid rows also retain ``extra_cols``. Invalid rows list the columns that failed to cast in ``unreadable``.
    Uses Spark's built-in casts, which trim and round. Delivered files go through the stricter ``feeds`` instead.
    """
    casts = {field.name: F.col(field.name).try_cast(field.dataType) for field in schema}
    # Only validate columns whose type differs, so that column pruning still applies to the rest.
    retyped_cols = [
        name
        for name, change in detect_schema_drift(df, schema).items()
        if change == "retyped"
    ]
    failures = true_condition_names(
        **{
            name: F.col(name).isNotNull() & casts[name].isNull()
            for name in retyped_cols
        }
    )
    validated_df = df.withColumn("unreadable", failures)
    is_valid = F.size("unreadable") == 0
    return validated_df.filter(is_valid).withColumns(casts).select(
        *casts, *extra_cols
    ), validated_df.filter(~is_valid)


def detect_schema_drift(df: DataFrame, schema: StructType) -> dict[str, str]:
    """Map each column that differs between ``df`` and ``schema`` to 'missing', 'added' or 'retyped'."""
    expected_types = {field.name: field.dataType for field in schema}
    actual_schema = df.schema
    drift = {
        name: "missing" for name in expected_types if name not in actual_schema.names
    }
    for field in actual_schema:
        if field.dataType != expected_types.get(field.name):
            drift[field.name] = "retyped" if field.name in expected_types else "added"
    return drift
