"""Staging for input tables whose dates and numbers may be strings, such as exports or CSVs read without a schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators.conforming import detect_schema_drift, split_by_schema
from squarebook.plans.publishing import publish
from squarebook.sources.inputs import read_untyped_input
from squarebook.sources.schemas import INPUT_TABLES
from squarebook.sources.tables import Table


def stage_input(
    spark: SparkSession, data_dir: str, name: str, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the input table ``name`` to its declared schema, retaining any extra columns listed in ``keep``.

    Rows with a value that cannot be cast are quarantined unchanged in the table ``unreadable_<name>``.
    """
    raw_df = read_untyped_input(spark, data_dir, name)
    schema = INPUT_TABLES[name]
    valid_df, invalid_df = split_by_schema(
        raw_df, schema, [column for column in keep if column in raw_df.columns]
    )
    if (
        "retyped" in detect_schema_drift(raw_df, schema).values()
        or Table(spark, f"{folder}/unreadable_{name}").exists()
    ):
        publish(f"unreadable_{name}", invalid_df, folder)
    return valid_df
