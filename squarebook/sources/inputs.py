"""Readers for input tables stored as ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from squarebook.operators.conforming import detect_schema_drift
from squarebook.sources.schemas import INPUT_TABLES

BATCH_BYTES_SETTING = "spark.squarebook.batchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with only its declared columns, regardless of partitioning."""
    return read_partitioned_input(spark, data_dir, name).select(
        INPUT_TABLES[name].names
    )


def read_partitioned_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared columns plus any partition columns."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_untyped_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` using the schema stored in its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_optional_input(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read input table ``name``, or return ``None`` if it does not exist."""
    try:
        return read_input(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def detect_input_schema_drift(
    spark: SparkSession, data_dir: str
) -> dict[str, dict[str, str]]:
    """Return the differences between the actual and declared schema of each input table in ``data_dir``.

    Check this before a run, because a declared column missing from the files is silently read as null.
    """
    return {
        name: detect_schema_drift(
            spark.read.parquet(f"{data_dir}/{name}.parquet", mergeSchema=True), schema
        )
        for name, schema in INPUT_TABLES.items()
        if read_optional_input(spark, data_dir, name) is not None
    }


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream input table ``name``, picking up new files as they arrive. A backlog is split across micro-batches."""
    default_batch_bytes = (
        DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_batch_bytes))
    # The file source rejects a single-file path but accepts a glob matching only that path. With a glob,
    # partition discovery in each micro-batch requires basePath.
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        maxBytesPerTrigger=batch_bytes, basePath=data_dir
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}").select(
        INPUT_TABLES[name].names
    )
