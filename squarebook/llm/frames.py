"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squarebook.operators.lookup import fits_broadcast, anti_join_keys
from squarebook.session import session_settings
from squarebook.tuning import checkpoint_reliably

MAX_TASKS_SETTING = "spark.squarebook.maxTasks"
DEFAULT_MAX_TASKS = 1 << 16

_RANGE_COLUMN = "__range"
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def doc_key() -> Column:
    """Return a composite join key (doc_id, text_hash) that works even when ids are null or duplicated."""
    return F.struct(doc_id(), F.xxhash64(text_bytes()).alias("text_hash")).alias(
        "doc_key"
    )


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(F.octet_length(text_bytes()))).first()[0] or 0


def get_task_count(spark: SparkSession, n_work_units: int) -> int:
    """Return one task per work unit, capped at the configured maximum. Above the cap, work units share tasks."""
    return min(
        n_work_units, int(spark.conf.get(MAX_TASKS_SETTING, str(DEFAULT_MAX_TASKS)))
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python workers to 2 MiB.

    Executors and their Python workers retain the memory allocated for full-sized batches, starving later stages.
    """
    return session_settings(spark, _SMALL_BATCH_CONF)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for use in a join, and broadcast it if its measured size is small enough.

    Otherwise hint a sort-merge join, whose shuffle lets adaptive query execution split skewed partitions.
    """
    checkpointed = checkpoint_reliably(df)
    return (
        F.broadcast(checkpointed)
        if fits_broadcast(checkpointed)
        else checkpointed.hint("merge")
    )


def drop_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against ``excluded_keys``, which is read twice and should be checkpointed.

    No text is shuffled if the keys are small enough to broadcast. Otherwise only Bloom filter matches are shuffled.
    """
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    if fits_broadcast(excluded_keys):
        return keyed_docs.join(
            F.broadcast(excluded_keys), excluded_keys.columns, "left_anti"
        ).select("row.*")
    return anti_join_keys(keyed_docs, excluded_keys).select("row.*")


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], values: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``values``, ordered by ``order_by``, which must have no ties.

    Each range partition is summed in its own task. Only one row per partition is collected and broadcast.
    """
    partitioned = checkpoint_reliably(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    preceding_ranges = Window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy(_RANGE_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            _RANGE_COLUMN,
            *(F.sum(name).over(preceding_ranges).alias(name) for name in values)
        )
    )
    zero = F.lit(0)
    prefix_sums = {
        name: F.coalesce(name, zero)
        + F.coalesce(F.sum(value).over(preceding_rows), zero)
        for name, value in values.items()
    }
    return (
        partitioned.join(F.broadcast(partition_offsets), _RANGE_COLUMN)
        .withColumns(prefix_sums)
        .drop(_RANGE_COLUMN)
    )
