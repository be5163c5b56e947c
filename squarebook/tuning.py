"""Spark tuning helpers for caching, checkpointing and parallelism. None of them affect query results."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from squarebook.session import session_settings, get_shared_folder

# Without this, a cached DataFrame keeps every shuffle partition, and a small batch is written as hundreds of files.
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_SETTING_LOCK = threading.Lock()


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, truncating the lineage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed from the lineage."""
    with _SETTING_LOCK, session_settings(rows.sparkSession, _COALESCE_CACHED):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def materialised(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but eager, so concurrent branches of a plan do not each populate the cache."""
    with cached(rows):
        rows.select().write.save(format="noop", mode="overwrite")
        yield rows


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance ``rows`` if there are fewer input files than cores. Parallel parsing outweighs the shuffle cost."""
    has_too_few_files = (
        len(rows.inputFiles()) < rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.hint("rebalance") if has_too_few_files else rows


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` before a step that is expensive relative to its input size.

    Adaptive query execution coalesces partitions by byte size unless the partition count is explicit.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent ``steps`` concurrently to use otherwise idle cores, and return their results.

    All steps finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
