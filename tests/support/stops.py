"""Fault injection helpers that simulate a crash during a table write or the loss of an executor."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from squarebook.sources.tables import Commit, Table


@contextmanager
def stopping_at(table_name: str, committed: bool = False) -> Iterator[None]:
    """Inject a failure once files are written for ``table_name``: before the commit, or after it if ``committed``."""
    original_commit = Table._commit

    def commit_with_failure(table: Table, commit: Commit) -> None:
        is_target_table = table.path.endswith(f"/{table_name}")
        if committed or not is_target_table:
            original_commit(table, commit)
        if is_target_table:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_commit", commit_with_failure)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
