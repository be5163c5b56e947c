from pathlib import Path
from unittest.mock import Mock

import pytest

from squarebook.session import CHECKPOINT_SETTING, new_run_folder, session_settings
from squarebook.tuning import checkpoint_reliably, run_concurrently


def test_intermediate_results_use_configured_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    files_before = set(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert checkpoint_reliably(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*/part-*")) > files_before
    assert new_run_folder(spark).startswith(checkpoint_dir) and new_run_folder(
        spark
    ) != new_run_folder(spark)


def test_new_run_folder_raises_on_cluster_without_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_run_folder(mock_spark)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_run_concurrently_raises_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
