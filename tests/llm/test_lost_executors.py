"""Results must not change when shuffle output is lost between an operator's steps."""

import pytest

from squarebook.llm.queries import (
    benchmark_overlap,
    document_tokens,
    near_duplicate_classes,
)
from tests.support.compare import values
from tests.support.stops import simulate_executor_loss


@pytest.mark.parametrize(
    "query", [near_duplicate_classes, benchmark_overlap, document_tokens]
)
def test_operator_survives_executor_loss_after_checkpoint(
    spark, data_root, monkeypatch, query
):
    data_dir = str(data_root / "sf0.001")
    expected = query(spark, data_dir)
    original_checkpoint = type(expected).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(expected), "checkpoint", checkpoint_with_executor_loss)
    assert values(query(spark, data_dir)) == values(expected)
