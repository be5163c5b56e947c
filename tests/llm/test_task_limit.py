"""Results must not change when a corpus has more work units than the shuffle task limit."""

import pytest

from squarebook.llm.frames import MAX_TASKS_SETTING
from squarebook.llm.neighbours import build_index, find_nearest_neighbours
from squarebook.llm.queries import document_tokens, read_table, repeated_passages
from squarebook.session import session_settings
from tests.support.compare import values
from tests.support.rows import LARGE_SCALE_SETTINGS


def neighbours_in_small_pieces(spark, data_dir):
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings_df, shard_rows=100), embeddings_df, k=3, block_rows=200
    )


@pytest.mark.parametrize(
    "query", [repeated_passages, document_tokens, neighbours_in_small_pieces]
)
def test_task_limit_does_not_change_results(spark, sample, query):
    expected = values(query(spark, sample))
    with session_settings(spark, LARGE_SCALE_SETTINGS | {MAX_TASKS_SETTING: "2"}):
        assert values(query(spark, sample)) == expected
