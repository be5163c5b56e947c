"""A lost executor takes its shuffle output and its cached blocks with it. The jobs must recompute them and go on."""

import pytest

from squarebook.queries import alerts, feeds, streams
from squarebook.queries.catalogue import build_sql
from squarebook.session import session_settings
from squarebook.sources.tables import Commit, Table
from tests.support.compare import assert_matches_sql, create_duckdb_connection
from tests.support.rows import LARGE_SCALE_SETTINGS
from tests.support.stops import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        feeds.blotter_quarantine,
        streams.ledger_dead_letters,
        alerts.alert_cooldown_audit,
    ],
)
def test_a_job_outlives_the_executor_that_did_its_earlier_steps(
    spark, data_root, monkeypatch, query
):
    commit = Table._commit

    def commit_and_lose(table: Table, write: Commit) -> None:
        commit(table, write)
        simulate_executor_loss(spark)

    monkeypatch.setattr(Table, "_commit", commit_and_lose)
    data_dir = data_root / "sf0.01"
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        result = query(spark, str(data_dir))
        simulate_executor_loss(spark)
        assert_matches_sql(
            result, create_duckdb_connection(data_dir), build_sql(query.__name__)
        )
