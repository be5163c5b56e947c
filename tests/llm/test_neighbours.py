import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from squarebook.llm.neighbours import build_index, find_nearest_neighbours
from squarebook.llm.permutation_index import InvertedFile, Pivots
from squarebook.llm.queries import embedding_neighbours
from tests.llm.corpus import table
from tests.support.compare import values


def make_vectors(rows):
    return table("vec_id long, embedding array<double>", rows).withColumns(
        dict.fromkeys(["part", "rank"], F.lit("x"))
    )


def compute_recall(
    neighbours: list[tuple], matrix: np.ndarray, query_ids: range, k: int = 20
) -> float:
    """Return recall@k for ``neighbours``, asserting that their scores and ordering are exact."""
    hits = 0
    for i, query_id in enumerate(query_ids):
        scores = np.einsum("rd,d->r", matrix, matrix[query_id])
        scores[query_id] = -np.inf
        query_results = neighbours[i * k : (i + 1) * k]
        ranked_ids = sorted(
            (row[2] for row in query_results),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert [row[:3] for row in query_results] == [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(ranked_ids, 1)
        ]
        assert [row[3] for row in query_results] == pytest.approx(
            scores[ranked_ids], rel=1e-12
        )
        hits += len(set(ranked_ids) & set(np.argsort(-scores, kind="stable")[:k]))
    assert len(neighbours) == k * len(query_ids)
    return hits / len(neighbours)


@pytest.mark.parametrize(
    "posted, probed", [(4, 9), (1, 64), (8, 8), (48, 144), (300, 300)]
)
def test_inverted_file_computes_footrule_distance(posted, probed):
    rng = np.random.default_rng(0)
    pivots = Pivots(rng.normal(size=(probed + 21, 5)), posted, probed)
    vectors = rng.normal(size=(300, 5))
    permutation = pivots.nearest(vectors[:1], probed)[0]
    query_ranks = dict(zip(permutation, range(probed)))
    pivot_rankings = np.argsort(-vectors @ pivots.directions.T)[:, :posted]
    expected = [
        sum(
            abs(query_ranks.get(pivot, probed) - rank)
            for rank, pivot in enumerate(ranking)
        )
        for ranking in pivot_rankings
    ]
    assert (
        InvertedFile.of(vectors, pivots).footrule(permutation, pivots).tolist()
        == expected
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(either_size):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = make_vectors(enumerate(matrix.tolist()))
    index = build_index(vectors, n_pivots=256, posted=16, probed=48, shard_rows=700)
    neighbours = find_nearest_neighbours(
        index, vectors.filter("vec_id % 10 = 0"), sample_queries=60, block_rows=100
    )
    assert compute_recall(values(neighbours), matrix, range(0, 3000, 10)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(either_size):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 9.0]),
        (4, [-2.0, 0.0]),
    ]
    vectors = make_vectors(
        [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [9.0, 9.0])]
    )
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert values(neighbours) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


@pytest.mark.parametrize(
    "stored, queries",
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_neighbours_without_candidates_or_queries(stored, queries):
    assert find_nearest_neighbours(
        build_index(make_vectors(stored)), make_vectors(queries)
    ).isEmpty()


def test_recall_on_sample(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )["embedding"]
    matrix = np.array(embeddings.to_pylist())
    neighbours = values(embedding_neighbours(spark, str(data_root / "sf0.1")))
    assert compute_recall(neighbours, matrix, range(0, len(matrix), 20)) >= 0.9
