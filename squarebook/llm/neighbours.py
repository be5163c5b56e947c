"""Approximate nearest neighbour search by inner product, using a sharded permutation index.

Each vector is indexed under its nearest pivots in its shard's inverted file. Every query block is joined with every
shard, where rows are ranked by footrule distance and the top candidates are reranked by exact inner product. The rerank
depth is calibrated to the target recall by first running a brute-force search on a sample of the queries.
"""

import io
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.llm.frames import get_task_count
from squarebook.llm.permutation_index import InvertedFile, Pivots
from squarebook.operators.lookup import fits_broadcast
from squarebook.tuning import checkpoint_reliably

_Arrays = Mapping[str, np.ndarray]

_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, depth double"


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index. ``shards`` has up to ``n_shards`` rows, each holding one shard's vectors and inverted file."""

    pivots: Pivots
    shards: DataFrame
    n_shards: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows (vec_id, embedding) with a non-null id and a non-zero vector whose components are all finite."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    posted: int = 48,
    probed: int = 144,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index the valid rows of ``vectors``, using up to ``n_pivots`` hash-sampled, normalized vectors as pivots.

    Rows are deduplicated by id, keeping the lexicographically largest vector. Shorter vectors are zero-padded to the
    maximum length.
    """
    if not 0 < posted <= probed < 1 << 15:
        raise ValueError("probed must be at least posted, and less than 32,768")
    vectors = filter_valid_vectors(vectors)
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    pivot_sample = vectors.orderBy(F.xxhash64("vec_id"), "embedding").limit(n_pivots)
    directions = _to_matrix(pivot_sample.toArrow()["embedding"], dimensions or 1)
    directions /= np.abs(directions).max(axis=1, keepdims=True)
    directions = np.unique(
        directions / np.linalg.norm(directions, axis=1, keepdims=True), axis=0
    )
    pivot_ratio = len(directions) / n_pivots
    pivots = Pivots(
        directions,
        *(
            min(math.ceil(size * pivot_ratio), len(directions))
            for size in (posted, probed)
        ),
    )

    def build_postings(matrix: np.ndarray) -> _Arrays:
        return vars(InvertedFile.of(matrix, pivots))

    n_shards = max(math.ceil(count / shard_rows), 1)
    return PermutationIndex(
        pivots, _pack_vectors(vectors, n_shards, pivots, build_postings), n_shards
    )


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.98,
    sample_queries: int = 200,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return approximate top-``k`` neighbours (query_id, rank, vec_id, score) for each valid query (vec_id, embedding).

    ``score`` is the exact inner product in double precision, with ties broken by the smaller id. A query's own id is
    excluded; if fewer than ``k`` rows remain, all are returned. The search depth is calibrated to reach ``recall`` on
    ``sample_queries`` hash-sampled queries. Duplicate ids and short vectors are handled as in ``build_index``.
    """
    queries = filter_valid_vectors(queries)
    sample = queries.orderBy(F.xxhash64("vec_id", F.lit("sample")), "embedding").limit(
        sample_queries
    )
    true_neighbours = _search(index, sample, k, None, 1)
    depth = true_neighbours.agg(F.percentile("depth", recall)).first()[0] or 0.0
    return _search(
        index, queries, k, depth, max(math.ceil(queries.count() / block_rows), 1)
    ).drop("depth")


def _search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    depth: float | None,
    n_blocks: int,
) -> DataFrame:
    """Rerank the top ``depth`` fraction of each shard. If None, rerank all rows and report each result's depth."""
    pivots = index.pivots

    def compute_permutations(matrix: np.ndarray) -> _Arrays:
        permutations = pivots.nearest(matrix, pivots.probed)
        return {
            "permutations": permutations.astype(
                np.min_scalar_type(len(pivots.directions))
            )
        }

    pairs = _join_queries_to_shards(
        index, _pack_vectors(queries, n_blocks, pivots, compute_permutations), n_blocks
    )
    results = pairs.select("stored", "queries").mapInArrow(
        partial(_search_batches, pivots=pivots, k=k, depth=depth), _SEARCH_RESULT_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    )
    return results.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "depth"
    ).filter(F.col("rank") <= k)


def _join_queries_to_shards(
    index: PermutationIndex, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Pair every query block with every shard, broadcasting the query blocks if they are small enough."""

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    blocks = blocks.toDF("block", "queries")
    shards = index.shards.toDF("shard", "stored").withColumn(
        "block", explode_range(n_blocks)
    )
    if fits_broadcast(blocks):
        return shards.join(F.broadcast(blocks), "block")
    join_key = F.col("block") * index.n_shards + F.col("shard")
    n_tasks = get_task_count(blocks.sparkSession, n_blocks * index.n_shards)
    blocks = blocks.withColumn("shard", explode_range(index.n_shards))
    shards, blocks = (
        df.withColumn("visit", join_key).repartition(n_tasks, "visit")
        for df in (shards, blocks)
    )
    return shards.join(blocks.hint("merge"), "visit")


def _pack_vectors(
    vectors: DataFrame,
    n_buckets: int,
    pivots: Pivots,
    derive_arrays: Callable[[np.ndarray], _Arrays],
) -> DataFrame:
    """Deduplicate and bucket ``vectors`` by id, serializing each bucket and its ``derive_arrays`` output as one row."""

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("vec_id")
        buffer = io.BytesIO()
        matrix = _to_matrix(bucket["embedding"], pivots.directions.shape[1])
        dtype = (
            np.float32
            if pa.types.is_float32(bucket["embedding"].type.value_type)
            else np.float64
        )
        np.savez(
            buffer,
            ids=bucket["vec_id"].to_numpy(),
            vectors=matrix.astype(dtype),
            **derive_arrays(matrix),
        )
        return pa.table({"part": bucket["part"][:1], "arrays": [buffer.getvalue()]})

    deduplicated = vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    bucketed = deduplicated.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
    )
    grouped = bucketed.repartitionById(
        get_task_count(vectors.sparkSession, n_buckets), "part"
    ).groupBy("part")
    return checkpoint_reliably(
        grouped.applyInArrow(pack_bucket, "part int, arrays binary")
    )


def _unpack_arrays(serialized: pa.BinaryScalar) -> _Arrays:
    return dict(np.load(io.BytesIO(serialized.as_py())))


def _to_matrix(embeddings: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``dimensions``. Scores are unaffected."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimensions]


def _search_batches(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, k: int, depth: float | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, queries in zip(batch["stored"], batch["queries"]):
            columns = map(
                np.concatenate,
                zip(
                    *_search_shard(
                        _unpack_arrays(shard), _unpack_arrays(queries), pivots, k, depth
                    )
                ),
            )
            yield pa.record_batch(
                list(columns), names=["query_id", "vec_id", "score", "depth"]
            )


def _search_shard(
    shard: _Arrays, queries: _Arrays, pivots: Pivots, k: int, depth: float | None
) -> Iterator[tuple]:
    """Yield each query's top ``k`` results within one shard."""
    ids = shard["ids"]
    vectors = shard["vectors"].astype(np.float64)
    postings = InvertedFile(shard["offsets"], shard["rows"], shard["ranks"])
    query_vectors = queries["vectors"].astype(np.float64)
    permutations = queries["permutations"].astype(np.intp)
    cutoff = (
        len(ids) - 1
        if depth is None
        else min(max(math.ceil(depth * len(ids)), k), len(ids) - 1)
    )

    for query_id, query, permutation in zip(
        queries["ids"], query_vectors, permutations
    ):
        distances = postings.footrule(permutation, pivots)
        candidates = np.flatnonzero(
            (distances <= np.partition(distances, cutoff)[cutoff]) & (ids != query_id)
        )
        scores = np.einsum("rd,d->r", vectors.take(candidates, axis=0), query)
        order = _top_k_indices(scores, k)
        top_k = candidates[order]
        depths = (
            (distances < distances[top_k, None]).mean(axis=1)
            if depth is None
            else np.full(len(top_k), depth)
        )
        yield np.full(len(top_k), query_id), ids[top_k], scores[order], depths


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest scores, breaking ties by the smaller index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(~(scores < threshold))
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
