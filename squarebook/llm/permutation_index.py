"""A single shard of a permutation index (Amato and Savino, 2008), which indexes vectors by their nearest pivots."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from squarebook.llm.words import counts_to_offsets

_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivots. Indexed vectors are encoded as their ranked ``posted`` nearest, and queries as ``probed``."""

    directions: np.ndarray
    posted: int
    probed: int

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each vector's top ``k`` pivots, in descending order of inner product."""
        pivot_ids = np.empty((len(vectors), k), np.int32)
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            distances = -vectors[start : start + _ROWS_PER_BATCH] @ self.directions.T
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            order = np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1)
            pivot_ids[start : start + _ROWS_PER_BATCH] = np.take_along_axis(
                top_k, order, axis=1
            )
        return pivot_ids


@dataclass(frozen=True)
class InvertedFile:
    """Posting lists in CSR layout, each starting at ``offsets[pivot]``.

    ``rows`` holds the rows indexed under the pivot, and ``ranks`` holds the pivot's rank in each row's permutation.
    """

    offsets: np.ndarray
    rows: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, pivots: Pivots) -> "InvertedFile":
        """Build an inverted file that indexes each of ``vectors`` under its nearest pivots."""
        pivot_ids = pivots.nearest(vectors, pivots.posted).ravel()
        rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), pivots.posted)
        offsets = counts_to_offsets(
            np.bincount(pivot_ids, minlength=len(pivots.directions))
        )
        return cls(
            offsets,
            rows.astype(np.min_scalar_type(rows.max())),
            ranks.astype(np.min_scalar_type(ranks.max())),
        )

    def footrule(self, permutation: np.ndarray, pivots: Pivots) -> np.ndarray:
        """Compute each row's Spearman footrule distance to a query, reading only the postings of the query's pivots.

        The distance sums absolute rank differences over the row's pivots. Pivots missing from ``permutation`` are
        assigned the query rank ``pivots.probed``, one past the last.
        """
        dtype = np.min_scalar_type(-2 * pivots.posted * pivots.probed)
        rows, ranks = zip(*(self._postings[pivot] for pivot in permutation.tolist()))
        lengths = self.offsets[permutation + 1] - self.offsets[permutation]
        ranks = np.concatenate(ranks).astype(dtype)
        query_ranks = np.repeat(np.arange(pivots.probed, dtype=dtype), lengths)
        no_overlap_distance = sum(
            range(pivots.probed - pivots.posted + 1, pivots.probed + 1)
        )
        distances = np.full(len(self.rows) // pivots.posted, no_overlap_distance, dtype)
        np.add.at(
            distances,
            np.concatenate(rows),
            np.abs(query_ranks - ranks) - (pivots.probed - ranks),
        )
        return distances

    @cached_property
    def _postings(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per-pivot (rows, ranks) posting lists, split once and cached for reuse across queries."""
        split_points = self.offsets[1:-1]
        return list(
            zip(
                np.split(self.rows.astype(np.intp), split_points),
                np.split(self.ranks, split_points),
            )
        )
