"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of remainders modulo a period such that any two positions can be shifted into it by a common
offset smaller than the period. Two copies of a passage therefore share an anchor regardless of their alignment: a
shorter window that starts at a cover position in both. Only anchors, a fifth of the positions, are hashed corpus-wide.
Each shared anchor is then extended to the full windows containing it, which are compared by a hash of over 96 bits.

Neither stage generates candidate pairs. Each text chunk resolves its local matches and emits one occurrence per
distinct window, so a passage in millions of documents does not become a hot key. Occurrences are shuffled in packed
blocks, one per chunk and bucket.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from squarebook.llm.frames import corpus_bytes, doc_id, get_task_count, text_bytes
from squarebook.llm.words import SPLIT_ON_WHITESPACE, Words, text_chunks

_TEXT_BYTES_PER_BUCKET = 8 << 20
_CHUNK_BYTES = 4 << 20
_DOC_KEY = ["doc_id", "text_hash"]
_BLOCK_SCHEMA = "bucket int, places binary, keys binary"
_BITMAP_SCHEMA = "doc_id long, text_hash int, recurs boolean, marks binary"
_RESULT_SCHEMA = "doc_id long, n_words long, removed array<struct<start long, stop long>>, text string"

# A window's start position, and whether the record also represents other occurrences in the same document.
_OCCURRENCE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i4"), ("position", "<i4"), ("recurs", "?")]
)


@dataclass(frozen=True)
class DifferenceCover:
    """A set of ``remainders`` whose pairwise differences cover every value modulo ``period``."""

    period: int = 31
    remainders: Sequence[int] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        if (
            len(
                {
                    (a - b) % self.period
                    for a in self.remainders
                    for b in self.remainders
                }
            )
            < self.period
        ):
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )


@dataclass(frozen=True)
class _WindowMatcher:
    """Matches windows of ``length`` words across documents by hash bucket and ``key_bytes`` additional hash bytes."""

    length: int
    key_bytes: int
    buckets: int
    marks_first_document: bool

    def matches(self, group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the occurrences to flag as matches. Occurrences of the same window share a group id."""
        is_duplicate = doc_ids > _min_per_group(group_ids, doc_ids)
        return (
            np.isin(group_ids, group_ids[is_duplicate], kind="table")
            if self.marks_first_document
            else is_duplicate
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove duplicate passages, returning one (doc_id, n_words, removed, text) row for each row of ``docs``.

    A word is removed if it falls within ``window`` consecutive words that also occur in the original text of a document
    with a smaller id. ``removed`` lists the (start, stop) spans of these words; ``text`` is the rest, joined by spaces.

    Text is split on ASCII whitespace, and null text has no words. Rows with the same id are not deduplicated against
    each other. Rows with a null id are excluded from matching. ``cover`` only affects performance.
    """
    if window < cover.period:
        raise ValueError("the cover's period must not exceed the window")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, corpus_bytes(docs) // _TEXT_BYTES_PER_BUCKET)
    # An anchor hash collision only costs an unnecessary extension, so anchor keys can be short.
    anchors = _WindowMatcher(
        window - cover.period + 1, 4, n_buckets, marks_first_document=True
    )
    windows = _WindowMatcher(window, 12, n_buckets, marks_first_document=False)

    texts = docs.select(doc_id(), F.hash(text_bytes()).alias("text_hash"), text_bytes())
    # A retried task must produce the same chunks, since some buckets may already have read its first attempt's output.
    sorted_texts = texts.dropna(subset="doc_id").sortWithinPartitions(_DOC_KEY)
    anchor_blocks = sorted_texts.mapInArrow(
        partial(_emit_anchor_blocks, cover=cover, anchors=anchors), _BLOCK_SCHEMA
    )
    # Both joins are left joins so they reuse one shuffle of the texts. Sort-merge also makes row order deterministic.
    with_anchors = texts.join(
        _find_match_bitmaps(anchor_blocks, anchors).hint("merge"), _DOC_KEY, "left"
    )
    window_blocks = with_anchors.mapInArrow(
        partial(_extend_anchor_matches, anchors=anchors, windows=windows), _BLOCK_SCHEMA
    )
    with_matches = texts.join(
        _find_match_bitmaps(window_blocks, windows).hint("merge"), _DOC_KEY, "left"
    )
    return with_matches.mapInArrow(
        partial(_remove_matched_spans, window=window), _RESULT_SCHEMA
    )


def _find_match_bitmaps(blocks: DataFrame, matcher: _WindowMatcher) -> DataFrame:
    """Return a bitmap of match start positions for each document that has matches."""

    def match_bucket(bucket: pa.Table) -> pa.Table:
        keyed_blocks = bucket.filter(bucket["keys"].is_valid())
        occurrences = _unpack_blocks(keyed_blocks["places"])
        keys = np.frombuffer(
            b"".join(keyed_blocks["keys"].to_pylist()), np.uint8
        ).reshape(-1, matcher.key_bytes)
        matched = occurrences[
            matcher.matches(_assign_group_ids(keys), occurrences["doc_id"])
        ]
        return pa.concat_tables(
            [
                bucket.filter(bucket["keys"].is_null()),
                _bucket_by_document(matched, matcher.buckets),
            ]
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(
            get_task_count(df.sparkSession, matcher.buckets), "bucket"
        ).groupBy("bucket")

    return group_by_bucket(
        group_by_bucket(blocks).applyInArrow(match_bucket, _BLOCK_SCHEMA)
    ).applyInArrow(_build_bitmaps, _BITMAP_SCHEMA)


def _emit_anchor_blocks(
    batches: Iterator[pa.RecordBatch], cover: DifferenceCover, anchors: _WindowMatcher
) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(cover.period), np.mod(cover.remainders, cover.period))
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = Words(chunk["text"], SPLIT_ON_WHITESPACE)
        starts = words.window_starts(anchors.length)
        row_idx, positions = words.locate(starts)
        has_window = words.counts[row_idx] >= anchors.length + cover.period - 1
        yield from _match_within_chunk(
            chunk,
            words,
            starts[in_cover[positions % cover.period] & has_window],
            anchors,
        )


def _extend_anchor_matches(
    batches: Iterator[pa.RecordBatch], anchors: _WindowMatcher, windows: _WindowMatcher
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(
        (batch.filter(batch["marks"].is_valid()) for batch in batches), _CHUNK_BYTES
    ):
        words = Words(chunk["text"], SPLIT_ON_WHITESPACE)
        anchor_starts = _find_matched_starts(chunk, words, anchors.length)
        has_anchor = _coverage_mask(
            np.maximum(anchor_starts - windows.length + anchors.length, 0),
            anchor_starts + 1,
            len(words),
        )
        starts = words.window_starts(windows.length)
        yield from _match_within_chunk(
            chunk, words, starts[has_anchor[starts]], windows
        )


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for chunk in text_chunks(batches):
        words = Words(chunk["text"], SPLIT_ON_WHITESPACE)
        match_starts = _find_matched_starts(chunk, words, window)
        is_removed = _coverage_mask(match_starts, match_starts + window, len(words))
        removed, texts = [], []
        for start, stop in zip(words.first[:-1], words.first[1:]):
            transitions = np.flatnonzero(
                np.diff(is_removed[start:stop], prepend=False, append=False)
            )
            bounds = np.concatenate([[start], start + transitions, [stop]])
            removed.append(
                list(zip(transitions[::2].tolist(), transitions[1::2].tolist()))
            )
            texts.append(
                b" ".join(filter(None, words.phrases(bounds[::2], bounds[1::2])))
            )
        removed = pa.array(removed, spans_type)
        texts = pa.array(texts, pa.binary()).view(pa.string())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "removed": removed,
                "text": texts,
            }
        )


def _match_within_chunk(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, matcher: _WindowMatcher
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of chunk-local matches, then of one occurrence per distinct window from its earliest document."""
    row_idx, positions = words.locate(starts)
    occurrences = np.zeros(len(starts), _OCCURRENCE_DTYPE)
    occurrences["position"] = positions
    for column in _DOC_KEY:
        occurrences[column] = chunk[column].to_numpy()[row_idx]
    hashes = np.frombuffer(
        b"".join(_hash_windows(words, starts, matcher.length)), np.uint8
    ).reshape(-1, 16)
    group_ids = _assign_group_ids(hashes)
    yield from _bucket_by_document(
        occurrences[matcher.matches(group_ids, occurrences["doc_id"])], matcher.buckets
    ).to_batches()

    earliest = np.flatnonzero(
        occurrences["doc_id"] == _min_per_group(group_ids, occurrences["doc_id"])
    )
    _, unique_idx, counts = np.unique(
        row_idx[earliest] * len(starts) + group_ids[earliest],
        return_index=True,
        return_counts=True,
    )
    occurrences = occurrences[earliest[unique_idx]]
    hashes = hashes[earliest[unique_idx]]
    occurrences["recurs"] = counts > 1
    bucket_ids = hashes.view("<u4")[:, -1].astype(np.int64) % matcher.buckets
    yield from _pack_blocks(
        bucket_ids, occurrences, hashes[:, : matcher.key_bytes]
    ).to_batches()


def _find_matched_starts(
    chunk: pa.RecordBatch, words: Words, length: int
) -> np.ndarray:
    """Return the starting word indices of matched windows, including their repeats within the same document."""
    match_starts = [np.zeros(0, np.int64)]
    for row_idx, (bitmap, has_repeats) in enumerate(
        zip(chunk["marks"].to_pylist(), chunk["recurs"].to_pylist())
    ):
        if bitmap is not None:
            starts = words.first[row_idx] + np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8))
            )
            if has_repeats:
                matched_hashes = set(_hash_windows(words, starts, length))
                starts = words.first[row_idx] + np.arange(
                    words.counts[row_idx] - length + 1
                )
                starts = starts[
                    [
                        window_hash in matched_hashes
                        for window_hash in _hash_windows(words, starts, length)
                    ]
                ]
            match_starts.append(starts)
    return np.concatenate(match_starts)


def _build_bitmaps(bucket: pa.Table) -> pa.Table:
    occurrences = _unpack_blocks(bucket["places"])
    by_doc = pa.table(
        {name: occurrences[name].copy() for name in _OCCURRENCE_DTYPE.names}
    ).group_by(_DOC_KEY, use_threads=False)
    rows = by_doc.aggregate([("recurs", "any"), ("position", "list")]).rename_columns(
        {"recurs_any": "recurs"}
    )
    bitmaps = [
        np.packbits(np.bincount(positions) > 0).tobytes()
        for positions in rows["position_list"].to_numpy()
    ]
    return rows.select([*_DOC_KEY, "recurs"]).append_column(
        "marks", pa.array(bitmaps, pa.binary())
    )


def _hash_windows(words: Words, starts: np.ndarray, length: int) -> Iterator[bytes]:
    return map(xxhash.xxh3_128_digest, words.phrases(starts, starts + length))


def _assign_group_ids(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode the byte rows of ``keys`` so that equal rows get the same group id."""
    buffers = [None, pa.py_buffer(keys.tobytes())]
    return (
        pa.Array.from_buffers(pa.binary(keys.shape[1]), len(keys), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element of ``values``."""
    minimums = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, np.ascontiguousarray(values))
    return minimums[group_ids]


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any [start, stop) span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _bucket_by_document(occurrences: np.ndarray, n_buckets: int) -> pa.Table:
    return _pack_blocks(
        (occurrences["doc_id"] ^ occurrences["text_hash"]) % n_buckets,
        occurrences,
        None,
    )


def _pack_blocks(
    bucket_ids: np.ndarray, occurrences: np.ndarray, keys: np.ndarray | None
) -> pa.Table:
    """Pack occurrences into one row per non-empty bucket, stored as byte planes for better compression."""
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, bucket_starts = np.unique(bucket_ids[order], return_index=True)
    bucket_rows = np.split(order, bucket_starts)[1:]
    planes = occurrences.view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize)
    return pa.table(
        {
            "bucket": unique_buckets.astype(np.int32),
            "places": pa.array(
                [planes[rows].T.copy().tobytes() for rows in bucket_rows], pa.binary()
            ),
            "keys": pa.array(
                [
                    None if keys is None else keys[rows].tobytes()
                    for rows in bucket_rows
                ],
                pa.binary(),
            ),
        }
    )


def _unpack_blocks(blocks: pa.ChunkedArray) -> np.ndarray:
    planes = [
        np.frombuffer(block, np.uint8).reshape(_OCCURRENCE_DTYPE.itemsize, -1)
        for block in [b"", *blocks.to_pylist()]
    ]
    return np.hstack(planes).T.ravel().view(_OCCURRENCE_DTYPE)
