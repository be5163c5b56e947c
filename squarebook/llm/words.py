"""Vectorised word splitting for Arrow tasks, with words stored as offsets into a shared buffer."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
_WHITESPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Word splitting modes: byte translation tables that map every separator to a space.
SPLIT_ON_WHITESPACE = _make_separator_table(_WHITESPACE)
LOWER_SPLIT_ON_WHITESPACE = SPLIT_ON_WHITESPACE.lower()
LOWER_ALPHANUMERIC = _make_separator_table(_NOT_ALPHANUMERIC).lower()


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // chunk_bytes
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds each word followed by one space, and word ``i`` begins at ``starts[i]``. Text ``t`` has ``counts[t]``
    words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.BinaryArray, separator_table: bytes) -> None:
        raw = np.frombuffer(
            b" ".join([*texts.to_pylist(), b""]).translate(separator_table), np.uint8
        )
        in_word = raw != _SPACE
        after_word = np.roll(in_word, 1)
        text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        compacted = raw[in_word | after_word]
        self.data = compacted.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(compacted == _SPACE) + 1])
        self.first = np.searchsorted(np.flatnonzero(after_word & ~in_word), text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index, and the position within that text, for each of ``word_indices``."""
        text_indices = np.searchsorted(self.first, word_indices, side="right") - 1
        return text_indices, word_indices - self.first[text_indices]

    def phrases(self, begin: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Yield the space-separated words in each index range ``[begin, end)``."""
        start_offsets = self.starts[begin]
        end_offsets = np.maximum(self.starts[end] - 1, start_offsets)
        data = self.data
        return (
            data[start:stop]
            for start, stop in zip(memoryview(start_offsets), memoryview(end_offsets))
        )
