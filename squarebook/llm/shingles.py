"""Vectorized word shingle hashing and a size-bounded approximate membership filter."""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squarebook.llm.words import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 24
_BITS_PER_SHINGLE = 256
_FEWEST_ADDRESS_BITS, _MOST_ADDRESS_BITS = 23, 28


def word_hashes(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word. Short words are hashed in vectorized passes of eight bytes each."""
    uint64_view = np.ndarray(len(words.data), "<u8", words.data + bytes(8), strides=1)
    starts = words.starts[:-1]
    lengths = np.diff(words.starts) - 1
    hashes = _mix_bits(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        pending = np.flatnonzero(lengths > offset)
        blocks = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = _mix_bits(hashes[pending] ^ blocks)
    long_idx = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.phrases(long_idx, long_idx + 1)), np.uint64
    )
    return hashes


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` words. Shingles that cross document boundaries are included."""
    n_shingles = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_shingles]
    for offset in range(1, size):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + n_shingles]
    return _mix_bits(combined).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class ShingleFilter:
    """A broadcast bitmap of at most 32 MB. It has no false negatives; its false positive rate rises as it fills."""

    bitmap: Broadcast

    @classmethod
    def of(cls, wanted: DataFrame) -> "ShingleFilter":
        """Build a filter from the ``shingle`` column of ``wanted``."""
        n_bits = min(
            max(
                (_BITS_PER_SHINGLE * wanted.count()).bit_length(), _FEWEST_ADDRESS_BITS
            ),
            _MOST_ADDRESS_BITS,
        )
        bitmap = np.zeros((1 << n_bits) // 64, "<i8")
        cells = (
            wanted.groupBy(
                F.shiftright("shingle", 6).bitwiseAND(len(bitmap) - 1).alias("cell")
            )
            .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits"))
            .toArrow()
        )
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(wanted.sparkSession.sparkContext.broadcast(bitmap))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        bitmap = self.bitmap.value
        return np.flatnonzero(
            ((bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1) == 1
        )
