"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): a compact array of integers with random access.

Each value is split into bit chunks, least significant first. Level ``k`` stores the ``k``-th chunk of the values large
enough to have one. A bitmap marks which of them continue, and the rank of a value's bit is its index in the next level.

Layout, little-endian: the number of levels (u64); each level's chunk width and length (u64 each); then, level by
level, the chunks, the bitmap, and the rank directory (u64 per 512 bits). The last level has only chunks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LANES = 32
_VALUES_PER_STEP = _LANES << 13
_RANK_BITS = 512
_CONTINUATION_COST = 1 + 64 / _RANK_BITS


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ``values`` using the chunk widths that minimise the encoded size."""
    widths = choose_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        for start in range(0, len(values), _VALUES_PER_STEP):
            sections.append(
                _pack(
                    values[start : start + _VALUES_PER_STEP]
                    & np.uint32((1 << width) - 1),
                    width,
                )
            )
        if level < len(widths):
            has_next = values >= 1 << width
            bitmap = _pad_to_length(
                np.packbits(has_next, bitorder="little"),
                _count_rank_blocks(len(values)) * _RANK_BITS // 8,
            )
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _RANK_BITS // 64)
                .sum(axis=1, dtype="<u8")
            )
            sections += [bitmap.tobytes(), (np.cumsum(popcounts) - popcounts).tobytes()]
            values = values[has_next]
            values >>= width
    return b"".join([np.array(header, "<u8").tobytes(), *sections])


def choose_chunk_widths(values: np.ndarray) -> list[int]:
    """Choose each level's chunk width by dynamic programming over the distribution of bit lengths."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                count * (high - low + _CONTINUATION_COST * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    length: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class DacArray:
    """Reader for an encoded array at ``offset``. Each access fetches only the bytes it needs via ``read(size, offset)``."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read = read
        self._levels = []
        num_levels = self._number(8, offset)
        level_headers = (
            np.frombuffer(read(16 * num_levels, offset + 8), "<u8")
            .reshape(-1, 2)
            .tolist()
        )
        offset += 8 + 16 * num_levels
        for width, length in level_headers:
            bitmap_offset = offset + -(-length // _LANES) * width * 4
            ranks_offset = bitmap_offset + _count_rank_blocks(length) * _RANK_BITS // 8
            self._levels.append(
                _Level(width, length, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + _count_rank_blocks(length) * 8

    def __len__(self) -> int:
        return self._levels[0].length

    def __getitem__(self, index: int) -> int:
        """Decode the value at ``index``, reading one chunk, one continuation bit and one rank per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        index, value, shift = int(index), 0, 0
        for level in self._levels:
            value |= (
                self._bits(level.chunks_at, index * level.width, level.width) << shift
            )
            if level is self._levels[-1] or not self._bits(level.bitmap_at, index, 1):
                break
            index = self._rank(level, index)
            shift = shift + level.width
        return value

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError((start, stop))
        return self._decode(0, int(start), int(stop))

    def _decode(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.zeros(0, "<u4")
        level, (group, start_lane) = self._levels[depth], divmod(start, _LANES)
        packed = self._read(
            (-(-stop // _LANES) - group) * level.width * 4,
            level.chunks_at + group * level.width * 4,
        )
        values = _unpack(packed, level.width)[start_lane : start_lane + stop - start]
        if level is not self._levels[-1]:
            bitmap = np.frombuffer(
                self._read(-(-stop // 8) - start // 8, level.bitmap_at + start // 8),
                np.uint8,
            )
            continuing = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little").view(bool)[start % 8 :][
                    : len(values)
                ]
            )
            rank = self._rank(level, start)
            values[continuing] |= self._decode(
                depth + 1, rank, rank + len(continuing)
            ) << np.uint32(level.width)
        return values

    def _rank(self, level: _Level, index: int) -> int:
        """Count the values before ``index`` that continue on the next level."""
        block, bit_offset = divmod(index, _RANK_BITS)
        rank_in_block = self._bits(
            level.bitmap_at, block * _RANK_BITS, bit_offset
        ).bit_count()
        return self._number(8, level.ranks_at + 8 * block) + rank_in_block

    def _bits(self, offset: int, start_bit: int, count: int) -> int:
        start_byte, shift = divmod(start_bit, 8)
        return (
            self._number(-(-(shift + count) // 8), offset + start_byte) >> shift
        ) & ((1 << count) - 1)

    def _number(self, size: int, offset: int) -> int:
        return int.from_bytes(self._read(size, offset), "little")


def _count_rank_blocks(length: int) -> int:
    return -(-length // _RANK_BITS)


def _pad_to_length(values: np.ndarray, length: int) -> np.ndarray:
    return np.pad(values, (0, length - len(values)))


def _pack(values: np.ndarray, width: int) -> bytes:
    """Bit-pack ``values`` at ``width`` bits each. Every 32 values fill ``width`` 32-bit words."""
    lanes = np.ascontiguousarray(
        _pad_to_length(values, -(-len(values) // _LANES) * _LANES).reshape(-1, _LANES).T
    )
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, 32)
        words[word] |= lane << shift
        if shift + width > 32:
            words[word + 1] |= lane >> (32 - shift)
    return np.ascontiguousarray(words.T).tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    words = np.ascontiguousarray(np.frombuffer(packed, "<u4").reshape(-1, width).T)
    lanes = np.empty((_LANES, words.shape[1]), "<u4")
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, 32)
        np.right_shift(words[word], shift, out=lane)
        if shift + width > 32:
            lane |= words[word + 1] << (32 - shift)
        lane &= (1 << width) - 1
    return lanes.T.ravel()
