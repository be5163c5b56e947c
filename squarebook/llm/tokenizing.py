"""Batch text encoding with a ``tokenizers`` tokenizer, caching the token ids of each distinct word."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from squarebook.llm.words import counts_to_offsets

_BLANKS, _STOPS = " \n", ".,"
_CHARACTERS_PER_CALL = 4096
_MAX_CACHE_ENTRIES = 700_000
_MAX_CACHED_PIECE_LENGTH = 48

_IS_ALPHANUMERIC = np.array([byte < 128 and chr(byte).isalnum() for byte in range(256)])


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split there and the token ids of
    each piece are cached, which is several times faster. Other tokenizers encode each text without splitting.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, models.BPE):
            # Disable the BPE word cache: it outlives the model, so a reused worker would leak megabytes per task.
            self._tokenizer.model._resize_cache(0)
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_at_word_boundaries(self._tokenizer)
            else None
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts``, and each text's start offset followed by the end offset."""
        data = b"".join(texts.to_pylist())
        text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_boundary[2:-1] = _word_boundary_mask(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._look_up(unique_pieces), pa.large_binary()).take(
            pieces.indices
        )
        offsets = counts_to_offsets(pc.binary_length(encoded).to_numpy() // 4)
        return (
            np.frombuffer(encoded.buffers()[2], "<u4", offsets[-1]),
            offsets[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct piece as little-endian uint32 bytes, encoding any cache misses."""
        if len(self._known) > _MAX_CACHE_ENTRIES:
            self._known.clear()
        encoded = list(map(self._known.get, pieces))
        uncached_words = []
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            text = pieces[index].decode(errors="replace")
            if (
                self._token_bytes is not None
                and text[0] in _BLANKS
                and not text[-1].isspace()
            ):
                uncached_words.append((index, text))
            else:
                encoded[index] = self._remember(
                    pieces[index], self._ids(text).tobytes()
                )
        for batch in _batch_words(uncached_words):
            indices, texts = zip(*batch)
            for index, ids in zip(indices, self._encode_together(texts)):
                encoded[index] = self._remember(pieces[index], ids)
        return encoded

    def _encode_together(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode ``words`` in one call for speed. With leading whitespace, concatenation does not change their ids."""
        ids = self._ids("".join(words))
        word_offsets = counts_to_offsets([len(word.encode()) for word in words])
        bounds = 4 * np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), word_offsets
        )
        packed = ids.tobytes()
        return [packed[start:stop] for start, stop in pairwise(bounds.tolist())]

    def _remember(self, piece: bytes, ids: bytes) -> bytes:
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._known[piece] = ids
        return ids

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


def _batch_words(words: list[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Batch (index, word) pairs by character count, since in scripts without spaces a word can be an entire line.

    The tokenizer uses hundreds of bytes of memory per input character in a single call.
    """
    batch, char_count = [], 0
    for word in words:
        batch.append(word)
        char_count += len(word[1])
        if char_count >= _CHARACTERS_PER_CALL:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            re.search(f"[{_BLANKS}{_STOPS}]", token.content) for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in ``data[2:]`` before which the byte-level pre-tokenizer is guaranteed to split.

    These are a space or newline after a visible character, and a period or comma after a letter or digit.
    """
    current = data[2:]
    previous = data[1:-1]
    lead = data[:-2]
    is_space, is_punct = (
        np.logical_or.reduce([current == ord(char) for char in chars])
        for chars in (_BLANKS, _STOPS)
    )
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF) & (previous >= 0x80)
    )
    is_punct[is_punct] = _IS_ALPHANUMERIC[previous[is_punct]]
    return (is_space & after_visible) | is_punct
