"""Language identification using a byte-level CNN over sliding windows of text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squarebook.llm.byte_cnn import PADDING, ByteCnn, train
from squarebook.llm.frames import broadcast_if_small, doc_id, text_bytes
from squarebook.llm.words import (
    LOWER_SPLIT_ON_WHITESPACE,
    counts_to_offsets,
    concat_ranges,
    text_chunks,
)

UNDETERMINED = "und"

_IS_LETTER_BYTE = np.array(
    [byte != PADDING and (byte > 127 or chr(byte).isalpha()) for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier of ``window``-byte windows into ``languages``. ``network`` is None if there was no training data."""

    languages: Sequence[str]
    window: int
    network: ByteCnn | None


def train_language_model(
    docs: DataFrame,
    sample_windows: int = 40_000,
    window: int = 128,
    kernel_sizes: Sequence[int] = (2, 3, 4),
    n_filters: int = 16,
    steps: int = 500,
) -> LanguageModel:
    """Train on at most ``sample_windows`` windows from documents with a ``lang`` label and at least one letter.

    Windows are hash-sampled from any position in the texts, roughly balanced across languages, and deduplicated, so the
    model is deterministic regardless of partitioning. Increase ``n_filters`` when there are many languages.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = broadcast_if_small(
        labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    )
    windows_per_row = sample_windows / max(lang_counts.count(), 1) / F.col("rows")
    uniform = F.pmod("seed", 1 << 53) / (1 << 53)
    n_samples = F.least(
        F.floor(windows_per_row + uniform), F.ceil(F.octet_length("text") / window * 2)
    )
    sample_hashes = F.transform(
        F.sequence(F.lit(1), n_samples), lambda i: F.xxhash64("seed", i)
    )
    excerpts = (
        labelled.withColumn("seed", F.xxhash64("text"))
        .join(lang_counts, "lang")
        .filter((n_samples > 0) & _has_letter())
        .select("lang", text_bytes(), sample_hashes.alias("drawn"))
        .mapInArrow(
            partial(_extract_sampled_windows, window=window),
            "lang string, excerpt binary, drawn long",
        )
    )
    sample = (
        excerpts.distinct().orderBy("drawn", "lang").limit(sample_windows).toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), window, None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    padded = b"".join(
        text.ljust(window, bytes([PADDING])) for text in sample["excerpt"].to_pylist()
    )
    windows = np.frombuffer(
        padded.translate(LOWER_SPLIT_ON_WHITESPACE), np.uint8
    ).reshape(-1, window)
    return LanguageModel(
        languages.tolist(),
        window,
        train(windows, labels, kernel_sizes, n_filters, steps),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs`` from its text alone, returning (doc_id, lang_pred, score).

    The score is the predicted language's mean probability over all windows, weighted by letter count. Ties are broken
    by language name. Null texts, texts without letters, and untrained models yield ``und`` with score 0.
    """
    texts = docs.select(
        doc_id(),
        F.when(_has_letter(), text_bytes()).otherwise(F.lit(b"")).alias("text"),
    )
    if model.network is None:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    return texts.mapInArrow(
        partial(_predict_languages, model=model),
        "doc_id long, lang_pred string, score double",
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_sampled_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract one window per hash in ``drawn``. Spark's built-in substring would copy the full text for each window."""
    for chunk in text_chunks(batches):
        texts, sample_hashes = chunk["text"].to_pylist(), chunk["drawn"].flatten()
        rows = chunk["drawn"].value_parent_indices().to_numpy()
        starts = (
            sample_hashes.to_numpy()
            % np.array([max(len(text) - window + 1, 1) for text in texts])[rows]
        )
        excerpts = pa.array(
            [texts[row][start : start + window] for row, start in zip(rows, starts)],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "lang": chunk["lang"].take(rows),
                "excerpt": excerpts,
                "drawn": sample_hashes,
            }
        )


def _predict_languages(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*model.languages, UNDETERMINED])
    overlap = max(map(len, model.network.kernels)) - 1
    for chunk in text_chunks(batches):
        windows, offsets = _build_sliding_windows(
            chunk["text"].to_pylist(), model.window, overlap
        )
        letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
        weighted_probs = np.add.reduceat(
            model.network.probabilities(windows) * letter_counts, offsets
        )
        total = weighted_probs.sum(axis=1)
        predictions = np.where(
            total > 0, weighted_probs.argmax(axis=1), len(model.languages)
        )
        scores = weighted_probs.max(axis=1) / np.where(total > 0, total, 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": scores,
            }
        )


def _build_sliding_windows(
    texts: list[bytes], length: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping windows and the index of each text's first window. Each text's last window is padded."""
    stride = length - overlap
    counts = np.array([max(1, -(-(len(text) - overlap) // stride)) for text in texts])
    sizes = counts * stride + overlap
    padded = b"".join(
        text.ljust(size, bytes([PADDING])) for text, size in zip(texts, sizes.tolist())
    )
    data = np.frombuffer(padded.translate(LOWER_SPLIT_ON_WHITESPACE), np.uint8)
    starts = np.repeat(counts_to_offsets(sizes)[:-1], counts) + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    return (
        np.lib.stride_tricks.sliding_window_view(data, length)[starts],
        counts_to_offsets(counts)[:-1],
    )
