"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A passage that meets the containment threshold must
contain one of the window's rarest shingles (its prefix), so only prefix shingles are joined with the corpus. Candidates
are pruned by length and position, then verified against the actual words. The search never shuffles full texts.

Windows shared by several items, such as a common instruction preamble, are deduplicated before the search. Item ids are
joined only to verified hits, as a single array, so document-item pairs are never materialized.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squarebook.llm.frames import (
    broadcast_if_small,
    doc_key,
    drop_by_key,
    small_arrow_batches,
    text_bytes,
)
from squarebook.llm.shingles import ShingleFilter, shingle_hashes, word_hashes
from squarebook.llm.words import LOWER_ALPHANUMERIC, Words, concat_ranges, text_chunks
from squarebook.tuning import checkpoint_reliably

_WINDOW_SHINGLES_SCHEMA = (
    "item_id string, wording binary, size int, offset int, shingle long"
)
_PROBE_SCHEMA = (
    "doc_key struct<doc_id long, text_hash long>, n_words long, "
    "sightings array<struct<shingle long, position long, lead long, context binary>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find benchmark matches, returning (doc_id, n_words, n_hit, hits, item_ids) for each row of ``docs``.

    A window is ``window`` consecutive words of an item (item_id, text), or the whole item if it is shorter. A hit
    (start, stop) is a passage of equal length that matches at least a ``containment`` fraction of the window's shingles
    at the same offsets; the default requires an exact match. ``n_hit`` is the number of words covered by any hit, and
    ``item_ids`` are sorted as strings.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and empty texts have no
    words and never match. Duplicate items count once. Items with a null id produce hits but are omitted from
    ``item_ids``. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    shingles = _build_benchmark_shingles(benchmark, window, shingle)
    word_counts, matches = _find_matches(docs, shingles, window, containment)
    window_items = (
        shingles.filter(F.col("offset") == 0)
        .groupBy("wording")
        .agg(F.collect_list("item_id").alias("items"))
    )
    item_matches = matches.join(
        broadcast_if_small(window_items.withColumn("items", F.sort_array("items"))),
        "wording",
    )
    hits_by_doc = item_matches.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )
    hits = F.coalesce("hits", F.array())
    item_ids = F.coalesce("item_ids", F.array())
    return word_counts.join(hits_by_doc, "doc_key", "left").select(
        "doc_key.doc_id",
        "n_words",
        _count_covered_positions(hits).alias("n_hit"),
        hits.alias("hits"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows of ``docs`` that have no hits, as defined by ``find_contamination``."""
    _, matches = _find_matches(
        docs, _build_benchmark_shingles(benchmark, window, shingle), window, containment
    )
    return drop_by_key(
        docs, doc_key(), checkpoint_reliably(matches.select("doc_key").distinct())
    )


def _build_benchmark_shingles(
    benchmark: DataFrame, window: int, shingle: int
) -> DataFrame:
    """Return the shingles of each benchmark item's distinct windows."""
    if not 0 < shingle <= window:
        raise ValueError("a shingle must fit into a window")
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    shingle_fn = partial(_generate_window_shingles, window=window, shingle=shingle)
    return checkpoint_reliably(
        items.mapInArrow(shingle_fn, _WINDOW_SHINGLES_SCHEMA).distinct()
    )


def _find_matches(
    docs: DataFrame, shingles: DataFrame, window: int, containment: float
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts (doc_key, n_words) and verified matches (doc_key, wording, start, stop)."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be in (0, 1]")
    sizes = [row.size for row in shingles.select("size").distinct().collect()]

    count_fn = partial(_count_shingles, wanted=ShingleFilter.of(shingles), sizes=sizes)
    counts = docs.select(text_bytes()).mapInArrow(count_fn, "shingle long, seen long")
    with small_arrow_batches(docs.sparkSession):
        prefixes = broadcast_if_small(
            _select_prefix_shingles(
                shingles.drop("item_id").distinct(), counts, containment
            )
        )

    probe_fn = partial(
        _probe_prefix_shingles,
        wanted=ShingleFilter.of(prefixes),
        sizes=sizes,
        window=window,
    )
    with small_arrow_batches(docs.sparkSession):
        probed = checkpoint_reliably(
            docs.select(doc_key(), text_bytes()).mapInArrow(probe_fn, _PROBE_SCHEMA)
        )
    candidates = probed.select("doc_key", "n_words", F.inline("sightings")).join(
        prefixes, "shingle"
    )
    return probed.select("doc_key", "n_words"), _verify_candidates(candidates)


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than the allowed mismatches."""
    length = F.size(_split_words("wording"))
    n_shingles = length - F.col("size") + 1
    min_overlap = F.greatest(F.ceil(F.round(n_shingles * containment, 9)), F.lit(1))
    rarest_first = Window.partitionBy("wording").orderBy(
        F.asc_nulls_first("seen"), "shingle", "offset"
    )
    return (
        shingles.join(
            counts.groupBy("shingle").agg(F.sum("seen").alias("seen")),
            "shingle",
            "left",
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= n_shingles - min_overlap + 1)
        .select(
            "shingle",
            "offset",
            "size",
            "wording",
            length.alias("length"),
            min_overlap.alias("needed"),
        )
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates that pass the length and position filters and whose words meet the minimum shingle overlap."""
    length, size = F.col("length"), F.col("size")
    start = F.col("position") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    passage = F.slice(
        _split_words("context"),
        F.greatest(F.col("lead") - F.col("offset"), F.lit(0)).cast("int") + 1,
        length,
    )
    matching_positions = F.filter(
        F.sequence(F.lit(1), length - size + 1),
        lambda i: F.slice("passage", i, size) == F.slice("words", i, size),
    )
    split_once = F.inline_outer(
        F.array(
            F.struct(passage.alias("passage"), _split_words("wording").alias("words"))
        )
    )
    return (
        candidates.filter(in_bounds)
        .select("*", split_once)
        .filter(F.size(matching_positions) >= F.col("needed"))
        .select(
            "doc_key", "wording", start.alias("start"), (start + length).alias("stop")
        )
    )


def _split_words(column: str) -> Column:
    return F.split(F.col(column).cast("string"), " ")


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc.reached, span.stop)
        newly_covered = max_stop - F.greatest(acc.reached, span.start)
        return F.struct(
            (acc.total + newly_covered).alias("total"), max_stop.alias("reached")
        )

    initial = F.expr("named_struct('total', 0L, 'reached', 0L)")
    return F.aggregate(spans, initial, merge_span, lambda acc: acc.total)


def _generate_window_shingles(
    batches: Iterator[pa.RecordBatch], window: int, shingle: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per shingle per window. An item with fewer than ``shingle`` words becomes one shorter shingle."""
    for chunk in text_chunks(batches, 1 << 16):
        words = Words(chunk["text"], LOWER_ALPHANUMERIC)
        hashes = word_hashes(words)
        lengths = np.minimum(words.counts, window)
        for size in range(1, shingle + 1):
            starts = concat_ranges(
                words.first[:-1],
                (words.counts - lengths + 1) * (np.minimum(lengths, shingle) == size),
            )
            item_idx, _ = words.locate(starts)
            window_texts = pa.array(
                words.phrases(starts, starts + lengths[item_idx]), pa.binary()
            )
            counts = lengths[item_idx] - size + 1
            window_idx = np.repeat(np.arange(len(starts)), counts)
            word_idx = concat_ranges(starts, counts)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_idx[window_idx]),
                    "wording": window_texts.take(window_idx),
                    "size": np.full(len(word_idx), size, np.int32),
                    "offset": (word_idx - starts[window_idx]).astype(np.int32),
                    "shingle": shingle_hashes(hashes, size)[word_idx],
                }
            )


def _filter_shingles(
    words: Words, wanted: ShingleFilter, sizes: Sequence[int]
) -> np.ndarray:
    """Return the start word indices and hashes of shingles that pass the filter, as a 2 x N array sorted by index."""
    hashes = word_hashes(words)
    matches = [np.zeros((2, 0), np.int64)]
    for size in sizes:
        shingles = shingle_hashes(hashes, size)
        word_idx = wanted.passing(shingles)
        text_idx, positions = words.locate(word_idx)
        word_idx = word_idx[positions + size <= words.counts[text_idx]]
        matches.append(np.stack([word_idx, shingles[word_idx]]))
    matches = np.hstack(matches)
    return matches[:, np.argsort(matches[0])]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: ShingleFilter, sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        _, shingles = _filter_shingles(
            Words(chunk["text"], LOWER_ALPHANUMERIC), wanted, sizes
        )
        yield pa.record_batch(
            list(np.unique(shingles, return_counts=True)), names=["shingle", "seen"]
        )


def _probe_prefix_shingles(
    batches: Iterator[pa.RecordBatch],
    wanted: ShingleFilter,
    sizes: Sequence[int],
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Emit each text's candidate prefix shingles, with enough surrounding words to verify a full window."""
    for chunk in text_chunks(batches):
        words = Words(chunk["text"], LOWER_ALPHANUMERIC)
        word_idx, shingles = _filter_shingles(words, wanted, sizes)
        text_idx, positions = words.locate(word_idx)
        n_before = np.minimum(positions, window - 1)
        contexts = pa.array(
            words.phrases(
                word_idx - n_before,
                np.minimum(word_idx + window, words.first[text_idx + 1]),
            ),
            pa.binary(),
        )
        matches = pa.record_batch(
            {
                "shingle": shingles,
                "position": positions,
                "lead": n_before,
                "context": contexts,
            }
        )
        matches_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(word_idx, words.first).astype(np.int32),
            matches.to_struct_array(),
        )
        yield pa.record_batch(
            {
                "doc_key": chunk["doc_key"],
                "n_words": words.counts,
                "sightings": matches_by_doc,
            }
        )
