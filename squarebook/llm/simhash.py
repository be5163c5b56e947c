"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

A tile holds distinct fingerprints with the same population count (popcount). Hamming distances between two tiles are
computed with XOR and popcount. Tile pairs whose popcounts differ by more than the radius cannot match and are skipped.

To keep the cost per document stable as the corpus grows, tiles are built per shard. Fingerprints are sharded several
times with different bit masks, so that any two within the radius share a shard under at least one mask.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squarebook.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from squarebook.llm.frames import (
    broadcast_if_small,
    doc_id,
    drop_by_key,
    small_arrow_batches,
    text_bytes,
)
from squarebook.llm.words import (
    LOWER_SPLIT_ON_WHITESPACE,
    Words,
    concat_ranges,
    text_chunks,
)
from squarebook.tuning import checkpoint_reliably, repartition_without_coalescing

_SEED = 42
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_UINT8_MAX = 255


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    shard_size: int = 8192,
    tile_size: int = 1024,
) -> DataFrame:
    """Return one (doc_id, fingerprint, component_id) row for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest id in the
    connected component. Null and blank texts have fingerprint 0 and are matched like any other. A row with a null id
    adds no edges and has a null component. An id that is the smallest for several fingerprints merges their components.
    ``shard_size`` and ``tile_size`` only affect performance.
    """
    with small_arrow_batches(docs.sparkSession):
        fingerprints = checkpoint_reliably(compute_fingerprints(docs, shingle_words))
    has_id = F.col("doc_id").isNotNull()
    nodes = checkpoint_reliably(
        fingerprints.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        build_similarity_edges(nodes, radius, shard_size, tile_size)
    )
    return fingerprints.join(
        nodes.join(components, "node", "left"), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.when(has_id, F.coalesce("parent", "node")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the smallest id in each component and deduplicate its rows. Rows with a null id are all kept."""
    is_representative = F.bool_or(F.col("doc_id") == F.col("component_id")).alias(
        "is_head"
    )
    affected_ids = checkpoint_reliably(
        find_near_duplicates(docs, shingle_words, radius)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(is_representative, (F.count("*") > 1).alias("is_repeated"))
        .filter(~F.col("is_head") | F.col("is_repeated"))
    )
    duplicated_representatives = broadcast_if_small(
        affected_ids.filter("is_head").select("doc_id")
    )
    deduplicated = docs.join(
        duplicated_representatives, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return drop_by_key(docs, doc_id(), affected_ids.select("doc_id")).unionByName(
        deduplicated
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    """
    return docs.select(doc_id(), text_bytes()).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        "doc_id long, fingerprint long",
    )


def build_similarity_edges(
    nodes: DataFrame, radius: int, shard_size: int, tile_size: int
) -> DataFrame:
    """Build edges between (node, fingerprint) rows with the same connectivity as all pairs within ``radius`` bits."""
    masks = shard_masks(nodes.count() / shard_size, radius)
    fingerprint = F.col("fingerprint")
    shard_keys = F.array(
        *(
            F.xxhash64(F.lit(i), fingerprint.bitwiseAND(mask))
            for i, mask in enumerate(masks)
        )
    )
    sharded = nodes.select(
        "*",
        F.explode(shard_keys).alias("shard"),
        F.bit_count(fingerprint).alias("population"),
    )

    keys = ["shard", "population"]
    oversized = (
        sharded.groupBy(keys)
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    tiles = checkpoint_reliably(
        sharded.join(checkpoint_reliably(oversized), keys, "left")
        .groupBy(
            *keys,
            F.pmod(F.xxhash64(fingerprint), F.coalesce("tiles", F.lit(1))).alias(
                "tile"
            ),
        )
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
    )

    popcounts = F.explode(F.sequence("population", F.col("population") + radius))
    tile_key = F.struct("population", "tile")
    probes = tiles.select(
        "shard",
        tile_key.alias("from"),
        F.col("members").alias("others"),
        popcounts.alias("population"),
    )
    tile_pairs = repartition_without_coalescing(
        tiles.join(probes, keys).filter(F.col("from") <= tile_key),
        *keys,
        "tile",
        "from",
    )
    return tile_pairs.select("members", "others").mapInArrow(
        partial(_compare_fingerprints, radius=radius), EDGE_SCHEMA
    )


def shard_masks(n_shards: float, radius: int) -> list[int]:
    """Return bit masks that each yield about ``n_shards`` shards, such that some mask excludes any ``radius`` bits.

    The 64 bits are split into blocks. At most ``radius`` blocks can differ, so one mask for each combination of the
    remaining blocks is sufficient.
    """
    n_bits = math.ceil(math.log2(max(n_shards, 1)))
    if n_bits == 0 or radius >= 64:
        return [0]
    n_key_blocks = next(
        (n for n in (1, 2) if n * (64 // (radius + n)) >= n_bits), min(3, 64 - radius)
    )
    block_bits = 64 // (radius + n_key_blocks)
    block_mask = (1 << min(block_bits, math.ceil(n_bits / n_key_blocks))) - 1
    block_combinations = combinations(range(radius + n_key_blocks), n_key_blocks)
    masks = [
        sum(block_mask << block * block_bits for block in blocks)
        for blocks in block_combinations
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = Words(chunk["text"], LOWER_SPLIT_ON_WHITESPACE)
        lengths = np.clip(words.counts, 1, shingle_words)
        counts = words.counts - lengths + 1
        starts = concat_ranges(words.first[:-1], counts)
        shingles = words.phrases(starts, starts + np.repeat(lengths, counts))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "fingerprint": _majority_bits(hashes, counts)}
        )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each consecutive group of ``counts`` hashes, return the bits set in more than half of them.

    Each addition updates eight one-byte counters at once, over segments short enough that no counter overflows.
    """
    n_segments = -(-counts // _UINT8_MAX)
    group_ids = np.repeat(np.arange(len(counts)), n_segments)
    starts = (np.cumsum(counts) - counts)[group_ids] + _UINT8_MAX * concat_ranges(
        np.zeros_like(counts), n_segments
    )
    sums = [
        np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LSB_MASK, starts)
        for bit in range(8)
    ]
    votes = np.zeros((len(counts), 64), np.int64)
    np.add.at(
        votes,
        group_ids,
        np.stack(
            [total.view(np.uint8) for total in sums], axis=1, dtype=np.int64
        ).reshape(-1, 64),
    )
    return (
        np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["members"], batch["others"]):
            left_nodes, left_fingerprints = (
                field.to_numpy() for field in left_tile.values.flatten()
            )
            right_nodes, right_fingerprints = (
                field.to_numpy() for field in right_tile.values.flatten()
            )
            distances = np.bitwise_count(
                left_fingerprints.view(np.uint64)[:, None]
                ^ right_fingerprints.view(np.uint64)
            )
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(right_nodes)
            )
            if (
                len(rows)
                and (
                    edges := build_star_edges(left_nodes[rows], right_nodes[columns])
                ).num_rows
            ):
                yield edges
