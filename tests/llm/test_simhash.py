from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from squarebook.llm.components import EDGE_SCHEMA, connected_components
from squarebook.llm.queries import near_duplicate_classes
from squarebook.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicates,
    shard_masks,
)
from squarebook.session import session_settings
from tests.llm.corpus import (
    ascii_lower,
    split_on_whitespace,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    table,
)
from tests.support.compare import assert_same_rows, values


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_components(edges) -> dict[int, int]:
    components: dict[int, set] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def brute_force_close_pairs(fingerprints: list[int], radius: int = 3) -> list[tuple]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= radius
    ]


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def test_fingerprints_match_reference_for_edge_cases_and_ties():
    rows = [
        *make_edge_case_rows(),
        (1, "Two WORDS"),
        (2, "a b c d"),
        (3, " ".join(map(str, range(257)))),
    ]
    expected = [(doc_id, signed(reference_fingerprint(text))) for doc_id, text in rows]
    assert values(compute_fingerprints(make_documents(rows))) == sort_rows(expected)


@pytest.mark.parametrize("shards", [1, 5, 1 << 16, 1 << 20, 1 << 40])
def test_every_three_bit_difference_is_excluded_by_a_shard_mask(shards):
    masks = shard_masks(shards, 3)
    differences = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )


@pytest.mark.parametrize(
    "radius, shard_size, tile_size", [(3, 8192, 1024), (3, 40, 8), (5, 100, 16)]
)
def test_tiled_search_matches_brute_force_components(radius, shard_size, tile_size):
    rng = Random(radius)
    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(30))]
    while len(fingerprints) < 500:
        mutated = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 7))
        )
        fingerprints += [mutated] * (mutated not in fingerprints)
    fingerprints_df = table(
        "node long, fingerprint long", enumerate(map(signed, fingerprints))
    )
    edges = values(
        build_similarity_edges(fingerprints_df, radius, shard_size, tile_size)
    )
    assert reference_components(edges) == reference_components(
        brute_force_close_pairs(fingerprints, radius)
    )


def test_connected_components_merges_long_chains_and_large_stars_across_partitions(
    spark,
):
    chain = Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *pairwise(range(200, 300)),
        *((999, leaf) for leaf in range(400, 900)),
        (1000, 1000),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert values(connected_components(table(EDGE_SCHEMA, edges))) == sorted(
            reference_components(edges).items()
        )


def test_clusters_and_deduplicates_edge_case_rows(either_size):
    docs_df = make_documents(make_edge_case_rows())
    assignments = values(find_near_duplicates(docs_df), "doc_id", "component_id")
    assert [pair for pair in assignments if pair[0] != pair[1]] == [
        (1001, 1000),
        (1002, 1000),
    ]
    assert len(assignments) == len(make_edge_case_rows())
    assert_same_rows(
        drop_near_duplicates(docs_df),
        make_documents(
            {row for row in make_edge_case_rows() if row[0] not in (1001, 1002)}
        ),
    )


def test_sample_clusters_match_brute_force(spark, sample, sample_documents):
    fingerprints = [reference_fingerprint(row["text"]) for row in sample_documents]
    ids = [row["doc_id"] for row in sample_documents]
    roots = reference_components(brute_force_close_pairs(fingerprints))
    expected = [
        (ids[i], f"{fingerprint:016x}", ids[roots.get(i, i)])
        for i, fingerprint in enumerate(fingerprints)
    ]
    assert roots and values(near_duplicate_classes(spark, sample)) == expected
