from collections import Counter
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from squarebook.llm.mixing import (
    mix,
    compute_repetition_rates,
    with_round_robin_weights,
    word_count,
)
from squarebook.llm.queries import compute_mixing_rates, source_mix
from squarebook.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    make_documents,
    make_edge_case_rows,
    table,
)
from tests.support.compare import assert_same_rows, values


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and weights[name] * budget_per_weight > 3 * size
        }
        if not newly_capped:
            return {name: weights[name] * budget_per_weight for name in sizes} | capped
        capped |= newly_capped


def test_targets_match_iterative_redistribution_reference(spark):
    rng = Random(0)
    names = [None, "", "Z", "é", "\uffff", "🙂", *(f"s{i}" for i in range(200))]
    sizes = {name: int(rng.lognormvariate(3, 3)) for name in names}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weighted = with_round_robin_weights(
            table("source string, source_size long", sizes.items()), (5, 2, 1)
        )
        assert dict(
            values(compute_repetition_rates(weighted), "source", "target")
        ) == pytest.approx(reference_targets(sizes))


def test_oversized_budget_caps_every_weighted_source():
    sources = table(
        "source string, source_size long, weight double",
        [("a", 10, 1), ("b", 0, 1), ("c", 5, None)],
    )
    assert values(compute_repetition_rates(sources, budget=1000), "source", "rate") == [
        ("a", 3),
        ("b", 0),
        ("c", 0),
    ]


def test_copy_count_is_floor_or_ceiling_of_rate(either_size):
    docs = make_documents(
        [
            (doc_id, "w", None, ["hot", None, "unrated"][doc_id % 3])
            for doc_id in range(6000)
        ]
    )
    rates = table("source string, rate double", [("hot", 0.25), (None, 2.5)])
    mixed_ids = values(mix(docs, rates), "doc_id")
    copy_counts = Counter(mixed_ids)
    assert [
        {copy_counts[doc_id] for doc_id in range(source_index, 6000, 3)}
        for source_index in range(3)
    ] == [{0, 1}, {2, 3}, {0}]
    assert Counter(doc_id % 3 for doc_id in mixed_ids) == pytest.approx(
        {0: 500, 1: 5000}, abs=70
    )
    assert (
        values(mix(docs.repartition(7), rates), "doc_id")
        == mixed_ids
        != values(mix(docs, rates, seed=1), "doc_id")
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_single_source_is_returned_unchanged(rows):
    docs = make_documents(rows)
    assert_same_rows(
        mix(docs, compute_mixing_rates(docs, word_count(F.col("text")))), docs
    )


def test_word_count_splits_only_on_ascii_whitespace():
    word_counts = make_documents(enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", word_count(F.col("text")).alias("size")
    )
    assert values(word_counts) == [
        (doc_id, len(split_on_whitespace(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_sample_mix_matches_source_targets(spark, sample, sample_documents):
    sizes = Counter()
    for row in sample_documents:
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
    rows = source_mix(spark, sample).collect()
    assert len(rows) == len(sample_documents) and all(
        row.taken <= 3 * row.size for row in rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            < 2 * sum(row.size**2 for row in source_rows) ** 0.5
        )
