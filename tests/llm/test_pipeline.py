"""End-to-end tests for the corpus pipeline. The documents, insult and benchmark question are synthetic."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from corpus_pipeline import STAGES, run
from squarebook.llm.queries import benchmark_overlap
from tests.llm.corpus import make_documents, make_edge_case_rows, random_words, table
from tests.support.compare import values

QUESTION = "which river runs through the capital of the smallest kingdom there"


def count_ids_per_stage(spark, rows: list[tuple], data_dir: str) -> list[Counter]:
    """Run the stages in order and return each stage's output row count per ``doc_id``."""
    table("doc_id long, toxic int", []).write.parquet(f"{data_dir}/labels.parquet")
    table("item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    docs = make_documents(rows)
    input_dtypes, stage_counts = docs.dtypes, []
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_counts.append(Counter(values(docs, "doc_id")))
    return stage_counts


def test_each_stage_processes_previous_stage_output(spark, inputs):
    rng = Random(0)
    texts = [" ".join(random_words(rng, 2000)) for _ in range(3)]
    texts += [
        "you stup1d idiot",
        texts[0].upper(),
        texts[1] + " more",
        f"Quiz: {QUESTION}?",
    ]
    rows = [
        *((doc_id, text, "en", "small") for doc_id, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    non_toxic, deduplicated, decontaminated, mixed, encoded = count_ids_per_stage(
        spark, rows, inputs
    )

    assert Counter(row[0] for row in rows) - non_toxic == {3: 1}
    assert non_toxic - deduplicated == dict.fromkeys([4, 5, 999, 1001, 1002], 1)
    assert deduplicated - decontaminated == {6: 1}
    assert [mixed[doc_id] for doc_id in range(3)] == [3, 3, 3] and set(mixed) <= set(
        decontaminated
    )
    assert encoded == mixed


@pytest.mark.parametrize("rows", [[], [(1, "idiot")]])
def test_empty_or_fully_filtered_input_produces_no_output(spark, inputs, rows):
    assert not any(count_ids_per_stage(spark, rows, inputs))


def test_sample_output_is_deduplicated_and_decontaminated(
    spark, sample, sample_documents
):
    starts, doc_ids, lengths = zip(
        *values(run(spark, sample), "start", "doc_id", "n_tokens")
    )
    assert list(starts) == [0, *accumulate(lengths[:-1])] and list(doc_ids) == sorted(
        doc_ids
    )
    assert (
        len({row["text"] for row in sample_documents if row["doc_id"] in doc_ids})
        == len(set(doc_ids))
        > 300
    )
    assert set(doc_ids).isdisjoint(
        values(benchmark_overlap(spark, sample).filter("contaminated"), "doc_id")
    )
