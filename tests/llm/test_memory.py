"""Peak memory per task must stay low because later steps reuse the Python worker. All texts are synthetic."""

import os
import tracemalloc
from collections.abc import Callable, Iterator
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from squarebook.llm.dac import DacArray, encode
from squarebook.llm.decontamination import drop_contaminated
from squarebook.llm.queries import TOKENIZER_FILE
from squarebook.llm.simhash import drop_near_duplicates
from squarebook.llm.tokenizing import Encoder
from squarebook.llm.toxicity import drop_toxic
from tests.llm.corpus import make_documents, make_edge_case_rows, random_words, table
from tests.support.compare import assert_same_rows, values


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def with_batch_size_limit(func: Callable) -> Callable:
    def check_batch_size(batch):
        if batch.nbytes > 3 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(map(check_batch_size, batches))

    return wrapper


def drop_leaks(docs):
    return drop_contaminated(
        docs, table("item_id long, text string", [(1, "stupid idiot")])
    )


@pytest.mark.parametrize(
    "drop, kept", [(drop_toxic, 100), (drop_near_duplicates, 101), (drop_leaks, 100)]
)
def test_filter_processes_large_partition_in_small_arrow_batches(
    spark, inputs, monkeypatch, drop, kept
):
    rng = Random(0)
    texts = [
        *(" ".join(random_words(rng, 10_000)) for _ in range(100)),
        "stupid idiot",
        "stupid idiot",
    ]
    make_documents(enumerate(texts)).coalesce(1).write.parquet(inputs)
    docs = spark.read.parquet(inputs)
    map_in_arrow = type(docs).mapInArrow
    arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, with_batch_size_limit(func), schema),
    )
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(
            with_batch_size_limit(func), return_type
        ),
    )
    assert values(drop(docs), "doc_id") == list(range(kept))


def test_drops_only_toxic_rows_when_ids_are_duplicated_or_null(either_size):
    toxic_rows = [(None, "idiot"), (998, "m0r0n"), (999, "idiot"), (999, "idiot")]
    assert_same_rows(
        drop_toxic(make_documents([*make_edge_case_rows(), *toxic_rows])),
        make_documents(make_edge_case_rows()),
    )


def test_dac_encoding_peak_memory_is_under_twice_input_size():
    numbers = np.minimum(np.random.default_rng(0).zipf(1.1, 3_000_001), 50_000).astype(
        np.uint32
    )
    tracemalloc.start()
    try:
        encoded = encode(numbers)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * numbers.nbytes
    assert np.array_equal(
        DacArray(pa.BufferReader(encoded).read_at).between(0, len(numbers)), numbers
    )


def test_lines_without_spaces_are_tokenized_in_small_chunks(definition, monkeypatch):
    text = "".join(f"\n{'語' * 500}{number}" for number in range(300))
    encode_chunk, chunk_lengths = Encoder._ids, []
    monkeypatch.setattr(
        Encoder,
        "_ids",
        lambda encoder, chunk: chunk_lengths.append(len(chunk))
        or encode_chunk(encoder, chunk),
    )
    token_ids, _ = Encoder(definition).encode(pa.array([text.encode()]))
    assert (
        token_ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )
    assert max(chunk_lengths) < 10_000


def test_repeated_encoder_creation_does_not_leak_memory(definition):
    texts = pa.array([" ".join(map(str, range(10**9, 10**9 + 12_000))).encode()])
    rss_samples = []
    for _ in range(16):
        Encoder(definition).encode(texts)
        rss_samples.append(
            int(Path("/proc/self/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
        )
    assert min(rss_samples[-3:]) - max(rss_samples[:4]) < 12 << 20
