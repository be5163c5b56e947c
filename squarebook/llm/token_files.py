"""Store a tokenized corpus in files of directly addressable codes (DAC), with random access to any token.

A corpus directory contains the data files under ``tokens`` and two Parquet tables: ``settings`` and ``manifest``. The
manifest is written last and lists the committed files with their global token offsets. Every task attempt writes to
unique file names, so failed or retried attempts cannot corrupt the output.

File layout (little-endian): the magic bytes ``SQDAC001``, the document count (i64), document ids (i64), a null flag per
id (u8), document token offsets plus the end offset (i64), and the encoded tokens.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.llm.dac import DacArray, encode
from squarebook.llm.frames import (
    corpus_bytes,
    doc_id,
    small_arrow_batches,
    get_task_count,
    text_bytes,
    with_prefix_sums,
)
from squarebook.llm.tokenizing import Encoder
from squarebook.llm.words import counts_to_offsets, text_chunks
from squarebook.tuning import checkpoint_reliably, repartition_without_coalescing

_MAGIC_BYTES = b"SQDAC001"
_HEADER_BYTES = 16
_TEXT_BYTES_PER_TASK = 64 << 20
_TEXT_BYTES_PER_STEP = 1 << 19
_TOKENS_PER_READ = 1 << 17


class TokenFile:
    """Token file reader: ``tokens[i]`` is the ``i``-th token and ``document(k)`` the ``k``-th document's token ids."""

    def __init__(self, source: pa.NativeFile) -> None:
        header = source.read_at(_HEADER_BYTES, 0)
        if not header.startswith(_MAGIC_BYTES):
            raise ValueError("not a token file")
        n_docs = int.from_bytes(header[len(_MAGIC_BYTES) :], "little")
        index = source.read_at(17 * n_docs + 8, _HEADER_BYTES)
        self.doc_ids = pa.array(
            np.frombuffer(index, "<i8", n_docs),
            mask=np.frombuffer(index, bool, n_docs, 8 * n_docs),
        )
        self.offsets = np.frombuffer(index[9 * n_docs :], "<i8")
        self.tokens = DacArray(source.read_at, _HEADER_BYTES + len(index))

    def document(self, doc_idx: int) -> np.ndarray:
        """Return one document's token ids, including its end-of-document token."""
        return self.tokens.between(self.offsets[doc_idx], self.offsets[doc_idx + 1])


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 1 << 22,
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write the ids to a new ``folder`` in ``doc_id`` order.

    Null text is treated as empty. Duplicate rows are all written; different texts with the same id are ordered by text
    hash, and null ids sort last. Documents are never split across files, and every file except a task's last holds at
    least ``tokens_per_file`` tokens.
    """
    spark = docs.sparkSession
    tokenizer_path = Path(tokenizer_file)
    definition = spark.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )
    settings = [
        F.lit(tokenizer_path.name).alias("tokenizer"),
        F.lit(end_id).alias("end_id"),
    ]
    spark.range(1, numPartitions=1).select(settings).write.parquet(f"{folder}/settings")

    n_splits = max(
        spark.sparkContext.defaultParallelism,
        -(-corpus_bytes(docs) // _TEXT_BYTES_PER_TASK),
    )
    n_tasks = get_task_count(spark, n_splits)
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    ordered = (
        docs.select(doc_id(), text_bytes())
        .repartitionByRange(n_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_files,
        uri=_resolve_token_folder(spark, folder),
        definition=definition,
        end_id=end_id,
        full=tokens_per_file,
    )
    with small_arrow_batches(spark):
        files = checkpoint_reliably(
            ordered.mapInArrow(write_partition, "file string, n_tokens long")
        )
    with_prefix_sums(
        files, [F.col("file")], {"start": F.col("n_tokens")}
    ).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one (doc_id, start, ids) row per document: its global token offset and token ids as little-endian u32."""
    manifest = repartition_without_coalescing(
        spark.read.parquet(f"{folder}/manifest"), "file"
    )
    read_partition = partial(_read_files, uri=_resolve_token_folder(spark, folder))
    return manifest.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def _resolve_token_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the token directory, on the file system Spark uses for ``folder``."""
    settings_file = spark.read.parquet(f"{folder}/settings").inputFiles()[0]
    return f"{settings_file.rsplit('/', 2)[0]}/tokens"


def _write_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    definition: Broadcast,
    end_id: int,
    full: int,
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    for file_idx, chunks in enumerate(
        _encode_file_batches(batches, Encoder(definition.value), end_id, full)
    ):
        name = (
            f"{TaskContext.get().partitionId():09}-{file_idx:06}-{uuid.uuid4().hex}.dac"
        )
        doc_ids, counts, token_ids = zip(*chunks)
        doc_ids = pa.concat_arrays(doc_ids)
        offsets = counts_to_offsets(np.concatenate(counts))
        with fs.open_output_stream(f"{folder}/{name}") as file:
            file.write(_MAGIC_BYTES + len(doc_ids).to_bytes(8, "little"))
            for section in (doc_ids.fill_null(0), doc_ids.is_null(), offsets):
                file.write(np.asarray(section).tobytes())
            file.write(encode(np.concatenate(token_ids)))
        yield pa.record_batch({"file": [name], "n_tokens": offsets[-1:]})


def _encode_file_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, full: int
) -> Iterator[list[tuple]]:
    """Yield a list of (document ids, token counts, token ids) chunks for each output file."""
    buffer, n_tokens = [], 0
    for chunk in text_chunks(batches, min(full, _TEXT_BYTES_PER_STEP)):
        token_ids, offsets = encoder.encode(chunk["text"])
        buffer.append(
            (
                chunk["doc_id"],
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], end_id),
            )
        )
        n_tokens += len(token_ids) + chunk.num_rows
        if n_tokens >= full:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{entry['file']}") as source:
            file = TokenFile(source)
            _, first_docs, counts = np.unique(
                file.offsets[:-1] // _TOKENS_PER_READ,
                return_index=True,
                return_counts=True,
            )
            for first_doc, count in zip(first_docs.tolist(), counts.tolist()):
                offsets = file.offsets[first_doc : first_doc + count + 1]
                tokens = file.tokens.between(offsets[0], offsets[-1])
                buffers = [
                    None,
                    pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
                    pa.py_buffer(tokens),
                ]
                ids = pa.Array.from_buffers(pa.binary(), count, buffers)
                starts = entry["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids.slice(first_doc, count),
                        "start": starts,
                        "ids": ids,
                    }
                )
