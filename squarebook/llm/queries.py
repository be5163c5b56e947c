"""Queries that run each corpus operator on a data directory, with the signature ``(spark, data_dir) -> DataFrame``.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables as ``<name>.parquet``.
"""

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.llm import mixing
from squarebook.llm.decontamination import find_contamination
from squarebook.llm.language import identify_languages, train_language_model
from squarebook.llm.licenses import BASE_PHRASES, NOTICES, scan_licenses
from squarebook.llm.neighbours import build_index, find_nearest_neighbours
from squarebook.llm.simhash import find_near_duplicates
from squarebook.llm.substrings import remove_repeated_passages
from squarebook.llm.token_files import read_tokens, write_tokens
from squarebook.llm.toxicity import THRESHOLD, Lexicon, learn_lexicon, score_toxicity
from squarebook.session import new_run_folder
from squarebook.tuning import checkpoint_reliably, ensure_min_partitions

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def learn_lexicon_on_train_split(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn the toxicity lexicon from 75% of the labels, holding out the rest for evaluation."""
    return learn_lexicon(docs, labels.filter(~_in_fold(2, of=4)))


def compute_mixing_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute per-source sampling rates for a same-size corpus, using round-robin weights and at most three epochs."""
    return mixing.compute_repetition_rates(
        mixing.with_round_robin_weights(mixing.source_sizes(docs, size), SOURCE_WEIGHTS)
    )


def round_trip_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files and read back each document's offset, token count and checksum."""
    corpus_dir = out_dir or new_run_folder(docs.sparkSession)
    write_tokens(
        docs,
        corpus_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    return read_tokens(docs.sparkSession, corpus_dir).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(
        docs, learn_lexicon_on_train_split(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% of documents that are not held out."""
    is_held_out = _in_fold(0, of=5)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the number of words sampled from it."""
    size = mixing.word_count(F.col("text")).alias("size")
    doc_sizes = checkpoint_reliably(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    rates = compute_mixing_rates(doc_sizes, F.col("size"))
    sampled_sizes = (
        mixing.mix(doc_sizes, rates).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    )
    return (
        mixing.with_source_columns(doc_sizes, rates, "source_size", "target")
        .join(sampled_sizes, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and first and last positions of base phrase matches."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    notices = F.col("notices")
    base_notices = F.filter(notices, lambda notice: notice.template < len(BASE_PHRASES))
    return scan_licenses(
        read_documents(spark, data_dir), BASE_PHRASES + NOTICES
    ).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices.start).alias("first_word"),
        F.array_max(base_notices.start).alias("last_word"),
        join_labels(base_notices).alias("base_labels"),
        join_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices.score), F.lit(0.0)).alias("score"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files and return a per-document summary of the stored tokens."""
    return round_trip_tokens(read_table(spark, data_dir, "documents"), out_dir)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with the count and digest of the matching items."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows shared with an earlier document, and hash the remaining text."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.stop - span.start,
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def sql_for(query: Callable[..., DataFrame]) -> str:
    """Return the equivalent DuckDB SQL for ``benchmark_overlap`` or ``repeated_passages``."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
