"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, mix sources, and write token files.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones. Empty input produces empty output. Null and empty texts are neither
toxic nor contaminated; they are deduplicated to a single document, which is encoded as just the end token id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.llm.decontamination import drop_contaminated
from squarebook.llm.mixing import mix, word_count
from squarebook.llm.queries import (
    compute_mixing_rates,
    read_documents,
    read_table,
    round_trip_tokens,
    learn_lexicon_on_train_split,
)
from squarebook.llm.simhash import drop_near_duplicates
from squarebook.llm.toxicity import drop_toxic
from squarebook.session import new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon trained on the labels in ``data_dir``."""
    return drop_toxic(
        docs, learn_lexicon_on_train_split(docs, read_table(spark, data_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram, or an entire shorter item, from the benchmark in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Upsampled copies keep their id."""
    return mix(docs, compute_mixing_rates(docs, word_count(F.col("text"))))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write every row to token files in shared storage, and return its location, length and checksum."""
    return round_trip_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output to shared storage."""
    run_dir = new_run_folder(spark)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
