"""Synthetic document builders, and simple tokenizers for the brute-force reference implementations."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "col",
    "score",
    "size",
    "rate",
    "words",
    "n_words",
    "doc_key",
    "fingerprint",
    "component_id",
    "node",
    "start",
    "toxic",
    "rows",
    "draw",
    "known_source",
    "text_hash",
    "marks",
    "part",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00",
    "İK É é\u00a0b\u2003c 🙂",
    "y" * 200_000,
    "z " * 50_000,
]


def table(schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return SparkSession.active().createDataFrame(arrow_table, schema).coalesce(3)


def make_documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples and add all ``CONFLICTING_COLUMNS``."""
    docs = table("doc_id long, text string, lang string, source string", rows)
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, an id with two texts, and null ids."""
    duplicate_row = (first_id - 1, "one row twice")
    shared_id = first_id - 2
    id_cases = [
        duplicate_row,
        duplicate_row,
        (shared_id, "an id with two"),
        (shared_id, "different texts"),
        (None, "no id"),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_cases]


def random_words(rng: Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
