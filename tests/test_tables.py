from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from squarebook.sources.folder import Folder
from squarebook.sources.schemas import BIGINT, schema
from squarebook.sources.tables import KeyedTable, Table
from tests.support.compare import values
from tests.support.rows import create_df
from tests.support.stops import stopping_at

KEY_VALUE_SCHEMA = schema(key=BIGINT, value=BIGINT)


def create_key_value_df(mapping: dict):
    return create_df(
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in mapping.items()],
    )


def test_appends_accumulate_until_table_is_replaced(spark, folder):
    table = Table(spark, folder)
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    before_replace_df = table.read()
    table.replace(spark.range(7, 8))
    table.append(spark.range(9, 10))

    assert values(Table(spark, folder).read()) == [7, 9]
    assert values(before_replace_df) == [0, 1, 2, 3]
    assert values(spark.read.parquet(*table.superseded_paths())) == [0, 1, 2, 3]


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, folder):
    assert Table(spark, folder, KEY_VALUE_SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_append_is_idempotent_per_label(spark, folder):
    table = Table(spark, folder)
    table.append(spark.range(1), "2025-03-01_a")
    assert (
        values(table.append(spark.range(5), "2025-03-01_a"))
        == values(table.read())
        == [0]
    )
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_interrupted_write_preserves_previous_version(spark, folder):
    table = Table(spark, f"{folder}/numbers")
    table.replace(spark.range(1))
    with stopping_at("numbers"):
        table.replace(spark.range(5), "second")
    assert values(table.read()) == [0]

    table.replace(spark.range(2), "second")
    assert values(table.read()) == [0, 1]


def test_write_is_rejected_after_concurrent_commit(spark, folder):
    with pytest.raises(RuntimeError, match="another job"):
        Table(spark, folder).replace(
            spark.range(5), audit=lambda _: Table(spark, folder).append(spark.range(1))
        )
    assert values(Table(spark, folder).read()) == [0]


def test_replace_preserves_unrelated_files(spark, folder):
    unrelated_file = Path(folder, "note.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    for row_count in (1, 2):
        Table(spark, folder).replace(spark.range(row_count))
    assert unrelated_file.read_text() == "keep"


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, folder, either_size
):
    rng, expected = Random(0), {}
    for _ in range(6):
        changes = {
            key: rng.choice([None, rng.randrange(100)])
            for key in rng.sample(range(8), 5)
        }
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }

        table = KeyedTable(spark, folder, ["key"], max_folders=3)
        table.upsert(
            create_key_value_df(changes).withColumn("_note", F.lit("why")),
            delete_if=F.col("value").isNull(),
        )
        assert values(table.read()) == sorted(expected.items())

    lookup_keys_df = spark.range(4).toDF("key")
    assert values(table.read_for(lookup_keys_df)) == sorted(
        (key, value) for key, value in expected.items() if key < 4
    )
    assert len(table.last().live) <= 3


def test_compaction_merges_small_writes_without_rewriting_large_base(
    spark, folder, monkeypatch
):
    table = KeyedTable(spark, folder, ["key"], max_folders=4)
    table.replace(spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    base_folder = table.last().folder
    for batch_id in range(9):
        table.upsert(
            create_key_value_df({batch_id: None, 9: batch_id}),
            f"batch_{batch_id}",
            delete_if=F.col("value").isNull(),
        )
        assert base_folder in table.last().live and len(table.last().live) <= 4
    assert values(table.read().filter("key < 10")) == [(9, 8)]
    assert values(table.read(where=F.col("value").between(0, 7))) == []

    opened_files = []
    original_read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda self, name: opened_files.append(name) or original_read_text(self, name),
    )
    assert Table(spark, folder).find("batch_0").number == 2
    assert len(opened_files) == 2
