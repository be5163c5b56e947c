"""Joins between a large, possibly skewed table and one that may or may not be small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from squarebook.operators.slices import SLICE_COLUMN, Slices

BROADCAST_BYTES_SETTING = "spark.squarebook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_FIELD_BYTES = 16
_FILTER_CELLS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have one row per join key. ``how`` must be an inner or left join type.

    The lookup size is estimated first. A small lookup is broadcast to avoid shuffling ``rows``. Otherwise, both
    sides are shuffled, and each hot key is split across tasks by its ``spread_by`` columns to mitigate skew.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)
    slices = Slices.of(rows, join_keys, spread_by)
    if not slices.any_hot:
        return rows.join(lookup, join_keys, how)
    return (
        slices.assign(rows)
        .join(slices.replicate(lookup), [*join_keys, SLICE_COLUMN], how)
        .drop(SLICE_COLUMN)
    )


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the ``rows`` whose key is in ``wanted``, plus all rows of any false-positive keys.

    The columns of ``wanted`` form the key and must have the same types in ``rows``. Use this to avoid a full-table
    shuffle in a later step that tolerates false positives. It broadcasts a Bloom filter of at most about a million
    64-bit cells. With five million keys, the false-positive rate is about 1%.
    """
    return rows.join(*_build_bloom_filter(wanted), "left_semi")


def anti_join_keys(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on all columns of ``excluded_keys``, which must have the same types on both sides.

    The result is exact. Only rows that pass the Bloom filter (see :func:`prefilter_by_keys`) are shuffled, at the
    cost of reading ``rows`` twice.
    """
    cells, may_match = _build_bloom_filter(excluded_keys)
    false_positives = rows.join(cells, may_match, "left_semi").join(
        excluded_keys, excluded_keys.columns, "left_anti"
    )
    return rows.join(cells, may_match, "left_anti").unionByName(false_positives)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of the broadcast side of a join."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Only variable-length columns need to be read."""
    row_bytes = sum(
        F.coalesce(_variable_length_bytes(field), F.lit(0)).cast("long") + _FIELD_BYTES
        for field in rows.schema
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        rows.sparkSession
    )


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter cells for ``keys`` and the join condition that tests for a possible match."""
    key_hash = F.xxhash64(*keys.columns)
    cell_index = F.pmod(key_hash, _FILTER_CELLS)
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (32, 40, 48)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    cells = keys.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return F.broadcast(cells), (cell_index == F.col("_cell")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )


def _variable_length_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.octet_length(field.name)
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return F.octet_length(F.to_json(field.name)) if is_nested else F.lit(0)
