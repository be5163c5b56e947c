"""Range-based salting that splits hot keys into order-preserving slices.

One currency, trade or file can account for a third of a table. Random salting would distribute such a key but lose
the ordering that running totals need. Instead, range boundaries (``fences``) are sampled for each hot key, and a
row's slice index is the number of its key's boundaries below it. Sampling only affects how work is distributed:
every row is processed, and results do not depend on the boundaries.

Keys small enough for a single task are not split. If there are no hot keys, the query plan is unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLICE_COLUMN = "_slice"

# A key is hot if it fills this many slices. Slices are sized so that this is about one core's share of the rows.
_HOT_SLICES = 4
# Below this size, task startup overhead outweighs the processing time.
_MIN_SLICE_ROWS = 40_000
SLICE_ROWS_SETTING = "spark.squarebook.maxSliceRows"
DEFAULT_MAX_SLICE_ROWS = 1_000_000

# Caps the slice count to bound sample and broadcast sizes. Takes precedence over SLICE_ROWS_SETTING.
MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class Slices:
    """Range partitioning of each key's rows by the ``order`` columns, which must be non-null."""

    keys: list[str]
    order: list[str]
    fences: DataFrame | None = None
    most_fences: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> "Slices":
        """Detect hot keys in ``df``. Triggers a count and, for large inputs, samples ``keys`` and ``order_by``.

        The result also applies to DataFrames derived from ``df``, so pass the one that is cheapest to scan. Pass
        ``row_count`` to skip the count. It is only used to size the slices, so an estimate is enough.
        """
        keys, order_by = list(keys), list(order_by)
        spark = df.sparkSession
        if row_count is None:
            row_count = df.count()
        rows_per_slice = _target_rows_per_slice(spark, row_count)
        if row_count < _HOT_SLICES * rows_per_slice:
            return cls(keys, order_by)

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        boundaries_df = (
            df.select(
                F.struct(*keys).alias("_key"), F.struct(*order_by).alias("_fence")
            )
            .sample(fraction=stride / rows_per_slice, seed=0)
            .withColumn(
                "_place",
                F.row_number().over(Window.partitionBy("_key").orderBy("_fence")),
            )
            .filter(F.col("_place") % stride == 0)
            .groupBy("_key")
            .agg(
                F.sort_array(F.collect_set("_fence")).alias("_fences"),
                F.count("*").alias("_full_slices"),
            )
            .filter(F.col("_full_slices") >= _HOT_SLICES)
            .drop("_full_slices")
        )
        # Materialise the boundaries on the driver: every plan branch and task retry must use the same values.
        boundaries_table = boundaries_df.toArrow()
        if boundaries_table.num_rows == 0:
            return cls(keys, order_by)
        max_boundary_count = pc.max(
            pc.list_value_length(boundaries_table["_fences"])
        ).as_py()
        return cls(
            keys,
            order_by,
            spark.createDataFrame(boundaries_table, boundaries_df.schema),
            max_boundary_count,
        )

    @property
    def any_hot(self) -> bool:
        """Whether any hot keys were found. The methods below require this to be true."""
        return self.fences is not None

    def with_fences(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its key's boundaries (``_fences``). The join key is a struct, so null keys match too."""
        return df.join(
            F.broadcast(self.fences), F.struct(*self.keys) == F.col("_key"), how
        ).drop("_key")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a slice index to every row, using 0 for non-hot keys."""
        return self._locate(self.with_fences(df, "left"))

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of hot keys with their slice index."""
        return self._locate(self.with_fences(df))

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-hot keys with slice index 0."""
        return self.with_fences(df, "left_anti").withColumn(SLICE_COLUMN, F.lit(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key."""
        slice_indices = F.sequence(
            F.lit(0), F.coalesce(F.array_size("_fences"), F.lit(0))
        )
        return (
            self.with_fences(df, "left")
            .withColumn(SLICE_COLUMN, F.explode(slice_indices))
            .drop("_fences")
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        """Binary search ``_fences`` for each row's slice index, with one projection per step to stay in codegen."""
        sort_key = F.struct(*self.order)
        slice_index = F.col(SLICE_COLUMN)
        sliced_df = df.withColumn(SLICE_COLUMN, F.lit(0))
        for bit in reversed(range(self.most_fences.bit_length())):
            step = 1 << bit
            is_above_boundary = F.get("_fences", slice_index + (step - 1)) < sort_key
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN, slice_index + F.when(is_above_boundary, step).otherwise(0)
            )
        return sliced_df.drop("_fences")


def _target_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    balanced_rows = max(
        row_count // (spark.sparkContext.defaultParallelism * _HOT_SLICES),
        _MIN_SLICE_ROWS,
    )
    max_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_MAX_SLICE_ROWS)))
    return max(min(balanced_rows, max_rows), row_count // MAX_SLICES)
