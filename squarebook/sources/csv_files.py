"""Read CSV files as numbered lines, the input format the loaders expect.

The output columns are ``file_name``, ``line_no`` (1-based), ``delivered_on`` and ``line``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squarebook.operators.lookup import lookup_join
from squarebook.sources.schemas import CSV_LINES

_DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def read_delivered_lines(
    spark: SparkSession, landing_dir: str, feed: str, day: date | None = None
) -> DataFrame:
    """Read lines from ``<landing_dir>/<yyyy-MM-dd>/<branch>/<feed>.csv`` for one ``day``, or all days if omitted."""
    return (
        _read_numbered_lines(
            spark, f"{landing_dir}/{day or _DATE_FOLDER_GLOB}/*/{feed}.csv"
        )
        .withColumn("file_name", F.substring_index("path", "/", -3))
        .withColumn("delivered_on", F.substring_index("file_name", "/", 1).cast("date"))
        .select(CSV_LINES.fieldNames())
    )


def read_lines(spark: SparkSession, path: str, delivered_on: date) -> DataFrame:
    """Read lines from a file, directory or glob as a single delivery.

    ``file_name`` is prefixed with the delivery date, so an export overwritten daily counts as a new file each day.
    """
    metadata_columns = {
        "file_name": F.concat(F.lit(f"{delivered_on}/"), "path"),
        "delivered_on": F.lit(delivered_on),
    }
    return (
        _read_numbered_lines(spark, path)
        .withColumns(metadata_columns)
        .select(CSV_LINES.fieldNames())
    )


def _read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Return each ``line`` with its file ``path`` and ``line_no``.

    Large files are split into blocks read by separate tasks. Row IDs are consecutive within a block, so a first pass
    that counts the lines per block is enough to derive line numbers without shuffling the text.
    """
    # Both passes share this file listing, so they split the files into the same blocks and tasks.
    lines = spark.read.text(pattern).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    running_line_count = F.sum("line_count").over(
        Window.partitionBy("uri").orderBy("block")
    )
    # Escape "+" first: it is literal in a URI, but url_decode uses form decoding and would turn it into a space.
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    block_offsets = (
        lines.groupBy("uri", "block")
        .agg(F.count("*").alias("line_count"), F.max("row_id").alias("last_row_id"))
        .select(
            "uri",
            "block",
            path.alias("path"),
            (running_line_count - F.col("last_row_id")).alias("id_to_line_no"),
        )
    )
    lines_with_offsets = lookup_join(
        lines, block_offsets, ["uri", "block"], spread_by=["row_id"]
    )
    return lines_with_offsets.select(
        "path", (F.col("row_id") + F.col("id_to_line_no")).alias("line_no"), "line"
    )
