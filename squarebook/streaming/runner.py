"""Run a streaming query that writes to tables through ``foreachBatch``."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from squarebook.session import session_settings

BatchHandler = Callable[[DataFrame, str], object]


def run_stream(
    stream_df: DataFrame,
    base_dir: str,
    name: str,
    batch_handler: BatchHandler,
    trigger_interval: timedelta | None = None,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_label)`` for each micro-batch, checkpointing under ``base_dir``.

    Without ``trigger_interval``, process the data that has arrived since the last run and block until done, which suits
    scheduled jobs. With it, the query keeps running at that interval and the caller awaits or stops it. ``settings``
    apply only to this query.

    On restart, Spark replays the incomplete batch with the same rows and label, and tables skip labels they have
    already committed. The checkpoint and tables must therefore stay in sync: only move or delete ``base_dir`` as a whole.
    """
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{base_dir}/progress/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: batch_handler(batch_df, f"batch_{batch_id}")
        )
    )
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        )
    with session_settings(stream_df.sparkSession, settings or {}):
        query = writer.start()
    if trigger_interval is None:
        query.awaitTermination()
    return query
