"""Shared outbox for delivering all alerts and notices."""

import json
import logging
import urllib.request
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squarebook.sources.schemas import NOTICES
from squarebook.sources.tables import KeyedTable, Notes

logger = logging.getLogger(__name__)

Sender = Callable[[str], None]


class Outbox(KeyedTable):
    """Notices keyed by trigger time, type and currency, with a ``delivered`` flag and the last attempt's ``error``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/alert_outbox", ["notice_id"])

    def notices(self) -> DataFrame:
        """Return all notices, pending or delivered."""
        return (
            self.read()
            if self.exists()
            else _to_pending_notices(self.spark.createDataFrame([], NOTICES).limit(0))
        )

    def waiting(self) -> DataFrame:
        """Return the pending notices without sending them, as a dry run of :meth:`deliver`."""
        return self.notices().filter("NOT delivered")

    def post(self, notices: DataFrame, notes: Notes = None) -> DataFrame:
        """Enqueue new ``notices`` and return the stored rows."""
        return self.upsert(_to_pending_notices(notices), notes=notes).select(
            NOTICES.names
        )

    def mirror(self, alert_type: str | list[str], active: DataFrame) -> None:
        """Sync the pending notices of one or more alert types with the ``active`` notices, skipping delivered ones.

        Late-arriving data can revise or withdraw a finding. Its notice is updated or deleted unless already delivered.
        """
        existing = self.notices().filter(F.col("alert_type").isin(alert_type))
        active = _to_pending_notices(active)
        changes = (
            active if existing.isEmpty() else _diff_pending_notices(existing, active)
        )
        self.upsert(changes, delete_if=F.col("message").isNull())

    def deliver(self, send: Sender) -> int:
        """Call ``send`` on the executors for every pending message, and return the number of calls that raised.

        Failed messages stay pending with their error. The rest are marked delivered once all have been attempted, so
        a message is sent twice only if the run is interrupted or an executor is lost in between.
        """
        pending = self.waiting().sortWithinPartitions("notice_id")
        attempted = self.upsert(
            pending.mapInArrow(
                partial(_send_all, send=send), pending.schema.toNullable()
            )
        )
        if failure_count := attempted.filter("NOT delivered").count():
            logger.warning(
                "%d messages could not be sent; see their errors in %s",
                failure_count,
                self.path,
            )
        return failure_count


def webhook_sender(url: str, timeout_seconds: float = 10) -> Sender:
    """Return a sender that posts ``{"text": message}`` to a chat webhook and raises on failure."""

    def post(message: str) -> None:
        payload = json.dumps({"text": message}).encode()
        request = urllib.request.Request(
            url, payload, {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=timeout_seconds).close()

    return post


def _to_pending_notices(notices: DataFrame) -> DataFrame:
    return notices.select(
        F.concat_ws(" ", "triggered_at", "alert_type", "currency").alias("notice_id"),
        *NOTICES.names,
        F.lit(False).alias("delivered"),
        F.lit(None).cast("string").alias("error"),
    )


def _diff_pending_notices(existing: DataFrame, active: DataFrame) -> DataFrame:
    """Return undelivered notices that are new or whose message changed, plus id-only tombstones for inactive ones."""
    previous = existing.select(
        "notice_id",
        F.col("message").alias("old_message"),
        F.col("delivered").alias("was_sent"),
    )
    should_skip = F.col("was_sent") | (F.col("message") == F.col("old_message"))
    return (
        active.join(previous, "notice_id", "full")
        .filter(~should_skip.eqNullSafe(True))
        .select(active.columns)
    )


def _send_all(
    batches: Iterator[pa.RecordBatch], send: Sender
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = pa.array(
            [_try_send(send, message) for message in batch["message"].to_pylist()],
            pa.string(),
        )
        notices = batch.drop_columns(["delivered", "error"])
        yield notices.append_column("delivered", errors.is_null()).append_column(
            "error", errors
        )


def _try_send(send: Sender, message: str) -> str | None:
    try:
        send(message)
    except Exception as error:
        return f"{type(error).__name__}: {error}"
    return None
