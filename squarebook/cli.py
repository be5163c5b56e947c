"""The ``squarebook`` command: the jobs that a scheduler starts, and any query by name."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squarebook.operators.alerts import (
    build_backlog_notifications,
    build_live_limit_notifications,
)
from squarebook.operators.delivery import queue_backlog
from squarebook.plans.daily_close import (
    alert_on_last_close,
    close_from_lines,
    close_new_deliveries,
    read_drop_folder,
)
from squarebook.plans.golden_record import GoldenRecord
from squarebook.plans.models import compute_control_totals
from squarebook.plans.outbox import Outbox, Sender, webhook_sender
from squarebook.policy import BACKLOG_ALERT, LIVE_LIMIT_ALERT
from squarebook.queries.catalogue import all_queries
from squarebook.session import build_session
from squarebook.sources.csv_files import read_lines
from squarebook.sources.inputs import (
    detect_input_schema_drift,
    read_input,
    stream_input,
)
from squarebook.streaming.ingest import MessageLedger
from squarebook.streaming.limit_watch import LimitMonitor
from squarebook.streaming.monitoring import ScheduledMonitor

WEBHOOK_VARIABLE = "SQUAREBOOK_WEBHOOK_URL"
OK, FAILED = 0, 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("squarebook").setLevel(logging.INFO)
    options = vars(_parser().parse_args(argv))
    return options.pop("command")(**options)


def close(
    out: str,
    drop: str | None,
    files: Sequence[str] | None,
    day: date | None,
    merge: bool,
    strict: bool,
) -> int:
    """Load CSV files, publish positions and their reconciliation, and run the data quality checks."""
    spark = build_session()
    if drop:
        lines = read_drop_folder(spark, drop, day)
    else:
        lines = [read_lines(spark, path, day or _utc_now().date()) for path in files]
    result = (close_new_deliveries if merge else close_from_lines)(*lines, out)
    if result is None:
        print("Every delivery is closed already.")
        return OK
    compute_control_totals(result.models).show(truncate=False)
    return FAILED if strict and not result.quality.passed else OK


def alerts(out: str, now: datetime | None, send: bool) -> int:
    """Check the last close for limit breaches, carry-forward breaks and stale positions."""
    sender = _create_sender(send)
    spark = build_session()
    alert_on_last_close(spark, out, now or _utc_now())
    return _send_or_print_alerts(Outbox(spark, out), sender)


def monitor(data: str, out: str, now: datetime | None, send: bool) -> int:
    """Do the five-minute runs that are due: take in new trade versions, update the positions and check them."""
    sender = _create_sender(send)
    spark = build_session()
    now = now or _utc_now()
    cycle = ScheduledMonitor(spark, out, first_run=datetime.combine(now, time()))
    cycle.catch_up(
        stream_input(spark, data, "trade_blotter"),
        read_input(spark, data, "daily_nop_snapshot"),
        now,
    )
    return _send_or_print_alerts(cycle.desk.outbox, sender)


def dispatch(data: str | None, out: str, now: datetime | None, send: bool) -> int:
    """Add live limit alerts and queue backlog notices to the outbox, and show or send all that waits there."""
    sender = _create_sender(send)
    spark = build_session()
    now = now or _utc_now()
    outbox = Outbox(spark, out)
    watch = LimitMonitor(spark, out)
    if watch.has_run():
        outbox.mirror(LIVE_LIMIT_ALERT, build_live_limit_notifications(watch.alerts()))
    if data:
        queue = read_input(spark, data, "trade_messages")
        first_check = datetime.combine(
            queue.agg(F.min("publish_time")).first()[0] or now, time()
        )
        outbox.mirror(
            BACKLOG_ALERT,
            build_backlog_notifications(queue_backlog(queue, first_check, now)),
        )
    return _send_or_print_alerts(outbox, sender)


def ingest(data: str, out: str, every: int | None) -> int:
    """Append valid queue messages to the ledger, and keep its live positions and limit alerts current."""
    spark = build_session()
    ledger = MessageLedger(spark, out)
    watch = LimitMonitor(spark, out)

    def after_batch() -> None:
        ledger.update_positions()
        watch.catch_up(ledger.events)

    interval = timedelta(seconds=every) if every else None
    ledger.ingest(stream_input(spark, data, "trade_messages"), interval, after_batch)
    if interval:
        spark.streams.awaitAnyTermination()
    return OK


def replay(data: str, out: str) -> int:
    """Return the dead letters that staff have repaired and approved to the ledger, and show what is still open."""
    spark = build_session()
    ledger = MessageLedger(spark, out)
    ledger.replay(read_input(spark, data, "dead_letter_repairs"), _utc_now())
    ledger.open_dead_letters().groupBy("reason", "field").count().show(truncate=False)
    return OK


def freeze(out: str, day: date | None) -> int:
    """Freeze an evening's positions from the ledger, and fail if the live positions do not reconcile with them."""
    spark = build_session()
    day = day or _utc_now().date()
    ledger = MessageLedger(spark, out)
    record = GoldenRecord(spark, out)
    if _utc_now() < datetime.combine(day, record.cutoff):
        raise SystemExit(
            f"{day} cannot be frozen before its cutoff at {record.cutoff} UTC"
        )
    events = ledger.events.read()
    record.freeze(events, day, day)
    return (
        OK
        if record.reconcile(events, day).filter("NOT reconciled").isEmpty()
        else FAILED
    )


def drift(data: str) -> int:
    """Compare the input tables with their declared schemas, and fail if a column is missing or has another type."""
    status = OK
    for table, changes in detect_input_schema_drift(build_session(), data).items():
        print(
            f"{table}:",
            ", ".join(f"{column} {change}" for column, change in changes.items())
            or "as declared",
        )
        if set(changes.values()) - {"added"}:
            status = FAILED
    return status


def query(
    function: Callable[..., DataFrame],
    data: str,
    save: str | None,
    **parameters: object,
) -> int:
    """Run a report or job over a folder of input tables."""
    result = function(build_session(), data, **parameters)
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=False)
    return OK


def _create_sender(send: bool) -> Sender | None:
    if send and WEBHOOK_VARIABLE not in os.environ:
        raise SystemExit(f"--send needs the chat webhook in {WEBHOOK_VARIABLE}")
    return webhook_sender(os.environ[WEBHOOK_VARIABLE]) if send else None


def _send_or_print_alerts(outbox: Outbox, sender: Sender | None) -> int:
    if sender:
        return FAILED if outbox.deliver(sender) else OK
    for notice in (
        outbox.waiting().orderBy("notice_id").select("message").toLocalIterator()
    ):
        print(f"Not sent (dry run):\n{notice.message}\n")
    return OK


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="squarebook", description="Position keeping for a currency desk."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., int], writes: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if writes:
            options.add_argument(
                "--out", required=True, help="the folder of the desk's tables"
            )
        return options

    options = add(close)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--drop", help="a folder of deliveries, as DATE/BRANCH/FEED.csv"
    )
    source.add_argument(
        "--files",
        nargs=2,
        metavar=("TRADES", "SNAPSHOT"),
        help="two CSV files, folders or patterns",
    )
    options.add_argument(
        "--day", type=date.fromisoformat, help="the delivery date to load"
    )
    options.add_argument(
        "--merge",
        action="store_true",
        help="merge new trades under the lookback, not rebuild all",
    )
    options.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 if a data quality check fails",
    )

    alerting = {command: add(command) for command in (alerts, monitor, dispatch)}
    alerting[monitor].add_argument(
        "--data",
        required=True,
        help="the folder that holds the blotter and the snapshot",
    )
    alerting[dispatch].add_argument(
        "--data",
        help="the folder that holds trade_messages.parquet, to check its backlog",
    )
    for options in alerting.values():
        options.add_argument(
            "--now", type=_utc_time, help="the time of the run (default: the clock)"
        )
        options.add_argument(
            "--send",
            action="store_true",
            help=f"post waiting messages to ${WEBHOOK_VARIABLE}",
        )

    options = add(ingest)
    options.add_argument(
        "--data", required=True, help="the folder that holds trade_messages.parquet"
    )
    options.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, with a batch at this interval",
    )

    add(replay).add_argument(
        "--data",
        required=True,
        help="the folder that holds dead_letter_repairs.parquet",
    )
    add(freeze).add_argument(
        "--day", type=date.fromisoformat, help="the evening to freeze (default: today)"
    )
    add(drift, writes=False).add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )

    names = add(query, writes=False).add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        _add_query_options(
            names.add_parser(name, help=function.__doc__.splitlines()[0]), function
        )
    return parser


def _add_query_options(
    options: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    """Offer the dates, times and flags among a query's parameters as options."""
    options.description = function.__doc__
    options.set_defaults(function=function)
    options.add_argument(
        "--data",
        required=True,
        help="the folder that holds the input tables as NAME.parquet",
    )
    options.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    for name, parameter in inspect.signature(function).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        example = default[0] if isinstance(default, tuple) else default
        if name == "out_dir":
            options.add_argument(
                "--out",
                dest=name,
                help="the folder of the job's tables (default: a new one)",
            )
        elif isinstance(example, bool):
            options.add_argument(flag, action="store_true")
        elif isinstance(example, date):
            parse = _utc_time if isinstance(example, datetime) else date.fromisoformat
            options.add_argument(
                flag,
                type=parse,
                default=default,
                nargs="+" if isinstance(default, tuple) else None,
            )


def _utc_time(text: str) -> datetime:
    """An ISO time as the tables hold it: in UTC, without a zone. A time given without one is taken to be UTC."""
    given = datetime.fromisoformat(text)
    return given.astimezone(UTC).replace(tzinfo=None) if given.tzinfo else given


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
