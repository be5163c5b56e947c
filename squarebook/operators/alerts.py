"""Alert checks, their payloads and messages, and the cooldown that suppresses repeat alerts.

Each check returns at most one alert per currency, with ``alert_type``, ``currency``, ``event_date``, a severity
``measure``, a JSON ``payload`` and a chat ``message``.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squarebook.functions.clock import interval, moment
from squarebook.functions.money import TOTAL
from squarebook.operators.exposure import CONTEXT_FIELDS, find_limit_breaches
from squarebook.operators.ranking import latest_per_key
from squarebook.operators.reconciliation import find_overnight_breaks
from squarebook.operators.staleness import find_stale_streaks
from squarebook.policy import (
    ALERT_COOLDOWN,
    BACKLOG_ALERT,
    CARRY_FORWARD_ALERT,
    CONTEXT_TRADES,
    DESK_LIMITS,
    DESK_STALENESS_RULE,
    LIMIT_ALERT,
    LIVE_LIMIT_ALERT,
    MONITORING_INTERVAL,
    OWN_LIMIT_ALERT,
    STALE_ALERT,
    Limits,
    StalenessRule,
)

ALERT_KEY = ["alert_type", "currency"]
# Sort columns used to select the most recent trades shown with a breach.
RECENCY_ORDER = ["trade_date", "ingested_at", "trade_ref"]

# Chat message templates. The desk expects this exact wording.
LIMIT_MESSAGE = (
    "*🚨 POSITION LIMIT BREACH — {currency}*\n"
    "Date: {snapshot_date}\n"
    "Current NOP: `{current_position} USD`\n"
    "\n"
    "{trade_list}"
)
TRADES_HEADING = "*Last 3 trades:*"
TRADE_LINE = "\n- `{trade_date}` — {side} `{usd_equivalent}` USD (ref `{trade_ref}`)"
NO_TRADES_MESSAGE = "*No recent trades found.*"
CARRY_FORWARD_MESSAGE = (
    "*⚠️ CARRY-FORWARD BREAK — {currency}*\n"
    "Date: {break_date}\n"
    "Opening today: `{opening_today}`\n"
    "Closing yesterday: `{closing_yesterday}`\n"
    "Break amount: `{break_amount}`"
)
STALE_MESSAGE = (
    "*ℹ️ STALE POSITION — {currency}*\n"
    "No confirmed trades for `{streak_length}` consecutive business days.\n"
    "Streak: `{streak_start}` → `{streak_end}`\n"
    "The desk may be carrying a static open position."
)
DYNAMIC_LIMIT_MESSAGE = (
    "*📈 UNUSUAL POSITION — {currency}*\n"
    "Date: {snapshot_date}\n"
    "Current NOP: `{current_position} USD`\n"
    "Usual range: `{short_limit_usd}` to `{long_limit_usd}` USD\n"
    "\n"
    "{trade_list}"
)
LIVE_LIMIT_MESSAGE = (
    "*🚨 LIVE LIMIT BREACH — {currency}*\n"
    "Time: {triggered_at} UTC\n"
    "Live position: `{position_usd} USD`\n"
    "Beyond the limit by: `{breach_amount} USD`"
)
BACKLOG_MESSAGE = (
    "*⏳ QUEUE BACKLOG*\n"
    "Time: {triggered_at} UTC\n"
    "The oldest of `{waiting_messages}` waiting messages is `{oldest_age_seconds}` seconds old."
)


@dataclass(frozen=True)
class AlertFormat:
    """Output format of one alert type: its payload schema and message template."""

    alert_type: str
    event_date: str
    measure: str
    members: dict[str, str]
    message: str

    def render(self, findings: DataFrame, *leading_columns: str) -> DataFrame:
        """Format ``findings`` as alerts. Requires a column for each payload field and message placeholder."""
        return findings.select(
            *leading_columns,
            F.lit(self.alert_type).alias("alert_type"),
            "currency",
            F.col(self.event_date).cast("date").alias("event_date"),
            F.col(self.measure).cast(TOTAL).alias("measure"),
            F.to_json(
                F.struct("currency", *self.members), {"ignoreNullFields": "false"}
            ).alias("payload"),
            _render_template(self.message, F.struct(*findings.columns)).alias(
                "message"
            ),
        )

    def figures(self, alerts: DataFrame) -> DataFrame:
        """Return the currency and parsed payload fields of the ``alerts`` of this type."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.members.items()
        )
        matching_alerts = alerts.filter(F.col("alert_type") == self.alert_type)
        return matching_alerts.select(
            "currency", F.inline(F.array(F.from_json("payload", schema)))
        )


LIMIT_FORMAT = AlertFormat(
    LIMIT_ALERT,
    event_date="snapshot_date",
    measure="breach_amount",
    members={
        "snapshot_date": "date",
        "current_position": "decimal(38,2)",
        "breach_amount": "decimal(38,2)",
        "last_3_trades": "array<struct<trade_ref string, trade_date date, side string, usd_equivalent decimal(18,2)>>",
    },
    message=LIMIT_MESSAGE,
)
CARRY_FORWARD_FORMAT = AlertFormat(
    CARRY_FORWARD_ALERT,
    event_date="break_date",
    measure="break_amount",
    members={
        "break_date": "date",
        "opening_today": "decimal(18,2)",
        "closing_yesterday": "decimal(18,2)",
        "break_amount": "decimal(38,2)",
    },
    message=CARRY_FORWARD_MESSAGE,
)
STALE_FORMAT = AlertFormat(
    STALE_ALERT,
    event_date="streak_end",
    measure="streak_length",
    members={"streak_length": "bigint", "streak_start": "date", "streak_end": "date"},
    message=STALE_MESSAGE,
)
DYNAMIC_LIMIT_FORMAT = replace(
    LIMIT_FORMAT,
    alert_type=OWN_LIMIT_ALERT,
    members=LIMIT_FORMAT.members
    | {"short_limit_usd": "decimal(38,2)", "long_limit_usd": "decimal(38,2)"},
    message=DYNAMIC_LIMIT_MESSAGE,
)
LIVE_LIMIT_FORMAT = AlertFormat(
    LIVE_LIMIT_ALERT,
    event_date="triggered_at",
    measure="breach_amount",
    members={
        "event_seq": "bigint",
        "position_usd": "decimal(38,2)",
        "breach_amount": "decimal(38,2)",
    },
    message=LIVE_LIMIT_MESSAGE,
)
BACKLOG_FORMAT = AlertFormat(
    BACKLOG_ALERT,
    event_date="triggered_at",
    measure="oldest_age_seconds",
    members={"waiting_messages": "bigint", "oldest_age_seconds": "bigint"},
    message=BACKLOG_MESSAGE,
)


def check_limits(
    positions: DataFrame, trades: DataFrame, today: date, limits: Limits = DESK_LIMITS
) -> DataFrame:
    """Return limit alerts for today's closing positions, each with the currency's latest confirmed ``trades``."""
    breaches = find_limit_breaches(
        positions.filter(F.col("snapshot_date") == today), limits
    )
    return LIMIT_FORMAT.render(
        with_trade_context(breaches, trades.filter(F.col("trade_date") <= today))
    )


def with_trade_context(
    breaches: DataFrame, trades: DataFrame, *join_keys: str
) -> DataFrame:
    """Add the latest ``trades`` to ``breaches``, joined on currency and ``join_keys``, as an array and as text."""
    join_keys = ["currency", *join_keys]
    sortable_trade = F.struct(*RECENCY_ORDER, F.struct(*CONTEXT_FIELDS).alias("trade"))
    latest_trades = (
        latest_per_key(trades, join_keys, RECENCY_ORDER, CONTEXT_TRADES)
        .groupBy(join_keys)
        .agg(
            F.sort_array(F.collect_list(sortable_trade), asc=False)["trade"].alias(
                "newest"
            )
        )
    )
    lines = F.array_join(
        F.transform("newest", lambda trade: _render_template(TRADE_LINE, trade)), ""
    )
    return breaches.join(latest_trades, join_keys, "left").withColumns(
        {
            "current_position": F.col("closing_position_usd"),
            "last_3_trades": F.coalesce("newest", F.array()),
            "trade_list": F.coalesce(
                F.concat(F.lit(TRADES_HEADING), lines), F.lit(NO_TRADES_MESSAGE)
            ),
        }
    )


def check_dynamic_limits(
    positions: DataFrame,
    trades: DataFrame,
    today: date,
    currency_limits: DataFrame,
    fallback: Limits = DESK_LIMITS,
) -> DataFrame:
    """Like :func:`check_limits`, but using ``short_limit_usd`` and ``long_limit_usd`` from ``currency_limits``.

    Currencies without limits use ``fallback``. These alerts have a separate type, and therefore a separate cooldown.
    """
    bounds = {"short_limit_usd": fallback.short, "long_limit_usd": fallback.long}
    closing_positions = positions.filter(F.col("snapshot_date") == today)
    with_limits = closing_positions.join(
        currency_limits.select("currency", *bounds), "currency", "left"
    ).fillna(bounds)
    breaches = find_limit_breaches(
        with_limits, Limits(F.col("long_limit_usd"), F.col("short_limit_usd")), *bounds
    )
    return DYNAMIC_LIMIT_FORMAT.render(
        with_trade_context(breaches, trades.filter(F.col("trade_date") <= today))
    )


def check_carry_forward(positions: DataFrame) -> DataFrame:
    """Return carry-forward alerts for the breaks from :func:`get_latest_breaks`."""
    return CARRY_FORWARD_FORMAT.render(get_latest_breaks(positions))


def get_latest_breaks(positions: DataFrame) -> DataFrame:
    """Return each currency's latest day whose opening position differs from the previous day's close."""
    return latest_per_key(
        find_overnight_breaks(positions), ["currency"], ["break_date"]
    )


def check_stale(
    days: DataFrame, today: date, rule: StalenessRule = DESK_STALENESS_RULE
) -> DataFrame:
    """Return stale position alerts for the streaks from :func:`get_latest_streaks`."""
    return STALE_FORMAT.render(get_latest_streaks(days, today, rule))


def get_latest_streaks(
    days: DataFrame, today: date, rule: StalenessRule = DESK_STALENESS_RULE
) -> DataFrame:
    """Return the latest of each currency's recent streaks of days without a confirmed trade."""
    return latest_per_key(
        find_stale_streaks(days, today, rule=rule), ["currency"], ["streak_end"]
    )


def build_live_limit_notifications(limit_alerts: DataFrame) -> DataFrame:
    """Build a notification for each limit alert fired by the live ledger."""
    return LIVE_LIMIT_FORMAT.render(limit_alerts, "triggered_at")


def build_backlog_notifications(
    backlog: DataFrame, check_interval: timedelta = MONITORING_INTERVAL
) -> DataFrame:
    """Build a notification for each queue check that breached the delivery SLA when the previous check did not."""
    breaches = backlog.filter("sla_breached").withColumnRenamed(
        "checked_at", "triggered_at"
    )
    next_checks = breaches.select(
        (F.col("triggered_at") + interval(check_interval)).alias("triggered_at")
    )
    alert_columns = {
        "currency": F.lit(None).cast("string"),
        "oldest_age_seconds": F.expr("oldest_age_us div 1000000"),
    }
    new_breaches = breaches.join(next_checks, "triggered_at", "left_anti").withColumns(
        alert_columns
    )
    return BACKLOG_FORMAT.render(new_breaches, "triggered_at")


def apply_cooldown(
    alerts: DataFrame,
    state: DataFrame,
    now: datetime,
    cooldown: timedelta = ALERT_COOLDOWN,
) -> DataFrame:
    """Return the ``alerts`` that fire at ``now``, suppressing those whose type and currency are still in cooldown."""
    in_cooldown = state.filter(F.col("last_triggered_at") > moment(now - cooldown))
    return alerts.join(in_cooldown, ALERT_KEY, "left_anti").select(
        moment(now).alias("triggered_at"), *alerts.columns
    )


def upsert_cooldown_state(state: DataFrame, fired_alerts: DataFrame) -> DataFrame:
    """Return the cooldown state with ``fired_alerts`` upserted and the ``action`` taken on each row."""
    action = (
        F.when(F.col("triggered_at").isNull(), "kept")
        .when(F.col("last_triggered_at").isNull(), "inserted")
        .otherwise("updated")
    )
    last_fired = fired_alerts.groupBy(ALERT_KEY).agg(
        F.max("triggered_at").alias("triggered_at")
    )
    return state.join(last_fired, ALERT_KEY, "full").select(
        *ALERT_KEY,
        F.greatest("last_triggered_at", "triggered_at").alias("last_triggered_at"),
        action.alias("action"),
    )


def _render_template(template: str, record: Column) -> Column:
    """Replace each ``{name}`` in ``template`` with that field of ``record``. Nulls are rendered as "null"."""
    segments = list(Formatter().parse(template))
    pattern = "".join(
        text.replace("%", "%%") + ("%s" if name else "")
        for text, name, _, _ in segments
    )
    return F.format_string(
        pattern, *(record[name].cast("string") for _, name, _, _ in segments if name)
    )
