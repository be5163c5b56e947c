"""Domain constants and the trading desk's default risk and timeliness rules."""

from dataclasses import dataclass
from datetime import time, timedelta

from pyspark.sql import Column

# Trade sides and statuses, as stored in the blotter.
BUY, SELL = "BUY", "SELL"
CONFIRMED = "confirmed"
STATUSES = (CONFIRMED, "pending", "reversed")

# Ledger event types.
CONFIRMATION = "confirmation"
AMENDMENT = "amendment"
REVERSAL = "reversal"
EVENT_TYPES = (CONFIRMATION, AMENDMENT, REVERSAL)

# Alert types, as stored in the alert log and the cooldown state.
LIMIT_ALERT = "position_limit_breach"
CARRY_FORWARD_ALERT = "carry_forward_break"
STALE_ALERT = "stale_position"
OWN_LIMIT_ALERT = "own_limit_breach"
LIVE_LIMIT_ALERT = "live_limit_breach"
BACKLOG_ALERT = "queue_backlog"

LATE_AFTER_DAYS = 3
MERGE_LOOKBACK = timedelta(days=7)
ALERT_COOLDOWN = timedelta(minutes=30)
CONTEXT_TRADES = 3
END_OF_DAY = time(18)
DELIVERY_TARGET = timedelta(seconds=60)
MONITORING_INTERVAL = timedelta(minutes=5)


@dataclass(frozen=True)
class Limits:
    """Position limits in USD, as numbers or columns. A position exactly at a limit is not a breach."""

    long: int | Column = 2_000_000
    short: int | Column = -1_500_000


@dataclass(frozen=True)
class StalenessRule:
    """A position is stale after ``min_days`` consecutive idle days within today and the previous ``lookback_days``."""

    min_days: int = 5
    lookback_days: int = 15


DESK_LIMITS = Limits()
DESK_STALENESS_RULE = StalenessRule()
