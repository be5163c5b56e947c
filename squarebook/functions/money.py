"""USD amount expressions. Each trade is rounded to cents once; all downstream arithmetic uses exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from squarebook.policy import BUY, SELL, Limits

AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)

# One type for rates below 1 and one for the rest, preserving all 17 digits of any rate that can give a non-zero amount.
_RATE_DECIMAL_TYPES = (DecimalType(38, 38), DecimalType(38, 20))
_CENT = Decimal("0.01")
_HALF_CENT = Decimal("0.005")
_OVERFLOW_THRESHOLD_CENTS = 2e18
# Below this many cents, floating-point division error is far smaller than the safety margin around half a cent.
_MAX_FLOAT_SAFE_CENTS = 1e12
_SAFE_ROUNDING_THRESHOLD = 0.499


def usd_value(amount_local: Column, rate: Column) -> Column:
    """Return ``amount_local / rate`` rounded to cents, half away from zero, or null if undefined or out of range.

    Floating-point division is the fast path for nearly all rows, but is unreliable near half-cent boundaries
    (1.15 / 10 evaluates to less than 0.115) and for very large amounts. Those rows fall back to exact decimal
    division to count the whole half cents in the quotient, which avoids any intermediate rounding.
    """
    cents = F.try_divide(amount_local.cast("double"), rate) * 100
    rounded_cents = F.rint(cents)
    is_float_safe = (F.abs(cents) < _MAX_FLOAT_SAFE_CENTS) & (
        F.abs(cents - rounded_cents) < _SAFE_ROUNDING_THRESHOLD
    )
    decimal_rates = map(rate.try_cast, _RATE_DECIMAL_TYPES)
    half_cents = F.coalesce(
        *(
            F.call_function("div", amount_local * 200, divisor)
            for divisor in decimal_rates
        )
    )
    exact_usd = F.when(
        F.abs(cents) < _OVERFLOW_THRESHOLD_CENTS,
        (half_cents * F.lit(_HALF_CENT)).try_cast(AMOUNT),
    )
    return F.when(
        is_float_safe, (rounded_cents.cast("long") * F.lit(_CENT)).cast(AMOUNT)
    ).otherwise(exact_usd)


def usd_for_side(side: str) -> Column:
    """Return a trade's USD value if it is on ``side``, otherwise 0."""
    return F.when(F.col("side") == side, F.col("usd_equivalent")).otherwise(0)


def signed_usd() -> Column:
    """Return a trade's signed USD value: positive for buys, negative for sells, null for any other side."""
    side, usd = F.col("side"), F.col("usd_equivalent")
    return F.when(side == BUY, usd).when(side == SELL, -usd)


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def difference(left_col: str, right_col: str) -> Column:
    """Subtract ``right_col`` from ``left_col`` and cast the result to ``TOTAL``."""
    return (F.col(left_col) - F.col(right_col)).cast(TOTAL)


def exceeds_limits(position: Column, limits: Limits) -> Column:
    """Return whether a position breaches ``limits``, or null for a null position."""
    return (position > limits.long) | (position < limits.short)


def excess_over_limit(position: Column, limits: Limits) -> Column:
    """Return the position minus the breached limit (negative for a short breach), or null if within limits."""
    breached_limit = F.when(position > limits.long, limits.long).when(
        position < limits.short, limits.short
    )
    return (position - breached_limit).cast(TOTAL)
