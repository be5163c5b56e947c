"""Data quality reports on the raw blotter, used by the operations team to correct it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from squarebook.functions.findings import true_condition_names
from squarebook.functions.money import TOTAL, total
from squarebook.operators.lookup import lookup_join
from squarebook.operators.running import following
from squarebook.operators.trades import (
    VERSION_KEY,
    get_current_versions,
    is_confirmed,
    recomputed_usd,
)
from squarebook.operators.versions import deduplicate_versions
from squarebook.policy import BUY, SELL, STATUSES

_INT32_RANGE = (-(2**31), 2**31 - 1)
# 2^14 HyperLogLog registers give a standard error below 1 percent.
_SKETCH_BITS = 14


def find_rule_failures(blotter: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return one row per trade version and failed business rule, flagging whether the version is current."""
    currencies = snapshot.select("currency", F.lit(True).alias("is_known")).distinct()
    side, status, amount, rate = (
        F.col(name) for name in ("side", "status", "amount_local", "rate")
    )
    failed_rules = true_condition_names(
        missing_trade_date=F.col("trade_date").isNull(),
        unknown_currency=F.col("is_known").isNull(),
        bad_side=side.isNull() | ~side.isin(BUY, SELL),
        missing_status=status.isNull(),
        unknown_status=~status.isin(*STATUSES),
        bad_amount=amount.isNull() | (amount <= 0),
        bad_rate=rate.isNull() | (rate <= 0) | F.isnan(rate) | (rate == float("inf")),
    )
    enriched = lookup_join(
        blotter, currencies, ["currency"], spread_by=VERSION_KEY, how="left"
    )
    failures = enriched.select(
        *VERSION_KEY, F.explode(failed_rules).alias("rule")
    ).distinct()
    latest_keys = blotter.groupBy("trade_ref").agg(
        F.max("ingested_at").alias("ingested_at")
    )
    current_versions = latest_keys.withColumn("is_current", F.lit(True))
    return failures.join(current_versions, VERSION_KEY, "left").fillna(
        {"is_current": False}
    )


def reconcile_row_counts(blotter: DataFrame) -> DataFrame:
    """Reconcile raw rows to confirmed trades by counting the rows with each outcome per ingestion date."""
    ingested_on = F.col("ingested_at").cast("date").alias("ingested_on")
    is_current = F.col("next_version").isNull()
    has_status = F.col("status").isNotNull()
    outcomes = {
        "superseded_rows": ~is_current,
        "null_status_rows": is_current & ~has_status,
        "confirmed_rows": is_current & is_confirmed(),
        "other_status_rows": is_current & has_status & ~is_confirmed(),
    }
    version_counts = (
        deduplicate_versions(
            blotter.select(*VERSION_KEY, "status"),
            next_version=following("ingested_at"),
        )
        .groupBy(ingested_on)
        .agg(
            F.count("*").alias("versions"),
            *(F.count_if(cond).alias(name) for name, cond in outcomes.items())
        )
    )
    raw_counts = blotter.groupBy(ingested_on).agg(F.count("*").alias("raw_rows"))
    duplicate_count = (F.col("raw_rows") - F.col("versions")).alias("repeated_rows")
    return raw_counts.join(version_counts, "ingested_on").select(
        "ingested_on", "raw_rows", duplicate_count, *outcomes
    )


def stored_usd_drift(blotter: DataFrame) -> DataFrame:
    """Summarise the drift between source and recomputed USD values of confirmed trades, per currency."""
    drift = F.col("drift")
    return (
        get_current_versions(blotter)
        .filter(is_confirmed())
        .withColumn("drift", F.col("usd_equivalent") - recomputed_usd())
        .groupBy("currency")
        .agg(
            F.count("*").alias("trade_count"),
            F.count(drift).alias("compared_count"),
            F.count_if(drift != 0).alias("mismatch_count"),
            total(drift).alias("net_drift_usd"),
            F.max(F.abs(drift)).cast(TOTAL).alias("max_abs_drift_usd"),
            F.count_if(~F.col("amount_local").between(*_INT32_RANGE)).alias(
                "over_int32_count"
            ),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, approximate distinct count and maximum string length, in a single pass."""
    profiles = []
    for field in df.schema:
        column = df[field.name]
        # Hash first so that the sketch supports every data type and counts empty strings.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )
        max_length = (
            F.max(F.length(column))
            if isinstance(field.dataType, StringType)
            else F.lit(None).cast("int")
        )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(column.isNull()).alias("null_count"),
                F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
                max_length.alias("max_length"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
