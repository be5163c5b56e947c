"""Business day calendars for each currency, based on the public holidays of the countries that use it."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squarebook.functions.money import zero_if_null
from squarebook.operators.daily_series import DAY_KEY, date_window
from squarebook.operators.lookup import lookup_join
from squarebook.tuning import repartition_without_coalescing

_SATURDAY = 5


def currency_holidays(countries_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Count the countries observing a holiday per currency and ``holiday_date``."""
    dates_by_country_df = holidays_df.groupBy("country").agg(
        F.collect_set("holiday_date").alias("dates")
    )
    return (
        lookup_join(
            countries_df.distinct(),
            dates_by_country_df,
            ["country"],
            spread_by=["currency"],
        )
        .select("currency", F.explode("dates").alias("holiday_date"))
        .groupBy("currency", "holiday_date")
        .agg(F.count("*").alias("closed_countries"))
    )


def build_business_calendar(
    countries_df: DataFrame, holidays_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one row per currency and date in ``[start, end]``, with a business day flag and the previous business day."""
    closures_df = (
        currency_holidays(
            countries_df, holidays_df.filter(F.col("holiday_date").between(start, end))
        ).groupBy("currency")
        # The map is bounded: at most one entry per date.
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("holiday_date", "closed_countries"))
            ).alias("closed_on")
        )
    )
    currencies_df = (
        countries_df.select("currency").distinct().join(closures_df, "currency", "left")
    )
    business_day = F.when(F.col("is_business_day"), F.col("calendar_date"))
    preceding_window = date_window("calendar_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        repartition_without_coalescing(currencies_df, "currency")
        .withColumn("calendar_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .select(
            "currency",
            "calendar_date",
            zero_if_null(F.expr("closed_on[calendar_date]")).alias("closed_countries"),
        )
        .withColumn(
            "is_business_day",
            (F.weekday("calendar_date") < _SATURDAY) & (F.col("closed_countries") == 0),
        )
        .withColumn("previous_business_day", F.max(business_day).over(preceding_window))
    )


def mark_holidays_non_trading(
    snapshot_df: DataFrame, countries_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Set ``is_trading_day`` to false on dates when any country that uses the currency has a holiday."""
    closures_df = currency_holidays(countries_df, holidays_df).withColumnRenamed(
        "holiday_date", "snapshot_date"
    )
    is_open = F.col("is_trading_day") & F.col("closed_countries").isNull()
    return (
        snapshot_df.join(closures_df, DAY_KEY, "left")
        .withColumn("is_trading_day", is_open)
        .select(snapshot_df.columns)
    )
