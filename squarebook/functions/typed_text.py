"""Strict casting of raw text to typed values.

Spark's casts trim, round and accept partial dates. That is too permissive for financial feeds, so each cast
first validates the exact format of the text. Invalid values become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_PATTERNS_BY_TYPE = {
    DateType(): DATE_PATTERN,
    TimestampNTZType(): f"{DATE_PATTERN} {TIME_PATTERN}",
    DoubleType(): r"-?\d++(?:\.\d++)?",
    LongType(): r"\d++",
    BooleanType(): "(?i:true|false|1|0)",
}


def cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``. Return null unless it fully matches ``pattern`` and is a valid value."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``. Return null unless it has the expected format and fits without rounding."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DecimalType):
        return cast_if_matches(
            text, rf"-?\d++(?:\.(?=\d)\d{{0,{data_type.scale}}}0*+)?", data_type
        )
    return cast_if_matches(text, _PATTERNS_BY_TYPE[data_type], data_type)
