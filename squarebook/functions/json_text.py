"""Strict, type-aware access to the top-level members of a JSON object.

``from_json`` and ``parse_json`` are too permissive to validate financial messages: both ignore trailing text, and
``from_json`` does not distinguish ``"12.5"`` from ``12.5``. Each string and number is therefore first rewritten as
a string with a type marker, ``"abc"`` as ``"|abc"`` and ``12.5`` as ``"12.5|"``, which also preserves full numeric
precision. Spark's JSON parser then reads the result. The functions in this module hide the markers from callers.

Spark's parser also rejects valid JSON with very deep nesting or very long keys. Long inputs that it rejects, and
only those, fall back to a scanner without these limits.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from squarebook.functions.findings import prevent_filter_pushdown
from squarebook.functions.json_scan import scan_top_level_members
from squarebook.functions.money import AMOUNT

_TYPE_MARKER = "|"
# An unterminated string matches to the end of the input, so nothing is scanned twice.
_STRING = r'"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_NUMBER = r"((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))"
# Quoting the number in {1: 2} would turn invalid JSON into valid JSON.
_NOT_KEY_LOOKAHEAD = r"(?!\s*+:)"
_TOKEN = rf"(?s){_STRING}|(?<!\d){_NUMBER}{_NOT_KEY_LOOKAHEAD}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Shorter inputs cannot hit any parser limit, the lowest of which is 1,000 levels of nesting.
_PARSER_LIMIT_MIN_LENGTH = 1_000


def with_members(df: DataFrame, text: str) -> DataFrame:
    """Add a ``members`` map column with the top-level members of the JSON in column ``text``.

    The map is null unless the input is exactly one valid JSON object with no duplicate top-level keys.
    """
    marked_json = F.regexp_replace(text, _TOKEN, f'"$2{_TYPE_MARKER}$1"')
    # The input cannot forge the unmarked sentinel key "end". Finding it in the second element rules out trailing text.
    wrapped_json = F.concat(F.lit("["), marked_json, F.lit(',{"end":""}]'))
    payload = F.get("_values", 0)
    sentinel = F.get("_values", 1)
    keys = F.map_keys(payload)
    is_valid = F.map_contains_key(sentinel, "end") & (
        F.size(F.array_distinct(keys)) == F.size(keys)
    )
    parsed = prevent_filter_pushdown(
        F.from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    )
    fallback_text = F.when(
        F.col("_read").isNull() & (F.octet_length(text) >= _PARSER_LIMIT_MIN_LENGTH),
        F.col(text),
    )
    fallback_members = F.arrow_udf(
        _scan_json_batch, MapType(StringType(), StringType())
    )(fallback_text.cast("binary"))
    parsed_df = df.withColumn("_values", parsed).withColumn(
        "_read", prevent_filter_pushdown(F.when(is_valid, payload))
    )
    return parsed_df.withColumn("members", F.coalesce("_read", fallback_members)).drop(
        "_values", "_read"
    )


def member(name: str | Column) -> Column:
    """Look up ``name`` in the ``members`` column. Return null if it is missing or JSON null."""
    return F.col("members")[F.concat(F.lit(_TYPE_MARKER), F.lit(name))]


def explode_members(df: DataFrame) -> DataFrame:
    """Explode ``members`` into one row per member, with the key in ``member`` and the value in ``value``."""
    exploded_df = df.select("*", F.explode("members").alias("member", "value")).drop(
        "members"
    )
    return exploded_df.withColumn("member", string_value(F.col("member")))


def json_type(value: Column) -> Column:
    """Return the JSON type of ``value``: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_TYPE_MARKER), "string")
        .when(value.endswith(_TYPE_MARKER), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def string_value(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(value.startswith(_TYPE_MARKER), F.substr(value, F.lit(2)))


def number_text(value: Column) -> Column:
    """Return the raw text of an unquoted JSON number, or null for any other type."""
    return F.when(
        value.endswith(_TYPE_MARKER) & ~value.startswith(_TYPE_MARKER),
        F.substring_index(value, _TYPE_MARKER, 1),
    )


def rounded_amount(number: Column) -> Column:
    """Cast a numeric string (exponent allowed) to a dollar amount, rounding half-up. Return null on overflow."""
    magnitude = F.abs(number.cast("double"))
    # Guard against extreme exponents such as 1e-999999999, on which even try_cast raises or takes minutes.
    return F.when(magnitude < 0.001, 0).when(magnitude <= 1e16, number.try_cast(AMOUNT))


def exact_amount(number: Column) -> Column:
    """Cast a numeric string (exponent allowed) to a dollar amount. Return null unless the cast is lossless."""
    amount = rounded_amount(number)
    return F.when(
        _significant_digits(amount.cast("string")) == _significant_digits(number),
        amount,
    )


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))


def _scan_json_batch(texts: pa.Array) -> pa.Array:
    scanned = pa.array(
        map(_scan, texts.drop_null().to_pylist()), pa.map_(pa.string(), pa.string())
    )
    is_not_null = texts.is_valid().to_numpy(zero_copy_only=False)
    return scanned.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))


def _scan(text: bytes) -> dict[str, str | None] | None:
    members = scan_top_level_members(text.decode(errors="replace"))
    marked_members = {
        _add_type_marker(key): _add_type_marker(value) for key, value in members or ()
    }
    return (
        marked_members
        if members is not None and len(marked_members) == len(members)
        else None
    )


def _add_type_marker(token: str) -> str | None:
    if token.startswith('"'):
        # Replace unpaired surrogates with a question mark, matching Spark.
        return _TYPE_MARKER + json.loads(token).encode(errors="replace").decode()
    if token == "null":
        return None
    return token + _TYPE_MARKER if token[-1].isdigit() else token
