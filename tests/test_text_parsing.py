"""Compare the strict parsers with Python's standard library. Inputs are synthetic, and many are deliberately malformed."""

import csv
import json
import re
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from squarebook.functions import json_text
from squarebook.functions.csv_text import field_text, split_fields
from squarebook.functions.money import AMOUNT
from squarebook.functions.typed_text import strict_cast
from squarebook.sources.schemas import BIGINT, DATE, TEXT, TIMESTAMP, schema
from tests.support.rows import at, create_df

JSON_TYPES = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    tuple: "object",
    list: "array",
    type(None): "null",
}


def create_text_df(*values: str) -> DataFrame:
    return create_df(schema(text=TEXT), [{"text": value} for value in values])


def parse_csv_fields_with_stdlib(line: str) -> list[str | None] | None:
    if not re.fullmatch(r'(("([^"]|"")*"|[^,"]*),)+', line + ","):
        return None
    return [field or None for field in next(csv.reader([line], strict=True))]


def parse_json_members_with_stdlib(text: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        pairs = json.loads(
            text,
            object_pairs_hook=tuple,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(pairs, tuple) or len(dict(pairs)) < len(pairs):
        return None
    return {
        name: (JSON_TYPES[type(value)], value if isinstance(value, str) else None)
        for name, value in pairs
    }


def parse_json_members_with_spark(documents: list[str]) -> dict[str, dict | None]:
    parsed_df = json_text.with_members(create_text_df(*documents), "text")
    members_by_document = {
        row.text: None if row.members is None else {} for row in parsed_df.collect()
    }
    type_and_value_col = F.struct(
        json_text.json_type(F.col("value")), json_text.string_value(F.col("value"))
    )
    for text, name, type_and_value in (
        json_text.explode_members(parsed_df)
        .select("text", "member", type_and_value_col)
        .collect()
    ):
        members_by_document[text][name] = tuple(type_and_value)
    return members_by_document


def test_csv_splitting_matches_stdlib_for_all_short_lines():
    lines = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('a,"', repeat=length)
    ]
    fields_df = create_text_df(*lines).select(
        "text", F.transform(split_fields(F.col("text")), field_text)
    )
    assert dict(fields_df.collect()) == {
        line: parse_csv_fields_with_stdlib(line) for line in lines
    }


def test_very_long_fields_are_not_truncated():
    note = 'é, "quoted" \\ ' * 50_000
    line = 'first,"' + note.replace('"', '""') + '"'
    assert (
        create_text_df(line)
        .select(field_text(split_fields(F.col("text"))[1]))
        .first()[0]
        == note
    )
    document = json.dumps({"note": note})
    assert parse_json_members_with_spark([document]) == {
        document: {"note": ("string", note)}
    }


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (
            AMOUNT,
            {"-1.50": Decimal("-1.5"), "007.1000": Decimal("7.1")},
            ["1.005", "1.", ".5", "+1", "1e2", "9" * 17],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-3-1", "2025-03", "2025-03-01T", "0000-01-01"],
        ),
        (
            TIMESTAMP,
            {"2025-03-09 02:30:00": at("03-09 02:30")},
            ["2025-03-09", "2025-03-09 24:00:00"],
        ),
        (BIGINT, {"0012": 12}, ["-1", "1.0", "9" * 19, "١٢"]),
        (BooleanType(), {"TRUE": True, "0": False}, ["yes", "t"]),
        (DoubleType(), {"1.25": 1.25}, ["NaN", "inf", "1d"]),
    ],
)
def test_strict_cast_accepts_only_well_formed_values(data_type, accepted, refused):
    refused = refused + [
        padded for text in accepted for padded in (f" {text}", f"{text}\n")
    ]
    typed_df = create_text_df(*accepted, *refused).select(
        "text", strict_cast(F.col("text"), data_type)
    )
    assert dict(typed_df.collect()) == accepted | dict.fromkeys(refused)


def test_json_parsing_matches_stdlib_for_edge_cases():
    documents = [
        *(
            "{}",
            ' {"a" : 1}\n',
            '{"a":{"b":1,"b":2}}',
            '{"a":1,"A":2,"":3}',
            '{"a":"1|","b":"|1","c":"true"}',
        ),
        *(
            '{"a":"{\\"b\\":1}"}',
            '{"a":-0.0e+10}',
            '{"end":""}',
            '{"a":"\\ud83d\\ude42\\n"}',
        ),
        *(
            "",
            "null",
            "1",
            '"a"',
            "[{}]",
            '{"a":1}x',
            '{"a":1}{}',
            '{"a":1},{"end":""}',
            '{"a":1}]',
            '{"a":1,}',
        ),
        *(
            '{"a":1,"a":1}',
            '{"a":1,"\\u0061":2}',
            "{'a':1}",
            "{a:1}",
            "{1:1}",
            '{"a":01}',
            '{"a":NaN}',
            '{"a":1.}',
        ),
        *(
            '{"a":"\t"}',
            '{"a":"\\x"}',
            '{"a":"b',
            '{"a":"b\\',
            '{"a":1/**/}',
            '{"a":+1}',
            '{"a":--1}',
        ),
    ]
    assert parse_json_members_with_spark(documents) == {
        text: parse_json_members_with_stdlib(text) for text in documents
    }


def test_json_parsing_matches_stdlib_for_fuzzed_input():
    rng = Random(0)
    valid_document = '{"id":"T\\"1","n":-12.50e1,"m":0,"ok":true,"none":null,"in":{"n":[1,"2"]},"list":[]}'
    documents = set()
    for _ in range(5000):
        text = valid_document
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]",:\\|-.e01 nm'])
                + text[offset + rng.randint(0, 1) :]
            )
        documents.add(text)
    assert parse_json_members_with_spark(sorted(documents)) == {
        text: parse_json_members_with_stdlib(text) for text in documents
    }


def test_json_amount_must_fit_decimal_type_without_rounding():
    valid_amounts = [
        "0",
        "-0.0",
        "12.500",
        "1.25e1",
        "1250E-2",
        "9999999999999999.99",
        "1" + "0" * 60 + "e-60",
        "0e99",
    ]
    invalid_amounts = [
        "0.001",
        "1.0000000000000000000000000000000000000000001",
        "1e16",
        "1e400",
        "1e-400",
        "0.995",
    ]
    invalid_amounts += ["1e-99999999", "1e-2147483647", "1e2147483647", "1e99999999999"]
    amounts_df = create_text_df(*valid_amounts, *invalid_amounts).select(
        "text", json_text.exact_amount(F.col("text"))
    )
    assert dict(amounts_df.collect()) == {
        text: Decimal(text) for text in valid_amounts
    } | dict.fromkeys(invalid_amounts)
