"""Tests for the JSON scanner, using synthetic inputs that are mostly corrupted on purpose."""

import json
from random import Random

from squarebook.functions.json_scan import scan_top_level_members

VALID_JSON = r"""{"a": [1, -0.5e+3, {"b": [], "c": {}}], "d\u00e9": "x\"y", "e": null, "f": true, "g": {"h": [[false]]}}"""


def parse_json_keys_with_stdlib(text: str) -> list[str] | None:
    try:
        parsed = json.loads(text, object_pairs_hook=tuple)
    except ValueError:
        return None
    return [key for key, _ in parsed] if isinstance(parsed, tuple) else None


def test_scan_returns_first_token_of_each_member_value():
    assert [value for _, value in scan_top_level_members(VALID_JSON)] == [
        "[",
        r'"x\"y"',
        "null",
        "true",
        "{",
    ]


def test_scan_matches_stdlib_parser_on_fuzzed_input():
    rng = Random(0)
    for _ in range(20_000):
        text = VALID_JSON
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]:,"\\ 0-e\n\x00'])
                + text[offset + rng.randint(0, 3) :]
            )
        members = scan_top_level_members(text)
        assert (
            members and [json.loads(key) for key, _ in members]
        ) == parse_json_keys_with_stdlib(text)
