"""A strict JSON scanner with no limit on nesting depth or on key, string or number length."""

import re

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        |(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        |(?P<end>\Z)
        |(?P<other>.)
    )""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_VALUE_START_TOKENS = frozenset({"string", "scalar", "{", "["})


def scan_top_level_members(text: str) -> list[tuple[str, str]] | None:
    """Return each top-level member's raw key and first value token, or ``None`` unless ``text`` is one JSON object."""
    members = []
    bracket_stack = []
    expected = {"{"}
    key = ""
    for match in _TOKEN.finditer(text):
        token = match[match.lastgroup]
        token_type = token if match.lastgroup == "other" else match.lastgroup
        if token_type == "string" and "name" in expected:
            key, expected = token, {":"}
            continue
        if token_type not in expected:
            return None
        if token_type == "end":
            return members
        if token_type in _VALUE_START_TOKENS and len(bracket_stack) == 1:
            members.append((key, token))

        if token_type == ":":
            expected = _VALUE_START_TOKENS
        elif token_type == ",":
            expected = _entry_start_tokens(bracket_stack[-1])
        elif token_type in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token_type])
            expected = {bracket_stack[-1], *_entry_start_tokens(bracket_stack[-1])}
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            expected = {",", bracket_stack[-1]} if bracket_stack else {"end"}
    return None


def _entry_start_tokens(closing_bracket: str) -> frozenset[str]:
    """Return the token types that can start an object member or an array element."""
    return frozenset({"name"}) if closing_bracket == "}" else _VALUE_START_TOKENS
