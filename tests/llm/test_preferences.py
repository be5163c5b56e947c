"""Tests for preference pair formatting. All chat turns are synthetic."""

from itertools import takewhile
from random import Random

import pytest
from pyspark.sql import functions as F

from squarebook.llm.preferences import (
    ChatTemplate,
    format_pairs,
    format_preferences,
    format_turns,
)
from tests.llm.corpus import table
from tests.support.compare import values

MINIMAL_TEMPLATE = ChatTemplate("<", ">", "$", "|")


def turns(rows: list[tuple]):
    conflicting_columns = dict.fromkeys(
        ["part", "chosen", "is_chosen", "prompt"], F.lit("mine")
    )
    return table("conv_id long, turn long, role string, text string", rows).withColumns(
        conflicting_columns
    )


def test_shared_prefix_is_rendered_once_and_loss_covers_only_assistant_turns():
    prefix = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prefix,
        (1, 3, "assistant", "4 🙂"),
        (1, 4, "user", "Sure?"),
        (1, 5, "assistant", "Yes"),
    ]
    rejected = [*prefix, (1, 3, "assistant", "5"), (1, 4, "user", "Sure?")]
    pair = format_preferences(turns(chosen), turns(rejected)).first()
    assert pair.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert (
        pair.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nSure?<|im_end|>\n"
    )
    assert [pair.chosen[start:stop] for start, stop in pair.chosen_loss] == [
        "4 🙂<|im_end|>",
        "Yes<|im_end|>",
    ]
    assert [pair.rejected[start:stop] for start, stop in pair.rejected_loss] == [
        "5<|im_end|>"
    ]


def test_handles_null_duplicate_and_unpaired_turns():
    long_text = "x" * 300_000
    shared_rows = [
        (1, 0, None, None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    chosen = [
        *shared_rows,
        *shared_rows,
        (2, None, "user", "last"),
        (3, 0, "user", long_text),
    ]
    pairs = format_preferences(
        turns(chosen), turns([*shared_rows, (4, 0, "user", "")]), MINIMAL_TEMPLATE
    )
    assert values(pairs, "conv_id", "prompt", "chosen", "rejected") == [
        (1, "<unknown>$|", "", ""),
        (2, "", "<user>last$|", ""),
        (2, "<user>a$|<user>b$|", "", ""),
        (3, "", f"<user>{long_text}$|", ""),
        (4, "", "", "<user>$|"),
    ]
    assert format_preferences(turns([]), turns([])).isEmpty()


def test_format_turns_drops_rows_with_null_is_chosen():
    turns_df = turns(
        [
            (1, 0, "user", "both"),
            (1, 1, "assistant", "good"),
            (1, 1, "assistant", "bad"),
            (2, 0, "user", "?"),
        ]
    )
    is_chosen_expr = "map('both', array(true, false), 'good', array(true), 'bad', array(false))[text]"
    pairs = format_turns(
        turns_df.withColumn("is_chosen", F.explode_outer(F.expr(is_chosen_expr))),
        MINIMAL_TEMPLATE,
    )
    assert values(pairs, "prompt", "chosen", "rejected") == [
        ("<user>both$|", "<assistant>good$|", "<assistant>bad$|")
    ]


def test_paired_rows_are_formatted_without_a_shuffle():
    user_turn = ("user", "q")
    turns_type = "array<struct<role string, text string>>"
    rows = [
        (None, None, None),
        (
            1,
            [user_turn, ("assistant", "yes"), user_turn],
            [user_turn, ("assistant", "no"), user_turn],
        ),
        *[(2, [None, user_turn], [(None, "")])] * 2,
        (3, [], [("user", "x" * 300_000)]),
    ]
    input_df = table(
        f"conv_id long, chosen {turns_type}, rejected {turns_type}", rows
    ).withColumn("shared_turns", F.lit("mine"))
    pairs = format_pairs(input_df, MINIMAL_TEMPLATE)
    assert values(pairs) == [
        (None, 0, "", "", [], "", []),
        (
            1,
            1,
            "<user>q$|",
            "<assistant>yes$|<user>q$|",
            [(11, 15)],
            "<assistant>no$|<user>q$|",
            [(11, 14)],
        ),
        *[(2, 1, "<unknown>$|", "<user>q$|", [], "", [])] * 2,
        (3, 0, "", "", [], f"<user>{'x' * 300_000}$|", []),
    ]
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert format_pairs(input_df.limit(0)).isEmpty()


@pytest.mark.parametrize("turns_per_row", [3, 512])
def test_concatenated_parts_match_reference_rendering(either_size, turns_per_row):
    rng = Random(0)

    def generate_turns(max_turns: int) -> list[tuple]:
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, max_turns))
        ]

    def render(messages: list[tuple]) -> str:
        return "".join(f"<{role}>{text}$|" for role, text in messages)

    pairs = [
        [prefix + generate_turns(2) + suffix for _ in range(2)]
        for prefix, suffix in (
            (generate_turns(8), generate_turns(8)) for _ in range(40)
        )
    ]
    rows_by_side = [
        [
            (conv_id, turn_index, *turn)
            for conv_id, pair in enumerate(pairs)
            for turn_index, turn in enumerate(pair[side])
        ]
        for side in range(2)
    ]
    rows = sorted(
        format_preferences(
            *map(turns, rows_by_side), MINIMAL_TEMPLATE, turns_per_row
        ).collect()
    )
    for conv_id, (chosen, rejected) in enumerate(pairs):
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected),
                )
            )
        )
        parts = [row for row in rows if row.conv_id == conv_id]
        concatenated = [
            "".join(row[name] for row in parts)
            for name in ("prompt", "chosen", "rejected")
        ]
        assert concatenated == [
            render(chosen[:prefix_len]),
            render(chosen[prefix_len:]),
            render(rejected[prefix_len:]),
        ]
        loss_texts = [
            row.chosen[start:stop] for row in parts for start, stop in row.chosen_loss
        ]
        assert loss_texts == [
            f"{text}$" for role, text in chosen[prefix_len:] if role == "assistant"
        ]
