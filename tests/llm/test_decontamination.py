import math
from random import Random

import pytest

from squarebook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    alphanumeric_tokens,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    random_words,
    table,
)
from tests.support.compare import assert_same_rows, values

ITEMS_SCHEMA = "item_id long, text string"


def reference_overlap(
    text: str | None, items: list[tuple], containment: float
) -> tuple:
    words = alphanumeric_tokens(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, alphanumeric_tokens(item_text)) for item_id, item_text in items
    ):
        window_size, ngram_size = min(len(item_words), 10), min(len(item_words), 3)
        offsets = range(window_size - ngram_size + 1)
        for item_start in (
            range(len(item_words) - window_size + 1)
            if set(item_words) & set(words)
            else ()
        ):
            for start in range(len(words) - window_size + 1):
                n_matches = sum(
                    words[start + i : start + i + ngram_size]
                    == item_words[item_start + i :][:ngram_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_contamination_matches_sliding_window_reference(either_size, containment):
    rng = Random(0)
    passages = [
        random_words(rng, length, vocabulary=12)
        for length in (2, 3, 5, 9, 10, 11, 16, 25)
    ]
    passages += [["Rare"], ["é" * 20, "x" * 9, "y" * 17], ["again"] * 12]
    items = [(5 * i, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        items[7],
        (3, items[7][1]),
        (None, "no id"),
        (4, None),
        (6, "..."),
        (0, "with two"),
    ]

    rows = make_edge_case_rows()
    for i in range(120):
        words = list(rng.choice(passages))[rng.randint(0, 1) :] or ["nothing"]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "other"
        words = [
            *random_words(rng, rng.randint(0, 3), 12),
            *words,
            *random_words(rng, rng.randint(0, 3), 12),
        ]
        rows.append((i, rng.choice([" ", ",\n", "_"]).join(words).title()))

    actual = find_contamination(
        make_documents(rows), table(ITEMS_SCHEMA, items), containment=containment
    )
    expected = [
        (doc_id, *reference_overlap(text, items, containment)) for doc_id, text in rows
    ]
    assert values(actual, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        expected
    )


def test_drops_only_contaminated_rows_without_matching_across_documents(either_size):
    clean_rows = [*make_edge_case_rows(), (1, "the secret"), (2, "answer is here")]
    contaminated_rows = [
        (None, "The SECRET answer!"),
        (998, "z " * 50_000 + "the secret answer"),
    ]
    actual = drop_contaminated(
        make_documents(clean_rows + contaminated_rows),
        table(ITEMS_SCHEMA, [(1, "the secret answer")]),
    )
    assert_same_rows(actual, make_documents(clean_rows))


def test_shared_instruction_prefix_matches_every_item(either_size):
    instruction = "read the question below with care and then answer it in one word"
    items = [(i, f"{instruction} q{i}") for i in range(300)]
    rows = [
        (i, f"d{i} {instruction}" if i % 3 == 0 else f"d{i} clean") for i in range(300)
    ]
    actual = find_contamination(make_documents(rows), table(ITEMS_SCHEMA, items))
    contaminated_result = (13, sorted(map(str, range(300))))
    clean_result = (0, [])
    expected = [
        (i, *(contaminated_result if i % 3 == 0 else clean_result)) for i in range(300)
    ]
    assert values(actual, "doc_id", "n_hit", "item_ids") == expected


def test_empty_inputs_produce_no_hits():
    assert values(
        find_contamination(make_documents([(1, "a b")]), table(ITEMS_SCHEMA, []))
    ) == [(1, 2, 0, [], [])]
    assert find_contamination(
        make_documents([]), table(ITEMS_SCHEMA, [(1, "a b")])
    ).isEmpty()
