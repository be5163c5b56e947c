from random import Random

import pytest

from squarebook.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.corpus import (
    split_on_whitespace,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    random_words,
)
from tests.support.compare import values


def reference_substring_removal(rows: list[tuple], window: int) -> list[tuple]:
    def build_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_by_ngram, result = {}, []
    for doc_id, text in sort_rows(rows):
        words, removed_indices = split_on_whitespace(text), set()
        for start, ngram in enumerate(
            build_ngrams(words) if doc_id is not None else []
        ):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed_indices.update(range(start, start + window))
        result.append(
            (
                doc_id,
                len(words),
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_indices
                ),
            )
        )
    return sort_rows(result)


def test_removes_50_word_but_not_49_word_repeats_at_every_offset():
    rng = Random(0)
    passage = random_words(rng, 50)
    rows = [(0, " ".join(passage))]
    for offset in range(1, 33):
        prefix = [f"own{offset}"] * offset
        rows += [
            (offset, " ".join(prefix + passage)),
            (100 + offset, " ".join([*prefix, f"x{offset}", *passage[1:]])),
        ]
    removed = dict(
        values(
            remove_repeated_passages(make_documents(rows).repartition(8)),
            "doc_id",
            "removed",
        )
    )
    assert removed == {
        doc_id: [(doc_id, doc_id + 50)] * (0 < doc_id < 100) for doc_id, _ in rows
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_overlapping_repeat_removal_matches_brute_force(either_size, partitions):
    rng = Random(partitions)
    ids = [*rng.sample(range(-200, 200), 150), 5, 5, None, (1 << 63) - 1]
    rows = [
        (doc_id, rng.choice(" \n\t").join(random_words(rng, rng.randint(0, 60), 2)))
        for doc_id in ids
    ]
    cleaned_df = remove_repeated_passages(
        make_documents(rows).repartition(partitions), 12, DifferenceCover(7, (0, 1, 3))
    )
    assert values(
        cleaned_df, "doc_id", "n_words", "text"
    ) == reference_substring_removal(rows, 12)


def test_handles_edge_case_rows_and_repeats_within_documents():
    passage = " ".join(random_words(Random(0), 55))
    rows = [
        *make_edge_case_rows(),
        (1, f"{passage} a {passage}"),
        *[(2, f"b {passage} c {passage} d")] * 2,
        (None, passage),
    ]
    rows += [(3, "z " * 50), (0, passage.upper())]
    cleaned_df = remove_repeated_passages(make_documents(rows).repartition(9))
    assert values(
        cleaned_df, "doc_id", "n_words", "text"
    ) == reference_substring_removal(rows, 50)
    assert remove_repeated_passages(make_documents([])).isEmpty()


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
