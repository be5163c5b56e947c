"""Tests for toxicity scoring and lexicon training. The insults and their obfuscated variants are synthetic."""

from random import Random

import pytest

from squarebook.llm.folding import normalize_words
from squarebook.llm.queries import (
    document_toxicity,
    read_table,
    learn_lexicon_on_train_split,
)
from squarebook.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    Matcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import make_documents, make_edge_case_rows, random_words, table
from tests.support.compare import assert_same_rows, values

LABELS_SCHEMA = "doc_id long, toxic int"


def count_term_hits(
    text: str, *terms: str, exceptions: tuple[str, ...] = ()
) -> dict[str, int]:
    rates = Matcher(
        Lexicon(dict.fromkeys(terms, 1.0), exceptions, padding_words=0)
    ).rates(text.encode())
    return {
        terms[index]: round(rate * len(normalize_words(text)) / 100)
        for index, rate in rates.items()
    }


def make_labelled_texts(rng: Random) -> list[tuple[str, int]]:
    """Return ``(text, label)`` pairs for 40 toxic and 360 clean texts.

    Each toxic text contains three words that share a synthetic stem; 30 of the clean texts contain one such word.
    """

    def make_text(n_insults: int) -> str:
        return " ".join(
            [
                *random_words(rng, 80, 2000),
                *(f"grzk{rng.choice('abcdefgh')}" for _ in range(n_insults)),
            ]
        )

    return [
        (make_text(n_insults), int(n_insults == 3))
        for n_insults in [3] * 40 + [1] * 30 + [0] * 330
    ]


def train_lexicon(rows: list[tuple[int, tuple[str, int]]]) -> Lexicon:
    docs_df = make_documents((doc_id, text) for doc_id, (text, _) in rows)
    return learn_lexicon(
        docs_df, table(LABELS_SCHEMA, ((doc_id, toxic) for doc_id, (_, toxic) in rows))
    )


@pytest.mark.parametrize(
    "disguise",
    ["LOSER!", "l0s3r", "1o$er", "lоsеr", "ｌｏｓｅｒ", "𝐥𝐨𝐬𝐞𝐫", "lo\u200bs\u00ader"],
)
def test_matches_obfuscated_word(disguise):
    assert count_term_hits(f"what a {disguise}", "loser") == {"loser": 1}


def test_does_not_match_numbers_accented_words_or_substrings():
    assert count_term_hits("455 closer losers lóser", "ass", "loser") == {}


def test_counts_stems_phrases_and_adjacent_matches():
    hits = count_term_hits(
        "Idiots, idiot idiot: shut\nup", "idiot*", "idiot", "shut up"
    )
    assert hits == {"idiot*": 3, "idiot": 2, "shut up": 1}


def test_exception_phrase_suppresses_only_matches_within_its_span():
    text = "trash can trash. Take out the trash, trash candy, white trash can"
    hits = count_term_hits(
        text, "trash", "white trash", exceptions=("trash can", "take out the trash")
    )
    assert hits == {"trash": 2, "white trash": 1}


def test_score_is_length_normalized_and_does_not_truncate_long_text():
    score = Matcher(ENGLISH_INSULTS).score
    assert (
        score(b"you stupid idiot")
        > 0.9
        > 0.1
        > score(b"you stupid idiot" + b" fine" * 1000)
        > score(b"")
    )
    assert score(b"fine " * 100_000 + b"idiot " * 2000) > 0.9


def test_edge_case_rows_are_scored_and_pass_filter_unchanged():
    clean_df = make_documents(make_edge_case_rows())
    docs_df = make_documents([*make_edge_case_rows(), (None, "idiot"), (998, "m0r0n")])
    assert [score >= 0.3 for score in values(score_toxicity(docs_df), "score")] == [
        False
    ] * clean_df.count() + [True] * 2
    assert_same_rows(drop_toxic(docs_df), clean_df)
    assert drop_toxic(docs_df, Lexicon({})).count() == docs_df.count()


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), (make_edge_case_rows(), [(None, 1), (1000, None), (1003, 0)])],
)
def test_returns_default_lexicon_when_a_class_is_missing(rows, labels):
    assert (
        learn_lexicon(make_documents(rows), table(LABELS_SCHEMA, labels))
        == ENGLISH_INSULTS
    )


def test_learns_stem_despite_many_duplicates_of_one_toxic_text(either_size):
    rng = Random(0)

    def make_text(*insults: str) -> str:
        return " ".join([*random_words(rng, 80, 2000), *insults])

    toxic_texts = [
        make_text(*(f"grzk{rng.choice('abcdefgh')}" for _ in range(3)))
        for _ in range(40)
    ]
    texts = [*toxic_texts, *[toxic_texts[0]] * 200, *(make_text() for _ in range(360))]
    labels = [(doc_id, int(doc_id < 240)) for doc_id in range(len(texts))]
    edge_case_labels = [(None, 1), (0, 0), (1000, 1), (1007, 0)]
    lexicon = learn_lexicon(
        make_documents([*enumerate(texts), *make_edge_case_rows()]),
        table(LABELS_SCHEMA, labels + edge_case_labels),
    )
    score = Matcher(lexicon).score
    assert score(make_text("grzkx", "GRZKy", "grzkz").encode()) >= 0.3
    assert max(score(make_text().encode()) for _ in range(200)) < 0.3


def test_learns_stem_despite_many_duplicates_of_long_toxic_text_without_stem(
    either_size,
):
    rng = Random(0)
    long_text = " ".join([*random_words(rng, 1500, 2000), *["idiot"] * 60])
    rows = [*enumerate(make_labelled_texts(rng)), (400, (long_text, 1))]
    duplicates_with_new_ids = [(doc_id, (long_text, 1)) for doc_id in range(401, 600)]
    lexicon = train_lexicon(rows + duplicates_with_new_ids)
    score = Matcher(lexicon).score
    assert (
        score(
            " ".join([*random_words(rng, 80, 2000), "grzkx", "GRZKy", "grzkz"]).encode()
        )
        >= 0.3
    )
    assert (
        max(score(" ".join(random_words(rng, 80, 2000)).encode()) for _ in range(200))
        < 0.3
    )
    assert lexicon == train_lexicon(rows) == train_lexicon(rows + [rows[-1]] * 199)


def test_learns_stem_despite_many_near_duplicates_of_long_toxic_text(either_size):
    rng = Random(0)
    words = [*random_words(rng, 1500, 2000), *["idiot"] * 60]
    near_duplicates = [
        (" ".join([*words[:i], "edited", *words[i + 1 :]]), 1)
        for i in rng.sample(range(1500), 200)
    ]
    score = Matcher(
        train_lexicon([*enumerate(make_labelled_texts(rng) + near_duplicates)])
    ).score
    assert (
        score(
            " ".join([*random_words(rng, 80, 2000), "grzkx", "GRZKy", "grzkz"]).encode()
        )
        >= 0.3
    )
    assert (
        max(score(" ".join(random_words(rng, 80, 2000)).encode()) for _ in range(200))
        < 0.3
    )


def test_learns_stem_despite_one_toxic_text_with_large_vocabulary():
    long_text = " ".join(f"v{i} idiot" for i in range(100_000))
    assert (
        "grzk*"
        in train_lexicon(
            [*enumerate(make_labelled_texts(Random(0))), (400, (long_text, 1))]
        ).weights
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        document_toxicity(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    # 5% of the texts labelled toxic are junk with no toxic terms, which limits recall.
    assert positive_rate_by_label[1] >= 0.95 and positive_rate_by_label[0] < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    labels_df = read_table(spark, sample, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    assert learn_lexicon_on_train_split(
        docs_df.repartition(3), flipped_df
    ) == learn_lexicon_on_train_split(docs_df, labels_df)
