from random import Random

import pytest

from squarebook.llm.licenses import BASE_PHRASES, NOTICES, Template, scan_licenses
from squarebook.llm.queries import license_findings
from tests.llm.corpus import (
    alphanumeric_tokens,
    make_documents,
    sort_rows,
    make_edge_case_rows,
)
from tests.support.compare import values


def reference_notices(text: str | None, templates) -> list[tuple]:
    words, matches = alphanumeric_tokens(text), []
    for template_index, template in enumerate(templates):
        keywords = [
            (offset, word)
            for offset, (word, is_key) in enumerate(template.words())
            if is_key
        ]
        for start in (
            start for start, word in enumerate(words) if word == keywords[0][1]
        ):
            if all(
                words[start + offset - keywords[0][0] :][:1] == [word]
                for offset, word in keywords
            ):
                matches.append((start, template_index, template.label))
    return sorted(matches)


@pytest.mark.parametrize("probes", [1, 3])
def test_indexed_scan_matches_brute_force_reference(either_size, probes):
    rng = Random(0)
    templates = (*BASE_PHRASES, *NOTICES, Template("echo", "by [cc cc] x [É by]"))
    fragments = [
        *(template.wording for template in templates),
        "CC",
        "by",
        "license",
        "rights",
        "é",
        "MİT License",
    ]
    texts = [
        rng.choice([" ", "\n", "-", ""]).join(rng.choices(fragments, k=6))
        for _ in range(80)
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, "MIT license"),
        (998, "cc by"),
        (99, "by " * 40_000 + "cc by"),
    ]
    results = scan_licenses(make_documents(rows), templates, probes).collect()
    actual = [
        (row.doc_id, row.n_words, [notice[:3] for notice in row.notices])
        for row in results
    ]
    expected = [
        (doc_id, len(alphanumeric_tokens(text)), reference_notices(text, templates))
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_substitutions_lower_score_but_key_phrases_must_match_at_exact_offsets():
    template = Template("own", "Free [to use] by anyone, [at no charge]")
    texts = [
        "Free to use by anyone at no charge",
        "to use by friends at no charge",
        "Free to use by anyone at a charge",
        "Free to use by just anyone at no charge",
    ]
    results = values(scan_licenses(make_documents(enumerate(texts)), [template]))
    exact_scores, partial_scores, *other_scores = (
        [notice.score for notice in notices] for *_, notices in results
    )
    assert (
        exact_scores == [1]
        and 0.5 < partial_scores[0] < 0.9
        and other_scores == [[], []]
    )


def test_lowercases_only_ascii_letters():
    texts = ["KEEP IT É", "\N{KELVIN SIGN}eep it", "keep İt"]
    results = values(
        scan_licenses(make_documents(enumerate(texts)), [Template("own", "[keep it]")])
    )
    assert [(n_words, len(notices)) for _, n_words, notices in results] == [
        (3, 1),
        (2, 0),
        (2, 0),
    ]


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(make_documents([]), [Template("vague", "some words")])


def test_empty_input_produces_no_findings():
    assert scan_licenses(make_documents([])).isEmpty()


def test_base_phrase_findings_match_reference_on_sample(
    spark, sample, sample_documents
):
    for actual, row in zip(
        values(license_findings(spark, sample)), sample_documents, strict=True
    ):
        base_matches = reference_notices(row["text"], BASE_PHRASES)
        starts = [start for start, *_ in base_matches] or [None]
        labels = sorted({label for *_, label in base_matches})
        assert actual[:5] == (
            row["doc_id"],
            len(alphanumeric_tokens(row["text"])),
            len(base_matches),
            starts[0],
            starts[-1],
        )
        assert actual[5] == ",".join(labels) and set(labels) <= set(
            actual[6].split(",")
        )
