from random import Random

import numpy as np
import pytest

from squarebook.llm.byte_cnn import train
from squarebook.llm.language import identify_languages, train_language_model
from squarebook.llm.queries import document_languages
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support.compare import values

# Synthetic languages. The first two share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "ab": ["ka", "to", "mi"],
    "ba": ["ak", "ot", "im"],
    "cy": ["до", "ре", "ми"],
}


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_training_rows() -> list[tuple]:
    labelled_rows = [
        (i, generate_text(language, 60, i), language)
        for language in SYLLABLES
        for i in range(20)
    ]
    return [
        *labelled_rows,
        (1, None, "xx"),
        (2, "12 34", "xx"),
        (None, generate_text("ab", 9), "ab"),
        (3, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model():
    return train_language_model(make_documents(make_training_rows()), steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 123, (12, 16))
    labels = np.arange(12) % 3
    network = train(windows, labels, widths=(2, 3), filters=4, steps=1)

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[np.arange(12), labels].astype(float)
        ).mean()

    parameters = [*network.kernels, network.dense, network.bias]
    for parameter, gradient in zip(parameters, network.gradients(windows, labels)):
        max_grad_index = np.abs(gradient).argmax()
        loss_before = compute_loss()
        parameter.flat[max_grad_index] += 1e-3
        assert (compute_loss() - loss_before) / 1e-3 == pytest.approx(
            gradient.flat[max_grad_index], rel=0.05
        )


def test_prediction_uses_entire_text(model):
    texts = [
        generate_text("ab", 4, 99),
        generate_text("ba", 30, 99).upper(),
        generate_text("ab", 2000) + " " + generate_text("cy", 9000),
    ]
    predictions = values(identify_languages(make_documents(enumerate(texts)), model))
    assert (
        [language for _, language, _ in predictions]
        == ["ab", "ba", "cy"]
        == list(model.languages)
    )
    assert 0.8 < predictions[2][2] < 0.95


def test_texts_without_letters_are_undetermined(model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 € 🙂")]
    predictions = values(identify_languages(make_documents(rows), model))
    undetermined = [
        (doc_id, score) for doc_id, language, score in predictions if language == "und"
    ]
    assert undetermined == [(doc_id, 0) for doc_id in (None, 1, 1000, 1001, 1002, 1004)]
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_partitioning_does_not_change_the_model(model):
    retrained = train_language_model(
        make_documents(make_training_rows()[::-1]).repartition(5), steps=150
    )
    assert np.array_equal(retrained.network.dense, model.network.dense)


def test_handles_empty_training_and_inference_inputs(model):
    assert values(
        identify_languages(
            make_documents([(1, "word")]), train_language_model(make_documents([]))
        )
    ) == [(1, "und", 0)]
    assert identify_languages(make_documents([]), model).isEmpty()


def test_accuracy_on_held_out_documents(spark, sample, sample_documents):
    results = zip(
        values(document_languages(spark, sample)), sample_documents, strict=True
    )
    assert (
        np.mean(
            [
                predicted == row["lang"]
                for (_, held_out, predicted, _), row in results
                if held_out
            ]
        )
        > 0.98
    )
