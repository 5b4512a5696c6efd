"""Tests for language identification and quality scoring on held-out texts."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cuadre.frames import literal_table
from cuadre.llm.features import SparseRows
from cuadre.llm.language import (
    count_ngrams,
    fit_temperature,
    softmax,
    train_language_model,
)
from cuadre.llm.quality import FactorisationMachine, train_quality_model
from tests.compare import collect_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text, words


def test_identifies_language_from_full_text(scattered, draw):
    languages = ["en"] * 300 + ["es"] * 100 + ["ru"] * 6
    train_rows = [
        (doc_id, generate_text(draw, 30, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    train_rows += [
        train_rows[0],
        (None, "th", "en"),
        (900, None, "xx"),
        (901, "12", "xx"),
        (902, generate_text(draw, 9), None),
    ]
    model = train_language_model(
        documents(scattered, train_rows, "doc_id long, text string, lang string"),
        max_examples=150,
    )
    assert model.languages == ("en", "es", "ru")
    assert (
        0
        < np.count_nonzero(model.weights)
        < 0.7 * np.count_nonzero(model.idf < model.idf.max()) * 3
    )

    held_out = [
        (generate_text(draw, 15, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    held_out += [
        (f"{generate_text(draw, 3000)} {generate_text(draw, 60_000, 'es')}", "es"),
        (generate_text(draw, 20, "ru").upper(), "ru"),
    ]
    held_out += [(None, "und"), ("", "und"), ("42 + 😀 ½", "und")]
    test_rows = [(doc_id, text) for doc_id, (text, _) in enumerate(held_out)]
    predictions = collect_rows(
        model.predict(
            documents(scattered, [*test_rows, test_rows[0], (None, test_rows[0][1])])
        )
    )
    assert [lang for _, lang, _ in predictions[:-2]] == [lang for _, lang in held_out]
    assert predictions[0][1:] == predictions[-2][1:] == predictions[-1][1:]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )


def test_ngrams_do_not_cross_document_boundaries():
    single_counts = count_ngrams(pa.array(["añb"]))
    batch_counts = count_ngrams(pa.array(["", "xyz", "añb", "qrs"]))
    assert np.array_equal(single_counts[0], batch_counts[2])


def test_temperature_calibration_recovers_logit_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    targets = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_factorisation_machine_logits_match_pairwise_sum():
    model = FactorisationMachine(0.5, np.random.default_rng(0).normal(size=(9, 4)))
    features = {1: 0.5, 4: -2.0, 5: 1.0, 8: 3.0}
    weights = model.parameters[:, 0]
    factors = model.parameters[:, 1:]
    linear_term = sum(weights[index] * value for index, value in features.items())
    interaction_term = sum(
        factors[i] @ factors[j] * features[i] * features[j]
        for i, j in combinations(features, 2)
    )
    rows = SparseRows(
        np.array(list(features)), np.array(list(features.values())), np.array([0, 0, 4])
    )
    assert model.logits(rows) == pytest.approx(
        [0.5, 0.5 + linear_term + interaction_term]
    )


def test_factorisation_machine_learns_xor():
    pairs = np.array([[0, 2], [0, 3], [1, 2], [1, 3]] * 150)
    rows = SparseRows(
        pairs.ravel(), np.ones(pairs.size, np.float32), 2 * np.arange(len(pairs) + 1)
    )
    labels = pairs.sum(axis=1) % 2
    assert (
        (FactorisationMachine.fit(rows, labels, steps=4000).logits(rows) > 0) == labels
    ).all()


def test_quality_model_separates_prose_from_junk(scattered, draw):
    junk_builders = [
        lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
        lambda tokens: " ".join(word for word in tokens[:4] for _ in range(15)),
        lambda tokens: " ".join(f"{word}##" for word in tokens),
    ]
    text_builders = [" ".join] * 5 + junk_builders
    rows = [
        (
            doc_id,
            text_builders[doc_id % 8](words(draw, draw.randint(20, 200))),
            doc_id % 7,
        )
        for doc_id in range(480)
    ]
    labels = [(doc_id, int(doc_id % 8 < 5)) for doc_id in range(400)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (-5, 0),
    ]
    edge_case_rows = [
        (500, None, None),
        (501, "", None),
        (502, generate_text(draw, 60_000), -3),
        (None, rows[0][1], 0),
        rows[0],
    ]
    docs_df = documents(
        scattered, rows + edge_case_rows, "doc_id long, text string, depth int"
    )
    model = train_quality_model(
        docs_df,
        literal_table(scattered, labels, "doc_id long, label int"),
        ["depth", "name"],
    )

    scored_rows = collect_rows(model.score(docs_df))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 8 < 5) for doc_id in range(400, 480)
    )
    assert scores[500] == scores[501] and scores[None] == scores[0]
