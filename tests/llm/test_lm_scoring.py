import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import DOCUMENT_COLUMNS, create_test_df, sort_rows, generate_text
from visitcast.llm import lm_scoring, log_bilinear
from visitcast.llm.lm_scoring import ModelSettings, fit_language_model, score_documents
from visitcast.llm.log_bilinear import NOISE_SAMPLES, LogBilinear, Scorer

SMALL_MODEL_SETTINGS = ModelSettings(word_symbols=40, spelling_symbols=8, stages=2)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def random_network():
    rng = np.random.default_rng(1)
    untrained = LogBilinear.untrained(
        rng.dirichlet(np.ones(9)), context=2, dimension=4, seed=1
    )
    return untrained._replace(weights=rng.normal(0, 0.7, untrained.weights.shape)), rng


def test_counts_are_exact_and_scores_are_independent_of_broadcast_limit(
    spark, monkeypatch, any_part_size
):
    train_rows = [(i, generate_text(i, 60, "bb").title()) for i in range(40)] + [
        (40, None),
        (41, ""),
        (42, "a b\vA"),
    ] * 2
    rows = [
        *train_rows,
        (50, generate_text(50, 80_000, "bb")),
        (None, "unseen " + "x" * 100_000),
        (1, "another text"),
    ]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    expected = sort_rows(
        (
            doc_id,
            len(freqs),
            np.count_nonzero(freqs),
            math.fsum(math.log10((n + 1) / total) for n in freqs),
        )
        for doc_id, freqs in (
            (doc_id, [counts[token] for token in tokenize(text)])
            for doc_id, text in rows
        )
    )

    scores = []
    for broadcast_limit in (100_000, 200):
        monkeypatch.setattr(lm_scoring, "MAX_BROADCAST_TOKENS", broadcast_limit)
        model = fit_language_model(
            create_test_df(spark, DOCUMENT_COLUMNS, train_rows), SMALL_MODEL_SETTINGS
        )
        actual = sort_rows(
            score_documents(
                create_test_df(spark, DOCUMENT_COLUMNS, rows), model
            ).collect()
        )
        assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
        assert len(model.lexicon.high) <= broadcast_limit
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        np.testing.assert_allclose(
            [row[3] for row in actual], [row[3] for row in expected], rtol=1e-10
        )
        scores.append([row[4] for row in actual])
    np.testing.assert_allclose(*scores, rtol=1e-5)
    assert max(scores[0]) < 0


def test_model_learns_word_order(spark):
    def generate_random_walk(seed):
        steps = random.Random(seed).choices([1, 2], k=200)
        return [f"w{position % 30}" for position in np.cumsum(steps)]

    model = fit_language_model(
        create_test_df(
            spark,
            DOCUMENT_COLUMNS,
            [(i, " ".join(generate_random_walk(i))) for i in range(1500)],
        ),
        SMALL_MODEL_SETTINGS,
    )
    rows = [
        (1, " ".join(generate_random_walk(5000))),
        (2, " ".join(random.Random(1).sample(generate_random_walk(5000), 200))),
    ]
    ordered, shuffled = (
        score_documents(create_test_df(spark, DOCUMENT_COLUMNS, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)
    assert 0.4 * ordered.base_score < ordered.score < 190 * math.log10(0.5)


def test_empty_input_returns_uniform_model_and_no_rows(spark):
    model = fit_language_model(
        create_test_df(spark, DOCUMENT_COLUMNS, []), SMALL_MODEL_SETTINGS
    )
    assert (
        score_documents(create_test_df(spark, DOCUMENT_COLUMNS, []), model).collect()
        == []
    )
    (row,) = score_documents(
        create_test_df(spark, DOCUMENT_COLUMNS, [(1, "a b")]), model
    ).collect()
    assert row[1:] == (3, 0, 0, pytest.approx(3 * math.log10(1 / 8)))


@pytest.mark.parametrize("remembered", [1000, 5])
def test_probabilities_sum_to_one_in_every_context(monkeypatch, remembered):
    monkeypatch.setattr(log_bilinear, "_REMEMBERED_CONTEXTS", remembered)
    scorer = Scorer(random_network()[0])
    trigrams = np.array(list(np.ndindex(9, 9, 9)))
    for _ in range(2):
        probabilities = np.exp(
            scorer.log_probabilities(trigrams[:, :2], trigrams[:, 2])
        )
        np.testing.assert_allclose(
            probabilities.reshape(81, 9).sum(axis=1), 1, rtol=1e-5
        )


def test_nce_gradient_matches_finite_differences():
    network, rng = random_network()
    contexts, targets, noise = (
        rng.integers(9, size=shape) for shape in [(6, 2), 6, (2, NOISE_SAMPLES)]
    )

    def compute_nce_loss(weights):
        perturbed = network._replace(weights=weights)
        logits = perturbed.predict(contexts)[1] @ perturbed.parts()[1].T - math.log(
            NOISE_SAMPLES
        )
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[np.arange(6), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    deltas = 1e-6 * np.eye(network.weights.size).reshape(-1, *network.weights.shape)
    numerical_grad = [
        (
            compute_nce_loss(network.weights + delta)
            - compute_nce_loss(network.weights - delta)
        )
        / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(
        network.gradient(contexts, targets, noise).ravel(), numerical_grad, atol=1e-6
    )
