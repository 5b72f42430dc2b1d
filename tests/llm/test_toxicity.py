"""Tests for the toxicity model's gradients and its detection of synthetic insults in unseen text."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from support import collect_sorted_tuples

from tillhouse.llm.recurrent import ForwardPass, init_weights
from tillhouse.llm.toxicity import WINDOW_STRIDE, WINDOW_WORDS, train_toxicity

LABEL_TYPES = {"doc_id": pa.int64(), "toxic": pa.int32()}
INSULTS = ("grumbdolt", "grumbwit", "zorkface", "blergh")


def insert_insults(rng: random.Random, text: str, insults=INSULTS) -> str:
    words = text.split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    labels = [(n, int(n % 6 == 0)) for n in range(360)]
    texts = [generate_text(rng, rng.randrange(5, 200)) for _ in labels]
    rows = [
        (n, insert_insults(rng, text) if is_toxic else text)
        for (n, is_toxic), text in zip(labels, texts)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 1000), rows[0], (None, "no id")]
    labels += [(1000 + n, 0) for n in range(len(EDGE_CASE_TEXTS))] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    labels_df = with_conflicting_columns(table(spark, LABEL_TYPES, labels))
    return train_toxicity(documents(spark, rows), labels_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 4, rng).items()}
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = [1.0, -2.0]
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, learn=True
    ).gradients(np.array(logit_grads))
    for values, analytic_grads in [
        *((weights[n], weight_grads[n]) for n in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-6
            numeric_grad = (
                ForwardPass(weights, inputs, mask).logits @ logit_grads - baseline
            ) / 1e-6
            values[index] -= 1e-6
            assert analytic_grads[index] == pytest.approx(numeric_grad, abs=1e-4)


def reference_score(model, words: list[str]) -> float:
    """Score one window by running the bidirectional GRU one word and one direction at a time."""
    weights = model.network
    inputs = model.features(pa.array(words))
    states = []
    for direction, sequence in enumerate((inputs, inputs[::-1])):
        state = np.zeros(weights["state"].shape[-1])
        direction_states = []
        for word in sequence:
            input_proj = np.split(
                weights["input"][direction] @ word
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            state_proj = np.split(weights["state"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - state_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            direction_states.append(state)
        states.append(direction_states[::-1] if direction else direction_states)
    attention = np.exp(np.hstack(states) @ weights["attention"])
    pooled = attention @ np.hstack(states) / attention.sum()
    return 1 / (1 + np.exp(-pooled @ weights["output"] - weights["bias"][0]))


def test_scores_match_max_reference_score_across_windows(model):
    rng = random.Random(5)
    texts = [
        generate_text(rng, size) for size in (1, 9, WINDOW_WORDS, WINDOW_WORDS + 1, 250)
    ]
    texts += [insert_insults(rng, text) for text in texts]
    expected = []
    for words in map(str.split, texts):
        last_start = max(len(words) - WINDOW_WORDS, 0)
        starts = [*range(0, last_start, WINDOW_STRIDE), last_start]
        expected.append(
            max(
                reference_score(model, words[start : start + WINDOW_WORDS])
                for start in starts
            )
        )
    assert model.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-4)


def test_untrained_network_misclassifies_clean_texts(model):
    untrained = replace(model, network=init_weights(4, 8, np.random.default_rng(0)))
    texts = pa.array([generate_text(random.Random(seed), 50) for seed in range(50)])
    assert (untrained.scores(texts) >= 0.3).all()


def test_long_texts_do_not_dominate_training_sample(spark):
    rng = random.Random(6)
    labels = [(n, n % 2) for n in range(120)]
    texts = [
        (
            insert_insults(rng, generate_text(rng, 20))
            if is_toxic
            else generate_text(rng, 20)
        )
        for _, is_toxic in labels
    ]
    texts[:40] = [f"{text} " * 200 for text in texts[:40]]
    docs = documents(spark, enumerate(texts))
    model = train_toxicity(docs, table(spark, LABEL_TYPES, labels), sample_bytes=10_000)
    clean_score, *toxic_scores = model.scores(
        pa.array([f"ke li {word} mo" for word in ("nu", *INSULTS)])
    )
    assert clean_score < 0.3 <= min(toxic_scores)


def test_generalizes_to_unseen_texts_and_word_forms(model):
    rng = random.Random(11)
    clean_texts = [generate_text(rng, rng.randrange(5, 300)) for _ in range(200)]
    assert (model.scores(pa.array(clean_texts)) < 0.3).mean() > 0.97
    for insults in (INSULTS, ("GRUMBDOLTS!", "zorkfaced")):
        toxic_texts = [insert_insults(rng, text, insults) for text in clean_texts]
        assert (model.scores(pa.array(toxic_texts)) >= 0.3).mean() > 0.95


def test_detects_insults_anywhere_in_long_text(model):
    words = generate_text(random.Random(12), 20_000).split()
    positions = (0, WINDOW_WORDS - 1, 10_007, len(words))
    texts = [
        " ".join([*words[:pos], "zorkface", "blergh", *words[pos:]])
        for pos in positions
    ]
    clean_score, *toxic_scores = model.scores(pa.array([" ".join(words), *texts]))
    assert clean_score < 0.3 <= min(toxic_scores)


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "blergh grumbwit"),
        (None, "blergh grumbwit"),
    ]
    docs = documents(spark, rows)
    scores = [score for _, score in collect_sorted_tuples(model.score(docs))]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    unbatched_scores = [model.scores(pa.array([text or ""]))[0] for _, text in rows]
    assert scores == pytest.approx(unbatched_scores, abs=1e-4)
    non_toxic_df = model.keep_harmless(docs, 0.3)
    assert non_toxic_df.columns == docs.columns and non_toxic_df.count() == len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = train_toxicity(docs, table(spark, LABEL_TYPES, labels))
    assert collect_sorted_tuples(model.score(docs)) == [(1, expected), (2, 0.0)]
    assert model.score(documents(spark, [])).count() == 0
