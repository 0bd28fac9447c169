import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm import attention
from gaugeline.llm.arrays import RaggedArray, lengths_to_offsets
from gaugeline.llm.attention import PADDING, Architecture, AttentionModel
from gaugeline.llm.lm_scoring import train_language_model
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

ARCHITECTURE = Architecture(width=4, hidden=5, context=6, stride=4)


@pytest.fixture
def model():
    """Return a model with a 300-token vocabulary and random float64 weights."""
    rng = np.random.default_rng(1)
    attention_model = AttentionModel(rng.integers(0, 50, 300), ARCHITECTURE)
    attention_model.weights = {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in attention_model.weights.items()
    }
    return attention_model


def make_token_sequences(*lengths):
    return RaggedArray(
        np.random.default_rng(2).integers(0, 299, sum(lengths)),
        lengths_to_offsets(np.array(lengths)),
    )


def test_windows_score_each_token_and_eos_once(model):
    token_ids = make_token_sequences(0, 3, 4, 5, 23)
    windows = model.windows(token_ids)
    for doc_tokens, doc_windows in zip(
        token_ids.to_lists().to_pylist(),
        np.split(windows.values, windows.offsets[1:-1]),
        strict=True,
    ):
        assert [
            target
            for target in doc_windows[:, -ARCHITECTURE.stride :].ravel()
            if target != PADDING
        ] == [*doc_tokens, model.boundary]


def test_probabilities_are_normalized_and_causal(model):
    windows = np.tile([5, 6, 7, 8, 9, 10, 11], (300, 1))
    windows[:, 5] = np.arange(300)
    log_probs = model.log_probabilities(windows)
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, :2], axis=0) == pytest.approx(0)
    windows[:, [0, 5]] = windows[:, [5, 0]]
    assert np.ptp(model.log_probabilities(windows)[:, -1]) > 0.001


def test_gradients_match_finite_differences(model):
    windows = model.windows(make_token_sequences(0, 9, 30)).values
    rng = np.random.default_rng(3)
    for name, (rows, gradient) in model.gradients(windows).items():
        original = model.weights[name]
        direction = rng.normal(size=model.weights[name].shape)
        losses = []
        for step in (1e-6, -1e-6, 0):
            model.weights[name] = original + step * direction
            losses.append(-model.log_probabilities(windows).sum())
        assert (gradient * direction[rows]).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, rel=1e-4
        ), name


def test_results_are_independent_of_tile_size(model, monkeypatch):
    windows = model.windows(make_token_sequences(0, 9, 300)).values
    log_probs = model.log_probabilities(windows)
    gradients = model.gradients(windows)
    monkeypatch.setattr(attention, "_TILE_WINDOWS", 3)
    monkeypatch.setattr(attention, "_TILE_CHOICES", 7)
    assert model.log_probabilities(windows) == pytest.approx(log_probs, rel=1e-12)
    for name, (rows, gradient) in model.gradients(windows).items():
        assert np.array_equal(rows, gradients[name][0]), name
        assert gradient == pytest.approx(gradients[name][1], rel=1e-9), name


def test_base_scores_match_reference_unigram_model(spark, vocabulary):
    texts = [*ODD_TEXTS, *ODD_TEXTS, *(generate_text(seed % 50) for seed in range(80))]
    tokenized_docs = [[*(text or "").encode().lower().split(), "end"] for text in texts]
    held_out_mask = [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    docs_df = make_documents(spark, texts)
    actual = collect_sorted_by_id(
        train_language_model(docs_df, vocabulary).score(docs_df)
    )
    for row, tokens, is_held_out in zip(
        actual, tokenized_docs, held_out_mask, strict=True
    ):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        smoothed_probs = (
            (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(
            sum(map(math.log10, smoothed_probs)), rel=1e-9
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("warm_up_docs", [0, 1000])
def test_learned_word_order_generalizes_to_held_out_docs(
    spark, vocabulary, warm_up_docs
):
    rng = random.Random(6)
    sentences = [
        "the cat sat on the mat",
        "a dog ran to a tree",
        "we like green tea",
        "it rains all day",
    ]
    texts = [" ".join(rng.choices(sentences, k=60)) for _ in range(2500)]
    trained_model = train_language_model(
        make_documents(spark, texts).repartition(2),
        vocabulary,
        warm_up_docs=warm_up_docs,
    )
    shuffled_texts = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in texts[:100]
    ]
    original_scores = collect_sorted_by_id(
        trained_model.score(make_documents(spark, texts[:100])).where("held_out")
    )
    shuffled_scores = collect_sorted_by_id(
        trained_model.score(make_documents(spark, shuffled_texts)).where("held_out")
    )
    assert original_scores
    for original, shuffled in zip(original_scores, shuffled_scores, strict=True):
        assert shuffled.score < original.base_score < 1.5 * original.score


def test_held_out_docs_are_excluded_from_training(spark, vocabulary):
    held_out_id = next(
        doc_id for doc_id in range(99) if zlib.crc32(b"%d" % doc_id) % 10 == 0
    )
    docs_df = make_documents(spark, ["held out", ""], ids=[None, held_out_id])
    for row in train_language_model(docs_df, vocabulary).score(docs_df).collect():
        assert (row.held_out, row.n_known, row.train_tokens, row.base_score) == (
            True,
            0,
            0,
            0,
        )
        assert row.perplexity == pytest.approx(len(vocabulary) + 1, rel=1e-3)
