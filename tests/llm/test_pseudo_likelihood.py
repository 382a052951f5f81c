"""Tests for the masked language model: numerical correctness, vocabulary and training."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalpulse.llm.lexicon import EDGE, Lexicon, count_words, split_words
from pedalpulse.llm.pseudo_likelihood import MaskedTrainer
from pedalpulse.llm.window_network import WindowNetwork
from pedalpulse.session import prepare_python_workers
from tests.llm.corpus import documents, make_text
from tests.support.compare import collect_rows

SMALL_TRAINER = MaskedTrainer(
    branching=(8, 8), merges_per_epoch=2, batch_tokens=64, learning_rate=0.02
)


def make_bracket_pairs(seed, count=30):
    """Generate random pairs like ``open3 shut3``; only right context predicts the opening word."""
    rng = random.Random(seed)
    return " ".join(f"open{n} shut{n}" for n in rng.choices(range(8), k=count))


@pytest.fixture(scope="module")
def model(spark):
    return SMALL_TRAINER.fit(
        documents(spark, [(n, make_bracket_pairs(n)) for n in range(900)])
    )


@pytest.fixture(params=[(3, 3), (2, 3, 2)])
def network(request):
    rng = np.random.default_rng(0)
    counts = np.ones(request.param)
    initial_network = WindowNetwork.initial(
        counts, neighbours=2, dimensions=2, units=4, seed=0
    )
    return WindowNetwork.of(
        [rng.normal(size=array.shape) for array in initial_network.weights]
    )


def test_probabilities_sum_to_one(network):
    symbols = np.arange(len(network.embeddings))
    log_probs = network.log_probabilities(np.tile([4, 7], (len(symbols), 1)), symbols)
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    contexts = np.array([[1, 2], [2, 2], [0, 8], [5, 1]])
    targets = np.array([0, 1, 1, 7])
    baseline = network.log_probabilities(contexts, targets).sum()
    for weights, gradient in zip(network.weights, network.gradients(contexts, targets)):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numerical_gradient = (
                baseline - network.log_probabilities(contexts, targets).sum()
            ) / 1e-7
            weights[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_batch_gradient_equals_sum_of_per_example_gradients(network):
    symbols = np.random.default_rng(1).integers(len(network.embeddings), size=(700, 3))
    contexts = symbols[:, :2]
    targets = np.sort(symbols[:, 2])
    per_example_gradients = [
        network.gradients(contexts[[row]], targets[[row]])
        for row in range(len(targets))
    ]
    for batch_gradient, *contributions in zip(
        network.gradients(contexts, targets), *per_example_gradients
    ):
        assert batch_gradient == pytest.approx(sum(contributions))


def test_counts_include_out_of_vocabulary_words(spark):
    texts = [make_text(seed, 300) for seed in range(9)] + ["É " + "x" * 500]
    prepare_python_workers(spark)
    word_counts_df = count_words(documents(spark, enumerate(texts)))
    lexicon = Lexicon.of(word_counts_df, symbol_count=36, max_words=100)
    counts = Counter(" ".join(texts).encode().split())
    entries = lexicon.entries(pa.array(list(counts)))
    symbols = lexicon.symbols[entries]
    assert np.array_equal(
        np.bincount(symbols, list(counts.values()), 36), lexicon.counts
    )
    multipliers = np.where(entries < len(lexicon.words), 1, list(counts.values()))
    probability_sums = np.bincount(
        symbols, multipliers * np.exp(lexicon.log_shares[entries]), 36
    )
    assert probability_sums[lexicon.counts > 0] == pytest.approx(1)


@pytest.mark.parametrize("max_words", [5, 100_000])
def test_untrained_scores_match_unigram_model_for_any_vocabulary_size(spark, max_words):
    texts = [make_text(seed % 6, 50 + 40 * seed) for seed in range(9)] + ["x" * 500] * 3
    docs = documents(spark, [(n // 2 or None, text) for n, text in enumerate(texts)])
    scored_df = (
        MaskedTrainer(branching=(2, 2, 4), max_words=max_words, epochs=0)
        .fit(docs)
        .score(docs)
    )
    counts = Counter(" ".join(texts).split())
    expected = [
        sum(math.log(counts[w] / counts.total()) for w in text.split())
        for text in texts
    ]
    actual = [row.log_likelihood for row in scored_df.collect()]
    assert sorted(actual) == pytest.approx(sorted(expected), rel=1e-4)


def test_context_excludes_target_word_and_other_documents(model):
    words, doc_indices = split_words(pa.array(["open1 shut1", " OPEN2\n"]))
    predictor = model.predictor
    entries = predictor.lexicon.entries(words)
    first_symbol, second_symbol, _ = predictor.lexicon.symbols[entries]
    ((tokens, contexts, _),) = predictor.examples(entries, doc_indices, np.arange(3))
    expected = [
        [EDGE, EDGE, second_symbol, EDGE],
        [EDGE, first_symbol, EDGE, EDGE],
        [EDGE] * 4,
    ]
    assert contexts[tokens.argsort()].tolist() == expected


def test_predicts_unseen_text_from_bidirectional_context(spark, model):
    shuffled = make_bracket_pairs("unseen").split()
    random.Random(0).shuffle(shuffled)
    docs = documents(
        spark, [(1, make_bracket_pairs("unseen")), (2, " ".join(shuffled))]
    )
    perplexity = dict(collect_rows(model.score(docs).select("doc_id", "perplexity")))
    # With left context alone, perplexity could not drop below sqrt(8).
    assert perplexity[1] < 1.5 and perplexity[2] > 16


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "é"),
        (3, "a b"),
        (3, "a b"),
        (4, make_bracket_pairs(1, 20_000)),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("id", "n_tokens")}
    )
    scored_rows = collect_rows(
        MaskedTrainer(merges_per_epoch=1).fit(docs).score(docs).orderBy("doc_id")
    )
    assert scored_rows[1:3] == [(1, 0, 0.0, None), (2, 0, 0.0, None)]
    assert [row[1] for row in scored_rows] == [1, 0, 0, 2, 2, 40_000]
    assert scored_rows[3] == pytest.approx(scored_rows[4])
    assert all(-math.inf < row[2] < 0 for row in scored_rows if row[1])


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert SMALL_TRAINER.fit(docs).score(docs).isEmpty()
