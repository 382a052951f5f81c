"""Tests for circulant MinHash and near-duplicate grouping against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalpulse.llm import minhash, near_dedup
from pedalpulse.llm.minhash import MinHashSimilarity
from pedalpulse.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import documents, make_text, words
from tests.support.compare import assert_rows

TRIGRAM_SIMILARITY = MinHashSimilarity(shingle_words=3, threshold=0.85)


def trigrams(text):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, 1))
        if tokens
    }


def brute_force_near_dedup(texts):
    shingle_sets, component_ids = [trigrams(text) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 85 * len(left | right):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    ]


def make_near_duplicate(original_words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(original_words)
    for position in rng.sample(range(len(edited_words)), num_edits):
        edited_words[position] = f"edit{seed}"
    return " ".join(edited_words)


def test_signature_takes_minima_over_circular_shifts_of_one_permutation():
    shingles = TRIGRAM_SIMILARITY.shingles(make_text(1, 3_000).encode())
    first_perm, shifted_perms = minhash._generate_permutations(
        0, TRIGRAM_SIMILARITY.bands * TRIGRAM_SIMILARITY.rows_per_band
    )
    second_perm = shifted_perms[:, 0]
    positions = first_perm[shingles % minhash.UNIVERSE_SIZE]
    assert np.array_equal(np.sort(second_perm), np.sort(first_perm)) and len(
        np.unique(first_perm)
    ) == len(first_perm)
    expected = [
        second_perm[(positions + k) % minhash.UNIVERSE_SIZE].min()
        for k in range(shifted_perms.shape[1])
    ]
    assert TRIGRAM_SIMILARITY.signature(shingles).tolist() == expected


def test_band_collision_rate_supports_false_negative_bound():
    pairs = [
        (make_text(seed, 187), " ".join(words(seed, 202)[15:])) for seed in range(300)
    ]
    band_matches = [
        np.equal(*(TRIGRAM_SIMILARITY.sketch(text.encode())[1] for text in pair))
        for pair in pairs
    ]
    assert np.mean(band_matches) == pytest.approx(0.85**5, abs=0.03)
    assert np.any(band_matches, axis=1).all()
    assert (1 - 0.85**5) ** TRIGRAM_SIMILARITY.bands <= 1e-6


def test_similarity_threshold_is_inclusive():
    texts = [make_text(1, count).encode() for count in (22, 19, 18)]
    assert [TRIGRAM_SIMILARITY.holds(texts[0], text) for text in texts] == [
        True,
        True,
        False,
    ]
    assert TRIGRAM_SIMILARITY.holds_between(texts, 1)[0, 1:].tolist() == [True, False]


def test_groups_match_brute_force_on_chains_clusters_and_boilerplate(
    spark, monkeypatch
):
    chain_words = words("story", 300)
    boilerplate = make_text("notice", 70)
    long_doc_words = words("long", 30_000)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 6)]
    texts += [make_near_duplicate(words("crowd", 90), seed, 2) for seed in range(150)]
    texts += [f"{boilerplate} {make_text(seed, 15)}" for seed in range(40)]
    texts += [make_text("copied")] * 100 + [
        make_text("copied").upper(),
        " ".join(long_doc_words),
        make_near_duplicate(long_doc_words, 1, 9),
    ]
    random.Random(0).shuffle(texts)
    bridge_counts = []
    find_bridges = near_dedup._ComponentBuilder._bridges

    def spy(*args):
        bridges_df = find_bridges(*args)
        bridge_counts.append(bridges_df.count())
        return bridges_df

    monkeypatch.setattr(near_dedup._ComponentBuilder, "_bridges", spy)
    docs = documents(spark, enumerate(texts))
    assert_rows(
        find_near_duplicate_groups(docs, TRIGRAM_SIMILARITY, block_weight=60_000),
        brute_force_near_dedup(texts),
    )
    assert bridge_counts[0] > 0


def test_prunes_boilerplate_and_heavy_edits_without_pairwise_comparison(
    spark, monkeypatch
):
    original_words = words("original", 120)
    texts = [make_near_duplicate(original_words, seed, 1) for seed in range(80)] + [
        " ".join(original_words)
    ]
    texts += [make_near_duplicate(original_words, seed, 6) for seed in range(80, 120)]
    texts += [f"{make_text('notice', 70)} {make_text(seed, 10)}" for seed in range(40)]
    monkeypatch.delattr(near_dedup._ComponentBuilder, "_bridges")
    docs = documents(spark, enumerate(texts))
    assert_rows(
        find_near_duplicate_groups(docs, TRIGRAM_SIMILARITY),
        brute_force_near_dedup(texts),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Hi  there"),
        (6, "hi\tTHERE"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (None, "hi there"),
        (9, make_text(1)),
        (9, make_text(1)),
        (9, "É"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("id", "size", "kept")}
    )
    blank_rows = [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)]
    short_text_rows = [
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 1, 7, True),
        (8, 1, 8, True),
    ]
    duplicate_id_rows = [(9, 76, 7, False), (9, 76, 7, False), (9, 1, 7, False)]
    assert_rows(
        find_near_duplicate_groups(docs),
        [*blank_rows, *short_text_rows, (None, 1, None, True), *duplicate_id_rows],
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.isEmpty()
