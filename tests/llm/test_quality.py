"""Tests for text statistics, robust covariance estimation and quality filtering."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalpulse.llm import queries
from pedalpulse.llm.quality import STATISTICS, QualityRules, text_statistics
from pedalpulse.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from pedalpulse.operators import ordered
from pedalpulse.operators.records import create_local_dataframe
from tests.llm.corpus import documents, make_text
from tests.support.compare import assert_rows, collect_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "b ", "A ", "é|", "😀", "\n", "\r", "\x0b", "\x1c", "\xa0"]
        )
    )
)
def test_statistics_match_reference_implementation(fragments):
    text = "".join(fragments + fragments[:7])
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    expected = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": text.count("|"),
        "n_capitals": text.count("A"),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
    }
    assert (
        expected.items()
        <= dict(zip(STATISTICS, text_statistics(text.encode()))).items()
    )


def test_chi_square_approximation_is_within_tolerance():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, rel=0.005)


def test_estimate_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = [[1, 0.9], [0.9, 1]]
    inliers = rng.multivariate_normal([5, -5], covariance, 1_500)
    # Multivariate outliers: each coordinate is plausible, but together they violate the correlation.
    outliers = rng.normal([7, -7], 0.3, (500, 2))
    rows = [("large", x) for x in np.vstack([inliers, outliers]).tolist()]
    rows += [("constant", [1.0, 2.0])] * 60 + [("small", [0.0, 0.0])] * 49
    points_df = create_local_dataframe(spark, rows, "group string, x array<double>")
    estimator = MinimumCovarianceDeterminant([0.02, 0.02], support=0.6)

    estimates_df = estimator.fit(points_df)

    estimates_by_group = dict(collect_rows(estimates_df))
    assert set(estimates_by_group) == {"large", "constant"}
    assert estimates_by_group["large"][0] == pytest.approx([5, -5], abs=0.15)
    assert estimates_by_group["constant"][0] == pytest.approx([1, 2])
    is_outlier = estimator.squared_distance(
        F.col("x"), F.col("estimate")
    ) > chi_square_quantile(0.999, 2)
    flagged = {
        tuple(x)
        for (x,) in collect_rows(
            points_df.join(estimates_df, "group").where(is_outlier).select("x")
        )
    }
    assert flagged >= set(map(tuple, outliers)) and len(flagged) < 505


def test_detects_outliers_per_language_and_source(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(ordered, "PROBE_FRACTION", 1.0)

    def make_tabular_text(seed):
        return make_text(seed).replace(" ", " | ")

    valid_rows = [(n, make_text(n), "en", "web") for n in range(100)]
    valid_rows += [(100 + n, make_tabular_text(n), "en", None) for n in range(25)]
    valid_rows += [
        (200, make_text(1, 100_000), "en", "web"),
        (None, make_text(2), "en", "rare"),
        valid_rows[0],
    ]
    valid_rows += [(201, make_tabular_text(3), None, "web")]
    outlier_rows = [
        (300, make_tabular_text(4), "en", "web"),
        (301, make_text(5).upper(), "en", "web"),
    ]
    outlier_rows += [
        (302, make_text(6), "en", None),
        (None, make_tabular_text(7), "en", "rare"),
    ]
    invalid_rows = [
        (400, None),
        (401, ""),
        (402, make_text(8, 49)),
        (1, "again and " * 40),
    ]
    docs = documents(spark, valid_rows + outlier_rows + invalid_rows)
    docs = docs.withColumns({name: F.lit(0) for name in ("kept", "key", "_key", "x")})
    assert_rows(
        QualityRules(min_group=20).keep(docs),
        [(*row, 0, 0, 0, 0) for row in valid_rows],
    )


def test_small_corpus_uses_only_base_rules(spark):
    def make_repetitive_text(num_repeats):
        return f"{'x ' * num_repeats}{make_text(1, 100 - num_repeats)}"

    docs = documents(
        spark,
        [
            (1, make_repetitive_text(50)),
            (2, make_repetitive_text(51)),
            (3, make_text(1, 50)),
            (4, None),
        ],
    )
    result_df = (
        QualityRules().assess(docs).select("doc_id", "base_failed", "distance", "kept")
    )
    assert_rows(result_df, [(n, n % 2 == 0, None, n % 2 == 1) for n in (1, 2, 3, 4)])


def test_handles_empty_input(spark):
    assert QualityRules().keep(documents(spark, [])).isEmpty()


def test_quality_filter_agrees_with_held_out_labels(spark, data_sets):
    labels_df = queries.read_corpus_table(spark, data_sets["sf0.01"], "labels")
    predictions_df = queries.quality_verdicts(spark, data_sets["sf0.01"]).join(
        labels_df, "doc_id"
    )
    grouped_by_quality = predictions_df.where(~F.col("base_failed")).groupBy("quality")
    pass_rates = dict(
        collect_rows(grouped_by_quality.agg(F.avg(F.col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.98 and math.isclose(pass_rates[0], 0, abs_tol=0.05)
