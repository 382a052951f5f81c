"""Quality filters for documents that are short, repetitive or outliers by language and source."""

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from pedalpulse.llm.rows import join_results, row_key
from pedalpulse.llm.text import hash_shingles, make_text_udf
from pedalpulse.operators.columns import make_unique_column_name
from pedalpulse.operators.lookup import broadcast_if_small
from pedalpulse.operators.ordered import find_skewed_groups
from pedalpulse.storage import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Each entry is (numerator, denominator, spread that is always tolerated after the arcsine
# transform). Typical texts vary far more in repetition than in character composition.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_digits", "word_chars", 0.10),
    ("n_punctuation", "word_chars", 0.04),
    ("n_dup_lines", "n_lines", 0.25),
    ("n_repeat_words", "n_words", 0.25),
)
_LOG_WORD_LENGTH_SPREAD = 0.08


def _build_byte_classes() -> np.ndarray:
    """Build a mask of UTF-8 leading bytes for each character class, in ``STATISTICS`` order."""
    byte = np.arange(256)
    in_word = ~np.isin(byte, list(string.whitespace.encode())) & (
        (byte < 0x80) | (byte >= 0xC0)
    )
    char_classes = [
        "#*$%&|<>",
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
    ]
    return np.array(
        [in_word, *(np.isin(byte, list(chars.encode())) for chars in char_classes)],
        np.int64,
    )


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class QualityRules:
    """Fixed length and repetition rules, plus an outlier test fitted to the input corpus.

    Expects the columns ``doc_id``, ``text``, ``lang`` and ``source``. Null texts have zero words,
    and long texts are not truncated. A null id, language or source is treated as a regular value.
    Duplicate rows are counted separately and get the same result. Other columns are ignored, and
    empty input produces an empty result.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of words covered by repeated word trigrams."""
    false_alarm_rate: float = 1e-4
    """False positive rate of the outlier test, assuming normally distributed features."""
    support: float = 0.7
    """Fraction of each group assumed to be inliers."""
    min_group: int = 50
    """Minimum number of documents passing the fixed rules required to fit an estimate."""

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` per row.

        ``base_failed`` flags documents that violate a fixed rule. The rest are used to fit a robust
        location and covariance of log word length and transformed ratios per language and source.
        ``distance`` is the Mahalanobis distance from that location; documents above the threshold
        are rejected.

        A source with too few documents in a language falls back to the language-wide estimate. If
        the language also has too few, the distance is null and only the fixed rules apply.
        """
        return self._assess(docs).drop("key")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the unmodified rows of ``docs`` that pass :meth:`assess`."""
        key_col = make_unique_column_name(docs, "_key")
        rejected = (
            self._assess(docs).where(~F.col("kept")).select(F.col("key").alias(key_col))
        )
        rejected = broadcast_if_small(materialize(rejected.distinct(), "rejected"))
        return (
            docs.withColumn(key_col, _document_key())
            .join(rejected, key_col, "left_anti")
            .drop(key_col)
        )

    def _assess(self, docs: DataFrame) -> DataFrame:
        fields = ", ".join(f"{name}: long" for name in STATISTICS)
        stats_udf = make_text_udf(
            docs.sparkSession, text_statistics, f"struct<{fields}>"
        )
        key = _document_key().alias("key")
        stats = docs.select(
            key, "lang", "source", stats_udf(F.col("text")).alias("counts")
        )
        stats = materialize(
            stats.select("key", "lang", "source", "counts.*"), "statistics"
        )
        n_words = F.col("n_words")
        n_repeated = F.col("n_repeat_words")
        failed = (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )
        stats = stats.withColumns({"base_failed": failed, "x": _build_feature_vector()})

        spreads = [
            _LOG_WORD_LENGTH_SPREAD,
            *(spread for _, _, spread in _RATIO_FEATURES),
        ]
        estimator = MinimumCovarianceDeterminant(spreads, self.support, self.min_group)
        source_key = _group_key(all_sources=False)
        language_key = _group_key(all_sources=True)
        points = stats.withColumn("group", F.explode(F.array(source_key, language_key)))
        skewed_groups = find_skewed_groups(points, ["group"])
        estimates = estimator.fit(points.where(~F.col("base_failed")), skewed_groups)
        for name, group_key in (
            ("of_source", source_key),
            ("of_language", language_key),
        ):
            stats = join_results(
                stats, group_key, estimates.toDF("key", name), skewed_groups
            )

        with_estimate = stats.withColumn(
            "estimate", F.coalesce("of_source", "of_language")
        )
        distance = F.sqrt(estimator.squared_distance(F.col("x"), F.col("estimate")))
        threshold = math.sqrt(
            chi_square_quantile(1 - self.false_alarm_rate, len(spreads))
        )
        is_inlier = F.coalesce(F.col("distance") <= threshold, F.lit(True))
        return (
            with_estimate.withColumns({"doc_id": F.col("key.id"), "distance": distance})
            .select("key", "doc_id", *STATISTICS, "base_failed", "distance")
            .withColumn("kept", ~F.col("base_failed") & is_inlier)
        )


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute ``STATISTICS`` for a UTF-8 text.

    Characters are counted as code points; capitals, digits and punctuation are ASCII only. Blank
    lines are ignored, and a line is a duplicate if it equals an earlier one. Repeated words are
    those covered by any occurrence of a word trigram that appears at least twice.
    """
    words = text.split()
    char_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    lines = [line for line in text.split(b"\n") if line.strip()]

    trigrams = hash_shingles(words, 3)
    order = trigrams.argsort()
    dup_indices = np.flatnonzero(trigrams[order[1:]] == trigrams[order[:-1]])
    is_repeat = np.zeros(len(words), bool)
    is_repeat[
        order[np.concatenate([dup_indices, dup_indices + 1])][:, None] + np.arange(3)
    ] = True
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        *char_counts.tolist(),
        len(lines),
        n_dup_lines,
        int(is_repeat.sum()),
    )


def _document_key() -> Column:
    return row_key("doc_id", "text", "lang", "source")


def _group_key(all_sources: bool) -> Column:
    source = F.when(F.lit(not all_sources), F.col("source"))
    return F.struct(
        "lang", source.alias("source"), F.lit(all_sources).alias("all_sources")
    )


def _build_feature_vector() -> Column:
    """Transform counts into approximately normal features that are independent of text length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    log_word_length = F.log(F.greatest(ratio("word_chars", "n_words"), F.lit(1.0)))
    return F.array(
        log_word_length,
        *(F.asin(F.sqrt(ratio(num, denom))) for num, denom, _ in _RATIO_FEATURES),
    )
