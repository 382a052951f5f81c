"""Exact corpus word counts and the mapping from words to the symbols a network predicts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.storage import materialize

EDGE = 0
"""The boundary symbol that marks the start and end of every text."""

_SUFFIX_BYTES = 2

# Longer words are excluded from the vocabulary, which bounds its size in bytes as well as entries.
_MAX_WORD_BYTES = 64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in ``texts`` as ASCII-lowercased bytes, with each word's text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(word_lists).cast(pa.binary())
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Compute and materialize the ``count`` of every ``word`` in the ``text`` column."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words_per_batch, "word binary, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


@dataclass(frozen=True)
class Lexicon:
    """Maps each word to a symbol and to its share of that symbol's occurrences in the corpus.

    The most frequent words get a dedicated symbol, and the rest share one symbol per suffix. An
    out-of-vocabulary (OOV) word gets the share of one occurrence, to be multiplied by its count.
    """

    words: pa.Array
    endings: pa.Array
    symbols: np.ndarray
    """Symbol ids: one per vocabulary word, then one per suffix, then one for all other suffixes."""
    log_shares: np.ndarray
    """The log of each entry's share of its symbol, in the same order as ``symbols``."""
    counts: np.ndarray
    """The number of occurrences of each symbol."""

    @staticmethod
    def of(word_counts: DataFrame, symbol_count: int, max_words: int) -> "Lexicon":
        """Build a lexicon from :func:`count_words` output, collecting up to ``max_words`` words."""
        top_words = _collect_top_words(
            word_counts.where(F.length("word") <= _MAX_WORD_BYTES), max_words
        )
        total = F.sum("count").alias("count")
        suffix = F.substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("end")
        suffix_counts = (
            word_counts.groupBy(suffix).agg(total).orderBy(F.desc("count"), "end")
        )
        top_suffixes = suffix_counts.limit(symbol_count // 4).toArrow()
        (token_count,) = word_counts.agg(total).first()
        return Lexicon._from_counts(
            top_words, top_suffixes, token_count or 0, symbol_count
        )

    @staticmethod
    def _from_counts(
        top_words: pa.Table, top_suffixes: pa.Table, token_count: int, symbol_count: int
    ) -> "Lexicon":
        words = top_words["word"].combine_chunks()
        suffixes = top_suffixes["end"].combine_chunks()
        word_counts = top_words["count"].to_numpy()
        suffix_ids = _get_suffix_ids(words, suffixes)
        suffix_counts = top_suffixes["count"].to_numpy()
        suffix_counts = np.append(suffix_counts, token_count - suffix_counts.sum())
        oov_counts = suffix_counts - np.bincount(
            suffix_ids, word_counts, len(suffix_counts)
        )

        suffix_symbols = EDGE + 1 + np.arange(len(oov_counts))
        word_symbols = suffix_symbols[-1] + 1 + np.arange(len(words))
        symbols = np.concatenate(
            [
                np.where(
                    word_symbols < symbol_count,
                    word_symbols,
                    suffix_symbols[suffix_ids],
                ),
                suffix_symbols,
            ]
        )
        symbol_totals = np.bincount(
            symbols, np.concatenate([word_counts, oov_counts]), symbol_count
        )
        entry_counts = np.concatenate([word_counts, np.ones(len(oov_counts))])
        log_shares = np.log(entry_counts / np.maximum(symbol_totals[symbols], 1))
        return Lexicon(
            words, suffixes, symbols.astype(np.uint16), log_shares, symbol_totals
        )

    def entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's index into ``symbols`` and ``log_shares``."""
        vocab_indices = pc.index_in(words, self.words)
        is_oov = vocab_indices.is_null()
        entry_indices = vocab_indices.fill_null(0).to_numpy().copy()
        suffix_ids = _get_suffix_ids(words.filter(is_oov), self.endings)
        entry_indices[is_oov.to_numpy(zero_copy_only=False)] = (
            len(self.words) + suffix_ids
        )
        return entry_indices


def _collect_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect the ``limit`` most frequent words to the driver.

    Filter by the minimum qualifying count first; otherwise each task would return ``limit`` words.
    """
    histogram = word_counts.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    candidate_cutoffs = histogram["count"].filter(
        histogram["words"].to_numpy().cumsum() >= limit
    )
    frequent_words = word_counts.where(
        F.col("count") >= (pc.max(candidate_cutoffs).as_py() or 0)
    )
    return frequent_words.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _get_suffix_ids(words: pa.Array, suffixes: pa.Array) -> np.ndarray:
    suffix_ids = pc.index_in(pc.binary_slice(words, -_SUFFIX_BYTES), suffixes)
    return suffix_ids.fill_null(len(suffixes)).to_numpy()


def _count_words_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, _ = split_words(batch["text"])
        yield pa.record_batch(pc.value_counts(words).flatten(), names=["word", "count"])
