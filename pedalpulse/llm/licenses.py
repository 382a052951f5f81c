"""Licence notice detection using an exact set-similarity join of text blocks with templates.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
using template containment instead of Jaccard similarity.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.llm.license_catalog import PHRASES, TEMPLATES
from pedalpulse.llm.text import split_normalized_words, make_text_udf
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.storage import materialize

_PARSED_TEXT_SCHEMA = """struct<
    n_words: long,
    mentions: array<struct<word: long, label: string>>,
    blocks: array<struct<word: long, tokens: array<int>>>
>"""


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan each row for licences and return its id, ``n_words``, ``mentions`` and ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters. They are ASCII-lowercased and
    indexed from 0. ``mentions`` lists ``(word, label)`` for each position where one of ``phrases``
    starts.

    ``matches`` lists ``(word, label, containment)`` for every text block, identified by its word
    offset, that contains at least ``threshold`` of the tokens of one of ``templates``. A token is a
    word bigram. Blocks are twice as long as the longest template and overlap by half, so a notice
    always fits entirely within one block, regardless of line wrapping.

    A null or empty text yields zero words and empty lists. Each row is scanned independently and in
    full, regardless of its id. Other columns are ignored, and an empty input gives an empty result.
    The texts are never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    parser = _BlockParser(templates, phrases)
    parse_udf = make_text_udf(docs.sparkSession, parser.read, _PARSED_TEXT_SCHEMA)
    parsed = docs.select(
        doc_id, parse_udf(F.col(text)), F.monotonically_increasing_id()
    )
    parsed = parsed.toDF("id", "reading", "row").select("row", "id", "reading.*")
    parsed = materialize(parsed, "license-blocks")

    blocks = parsed.select("row", F.inline("blocks"))
    block_matches = containment_join(
        blocks, parser.token_sets, Fraction(str(threshold))
    )
    label = F.get(F.lit(list(templates.values())).cast("array<string>"), "template")
    match = F.struct("word", label.alias("label"), "containment")
    matches = block_matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return parsed.join(matches, "row", "left").select(
        F.col("id").alias(doc_id),
        "n_words",
        "mentions",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def containment_join(
    blocks: DataFrame, token_sets: list[set[int]], threshold: Fraction
) -> DataFrame:
    """Join each block to every token set with a containment of at least ``threshold``.

    Containment is the fraction of a set found in the block's distinct ``tokens``. Token ids are
    numbered from 0 across all of ``token_sets``. Adds ``template`` (the set's index in the list)
    and ``containment``. Both sides are sorted by ascending token frequency across all blocks, so
    that few blocks pass the prefix filter.
    """
    ranks = _rank_tokens_by_frequency(blocks, len(set().union(*token_sets)))
    ranked_sets = [sorted(ranks[token] for token in tokens) for tokens in token_sets]
    required_overlaps = [math.ceil(threshold * len(tokens)) for tokens in token_sets]
    prefixes = [
        (token, template, len(tokens) - position, required_overlap)
        for template, (tokens, required_overlap) in enumerate(
            zip(ranked_sets, required_overlaps)
        )
        for position, token in enumerate(tokens[: len(tokens) - required_overlap + 1])
    ]
    spark = blocks.sparkSession
    prefix_index = create_local_dataframe(
        spark, prefixes, "token int, template int, rest int, need int"
    )
    template_tokens = create_local_dataframe(
        spark, enumerate(ranked_sets), "template int, wanted array<int>"
    )

    size = F.size("tokens")
    min_overlap = min(required_overlaps, default=1)
    rank_lookup = F.lit(np.array(ranks, np.int32))
    probes = (
        blocks.where(size >= min_overlap)
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda t: F.get(rank_lookup, t))),
        )
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
                "at", "token"
            ),
        )
    )
    length_filter = size >= F.col("need")
    positional_filter = F.least(size - F.col("at"), F.col("rest")) >= F.col("need")
    # Both tables are safe to broadcast: their size depends on token_sets, not on the corpus.
    candidates = probes.join(F.broadcast(prefix_index), "token").where(
        length_filter & positional_filter
    )
    intersection = F.array_intersect("tokens", "wanted")
    # A pair appears once per shared prefix token; deduplicate by keeping the rarest token's row.
    is_match = (F.size(intersection) >= F.col("need")) & (
        F.array_min(intersection) == F.col("token")
    )
    containment = (F.size(intersection) / F.size("wanted")).alias("containment")
    pairs = candidates.join(F.broadcast(template_tokens), "template").where(is_match)
    return pairs.select(*blocks.drop("tokens").columns, "template", containment)


def _rank_tokens_by_frequency(blocks: DataFrame, token_count: int) -> list[int]:
    occurrences = blocks.select(F.explode("tokens").alias("token"))
    frequency = np.zeros(token_count, int)
    for token, count in occurrences.groupBy("token").count().collect():
        frequency[token] = count
    return frequency.argsort(kind="stable").argsort().tolist()


class _BlockParser:
    """Extracts a text's phrase mentions and, per block, the tokens that occur in any template."""

    def __init__(self, templates: Mapping[str, str], phrases: Mapping[str, str]):
        template_words = [
            split_normalized_words(template.encode()) for template in templates
        ]
        self._phrases = [
            (split_normalized_words(phrase.encode()), label)
            for phrase, label in phrases.items()
        ]
        if any(len(words) < 2 for words in template_words) or not all(
            w for w, _ in self._phrases
        ):
            raise ValueError("a template needs two words, and a phrase one")
        bigrams = dict.fromkeys(
            bigram for words in template_words for bigram in pairwise(words)
        )
        self._tokens = {bigram: token_id for token_id, bigram in enumerate(bigrams)}
        self._stride = max(map(len, template_words), default=1)
        self._openers = {first for first, _ in bigrams} | {
            words[0] for words, _ in self._phrases
        }
        self.token_sets = [
            {self._tokens[bigram] for bigram in pairwise(words)}
            for words in template_words
        ]

    def read(self, text: bytes) -> tuple[int, list, list]:
        words = split_normalized_words(text)
        mentions, blocks = [], defaultdict(set)
        is_start_word = np.fromiter(
            map(self._openers.__contains__, words), bool, len(words)
        )
        for position in np.flatnonzero(is_start_word).tolist():
            for phrase, label in self._phrases:
                if (
                    words[position] == phrase[0]
                    and words[position : position + len(phrase)] == phrase
                ):
                    mentions.append((position, label))
            if (
                token := self._tokens.get(tuple(words[position : position + 2]))
            ) is not None:
                start = position - position % self._stride
                blocks[start].add(token)
                blocks[max(start - self._stride, 0)].add(token)
        return (
            len(words),
            mentions,
            [(start, list(tokens)) for start, tokens in blocks.items()],
        )
