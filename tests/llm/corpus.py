"""Helpers for generating small synthetic test corpora."""

import random

from pedalpulse.operators.records import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = "ba be di do fu ga ke li lo ma ne no pa ra ri sa so ta tu ve".split()


def words(seed, count):
    """Return ``count`` synthetic words, generated deterministically from ``seed``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed, count=80):
    """Return the output of :func:`words` as a space-separated string."""
    return " ".join(words(seed, count))


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(
        num_partitions
    )
