"""Tokenization, shingle hashing and Arrow UDFs for text columns."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from pedalpulse.session import prepare_python_workers

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Results can be several times larger than the input texts, so return them in small batches.
_ROWS_PER_BATCH = 128

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_normalized_words(text: bytes) -> list[bytes]:
    """Split ``text`` on non-alphanumeric ASCII characters and lowercase A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def hash_shingles(words: list[bytes], size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``size`` consecutive words, in text order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_hashes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for offset in range(size):
        shingle_hashes ^= word_hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes *= HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
    return shingle_hashes


def make_text_udf(
    spark: SparkSession, func: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that passes it texts as UTF-8 bytes, with null as ``b""``.

    Texts are processed in batches of bounded size. For a struct result, ``func`` returns a tuple.
    """
    prepare_python_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).flatten()
                texts = [column.fill_null(b"").to_pylist() for column in columns]
                yield pa.array(list(map(func, *texts)), arrow_type)

    # Mark as nondeterministic so Spark does not inline the call into every expression that uses it.
    udf = F.arrow_udf(process_batches, spark_type).asNondeterministic()
    return lambda *texts: udf(F.struct(*(text.cast("binary") for text in texts)))
