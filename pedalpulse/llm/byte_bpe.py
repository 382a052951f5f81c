"""Byte-level BPE with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.llm.text import make_text_udf

# Pre-tokenization pattern for GPT-2 family vocabularies; tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends: at the start of whitespace, and between a
# Latin, kana or Han character and punctuation. The latter handles text without spaces.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[A-Za-z0-9ぁ-ゖ一-龥])[!-/:-@、。，]"
)

TOKEN_ID_DTYPE = np.dtype("<u4")


class ByteTokenizer:
    """Encodes text to token ids and decodes token ids to bytes.

    Ids are packed as little-endian unsigned 32-bit integers, which training data loaders can
    memory-map. Read them with ``numpy.frombuffer(token_ids, TOKEN_ID_DTYPE)``. There are no
    special tokens.
    """

    def __init__(self, spark: SparkSession, rank_file: str, chunk_chars: int = 32_768):
        """Read ``rank_file`` on the driver and broadcast it, so executors need no local copy.

        Text is encoded in chunks of about ``chunk_chars``; chunking does not affect the token ids.
        """
        self._spark = spark
        self._ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
        self._chunk_chars = chunk_chars

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` to every row; null or empty text yields no tokens.

        Each row is encoded independently and without truncation, regardless of its id. Empty input
        produces an empty result. Invalid UTF-8 bytes are decoded as the replacement character.
        Existing columns with the output names are overwritten.
        """
        ranks = self._ranks
        chunk_chars = self._chunk_chars
        encode_udf = make_text_udf(
            self._spark,
            lambda text_bytes: _encode(ranks.value, text_bytes, chunk_chars),
            "binary",
        )
        return docs.withColumn("token_ids", encode_udf(F.col(text_column))).withColumn(
            "n_tokens", _count_tokens()
        )

    def decode(self, df: DataFrame, token_ids_column: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` column with the raw bytes of the tokens; null ids yield no bytes.

        No replacement characters are inserted, so the bytes are exact even if they end mid-character.
        """
        ranks = self._ranks
        decode_udf = make_text_udf(
            self._spark, lambda packed_ids: _decode(ranks.value, packed_ids), "binary"
        )
        return df.withColumn("decoded", decode_udf(F.col(token_ids_column)))

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Combine :meth:`encode` and :meth:`decode` in one UDF, halving the Python workers needed."""
        ranks = self._ranks
        chunk_chars = self._chunk_chars

        def encode_and_decode(text_bytes: bytes) -> tuple[bytes, bytes]:
            packed_ids = _encode(ranks.value, text_bytes, chunk_chars)
            return packed_ids, _decode(ranks.value, packed_ids)

        round_trip_udf = make_text_udf(
            self._spark, encode_and_decode, "struct<ids: binary, bytes: binary>"
        )
        return (
            docs.withColumn("token_ids", round_trip_udf(F.col(text_column)))
            .withColumns(
                {
                    "token_ids": F.col("token_ids.ids"),
                    "decoded": F.col("token_ids.bytes"),
                }
            )
            .withColumn("n_tokens", _count_tokens())
        )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _count_tokens() -> Column:
    return (F.octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")


def _decode(ranks: bytes, packed_ids: bytes) -> bytes:
    return _build_encoding(ranks, SPLIT_PATTERN).decode_bytes(
        np.frombuffer(packed_ids, TOKEN_ID_DTYPE).tolist()
    )


def _encode(ranks: bytes, text_bytes: bytes, chunk_chars: int) -> bytes:
    packed_ids = []
    for chunk in split_at_safe_boundaries(
        text_bytes.decode(errors="replace"), chunk_chars
    ):
        if len(chunk) <= 4 * chunk_chars:
            encoding = _build_encoding(ranks, SPLIT_PATTERN)
            pieces = [chunk]
        else:
            # A huge match overflows tiktoken's regex stack, so split here and use it only for merges.
            encoding = _build_encoding(ranks, "(?s).+")
            pieces = regex.findall(SPLIT_PATTERN, chunk)
        for piece in pieces:
            packed_ids.append(
                np.array(encoding.encode_ordinary(piece), TOKEN_ID_DTYPE).tobytes()
            )
    return b"".join(packed_ids)


@lru_cache(maxsize=4)
def _build_encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in ranks.splitlines() if line.strip())
    mergeable_ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
    )
