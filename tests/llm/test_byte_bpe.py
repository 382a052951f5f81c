"""Tests that chunked BPE encoding matches tiktoken and decoding restores the original bytes."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalpulse.llm import queries
from pedalpulse.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteTokenizer,
    split_at_safe_boundaries,
)
from pedalpulse.operators.records import create_local_dataframe
from tests.llm.corpus import documents, make_text
from tests.support.compare import assert_rows

TEXTS = [
    "It's  2 o'clock,\r\n\r\n  isn't it?  \t",
    "日本語の文章、空白なし。" * 20,
    "<|endoftext|> 👩‍👩‍👧 e\u0301\x00\x1c\x85\xa0 ",
    "a" * 500 + " " * 500 + "\x1c!" * 250,
    make_text(1, 20_000),
    "",
]


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def packed_ids(rank_file):
    entries = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text):
        ids = encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("as't1 \n\t\xa0\x1c.!語。é"), st.integers(1, 4))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, chunk_chars):
    chunks = split_at_safe_boundaries(text, chunk_chars)
    matches = [
        match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_chunked_encoding_matches_full_text_encoding(spark, rank_file, packed_ids):
    tokenizer = ByteTokenizer(spark, str(rank_file), chunk_chars=7)
    docs = documents(spark, enumerate(TEXTS)).withColumn("token_ids", F.lit("old"))
    expected = [(n, packed_ids(text), text.encode()) for n, text in enumerate(TEXTS)]
    for decoded_df in (
        tokenizer.decode(tokenizer.encode(docs)),
        tokenizer.round_trip(docs),
    ):
        assert_rows(decoded_df.select("doc_id", "token_ids", "decoded"), expected)


def test_partial_utf8_character_decodes_to_raw_bytes(spark, packed_ids):
    tokens_df = create_local_dataframe(
        spark, [(packed_ids("𓀀")[:4],), (None,)], "token_ids binary"
    )
    decoded_df = queries.load_multilingual_tokenizer(spark).decode(tokens_df)
    partial_bytes, null_result = (row.decoded for row in decoded_df.collect())
    assert (
        "𓀀".encode().startswith(partial_bytes)
        and 0 < len(partial_bytes) < 4
        and not null_result
    )


def test_long_whitespace_run_round_trips(spark):
    tokenizer = queries.load_multilingual_tokenizer(spark)
    decoded_df = tokenizer.decode(
        tokenizer.encode(documents(spark, [(1, " " * 1_100_000 + "x")]))
    )
    assert_rows(
        decoded_df.select(F.col("decoded") == F.col("text").cast("binary")), [(True,)]
    )


def test_query_handles_nulls_and_duplicates(spark, tmp_path, packed_ids):
    rows = [(1, None), (None, TEXTS[0]), (2, TEXTS[2]), (2, TEXTS[2])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def summarize_encoding(text):
        ids = packed_ids(text)
        return len(ids) // 4, *(
            hashlib.sha256(payload).hexdigest() for payload in (ids, text.encode())
        )

    expected = [(doc_id, *summarize_encoding(text or "")) for doc_id, text in rows]
    assert_rows(queries.token_round_trips(spark, str(tmp_path)), expected)


def test_handles_empty_input(spark):
    assert (
        queries.load_multilingual_tokenizer(spark)
        .encode(documents(spark, []))
        .isEmpty()
    )


def test_unset_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        queries.load_multilingual_tokenizer(spark)
