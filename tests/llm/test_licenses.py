"""Tests for license phrase detection, including a brute-force check of the containment join."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pedalpulse.llm import queries
from pedalpulse.llm.licenses import containment_join, scan_licenses
from pedalpulse.operators.records import create_local_dataframe
from tests.llm.corpus import documents, make_text
from tests.support.compare import assert_rows

# Deliberately altered to test fuzzy matching: line wraps, uppercase and one substituted word.
GARBLED_MIT = """PERMISSION is hereby
 * granted, free of charge, to any individual obtaining a copy
 * of this software and associated documentation files"""


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_containment_join_returns_each_matching_pair_once(spark, threshold):
    rng = random.Random(4)
    templates = [set(rng.sample(range(30), rng.randint(1, 15))) for _ in range(25)] + [
        set(range(30))
    ]
    blocks = [
        (row_id, rng.sample(range(30), rng.randint(0, 30))) for row_id in range(200)
    ]
    expected = [
        (row_id, template_id, len(template_tokens & set(tokens)) / len(template_tokens))
        for row_id, tokens in blocks
        for template_id, template_tokens in enumerate(templates)
        if len(template_tokens & set(tokens)) >= threshold * len(template_tokens)
    ]
    blocks_df = create_local_dataframe(spark, blocks, "row long, tokens array<int>")
    assert_rows(containment_join(blocks_df, templates, threshold), expected)


def test_detects_garbled_notice_at_any_offset(spark):
    docs = documents(
        spark,
        [(n, f"{make_text(1, n)} {GARBLED_MIT} {make_text(2)}") for n in range(70)],
    )
    grouped_matches = (
        scan_licenses(docs)
        .select("doc_id", F.inline("matches"))
        .groupBy("doc_id", "label")
    )
    assert_rows(
        grouped_matches.agg(F.max("containment")),
        [(n, "mit", 17 / 19) for n in range(70)],
    )


def test_query_labels_phrases_and_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "See CC-BY_nc; é: ALL rights\nreserved, cc by"),
        (2, "GNU Lesser General Public License"),
        (3, "reserved rights all, by cc, accc by, cc byé"),
        (4, make_text(1, 200_000) + " all rights reserved"),
        *[(5, "cc by")] * 2,
        (None, ""),
        (6, None),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("row", "id", "labels")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        queries.license_labels(spark, str(tmp_path)),
        [
            (1, 10, 3, 1, 8, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
            (2, 5, 1, 2, 2, "gpl", "gpl,lgpl", 1.0),
            (3, 9, 0, None, None, "", "", 0.0),
            (4, 200_003, 1, 200_000, 200_000, "reserved", "reserved", 1.0),
            *[(5, 2, 1, 0, 0, "cc-by", "cc-by", 0.0)] * 2,
            (None, 0, 0, None, None, "", "", 0.0),
            (6, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), {"GPL": "gpl"})
