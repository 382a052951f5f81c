"""Tests for line deduplication over three-line sliding windows."""

import random

from pyspark.sql import functions as F

from pedalpulse.llm.line_dedup import remove_repeated_lines
from pedalpulse.operators import ordered
from tests.llm.corpus import documents
from tests.support.compare import assert_rows
from tests.support.plans import assert_scalable, get_physical_plan, plans_written


def lines(letters):
    return "\n".join(letters)


def brute_force_line_dedup(texts):
    seen = set()
    for text in texts:
        doc_lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(doc_lines) if line.strip()]
        for window_indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(doc_lines[i] for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[2] + 1))
            seen.add(window)
        yield lines(
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        )


def test_removes_later_occurrences_and_merges_spans(spark):
    inputs = ["abcd", "xabcdy", "abc", "ab", "pqrpqrs", "bcdpqrzabc", "wa b c"]
    deduped_df = remove_repeated_lines(documents(spark, enumerate(map(lines, inputs))))
    spans = F.transform(
        "removed_spans", lambda span: F.array(span["first"], span["last"])
    )
    assert_rows(
        deduped_df.select("doc_id", "text", spans),
        [
            (0, lines("abcd"), []),
            (1, lines("xy"), [[1, 4]]),
            (2, "", [[0, 2]]),
            (3, lines("ab"), []),
            (4, lines("pqrs"), [[3, 5]]),
            (5, "z", [[0, 5], [7, 9]]),
            (6, "w", [[1, 5]]),
        ],
    )


def test_matches_brute_force_when_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(ordered, "PROBE_FRACTION", 1.0)
    rng = random.Random(3)
    choices = [*"abcdefgh", "", " \r"]
    texts = [lines(rng.choices(choices, k=rng.randrange(12))) for _ in range(200)]
    texts += [
        lines("z" * 30_000),
        lines(f"{n // 4}" if n % 4 == 0 else "z" for n in range(30_000)),
    ]
    with plans_written() as plans:
        deduped_df = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert_rows(
        deduped_df.select("doc_id", "text"), enumerate(brute_force_line_dedup(texts))
    )
    assert_scalable("".join([*plans, get_physical_plan(deduped_df)]))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, "\n\n\n\n"),
        *[(5, lines("abc"))] * 2,
    ]
    docs = documents(
        spark, [*rows, (None, lines("xyz"), None, None), (0, lines("xyzw"))]
    )
    docs = docs.withColumns(
        {name: F.lit(7) for name in ("key", "_key", "lines", "removed_spans")}
    )
    deduped_df = remove_repeated_lines(docs)
    assert sorted(deduped_df.columns) == sorted(docs.columns)
    expected = [*rows, (None, lines("xyz")), (0, "w")]
    assert_rows(
        deduped_df.select("doc_id", "text", "_key"), [(*row, 7) for row in expected]
    )


def test_handles_empty_input(spark):
    assert (
        remove_repeated_lines(documents(spark, []))
        .select("text", "removed_spans")
        .isEmpty()
    )
