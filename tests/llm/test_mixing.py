"""Tests for source mixing: water-filling allocation and full and fractional epoch sampling."""

import random

import pytest
from pyspark.sql import functions as F

from pedalpulse.llm import queries
from pedalpulse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix, water_fill
from pedalpulse.operators.records import create_local_dataframe
from tests.llm.corpus import documents, make_text
from tests.support.compare import assert_rows, collect_rows

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, words long"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(0.03, [10, 10, 10, 0]), (1, [30, 360, 610, 0]), (9, [30, 360, 2_400, 0])],
    ids=[
        "nothing clamped",
        "the excess overfills a second source",
        "everything clamped",
    ],
)
def test_water_filling(spark, budget, targets):
    sizes = [10, 120, 800, 70]
    weights = [1.0, 1.0, 1.0, 0.0]
    sources_df = create_local_dataframe(
        spark, zip(sizes, weights), "source_size long, weight double"
    )
    allocations_df = water_fill(sources_df, budget, max_epochs=3)
    assert_rows(
        allocations_df.select("source_size", "target"), zip(sizes, map(float, targets))
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a10", "a2", "\uffff", "😀", None]
    docs = create_local_dataframe(spark, zip(sorted_sources[::-1] * 2), "source string")
    assert_rows(
        assign_cyclic_weights(docs, [1, 2, 3]), zip(sorted_sources, [1.0, 2.0, 3.0] * 3)
    )


def test_meets_targets_within_half_a_document_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6_000 + ["mid"] * 1_500 + [None] * 30 + ["unwanted"] * 10
    rows = [
        (doc_id, source, rng.randint(1, 100)) for doc_id, source in enumerate(sources)
    ]
    docs = create_local_dataframe(spark, rows, DOCUMENT_SIZE_SCHEMA)
    weights = {"hot": 1.0, "mid": 1.0, None: 1.0}

    plan_df = plan_mix(docs, weights, F.col("words"))

    source_stats_df = plan_df.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies")), F.sort_array(F.collect_set("copies"))
    )
    source_stats = collect_rows(source_stats_df)
    assert all(
        abs(sampled_size - target) <= 50 for _, target, sampled_size, _ in source_stats
    )
    copies_by_source = {source: counts for source, _, _, counts in source_stats}
    assert copies_by_source == {
        "hot": [0, 1],
        "mid": [2, 3],
        None: [3],
        "unwanted": [0],
    }
    plan_rows = collect_rows(plan_df)
    assert_rows(plan_mix(docs.repartition(7), weights, F.col("words")), plan_rows)
    assert set(collect_rows(plan_mix(docs, weights, F.col("words"), seed=1))) != set(
        plan_rows
    )
    expected = [(row[0], epoch) for row in plan_rows for epoch in range(1, row[-1] + 1)]
    assert_rows(apply_mix(plan_df).select("doc_id", "epoch"), expected)


def test_preserves_extra_columns_and_handles_null_or_negative_sizes(spark):
    docs = create_local_dataframe(
        spark, [(1, "a", 5), (2, "a", None), (3, "a", -1)], DOCUMENT_SIZE_SCHEMA
    )
    docs = docs.withColumns(
        {name: F.lit(9) for name in ("key", "_rule", "weight", "target")}
    )
    plan_df = plan_mix(docs, {"a": 1.0}, F.col("words"), budget=2)
    expected = [(1, 9, 9, 9, 10.0, 2), (2, 9, 9, 9, 10.0, 0), (3, 9, 9, 9, 10.0, 0)]
    assert_rows(
        plan_df.select("doc_id", "key", "_rule", "weight", "target", "copies"), expected
    )


def test_query_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None, None, "a"),
        (2, " ", "en", "a"),
        *[(None, "two words", "en", "b")] * 2,
    ]
    rows += [(3, make_text(1, 100_000), "en", None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    mix_df = queries.source_mix(spark, str(tmp_path)).drop("source", "copies")
    blank_rows = [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    duplicate_rows = [(None, 2, 4, 12.0, 6)] * 2
    assert_rows(
        mix_df, [*blank_rows, *duplicate_rows, (3, 100_000, 100_000, 99_992.0, 100_000)]
    )


def test_handles_empty_input(spark):
    docs = create_local_dataframe(spark, [], DOCUMENT_SIZE_SCHEMA)
    assert apply_mix(
        plan_mix(docs, assign_cyclic_weights(docs, [1]), F.col("words"))
    ).isEmpty()
