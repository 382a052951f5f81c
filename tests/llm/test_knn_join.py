"""Tests that the Voronoi-partitioned k-NN join exactly matches a brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalpulse.llm import knn_join, queries
from pedalpulse.llm.knn_join import find_top_inner_products
from pedalpulse.operators.records import create_local_dataframe
from tests.support.compare import assert_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(12, size=count)] + rng.normal(0, 3, (count, 8))
    return list(enumerate(points.astype(int).tolist()))


def make_skewed_vectors(count):
    """Generate low-cardinality vectors with widely varying norms, a third of them identical."""
    rng = np.random.default_rng(2)
    points = rng.integers(-2, 3, (count, 4)) * rng.choice([0, 1, 1, 40], (count, 1))
    points[::3] = [1, 0, -1, 2]
    return list(enumerate(points.tolist()))


@pytest.mark.parametrize(
    "rows",
    [make_clustered_vectors(900), make_skewed_vectors(600)],
    ids=["clustered", "uneven"],
)
def test_matches_brute_force_over_many_groups_and_blocks(spark, rows):
    vectors_df = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    result_df = find_top_inner_products(
        vectors_df.where("vec_id % 7 = 0"),
        vectors_df,
        5,
        queries_per_group=10,
        rows_per_block=60,
    )
    assert_rows(result_df, brute_force_knn(rows[::7], rows, 5))


def test_pruning_limits_replication_of_distant_vectors(spark):
    vectors_df = knn_join._prepare_vectors(
        create_local_dataframe(spark, make_clustered_vectors(900), VECTOR_SCHEMA),
        "vec_id",
        "vector",
    )
    cells = knn_join.Cells.around(vectors_df, 1_024)
    groups = knn_join.Groups.of(
        cells.assign(vectors_df), vectors_df, cells, k=5, max_size=75
    )
    assert groups.deal_data(vectors_df, [1] * 12).count() < 0.4 * 12 * 900


def test_handles_edge_case_rows(spark):
    large_value = 2**30
    valid_rows = [
        (0, [large_value, 1]),
        (1, [large_value, 2]),
        (2, [large_value, 1]),
        (3, []),
        (4, [-1]),
        (5, [0, 1, 9]),
    ]
    valid_rows.append((8, [1, 2**60]))
    dropped_rows = [(None, [1, 1]), (6, None), (7, [1, None]), valid_rows[1], (4, [7])]
    vectors_df = create_local_dataframe(spark, valid_rows + dropped_rows, VECTOR_SCHEMA)
    vectors_df = vectors_df.withColumns(
        {name: F.lit("other") for name in ("id", "v", "score", "rank")}
    )
    assert_rows(
        find_top_inner_products(vectors_df, vectors_df, 20),
        brute_force_knn(valid_rows, valid_rows, 20),
    )


def test_returns_empty_result_without_candidate_pairs(spark):
    single_row_df = create_local_dataframe(spark, [(0, [1])], VECTOR_SCHEMA)
    for queries_df, candidates_df in [
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df, single_row_df),
    ]:
        result_df = find_top_inner_products(queries_df, candidates_df)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.isEmpty()
        )


def test_query_floors_components_and_skips_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.01]),
        (1, [0.99, 0.25]),
        (2, [math.nan, 1.0]),
        (20, [math.inf, 0.0]),
    ]
    rows += [(3, [None, 1.0]), (40, None), (5, [3e38, 0.0])]
    embeddings_df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 5, 2**63 - 1), (0, 2, 1, 32 * 63 - 16)]
    assert_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)
