"""Tests that corpus queries with a SQL equivalent match a brute-force DuckDB reference."""

import duckdb
import pytest

from pedalpulse.llm import queries, queries_sql
from pedalpulse.sources.tables import table_path
from tests.support.plans import get_physical_plan, plans_written


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "deduplicated_lines", "near_duplicates"]
)
def test_query_matches_sql(spark, data_sets, name):
    data_dir = data_sets["sf0.01"]
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    with plans_written() as plans:
        result_df = getattr(queries, name)(spark, data_dir)
    sort_keys = [(column, "ascending") for column in expected.column_names[:2]]
    assert (
        result_df.toArrow().sort_by(sort_keys).to_pylist()
        == expected.sort_by(sort_keys).to_pylist()
    )
    for plan in [*plans, get_physical_plan(result_df)]:
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan
