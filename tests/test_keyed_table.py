"""Test Parquet upserts: version ordering, deduplication, compaction and interrupted merges."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.schemas import record
from pedalpulse.sources.keyed_table import KeyedTable
from tests.support.compare import assert_rows
from tests.support.plans import get_physical_plan

SCHEMA = record(key=StringType(), version=LongType(), value=StringType())


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **kwargs: KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], **kwargs
    )


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(spark, records, SCHEMA)


def test_keeps_highest_version_across_out_of_order_merges_and_compactions(
    open_table, rows, tmp_path
):
    rng = random.Random(6)
    table = open_table(max_folders=2)
    latest_by_key = {}
    assert_rows(table.read(), [])
    for _ in range(9):
        key_versions = [
            (rng.choice([None, "", "a", "b", "c"]), rng.randrange(50)) for _ in range(4)
        ]
        batch = [
            (key, version, f"v{version}" if version % 3 else None)
            for key, version in key_versions
        ]
        table.merge(rows(*batch))
        for row in batch:
            latest_by_key[row[0]] = max(
                latest_by_key.get(row[0], row), row, key=lambda r: r[1]
            )
        assert_rows(open_table().read(), latest_by_key.values())
    assert len(list(tmp_path.iterdir())) <= 6


def test_small_merges_do_not_rewrite_large_table(spark, open_table, rows, tmp_path):
    table = open_table(max_folders=2)
    table.merge(
        spark.range(50_000).selectExpr("string(id) key", "0L version", "md5(key) value")
    )
    for version in range(1, 5):
        table.merge(rows(("7", version, "changed")))
    assert str(tmp_path / "merges-000001-000001") not in table.superseded()
    assert_rows(table.read().where("version > 0"), [("7", 4, "changed")])
    assert table.read().count() == 50_000


def test_reads_ignore_uncommitted_merges(open_table, rows, tmp_path):
    open_table().merge(rows(("a", 1, "kept")))
    open_table().merge(rows(("a", 2, "never committed")))
    (tmp_path / "merges-000002-000002" / "_SUCCESS").unlink()
    failing_df = rows(("a", 3, "")).withColumn(
        "key", F.raise_error("broken").cast("string")
    )
    with pytest.raises(Exception, match="broken"):
        open_table().merge(failing_df)

    open_table().merge(rows(("b", 1, "new")))
    assert_rows(open_table().read(), [("a", 1, "kept"), ("b", 1, "new")])


def test_compaction_writes_plain_parquet_and_preserves_files_from_earlier_runs(
    spark, open_table, rows, tmp_path
):
    open_table().merge(rows(("a", 1, "old"), ("b", 1, "only")))
    table = open_table()
    for version in (2, 3):
        table.merge(rows(("a", version, "new")))
        table.compact()

    (compacted_dir,) = set(tmp_path.iterdir()) - set(map(Path, table.superseded()))
    assert_rows(
        spark.read.parquet(str(compacted_dir)), [("a", 3, "new"), ("b", 1, "only")]
    )
    assert "Exchange" not in get_physical_plan(table.read())
    assert (tmp_path / "merges-000001-000001").exists()
    assert not (tmp_path / "merges-000002-000002").exists()


def test_deferred_rows_are_deduplicated_on_read_and_compaction(
    spark, open_table, rows, tmp_path
):
    df = rows(
        ("a", 2, "new"), ("a", 1, "old"), (None, 1, "old"), (None, 2, None), ("", 1, "")
    )
    expected = [("a", 2, "new"), (None, 2, None), ("", 1, "")]
    assert_rows(open_table().merge(df.union(df), defer=F.col("value") != ""), expected)

    table = KeyedTable.find(spark, str(tmp_path))
    assert_rows(table.read(), expected)
    assert_rows(table.read(key=None), [(None, 2, None)])
    table.compact()
    assert_rows(spark.read.parquet(str(tmp_path / "merges-000001-000002")), expected)
    assert "Exchange" not in get_physical_plan(table.read())


def test_auto_compaction_preserves_deferred_rows(open_table, rows):
    table = open_table(max_folders=2)
    for key in "abcde":
        table.merge(rows((key, 2, "new"), (key, 1, "old")), defer=F.lit(True))
    assert_rows(table.read(), [(key, 2, "new") for key in "abcde"])


def test_deferred_rows_are_visible_only_after_merge_commits(open_table, rows, tmp_path):
    def fail_reduce(df):
        raise OSError("stopped")

    open_table().merge(rows(("a", 1, "kept")))
    with pytest.raises(OSError, match="stopped"):
        open_table().merge(
            rows(("a", 2, "never committed")), defer=F.lit(True), reduce=fail_reduce
        )
    assert_rows(open_table().read(), [("a", 1, "kept")])
    assert open_table().superseded() == [str(tmp_path / "merges-000002-000002")]


def test_rejects_incompatible_table_layout(open_table, tmp_path):
    (tmp_path / "status=good").mkdir()
    with pytest.raises(FileExistsError, match="status=good"):
        open_table()
