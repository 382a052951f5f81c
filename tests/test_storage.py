"""Tests for scratch storage locations and temporary session settings."""

from types import SimpleNamespace

import pytest

from pedalpulse import storage
from pedalpulse.session import fallback_settings
from tests.support.compare import assert_rows


def make_fake_cluster_session(master, conf):
    """Return a stub of a cluster SparkSession with the given master and config."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_disk(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_fake_cluster_session(master, {}))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.ManagedFolder(spark, str(tmp_path))


def test_fallback_settings_apply_only_to_unset_keys_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with fallback_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
