"""SparkSession creation and configuration."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Static settings that cannot be changed after Spark starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied unless already set by the cluster or ``spark-submit``.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "pedalpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the module defaults, which ``settings`` can override.

    The master, memory and cluster shuffle sizing are left to ``spark-submit``. Using this function
    does not affect results: the library computes in UTC on any session.
    """
    startup_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    _set_missing_settings(spark, SQL_DEFAULTS | get_local_settings(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for local mode, or an empty dict on a cluster.

    These use one shuffle partition per core and split small files across all cores.
    """
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "256k",
    }


def prepare_python_workers(spark: SparkSession) -> None:
    """Configure a session for tasks that run this library's Python code on large values.

    Unless a limit is already set, Arrow batches are capped at 8 MB because each worker holds
    several copies of a batch outside the JVM heap. In local mode, the library is also added to the
    workers' ``PYTHONPATH``; on a cluster it must be installed or shipped with ``--py-files``.
    """
    _set_missing_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})
    if is_local(spark):
        environment = spark.sparkContext.environment
        existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(__file__).resolve().parents[1])]
        )
        environment["PYTHONPATH"] = os.pathsep.join(paths)


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _set_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
