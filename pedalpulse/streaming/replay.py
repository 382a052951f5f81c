"""Backfills: running a streaming job over deliveries that are already in a table.

The deliveries are republished to a landing folder in ``file_id`` order, in size-bounded replay
batches called waves. The job watches that folder exactly as it watches a live feed.
"""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.operators.partitioning import assign_quantile_bucket
from pedalpulse.storage import create_scratch_folder, scratch_path
from pedalpulse.streaming.job import StreamJob
from pedalpulse.streaming.options import StreamOptions

BATCH_BYTES_SETTING = "spark.pedalpulse.backfill.batchBytes"

# Big enough to keep a large cluster busy, yet a failure late in a backfill loses little work.
DEFAULT_BATCH_BYTES = 64 * 2**30

# Process each wave as a single micro-batch as soon as it is published.
REPLAY_OPTIONS = StreamOptions(
    files_per_batch=None, interval="0 seconds", max_write_tasks=None
)

# Compressed text files are not splittable, so limit their size.
_STAGING_WRITE_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": 2_000_000}

JobStarter = Callable[[SparkSession, str, str, StreamOptions], StreamJob]
"""Starts a job, given the session, the source to watch, the output folder and the options."""


class Replay:
    """A table staged as compressed ``text`` or ``parquet`` files for replay to a streaming job.

    The rows are split into the requested number of ``waves``, or more if a wave would exceed
    ``BATCH_BYTES_SETTING`` before compression. A delivery never spans waves, but it is spread over
    many files so that a large one is written and read in parallel. The files contain all columns
    except ``file_id``. All waves are staged in one pass and deleted after the last is processed.

    A wave is published by renaming its folder, unless a ``publish`` callback is given to write its
    rows to the target folder.
    """

    def __init__(
        self,
        df: DataFrame,
        file_format: str,
        waves: int = 2,
        publish: Callable[[DataFrame, str], object] | None = None,
    ):
        self._spark = df.sparkSession
        self._format = file_format
        self._publish = publish
        self._folder = create_scratch_folder(self._spark, "replay")
        self._staged, self._feed = self._folder.child("staged"), self._folder.child(
            "feed"
        )

        batched_df = df.withColumn("wave", _assign_replay_batch(df, waves)).drop(
            "file_id"
        )
        writer = batched_df.write.format(file_format).options(**_STAGING_WRITE_OPTIONS)
        writer.partitionBy("wave").save(self._staged.path)
        self._feed.make_folder()
        partition_dirs = [
            name for name in self._staged.names() if name.startswith("wave=")
        ]
        self._waiting = sorted(
            int(name.removeprefix("wave=")) for name in partition_dirs
        )

    @property
    def source(self) -> str:
        """The glob pattern for the job to watch."""
        return f"{self._feed.path}/wave-*"

    def feed(self, job: StreamJob, waves: int | None = None) -> DataFrame:
        """Replay the next ``waves`` (default: all) to ``job``, then stop it and return its result.

        Each wave appears atomically as a new folder, so the job never sees a partial file.
        """
        with job:
            for wave in self._waiting[:waves]:
                self._land(wave)
                job.catch_up()
        del self._waiting[:waves]
        if not self._waiting:
            self._folder.remove()
        return job.result()

    def run(self, start_job: JobStarter) -> DataFrame:
        """Start a new job, replay all waves to it and return its result."""
        output_dir = scratch_path(self._spark, "stream")
        return self.feed(
            start_job(self._spark, self.source, output_dir, REPLAY_OPTIONS)
        )

    def _land(self, wave: int) -> None:
        staged = self._staged.child(f"wave={wave}")
        target = self._feed.child(f"wave-{wave}")
        if self._publish:
            self._publish(self._spark.read.load(staged.path, self._format), target.path)
        else:
            staged.move_to(target)


def replay_lines(archive_df: DataFrame, start_job: JobStarter) -> DataFrame:
    """Replay archived lines to a job that streams headerless text files."""
    return Replay(archive_df.select("file_id", "line"), "text").run(start_job)


def run_over_table(
    spark: SparkSession, table_path: str, start_job: JobStarter
) -> DataFrame:
    """Run a streaming job once over the current files of a Parquet table.

    No data is copied, so prefer this for jobs whose result does not depend on arrival order.
    """
    options = replace(
        REPLAY_OPTIONS, once=True, bytes_per_batch=_get_batch_bytes(spark)
    )
    return (
        start_job(spark, table_path, scratch_path(spark, "stream"), options)
        .wait()
        .result()
    )


def _get_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, None) or DEFAULT_BATCH_BYTES)


def _assign_replay_batch(df: DataFrame, min_waves: int) -> Column:
    """Bucket deliveries in ``file_id`` order into waves with roughly equal row counts."""
    column_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0)) if dtype == "string" else F.lit(8)
        for name, dtype in df.dtypes
    ]
    total_bytes, row_count = df.agg(F.sum(sum(column_sizes)), F.count("*")).first()
    waves_by_size = math.ceil((total_bytes or 0) / _get_batch_bytes(df.sparkSession))
    return assign_quantile_bucket(
        df, "file_id", min(row_count, max(min_waves, waves_by_size))
    )
