"""Streaming sinks that can be restarted without losing or duplicating rows.

A job writes its table to ``OUTPUT/table`` and its checkpoint to ``OUTPUT/checkpoint``. Restarting
it with the same ``OUTPUT`` resumes from that checkpoint.

Spark's console and memory sinks are not used, since they collect the whole result to the driver
after every batch. The result is written to a table, and only the rows to print are fetched from it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pedalpulse.functions.text import quote_name
from pedalpulse.operators.partitioning import get_shuffle_partitions
from pedalpulse.session import fallback_settings, is_local, get_local_settings
from pedalpulse.sources import quarantine
from pedalpulse.sources.batch_log import BatchLog
from pedalpulse.sources.keyed_table import KeyedTable
from pedalpulse.streaming.job import StreamJob
from pedalpulse.streaming.options import StreamOptions
from pedalpulse.streaming.reports import Report, print_rows

# The default on a cluster, and wherever state grows with the input. State is stored on executor
# disks instead of the heap, each batch checkpoints only a changelog, and keys are not counted.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In update mode an empty batch has nothing to write; expired state is evicted by the next batch.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def append_to_table(
    df: DataFrame,
    output_dir: str,
    options: StreamOptions,
    *,
    name: str,
    settings: Mapping[str, str] | None = None,
) -> StreamJob:
    """Append each row of a stream to a Parquet table, exactly once."""
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", table_path(output_dir))
    query = _start(spark, writer, output_dir, options, name, settings)
    return StreamJob(
        [query], lambda: spark.read.schema(df.schema).parquet(table_path(output_dir))
    )


def append_and_print(
    df: DataFrame, output_dir: str, options: StreamOptions, *, name: str
) -> StreamJob:
    """Append each batch of a stateless stream to a :class:`BatchLog`, and print its rows."""
    spark = df.sparkSession
    log = BatchLog(spark, table_path(output_dir), df.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_df = log.append(batch_df, batch_id)
        if options.show_rows:
            print_rows(name, batch_id, appended_df, options.show_rows)

    return StreamJob(
        [for_each_batch(df, append_batch, output_dir, options, name=name)], log.read
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    options: StreamOptions,
    *,
    name: str,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``process_batch``, with at-least-once semantics."""
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(df.sparkSession, writer, output_dir, options, name, _NO_EMPTY_BATCHES)


def load_into_table(
    parsed_df: DataFrame,
    schema: StructType,
    output_dir: str,
    options: StreamOptions,
    *,
    name: str,
    strict: bool = False,
) -> StreamJob:
    """Append parsed lines to the ingest table in ``output_dir``; its records are the job result."""
    spark = parsed_df.sparkSession
    table = get_ingest_table(spark, output_dir, schema)
    writer = (
        quarantine.with_status(parsed_df, schema, strict=strict)
        .writeStream.format("parquet")
        .partitionBy(quarantine.STATUS)
        .option("path", table.path)
    )
    return StreamJob([_start(spark, writer, output_dir, options, name)], table.records)


def get_ingest_table(
    spark: SparkSession, output_dir: str, schema: StructType
) -> quarantine.IngestTable:
    """Return the table of records and rejected lines written by :func:`load_into_table`."""
    return quarantine.IngestTable(spark, table_path(output_dir), schema)


def merge_into_table(
    df: DataFrame,
    output_dir: str,
    options: StreamOptions,
    *,
    name: str,
    keys: Sequence[str],
    version: Sequence[str],
    one_per_key: bool = False,
    report: Report | None = None,
) -> StreamJob:
    """Upsert each batch into a :class:`KeyedTable`, registered as the temporary view ``name``.

    Set ``one_per_key`` if ``df`` is already aggregated by ``keys``. If given, ``report`` is printed
    after each batch.
    """
    spark = df.sparkSession
    table = KeyedTable(spark, table_path(output_dir), df.schema, keys, version)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_tasks = options.max_write_tasks
        if one_per_key and max_tasks and get_shuffle_partitions(batch_df) > max_tasks:
            batch_df = batch_df.repartition(max_tasks, *keys)
        changes = table.merge(batch_df, one_per_key=one_per_key)
        table.read().createOrReplaceTempView(quote_name(name))
        if report and options.show_rows:
            print_rows(
                name,
                batch_id,
                report(changes, table, options.show_rows),
                options.show_rows,
            )

    table.read().createOrReplaceTempView(quote_name(name))
    return StreamJob(
        [for_each_batch(df, merge_batch, output_dir, options, name=name)], table.read
    )


def merge_counts(
    counts_df: DataFrame,
    output_dir: str,
    options: StreamOptions,
    *,
    name: str,
    report: Report | None = None,
) -> StreamJob:
    """Upsert streaming counts into a table. The last column is the count; the others are the key.

    Each batch writes only the groups that it changed. A count never decreases, so it serves as the
    version column and replaying a batch is idempotent.
    """
    *keys, count_column = counts_df.columns
    return merge_into_table(
        counts_df,
        output_dir,
        options,
        name=name,
        keys=keys,
        version=[count_column],
        one_per_key=True,
        report=report,
    )


def table_path(output_dir: str) -> str:
    """Return the path of a job's output table."""
    return f"{output_dir}/table"


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    options: StreamOptions,
    name: str,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    defaults = get_local_settings(spark) if is_local(spark) else ROCKSDB_STATE_SETTINGS
    # A query copies the session's settings when it starts.
    with fallback_settings(spark, {**defaults, **(settings or {})}):
        return (
            writer.queryName(name)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**options.trigger)
            .start()
        )
