"""Jobs for the sensor feed.

Each streaming job reads from ``source``, writes its table and checkpoint to ``output``, and resumes
when restarted with the same directory. By default, malformed lines, unknown types and unparseable
values do not fail a job.
"""

from pyspark.sql import DataFrame, SparkSession

from pedalpulse.schemas import RAW_READING, READING
from pedalpulse.sensors import states
from pedalpulse.sources.csv_records import SENSOR_CSV, parse_csv
from pedalpulse.sources.exports import publish_csv, read_csv_export
from pedalpulse.sources.quarantine import get_valid_records
from pedalpulse.streaming import sinks
from pedalpulse.streaming.dedup import deduplicate_stream
from pedalpulse.streaming.job import StreamJob
from pedalpulse.streaming.options import DEFAULT_OPTIONS, StreamOptions
from pedalpulse.streaming.reports import make_changed_rows_report
from pedalpulse.streaming.watch import (
    read_lines_stream,
    read_published_csv_stream,
    read_table_stream,
)


def publish_readings(readings: DataFrame, target: str) -> DataFrame:
    """Publish readings as headerless CSV in a new directory, and read them back.

    No rows are validated or dropped. If ``target`` exists, the job fails without modifying it.
    """
    publish_csv(states.to_raw_readings(readings), target)
    return read_csv_export(readings.sparkSession, target, RAW_READING)


def _parse_feed(spark: SparkSession, source: str, options: StreamOptions) -> DataFrame:
    return parse_csv(read_lines_stream(spark, source, options), SENSOR_CSV)


def start_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    strict: bool = False,
    name: str = "sensor_ingest",
) -> StreamJob:
    """Ingest CSV directories matching a glob into a typed table, quarantining malformed lines.

    If ``strict``, a malformed line fails the job instead.
    """
    parsed = _parse_feed(spark, source, options)
    return sinks.load_into_table(
        parsed, READING, output, options, name=name, strict=strict
    )


def start_states(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    name: str = "sensor_states",
) -> StreamJob:
    """Append and print one machine state per reading in CSV directories matching a glob."""
    readings = get_valid_records(_parse_feed(spark, source, options), READING)
    sensor_states = states.to_sensor_nodes(readings).select(
        "node_type", "state.s_name", "state.s_value", "state.s_timestamp"
    )
    return sinks.append_and_print(sensor_states, output, options, name=name)


def start_window_counts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    window: str = states.SENSOR_WINDOW,
    name: str = "sensor_counts",
) -> StreamJob:
    """Count states per window in CSV directories matching a glob, and print updated counts."""
    readings = get_valid_records(_parse_feed(spark, source, options), READING)
    window_counts = states.count_states_by_window(readings, window)
    report = make_changed_rows_report("window_start", "s_name", "s_value")
    return sinks.merge_counts(window_counts, output, options, name=name, report=report)


def start_published_counts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    window: str = states.SENSOR_WINDOW,
    name: str = "published_sensor_counts",
) -> StreamJob:
    """Count states per window in CSV directories published by this library.

    Unlike external feeds, these files are well formed and may contain multiline values.
    """
    readings = read_published_csv_stream(spark, source, RAW_READING, options)
    window_counts = states.count_states_by_window(readings, window)
    return sinks.merge_counts(window_counts, output, options, name=name)


def start_sliding_counts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    window: str = "30 seconds",
    slide: str = "5 seconds",
    name: str = "sliding_sensor_counts",
) -> StreamJob:
    """Stream a readings table and count states per sliding window."""
    readings = read_table_stream(spark, source, RAW_READING, options)
    window_counts = states.count_states_by_window(readings, window, slide)
    return sinks.merge_counts(window_counts, output, options, name=name)


def start_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    name: str = "distinct_readings",
) -> StreamJob:
    """Stream a readings table and deduplicate it, regardless of how late duplicates arrive.

    The deduplication state never expires, so it is stored on disk in RocksDB.
    """
    deduplicated = deduplicate_stream(
        read_table_stream(spark, source, RAW_READING, options)
    )
    return sinks.append_to_table(
        deduplicated, output, options, name=name, settings=sinks.ROCKSDB_STATE_SETTINGS
    )


def start_latest_states(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    name: str = "latest_sensor_states",
) -> StreamJob:
    """Stream a readings table and upsert each machine's latest door and temperature state.

    Keeps the latest reading by event time regardless of arrival order, breaking ties by highest
    id, then value. The target table holds the state, so the streaming query is stateless.
    """
    keys = ["sensor", "s_name"]
    version_columns = ["s_timestamp", "id", "s_value"]
    sensor_states = states.get_complete_states(
        read_table_stream(spark, source, RAW_READING, options)
    )
    return sinks.merge_into_table(
        sensor_states.select(*keys, *version_columns),
        output,
        options,
        name=name,
        keys=keys,
        version=version_columns,
    )
