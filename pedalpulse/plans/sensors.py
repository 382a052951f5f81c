"""Queries on the sensor feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.jobs import sensors as jobs
from pedalpulse.jobs.door_alerts import start_door_alerts
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.sensors import audit, history, states, synthetic
from pedalpulse.sources.tables import read_table, table_path
from pedalpulse.storage import scratch_path
from pedalpulse.streaming.replay import Replay, replay_lines, run_over_table


def sensor_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV feed and count machine states per 5-second tumbling window."""
    return replay_lines(
        read_table(spark, data_dir, "sensor_lines"), jobs.start_window_counts
    )


def sensor_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV feed and map each reading to a machine state."""
    return replay_lines(read_table(spark, data_dir, "sensor_lines"), jobs.start_states)


def sensor_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV feed into a typed table, quarantining schema mismatches and bad timestamps."""
    return replay_lines(read_table(spark, data_dir, "sensor_lines"), jobs.start_ingest)


def sensor_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and count states per 30-second window, sliding every 5 seconds."""
    return run_over_table(
        spark, table_path(data_dir, "sensor_readings"), jobs.start_sliding_counts
    )


def sensor_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a deduplicated table."""
    return run_over_table(
        spark, table_path(data_dir, "sensor_readings"), jobs.start_dedup
    )


def sensor_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a table of each machine's latest door and temperature state."""
    source_path = table_path(data_dir, "sensor_readings")
    latest_states = run_over_table(spark, source_path, jobs.start_latest_states)
    return latest_states.select("sensor", "s_name", "s_value", "s_timestamp")


def door_left_open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and alert on doors that stay open for over 30 minutes."""
    return Replay(read_table(spark, data_dir, "sensor_readings"), "parquet").run(
        start_door_alerts
    )


def sensor_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as a directory of headerless CSV files and read them back."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return jobs.publish_readings(readings, scratch_path(spark, "published"))


def sensor_publish_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as successive CSV batches while a streaming query counts states."""
    readings = read_table(spark, data_dir, "sensor_readings")
    replay = Replay(readings, "parquet", waves=3, publish=jobs.publish_readings)
    return replay.run(jobs.start_published_counts)


def sensor_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading to a node record with a nested state struct."""
    return states.to_sensor_nodes(read_table(spark, data_dir, "sensor_readings"))


def sensor_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid or incorrectly tagged readings per sensor."""
    return audit.count_feed_errors(read_table(spark, data_dir, "sensor_readings"))


def sensor_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's temperatures per hour."""
    return history.summarize_hourly_temperatures(
        read_table(spark, data_dir, "sensor_readings")
    )


def sensor_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive readings with the same state into intervals."""
    return history.get_state_intervals(read_table(spark, data_dir, "sensor_readings"))


def sensor_time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the time each machine spent in each door and temperature state."""
    return history.summarize_time_in_state(
        read_table(spark, data_dir, "sensor_readings")
    )


def melting_door_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine's latest door state as of each melting reading."""
    return history.get_door_state_when_melting(
        read_table(spark, data_dir, "sensor_readings")
    )


def literal_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and correctly tagged readings for each sensor type in an inline lookup table."""
    expected_tags = create_local_dataframe(
        spark,
        [(states.DOOR, states.TEXT_TAG), (states.TEMP, states.NUMBER_TAG)],
        "s_type string, value_type string",
    )
    return audit.count_expected_tags(
        read_table(spark, data_dir, "sensor_readings"), expected_tags
    )


def sql_function_value_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each reading with its expected value type using a registered SQL function."""
    states.register_value_tag(spark, "value_tag")
    return spark.sql(
        "SELECT id, s_type, value_tag(s_type) AS value_type FROM {readings}",
        readings=read_table(spark, data_dir, "sensor_readings"),
    )


def stamp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same processing timestamp to every reading."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return readings.select(
        "id", "sensor", "ev_ts", F.current_timestamp().alias("stamped_at")
    )


def synthetic_readings(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate synthetic readings for load testing, matching the feed's row count."""
    row_count = read_table(spark, data_dir, "sensor_readings").count()
    return synthetic.synthetic_readings(spark, 1, row_count + 1, seed=seed)
