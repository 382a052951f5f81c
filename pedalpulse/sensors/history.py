"""Temperature and state history per machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.functions.times import HOUR, floor_time, is_clock_reset
from pedalpulse.operators.columns import evaluate_once
from pedalpulse.operators.sequences import as_of_join, collapse_runs
from pedalpulse.sensors.states import (
    DOOR,
    MELTING_POINT,
    TEMP,
    get_complete_states,
    parse_temperature,
    parse_readings,
)


def extract_temperatures(readings: DataFrame) -> DataFrame:
    """Extract ``id``, ``sensor``, ``ev_ts`` and ``degrees`` from temperature readings.

    Readings with a missing or unparseable timestamp or value are dropped.
    """
    temperatures = parse_readings(readings.where(F.col("s_type") == TEMP)).select(
        "id", "sensor", "ev_ts", parse_temperature(F.col("ev_value")).alias("degrees")
    )
    return evaluate_once(temperatures, "ev_ts", "degrees").dropna(
        subset=["ev_ts", "degrees"]
    )


def summarize_hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Aggregate temperatures per sensor and hour, and count readings at the melting point."""
    hour_start = floor_time(F.col("ev_ts"), HOUR).alias("hour_start")
    return (
        extract_temperatures(readings)
        .groupBy("sensor", hour_start)
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("degrees").alias("mean_temp"),
            F.min("degrees").alias("min_temp"),
            F.max("degrees").alias("max_temp"),
            F.count_if(F.col("degrees") == MELTING_POINT).alias("melting_count"),
        )
    )


def get_state_intervals(readings: DataFrame) -> DataFrame:
    """Collapse each sensor's consecutive identical door or temperature states into intervals.

    An interval ends when the next one starts, so the last has a null ``ended_at``. Timestamp ties
    are broken by id and then by value, so the result is independent of arrival order.
    """
    column_mapping = {"run_no": "episode_no", "event_count": "reading_count"}
    return (
        _get_state_runs(readings)
        .drop("last_seen_at")
        .withColumnsRenamed(column_mapping)
    )


def _get_state_runs(readings: DataFrame) -> DataFrame:
    return collapse_runs(
        get_complete_states(readings),
        ["sensor", "s_name"],
        time="s_timestamp",
        value="s_value",
        ties=["id"],
        sized_like=readings.withColumnRenamed("s_type", "s_name"),
    )


def get_door_state_when_melting(readings: DataFrame) -> DataFrame:
    """As-of join each melting reading to its machine's last reported door state and timestamp.

    Among door readings with the same timestamp, the highest id wins, then the highest value.
    """
    sensor_readings = readings.where(F.col("sensor").isNotNull())
    melting_readings = (
        extract_temperatures(sensor_readings)
        .where(F.col("degrees") == MELTING_POINT)
        .drop("degrees")
    )
    door_readings = sensor_readings.where(
        (F.col("s_type") == DOOR) & F.col("ev_value").isNotNull()
    )
    door_events = parse_readings(door_readings).select(
        "sensor", "ev_ts", "id", "ev_value"
    )
    joined = as_of_join(
        melting_readings,
        evaluate_once(door_events, "ev_ts"),
        ["sensor"],
        time="ev_ts",
        name="door",
        sized_like=sensor_readings,
    )
    return joined.select(
        "id",
        "sensor",
        F.col("ev_ts").alias("melted_at"),
        F.col("door.ev_value").alias("door_value"),
        F.col("door.ev_ts").alias("door_at"),
    )


def summarize_time_in_state(readings: DataFrame) -> DataFrame:
    """Aggregate the time each sensor spent in each state across all intervals.

    A large ``longest_seconds`` suggests a door left open or prolonged melting. The last interval
    is measured up to its last reading, and its state is flagged ``ongoing``. An interval that
    starts at a clock reset has an unknown duration: it adds no time and is also counted in
    ``clock_faults``.
    """
    has_clock_fault = is_clock_reset(F.col("started_at"))
    end_time = F.coalesce("ended_at", "last_seen_at")
    duration_ms = F.when(has_clock_fault, 0).otherwise(
        F.unix_millis(end_time) - F.unix_millis("started_at")
    )
    return (
        _get_state_runs(readings)
        .groupBy("sensor", "s_name", "s_value")
        .agg(
            F.count("*").alias("episode_count"),
            (F.sum(duration_ms) / 1000).alias("total_seconds"),
            (F.max(duration_ms) / 1000).alias("longest_seconds"),
            F.bool_or(F.col("ended_at").isNull()).alias("ongoing"),
            F.count_if(has_clock_fault).alias("clock_faults"),
        )
    )
