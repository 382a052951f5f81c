"""Transformations from raw readings to machine states, for batch and streaming DataFrames."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse import schemas
from pedalpulse.functions.labels import first_match
from pedalpulse.functions.text import equals_ignoring_case, parse_decimal
from pedalpulse.functions.times import parse_epoch_micros
from pedalpulse.functions.user_defined import register_sql_udf
from pedalpulse.operators.columns import evaluate_once, parse_text_columns
from pedalpulse.operators.windows import count_per_window

# Feed constants: node type, sensor types, value type tags and temperature states.
NODE_TYPE = "vending"
DOOR, TEMP = "door", "temp"
TEXT_TAG, NUMBER_TAG = "String", "Double"
MELTING, OK = "melting", "ok"

MELTING_POINT = 100
SENSOR_WINDOW = "5 seconds"

StateRules = Mapping[str, Callable[[Column], Column]]


def parse_temperature(value: Column) -> Column:
    """Trim a value and parse it as a finite number, returning null if it is invalid."""
    return parse_decimal(F.trim(value))


def temperature_state(value: Column) -> Column:
    """Return ``melting`` at exactly the melting point, ``ok`` for any other number, else null."""
    is_melting = parse_temperature(value) == MELTING_POINT
    # A map lookup parses the value once, whereas two conditions would parse it twice.
    return F.create_map(F.lit(True), F.lit(MELTING), F.lit(False), F.lit(OK))[
        is_melting
    ]


def door_state(value: Column) -> Column:
    """Return the reported value unchanged as the door state."""
    return value


DEFAULT_RULES: StateRules = {DOOR: door_state, TEMP: temperature_state}


def expected_value_tag(sensor_type: Column) -> Column:
    """Return the expected type tag: ``String`` for doors (case-insensitive), else ``Double``."""
    return F.when(equals_ignoring_case(sensor_type, DOOR), TEXT_TAG).otherwise(
        NUMBER_TAG
    )


def register_value_tag(spark: SparkSession, name: str = "value_tag") -> None:
    """Register the SQL UDF equivalent of :func:`expected_value_tag` as ``name(s_type)``."""
    body = f"IF(lower(s_type) = '{DOOR}', '{TEXT_TAG}', '{NUMBER_TAG}')"
    register_sql_udf(spark, name, {"s_type": "string"}, "string", body)


def parse_readings(readings: DataFrame) -> DataFrame:
    """Return the six reading columns with ``ev_ts`` as a timestamp, or null if unparseable."""
    return parse_text_columns(readings, ev_ts=parse_epoch_micros).select(
        *schemas.READING.names
    )


def to_raw_readings(readings: DataFrame) -> DataFrame:
    """Return the six reading columns in raw feed format, with ``ev_ts`` in epoch microseconds."""
    if dict(readings.dtypes)["ev_ts"] != "string":
        readings = readings.withColumn("ev_ts", F.unix_micros("ev_ts").cast("string"))
    return readings.select(*schemas.RAW_READING.names)


def to_sensor_nodes(
    readings: DataFrame, rules: StateRules = DEFAULT_RULES, *, strict: bool = False
) -> DataFrame:
    """Convert each reading to ``id``, ``sensor``, ``node_type`` and a ``state`` struct.

    ``rules`` maps each sensor type (exact match) to a function that derives the state from the
    reported value. A type without a rule yields a null ``s_value``, or fails the job if ``strict``.
    """
    sensor_type = F.col("s_type")
    raw_value = F.col("ev_value")
    missing_rule_error = F.raise_error(
        F.format_string("no rule for sensor type %s", sensor_type)
    )
    state_value = first_match(
        (
            (sensor_type == name, rule(raw_value).cast("string"))
            for name, rule in rules.items()
        ),
        missing_rule_error if strict else F.lit(None).cast("string"),
    )
    state = F.struct(
        sensor_type.alias("s_name"),
        state_value.alias("s_value"),
        F.lit(TEXT_TAG).alias("s_value_type"),
        F.col("ev_ts").alias("s_timestamp"),
    )
    return parse_readings(readings).select(
        "id", "sensor", F.lit(NODE_TYPE).alias("node_type"), state.alias("state")
    )


def to_sensor_states(
    readings: DataFrame, rules: StateRules = DEFAULT_RULES
) -> DataFrame:
    """Return the output of :func:`to_sensor_nodes` with the ``state`` struct flattened."""
    flattened = to_sensor_nodes(readings, rules).select(
        "id", "sensor", "node_type", "state.*"
    )
    return evaluate_once(flattened, "s_value", "s_timestamp")


def get_complete_states(
    readings: DataFrame, rules: StateRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of :func:`to_sensor_states` with a non-null sensor, timestamp and value."""
    return to_sensor_states(readings, rules).dropna(
        subset=["sensor", "s_timestamp", "s_value"]
    )


def count_states_by_window(
    readings: DataFrame,
    size: str = SENSOR_WINDOW,
    slide: str | None = None,
    rules: StateRules = DEFAULT_RULES,
) -> DataFrame:
    """Count readings per window, state name and state value, including null names and values."""
    counts = count_per_window(
        to_sensor_states(readings, rules),
        ["s_name", "s_value"],
        time="s_timestamp",
        size=size,
        slide=slide,
        name="reading_count",
    )
    return counts.select(
        "window_start", "window_end", "s_name", "s_value", "reading_count"
    )
