"""Generate synthetic sensor readings at any scale for load testing the sensor jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.functions.draws import RandomDraws
from pedalpulse.sensors.states import DOOR, MELTING_POINT, TEMP, expected_value_tag

# Synthetic sensor ids and possible door values.
SENSORS = (123, 456)
DOOR_VALUES = ("open", "close")


def synthetic_readings(
    spark: SparkSession,
    start: int,
    end: int,
    *,
    seed: int = 0,
    melting_share: float = 0.1,
    time: Column | None = None,
) -> DataFrame:
    """Generate one typed reading per id from ``start`` to ``end`` (exclusive).

    Sensors, types and door values are sampled uniformly. A temperature equals the melting point
    with probability ``melting_share``, and is otherwise an integer in ``[0, MELTING_POINT)``.
    Sampling is deterministic given ``seed`` and id. ``time`` may reference the ``id`` column and
    defaults to the current timestamp.
    """
    rng = RandomDraws(seed, "id")
    sensor_type = rng.choice("type", DOOR, TEMP)
    degrees = F.when(rng.chance("melting", melting_share), MELTING_POINT).otherwise(
        rng.integer("degrees", 0, MELTING_POINT)
    )
    value = F.when(sensor_type == DOOR, rng.choice("door", *DOOR_VALUES)).otherwise(
        degrees.cast("string")
    )
    return spark.range(start, end).select(
        "id",
        rng.choice("sensor", *SENSORS).cast("long").alias("sensor"),
        sensor_type.alias("s_type"),
        (F.current_timestamp() if time is None else time).alias("ev_ts"),
        expected_value_tag(sensor_type).alias("ev_value_type"),
        value.alias("ev_value"),
    )
