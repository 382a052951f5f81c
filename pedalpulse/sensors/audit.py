"""Data quality checks for the sensor feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.sensors.states import (
    DEFAULT_RULES,
    TEMP,
    parse_temperature,
    parse_readings,
    expected_value_tag,
)


def count_feed_errors(readings: DataFrame) -> DataFrame:
    """Count readings per sensor that the state rules cannot use or that have the wrong type tag.

    A null in a checked column counts as an error, and a reading can fail multiple checks.
    """
    sensor_type = F.col("s_type")
    error_conditions = {
        "bad_times": F.col("ev_ts").isNull(),
        "unknown_types": sensor_type.isNull() | ~sensor_type.isin(*DEFAULT_RULES),
        "unreadable_temps": (sensor_type == TEMP)
        & parse_temperature(F.col("ev_value")).isNull(),
        "wrong_tags": ~F.col("ev_value_type").eqNullSafe(
            expected_value_tag(sensor_type)
        ),
    }
    return (
        parse_readings(readings)
        .groupBy("sensor")
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )


def count_expected_tags(readings: DataFrame, expected_tags: DataFrame) -> DataFrame:
    """Check readings against the ``s_type`` and ``value_type`` pairs in ``expected_tags``.

    Adds two columns to each expected row: ``reading_count``, the number of readings of that sensor
    type, and ``tagged_count``, the number of those with the expected tag.
    """
    tag_counts = readings.groupBy("s_type", "ev_value_type").count()
    reading_count = F.coalesce("count", F.lit(0))
    tagged_count = F.when(
        F.col("ev_value_type") == F.col("value_type"), reading_count
    ).otherwise(0)
    return (
        expected_tags.withColumn("row_id", F.monotonically_increasing_id())
        .join(tag_counts, "s_type", "left")
        .groupBy(*expected_tags.columns, "row_id")
        .agg(
            F.sum(reading_count).alias("reading_count"),
            F.sum(tagged_count).alias("tagged_count"),
        )
        .drop("row_id")
    )
