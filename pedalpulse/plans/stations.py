"""Queries on the stations table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.bikeshare.stations import summarize_landmark_docks
from pedalpulse.functions.labels import first_match
from pedalpulse.operators.ordered import add_row_numbers
from pedalpulse.sources.tables import read_table

# Replacement names by station id, in rule evaluation order.
NEW_NAMES = {2: "new name if id is 2", 3: "new name if id is 3"}


def landmark_dock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station count and the total and mean dock count per landmark."""
    return summarize_landmark_docks(read_table(spark, data_dir, "stations"))


def station_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute derived columns for each station; values that overflow their type become null."""
    station_id = F.col("id")
    return read_table(spark, data_dir, "stations").select(
        "id",
        F.col("name").alias("station_name"),
        F.lit("STATION").alias("kind"),
        F.try_add(station_id, F.lit(1)).alias("next_id"),
        F.concat(station_id.cast("string"), F.lit("test")).alias("id_text"),
        (station_id % 8).alias("id_remainder"),
        F.col("lon").try_cast("int").alias("whole_lon"),
    )


def station_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename stations using the first matching rule, and show which rule applied."""
    rules = [
        (F.col("id") == station_id, name) for station_id, name in NEW_NAMES.items()
    ]
    return read_table(spark, data_dir, "stations").select(
        "id",
        first_match(rules, default=F.col("name")).alias("name"),
        first_match(rules).alias("new_label"),
    )


def stations_by_name_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to stations by name length in code points, longest first."""
    stations = read_table(spark, data_dir, "stations")
    name_lengths = stations.select("id", "name", F.length("name").alias("name_length"))
    return add_row_numbers(name_lengths, [F.desc("name_length"), "id", "name"])
