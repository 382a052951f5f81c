"""Station transformations. A relocated station has multiple rows with the same id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse import schemas
from pedalpulse.functions.times import parse_day
from pedalpulse.operators.columns import parse_text_columns


def typed_stations(stations: DataFrame) -> DataFrame:
    """Return the seven station columns with ``installation`` parsed as a date, null if invalid."""
    return parse_text_columns(stations, installation=parse_day).select(
        *schemas.STATION.names
    )


def get_unambiguous_stations(stations: DataFrame) -> DataFrame:
    """Deduplicate stations and drop ids with conflicting rows, so joins on id never fan out."""
    attribute_columns = [name for name in schemas.STATION.names if name != "id"]
    return (
        stations.where(F.col("id").isNotNull())
        .select("id", *attribute_columns)
        .distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            *(F.first(name).alias(name) for name in attribute_columns)
        )
        .where(F.col("versions") == 1)
        .drop("versions")
    )


def get_distinct_station_ids(stations: DataFrame, name: str) -> DataFrame:
    """Return the distinct non-null station ids in a column called ``name``."""
    return stations.select(F.col("id").alias(name)).dropna().distinct()


def count_landmark_listings(stations: DataFrame) -> DataFrame:
    """Count the station rows per id and landmark as ``listings``.

    Weighting trips by these counts gives the size of a trip-station join without the fan-out.
    """
    return stations.groupBy("id", "landmark").agg(F.count("*").alias("listings"))


def compute_landmark_positions(stations: DataFrame) -> DataFrame:
    """Return each landmark's total docks and mean coordinates, ignoring nulls in each column."""
    return stations.groupBy("landmark").agg(
        F.sum("dockcount").alias("total_docks"),
        F.avg("lat").alias("mean_lat"),
        F.avg("lon").alias("mean_lon"),
    )


def summarize_landmark_docks(stations: DataFrame) -> DataFrame:
    """Return each landmark's station row count, total docks and mean docks."""
    return stations.groupBy("landmark").agg(
        F.count("*").alias("station_count"),
        F.sum("dockcount").alias("total_docks"),
        F.avg("dockcount").alias("mean_docks"),
    )
