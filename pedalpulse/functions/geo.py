"""Great-circle distance for the DataFrame API and Spark SQL."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pedalpulse.functions.text import quote_name
from pedalpulse.functions.user_defined import register_sql_udf

EARTH_RADIUS_M = 6_371_000

_COORDINATES = ("from_lat", "from_lon", "to_lat", "to_lon")

# The haversine formula. Rounding can push its inner term just outside [0, 1], hence the clamp.
# Spark sorts NaN above infinity, so one comparison per coordinate rejects both.
_HAVERSINE_SQL = """
CASE WHEN abs({from_lat}) < double('inf') AND abs({from_lon}) < double('inf')
      AND abs({to_lat}) < double('inf') AND abs({to_lon}) < double('inf')
THEN 2 * {radius} * asin(sqrt(least(1D, greatest(0D,
    pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
    + cos(radians({from_lat})) * cos(radians({to_lat}))
      * pow(sin(radians({to_lon} - {from_lon}) / 2), 2)))))
END
"""


def _build_distance_sql(columns: tuple[str, ...]) -> str:
    quoted_columns = dict(zip(_COORDINATES, map(quote_name, columns), strict=True))
    return _HAVERSINE_SQL.format(radius=EARTH_RADIUS_M, **quoted_columns)


def great_circle_m(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the great-circle distance in metres, given names of coordinate columns in degrees.

    The distance is null unless all four coordinates are finite.
    """
    return F.expr(_build_distance_sql((from_lat, from_lon, to_lat, to_lon)))


def register_distance(spark: SparkSession, name: str = "distance") -> None:
    """Register :func:`great_circle_m` in SQL as ``name(from_lat, from_lon, to_lat, to_lon)``."""
    parameters = dict.fromkeys(_COORDINATES, "double")
    register_sql_udf(
        spark, name, parameters, "double", _build_distance_sql(_COORDINATES)
    )
