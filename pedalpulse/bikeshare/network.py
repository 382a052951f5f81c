"""Graph analytics on the station network.

Trips are first aggregated into route edges, so iterations never process individual trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.stations import get_distinct_station_ids
from pedalpulse.bikeshare.trips import ROUTE_COLUMNS
from pedalpulse.operators.graph import connected_components, page_rank


def _build_route_edges(trips: DataFrame) -> DataFrame:
    route_counts = (
        trips.dropna(subset=list(ROUTE_COLUMNS)).groupBy(*ROUTE_COLUMNS).count()
    )
    return route_counts.toDF("src", "dst", "weight")


def rank_terminals(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score terminals with PageRank over the route graph, weighted by trip count."""
    return page_rank(_build_route_edges(trips), iterations, damping).withColumnRenamed(
        "node", "terminal"
    )


def find_station_components(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Group the listed stations into connected components of the route graph.

    ``area_id`` is the component's smallest station id. An isolated station is its own component.
    """
    edges = _build_route_edges(trips)
    for endpoint in ("src", "dst"):
        edges = edges.join(
            get_distinct_station_ids(stations, endpoint), endpoint, "left_semi"
        )
    members = (
        get_distinct_station_ids(stations, "node")
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("station_id"),
            F.coalesce("component", "node").alias("area_id"),
        )
    )
    component_sizes = members.groupBy("area_id").agg(F.count("*").alias("area_size"))
    return members.join(component_sizes, "area_id").select(
        "station_id", "area_id", "area_size"
    )
