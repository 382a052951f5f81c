"""Graph algorithms on edge DataFrames with ``src`` and ``dst`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.lookup import salted_join
from pedalpulse.operators.partitioning import get_shuffle_partitions
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.storage import materialize, create_scratch_folder

_ITERATIONS_PER_CHECKPOINT = 10

# Below this degree, a single task processes a node quickly regardless of its share of the edges.
_MIN_HUB_DEGREE = 256


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node`` and ``score`` after a fixed number of PageRank iterations.

    ``edges`` must have non-null endpoints and a positive ``weight``. Each node distributes its
    score by edge weight; dangling nodes distribute theirs evenly to all nodes. Scores sum to 1.
    """
    with create_scratch_folder(edges.sparkSession, "page-rank") as scratch:
        transitions = scratch.store(_build_transitions(scratch.store(edges)))
        scores = (
            transitions.where(F.col("src").isNull())
            .select("dst", "share")
            .toDF("node", "score")
        )
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = scratch.store(scores)
            scores = _propagate_scores(scores, transitions, damping)
        return materialize(scores.where(F.col("node").isNotNull()), "scores")


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    teleport = F.when(F.col("src").isNull(), 1 - damping).otherwise(0.0)
    return (
        transitions.join(scores, F.col("src").eqNullSafe(F.col("node")))
        .groupBy(F.col("dst").alias("node"))
        .agg(
            F.sum(F.col("share") * (damping * F.col("score") + teleport)).alias("score")
        )
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each ``src`` to ``dst``.

    A virtual null node holds the total score of the dangling nodes: it receives a copy of their
    incoming contributions and distributes it evenly to all nodes. Each iteration then needs only
    one join and one aggregation, with no separate sum over the dangling nodes.
    """
    endpoints = F.array(
        F.struct(
            F.col("src").alias("node"), F.col("weight").cast("double").alias("out")
        ),
        F.struct(F.col("dst").alias("node"), F.lit(0.0).alias("out")),
    )
    nodes = (
        edges.select(F.inline(endpoints)).groupBy("node").agg(F.sum("out").alias("out"))
    )
    edge_transitions = edges.join(nodes, F.col("src") == F.col("node")).select(
        "src", "dst", (F.col("weight") / F.col("out")).alias("share")
    )
    uniform_share = F.try_divide(F.lit(1.0), nodes.select(F.count("*")).scalar())
    uniform_transitions = nodes.select(
        F.col("node").alias("dst"), uniform_share.alias("share")
    )
    transitions = edge_transitions.unionByName(
        uniform_transitions, allowMissingColumns=True
    )

    targets = F.when(F.col("out") == 0, F.array("dst", F.lit(None))).otherwise(
        F.array("dst")
    )
    # The null node also handles teleportation, so it must exist even without dangling nodes.
    null_self_loop = create_local_dataframe(
        edges.sparkSession, [(0.0,)], "share double"
    )
    return (
        transitions.join(nodes, F.col("dst") == F.col("node"))
        .select("src", F.explode(targets).alias("dst"), "share")
        .unionByName(null_self_loop, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(F.sum("share").alias("share"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node.

    Edges are treated as undirected. Nodes with no edge to another node are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the iteration count is logarithmic in path length and no
    neighbourhood is ever collected. Nodes with more than one task's share of the edges are salted
    across multiple tasks.
    """
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    with create_scratch_folder(edges.sparkSession, "links") as scratch:
        links = scratch.store(links.distinct())
        while (hub_hashes := _find_hubs_unless_converged(links)) is not None:
            links = scratch.store(
                _small_star(_large_star(links, hub_hashes), hub_hashes)
            )
        members = links.select(F.explode(F.array("high", "low")), "low").toDF(
            "node", "component"
        )
        return materialize(members.distinct(), "components")


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, hub_hashes: list[int]
) -> DataFrame:
    """Add ``least``, the smallest lower neighbour of the node in ``endpoint_col``, if any."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    keyed = edges.withColumn("node", F.col(endpoint_col))
    return salted_join(
        keyed, min_neighbours, "node", hub_hashes, spread=F.xxhash64("high", "low")
    )


def _large_star(edges: DataFrame, hub_hashes: list[int]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = _with_min_neighbour(edges, "low", hub_hashes)
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, hub_hashes: list[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_min_neighbour(edges, "high", hub_hashes)
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _find_hubs_unless_converged(edges: DataFrame) -> list[int] | None:
    """Return the hashes of high-degree nodes, or ``None`` if the graph has converged to stars.

    The graph has converged when every node with an edge to a smaller node has degree 1. There are
    at most two hubs per task.
    """
    ends = edges.select(
        F.posexplode(F.array("low", "high")).alias("links_down", "node")
    )
    nodes = ends.groupBy("node").agg(
        F.max("links_down").alias("down"), F.count("*").alias("all")
    )
    is_unconverged = (F.col("down") == 1) & (F.col("all") > 1)
    degree_threshold = max(
        edges.count() / get_shuffle_partitions(edges), _MIN_HUB_DEGREE
    )
    hub_hash = F.when(F.col("all") > degree_threshold, F.xxhash64("node"))
    any_unconverged, hashes = nodes.agg(
        F.bool_or(is_unconverged), F.collect_list(hub_hash)
    ).first()
    return hashes if any_unconverged else None
