"""Exact top-k inner product search, implemented as a Voronoi-partitioned kNN join.

The algorithm follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Inner products are converted to distances by lifting all vectors onto a sphere, as in
Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search" (2015).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.aggregates import get_top_n_per_group
from pedalpulse.operators.partitioning import get_shuffle_partitions
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.session import prepare_python_workers
from pedalpulse.storage import materialize, create_scratch_folder

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

# Well above the rounding error of a distance on the unit sphere, so bounds stay conservative.
_TOLERANCE = 1e-5

_SAMPLE_PER_PIVOT = 16
_REFINEMENT_ITERATIONS = 5
_ROWS_PER_BATCH = 2_048
_SCORES_PER_BATCH = 2_000_000


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    *,
    vec_id: str = "vec_id",
    vector: str = "vector",
    max_pivots: int = 1_024,
    queries_per_group: int = 16_384,
    rows_per_block: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors contain integers, and the score is their exact inner product. Ties are broken by the
    smaller id, and a query never matches its own id. If there are fewer than ``k`` candidates, all
    are returned.

    Queries are grouped by their nearest pivot. Per-pivot statistics bound the distance to a group's
    nearest neighbours, and a data row is replicated only to the groups whose bound it falls within.
    Each task scores at most about ``queries_per_group`` queries against ``rows_per_block`` rows, so
    skewed cells are split. Pivots are fitted on a sample of 16 rows per pivot and affect only
    performance.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    ids are resolved by keeping the smallest vector. Scores that overflow 64 bits are clamped to the
    range of a long, and which of those rows reach the top ``k`` is undefined. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    spark = data.sparkSession
    prepare_python_workers(spark)
    with create_scratch_folder(spark, "knn") as scratch:
        queries = scratch.store(_prepare_vectors(queries, vec_id, vector))
        data = scratch.store(_prepare_vectors(data, vec_id, vector))
        if queries.isEmpty() or data.isEmpty():
            return create_local_dataframe(spark, [], _RESULT_SCHEMA)
        cells = Cells.around(data, max_pivots)
        queries = scratch.store(cells.assign(queries))
        groups = Groups.of(queries, data, cells, k, queries_per_group)
        block_counts = groups.block_counts(data, rows_per_block)
        grouped_queries = groups.deal_queries(queries, block_counts).groupBy(
            "group", "block"
        )
        grouped_data = groups.deal_data(data, block_counts).groupBy("group", "block")
        candidates = grouped_queries.cogroup(grouped_data).applyInArrow(
            lambda left, right: _find_block_top_k(left, right, k), _CANDIDATE_SCHEMA
        )
        top_k = get_top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        ranked = top_k.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )
        return materialize(ranked, "neighbours")


@dataclass(frozen=True)
class Cells:
    """Voronoi cells on the unit sphere, where a smaller distance means a larger inner product."""

    width: int
    longest: float
    pivots: np.ndarray

    @staticmethod
    def around(data: DataFrame, max_pivots: int) -> "Cells":
        """Fit pivots with k-means on a bounded sample, giving nearby pivots adjacent indices."""
        row_count, width, max_squared_norm = data.agg(
            F.count("*"), F.max(F.size("v")), F.max("squared")
        ).first()
        pivot_count = min(max_pivots, math.isqrt(row_count))
        sample = (
            data.orderBy(F.xxhash64("id"))
            .limit(pivot_count * _SAMPLE_PER_PIVOT)
            .toArrow()
        )
        cells = Cells(width, math.sqrt(max_squared_norm) or 1.0, np.empty(0))
        points = cells.lift_data(sample["v"])
        cells = replace(cells, pivots=points[:pivot_count].copy())
        for _ in range(_REFINEMENT_ITERATIONS):
            batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
            assignments = np.concatenate(
                [cells.distances(batch).argmin(axis=1) for batch in batches]
            )
            for cell in np.unique(assignments):
                cells.pivots[cell] = points[assignments == cell].mean(axis=0)
        return replace(
            cells,
            pivots=cells.pivots[_nearest_neighbour_tour(cells.distances(cells.pivots))],
        )

    def lift_data(self, vectors: pa.Array) -> np.ndarray:
        """Divide vectors by the maximum norm and append a coordinate that gives each unit norm."""
        points = _to_matrix(vectors, self.width) / self.longest
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        """Normalise vectors and append a zero. A zero vector is equidistant from all data rows."""
        points = _to_matrix(vectors, self.width).astype(float)
        norms = np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        return np.column_stack([points / norms, np.zeros(len(points))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each pivot."""
        squared_norm_sums = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(
            axis=1
        )
        return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ self.pivots.T, 0))

    def assign(self, queries: DataFrame) -> DataFrame:
        """Add each query's ``cell`` and its ``distance`` to that cell's pivot."""

        def assign_nearest_pivot(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                distances = self.distances(self.lift_queries(batch["v"]))
                assigned = batch.append_column(
                    "cell", pa.array(distances.argmin(axis=1), pa.int32())
                )
                yield assigned.append_column(
                    "distance", pa.array(distances.min(axis=1))
                )

        schema = "id long, v array<long>, cell int, distance double"
        return queries.select("id", "v").mapInArrow(assign_nearest_pivot, schema)

    def radii_holding(self, data: DataFrame, count: int) -> np.ndarray:
        """Return the radius around each pivot that covers ``count`` data rows (all, if fewer)."""

        def find_smallest_distances(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            smallest = np.empty((0, len(self.pivots)))
            for batch in _split_batches(batches):
                smallest = np.vstack(
                    [smallest, self.distances(self.lift_data(batch["v"]))]
                )
                smallest = np.partition(
                    smallest, min(count, len(smallest)) - 1, axis=0
                )[:count]
            cell_ids = np.tile(np.arange(len(self.pivots)), len(smallest))
            yield pa.record_batch({"cell": cell_ids, "distance": smallest.ravel()})

        candidates = data.select("v").mapInArrow(
            find_smallest_distances, "cell long, distance double"
        )
        nearest = get_top_n_per_group(candidates, ["cell"], ["distance"], count)
        radii = nearest.groupBy("cell").agg(F.max("distance")).collect()
        return np.array([radius for _, radius in sorted(radii)])


@dataclass(frozen=True)
class Groups:
    """A partitioning of the queries, ordered by cell, into equal-sized groups."""

    cells: Cells
    sizes: np.ndarray
    """The number of queries in each cell."""
    reach: np.ndarray
    """Per cell, an upper bound on the distance from its pivot to its queries' top-k rows."""
    group_size: int

    @staticmethod
    def of(
        queries: DataFrame, data: DataFrame, cells: Cells, k: int, max_size: int
    ) -> "Groups":
        """Build the groups, computing distance bounds from one summary row per cell.

        If k + 1 rows lie within r of a pivot (one may be a self-match), a query at distance u has
        its k nearest neighbours within u + r, so they lie within 2u + r of the pivot.
        """
        radii = cells.radii_holding(data, k + 1)
        sizes = np.zeros(len(radii), int)
        bounds = np.full(len(radii), -np.inf)
        cell_stats = queries.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, size, max_distance in cell_stats.collect():
            sizes[cell], bounds[cell] = (
                size,
                2 * max_distance + radii[cell] + _TOLERANCE,
            )
        target_groups = math.isqrt(get_shuffle_partitions(data))
        return Groups(
            cells, sizes, bounds, min(max_size, math.ceil(sizes.sum() / target_groups))
        )

    def block_counts(self, data: DataFrame, max_rows: int) -> list[int]:
        """Return the number of data blocks per group, chosen to spread the load over all tasks."""

        def count_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_counts = np.zeros(len(self._cell_ranges()), int)
            for group, _, mask in self._needs(batches):
                row_counts[group] += mask.sum()
            yield pa.record_batch(
                {"group": np.arange(len(row_counts)), "rows": row_counts}
            )

        partial_counts = data.select("v").mapInArrow(
            count_candidates, "group long, rows long"
        )
        row_counts = [
            rows
            for _, rows in sorted(partial_counts.groupBy("group").sum("rows").collect())
        ]
        rows_per_block = min(
            max_rows, math.ceil(sum(row_counts) / get_shuffle_partitions(data))
        )
        return [math.ceil(rows / rows_per_block) for rows in row_counts]

    def deal_queries(self, queries: DataFrame, block_counts: list[int]) -> DataFrame:
        """Assign each query to a group and replicate it to every block of that group."""
        offsets = F.lit(self.sizes.cumsum() - self.sizes)
        sizes = F.lit(self.sizes)
        position = F.get(offsets, "cell") + F.pmod(
            F.xxhash64("id"), F.get(sizes, "cell")
        )
        grouped = queries.select(
            "id", "v", (position / self.group_size).cast("int").alias("group")
        )
        last_block = F.get(F.lit(block_counts), "group") - 1
        return grouped.withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))

    def deal_data(self, data: DataFrame, block_counts: list[int]) -> DataFrame:
        """Replicate each data row to one block of every group it is a candidate for."""

        def replicate_rows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, batch, mask in self._needs(batches):
                rows = batch.filter(mask)
                yield rows.append_column(
                    "group", pa.array(np.full(len(rows), group, np.int32))
                )

        replicated = data.select("id", "v").mapInArrow(
            replicate_rows, "id long, v array<long>, group int"
        )
        return replicated.withColumn(
            "block", F.pmod(F.hash("id"), F.get(F.lit(block_counts), "group"))
        )

    def _cell_ranges(self) -> list[slice]:
        cell_ends = self.sizes.cumsum()
        first_positions = np.arange(0, cell_ends[-1], self.group_size)
        last_positions = (
            np.minimum(first_positions + self.group_size, cell_ends[-1]) - 1
        )
        first_cells, last_cells = (
            np.searchsorted(cell_ends, positions, "right")
            for positions in (first_positions, last_positions)
        )
        return list(map(slice, first_cells, last_cells + 1))

    def _needs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        """Yield ``(group, batch, mask)`` for each group that has candidate rows in a batch."""
        cell_ranges = self._cell_ranges()
        for batch in _split_batches(batches):
            within_bound = (
                self.cells.distances(self.cells.lift_data(batch["v"])) <= self.reach
            )
            for group, cell_range in enumerate(cell_ranges):
                if (mask := within_bound[:, cell_range].any(axis=1)).any():
                    yield group, batch, mask


def _prepare_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("v"),
    )
    squared_norm = F.aggregate(
        "v", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.where(F.col("id").isNotNull() & F.forall("v", F.isnotnull))
    return (
        valid.groupBy("id")
        .agg(F.min("v").alias("v"))
        .withColumn("squared", squared_norm)
    )


def _find_block_top_k(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k + 1`` rows within one block, with any self-match removed."""
    column_names = ["query_id", "vec_id", "score"]
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("id")
        width = pc.max(pc.list_value_length(data["v"])).as_py()
        query_matrix = _to_matrix(queries["v"], width)
        data_matrix = _to_matrix(data["v"], width)
        query_ids = queries["id"].to_numpy()
        data_ids = data["id"].to_numpy()
        for start, scores in _iter_inner_products(query_matrix, data_matrix):
            rows, columns = np.nonzero(_top_k_mask(scores, min(k + 1, len(data_ids))))
            candidates = np.stack(
                [
                    query_ids[start + rows],
                    data_ids[columns],
                    scores[rows, columns].astype(int),
                ]
            )
            results.append(candidates[:, candidates[0] != candidates[1]])
    return pa.table(list(np.hstack(results)), column_names)


def _iter_inner_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset of each batch of ``left`` and its exact scores against ``right``."""
    # Float64 multiplication is much faster, and is exact while every partial sum is below 2**53.
    left_float = left.astype(float)
    right_float = right.astype(float)
    score_bound = (
        left.shape[1] * abs(left_float).max(initial=0) * abs(right_float).max(initial=0)
    )
    batch_size = math.ceil(_SCORES_PER_BATCH / len(right))
    int64_info = np.iinfo(np.int64)
    for start in range(0, len(left), batch_size):
        scores = left_float[start : start + batch_size] @ right_float.T
        if score_bound >= 2**53:
            clamped = np.where(scores > 0, int64_info.max, int64_info.min)
            scores = np.where(
                abs(scores) < 2**63, left[start : start + batch_size] @ right.T, clamped
            )
        yield start, scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded or truncated to ``width``."""
    truncated = pc.list_slice(vectors, 0, max(width, 1))
    lengths = pc.list_value_length(truncated).to_numpy()
    matrix = np.zeros((len(truncated), max(width, 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        truncated
    ).to_numpy()
    return matrix[:, :width]


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def _nearest_neighbour_tour(distances: np.ndarray) -> list[int]:
    """Order all points greedily by moving to the nearest unvisited point at each step."""
    order = [0]
    while len(order) < len(distances):
        distances[:, order[-1]] = np.inf
        order.append(int(distances[order[-1]].argmin()))
    return order
