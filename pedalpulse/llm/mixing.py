"""Weighted mixing of data sources, with a cap on the number of epochs per source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpulse.llm.rows import join_results
from pedalpulse.operators.columns import make_unique_column_name
from pedalpulse.operators.ordered import Scan, add_row_numbers, running_sum, scan_groups
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.storage import materialize, create_scratch_folder

# The sampling hash ("draw") has 62 bits, of which the top 10 are the bucket id.
_BITS_WITHIN_BUCKET = 52


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    numbered = add_row_numbers(sources, [F.col("source").asc_nulls_last()])
    weight_index = ((F.col("row_no") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    size: Column,
    *,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the corpus's total ``size`` is allocated to sources in proportion to
    ``weights`` (a mapping, or a DataFrame of ``source`` and ``weight``). Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the others by weight. If
    every source is capped, the mix is smaller than the budget.

    Each full epoch includes every document in the source. For the remaining fractional epoch,
    documents are sampled in a seeded order until the target is met, to within half a document.

    Adds ``size``, ``source_size``, ``target`` (per source) and ``copies``, overwriting existing
    columns with those names. Null is treated as a regular source. Sources without a positive weight
    and documents without a positive size get no copies. Rows with the same source, id and size are
    sampled together. An empty input gives an empty result. The result is independent of
    partitioning.
    """
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weights = create_local_dataframe(
            spark, weights.items(), "source string, weight double"
        )
    size = F.greatest(size.cast("long"), F.lit(0))
    source_key = F.struct(F.col(source).alias("source"))
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, "size"), 2)
    docs_with_size = docs.withColumn("size", size)

    with create_scratch_folder(spark, "mix-draws") as scratch:
        hashes = scratch.store(
            docs_with_size.select(
                source_key.alias("key"), "size", sampling_hash.alias("draw")
            )
        )
        hashes = hashes.withColumn("bucket", F.shiftright("draw", _BITS_WITHIN_BUCKET))
        buckets = scratch.store(
            hashes.groupBy("key", "bucket").agg(F.sum("size").alias("size"))
        )
        sources = scratch.store(_join_source_weights(buckets, weights))
        targets = water_fill(sources, budget, max_epochs).withColumn(
            "epochs", F.floor(F.try_divide("target", "source_size"))
        )
        boundaries = scratch.store(_find_boundary_buckets(buckets, targets))
        boundary_groups = hashes.join(boundaries, ["key", "bucket"]).groupBy(
            *boundaries.columns, "draw"
        )
        cutoffs = _compute_sampling_cutoffs(
            scratch.store(boundary_groups.agg(F.sum("size").alias("size")))
        )
        rule_column = make_unique_column_name(docs_with_size, "_rule")
        plan = targets.join(cutoffs, "key", "left").select(
            "key",
            "source_size",
            "target",
            F.struct("epochs", "cutoff").alias(rule_column),
        )
        plan = materialize(plan, "mix-plan")

    copies = F.col(rule_column)["epochs"] + (
        sampling_hash < F.col(rule_column)["cutoff"]
    ).cast("long")
    docs_with_plan = join_results(docs_with_size, source_key, plan, busy=None)
    return docs_with_plan.withColumn(
        "copies", F.when(F.col("size") > 0, copies).otherwise(0)
    ).drop(rule_column)


def apply_mix(docs_with_plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 1 in ``epoch``."""
    sampled = docs_with_plan.where(F.col("copies") > 0)
    return sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` by water-filling on its ``source_size`` and ``weight``.

    Each iteration caps the sources that reach their limit at the current level, then raises the
    level to redistribute the excess. An iteration scans the sources once and collects one row.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, previous_capped_count = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= previous_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = (budget * total_size - capped_size) / uncapped_weight
        previous_capped_count = capped_count


def _join_source_weights(buckets: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = buckets.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.struct("source").alias("key")).agg(
        F.max("weight").alias("weight")
    )
    return source_sizes.join(source_weights, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _find_boundary_buckets(buckets: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the bucket where each source's fractional epoch ends, and the size to sample from it."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("size")
    remainder = F.greatest(
        F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)
    )
    return (
        buckets.withColumn("before", preceding_size)
        .join(targets, "key")
        .withColumn("wanted", remainder - F.col("before"))
        .where((F.col("wanted") >= 0) & (F.col("wanted") < F.col("size")))
        .select("key", "bucket", "wanted")
    )


def _compute_sampling_cutoffs(boundary_hashes: DataFrame) -> DataFrame:
    """Return, per source, the sampling hash cutoff below which documents get one extra copy.

    Only the boundary bucket, about a thousandth of the source, needs to be sorted.
    """

    def compute_candidate_cutoffs(df: DataFrame, scan: Scan) -> DataFrame:
        is_sampled = F.col("so_far") - F.col("size") / 2 < F.col("wanted")
        bucket_start = F.shiftleft("bucket", _BITS_WITHIN_BUCKET)
        cutoff = F.when(is_sampled, F.col("draw") + 1).otherwise(bucket_start)
        return scan(df, so_far=running_sum(F.col("size"))).select(
            "key", cutoff.alias("beyond")
        )

    candidate_cutoffs = scan_groups(
        boundary_hashes, ["key"], ["draw"], compute_candidate_cutoffs
    )
    return candidate_cutoffs.groupBy("key").agg(F.max("beyond").alias("cutoff"))
