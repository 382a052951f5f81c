"""Near-duplicate document clustering using MinHash LSH and exact Jaccard similarity.

The result is equivalent to comparing every pair of texts that share an LSH bucket, without
generating all of those pairs:

1. Deduplicate identical texts, keeping one representative of each.
2. Compare each text with the leader (most typical text) of each of its buckets. This resolves a
   group of near duplicates with about one comparison per member.
3. In buckets that still span several components, use shingle counts to prune texts that overlap
   too little with all other components. This eliminates texts that only share boilerplate, as
   well as heavily edited copies.
4. Compare the remaining texts in bounded-size tiles, emitting only edges that merge components.
   This is the only quadratic step, and it only affects clusters of texts near the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.llm.minhash import MinHashSimilarity
from pedalpulse.llm.text import make_text_udf
from pedalpulse.operators.graph import connected_components
from pedalpulse.operators.lookup import broadcast_if_small, salted_join
from pedalpulse.storage import ManagedFolder, materialize, create_scratch_folder

# Per-text overhead added to the shingle count when sizing blocks. Also bounds the texts per block.
_TEXT_WEIGHT = 2_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    *,
    block_weight: int = 500_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and identifies
    the document to keep. Bucket sizes are not capped, and every edge is verified on the full
    shingle sets. A tile consists of two blocks of about ``block_weight`` shingles each.

    Null or blank texts never match. Rows that share an id are treated as one document with the
    edges of all its texts. Rows with a null id never match, get a null ``component_id`` and are
    kept. Texts are not truncated, other columns are ignored, and empty input produces an empty
    result.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id, text).toDF("id", "text")
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    sketch_udf = make_text_udf(
        spark, similarity.sketch, "struct<size: long, buckets: array<long>>"
    )
    with create_scratch_folder(spark, "minhash") as scratch:
        sketches = texts.select(
            "id", "digest", sketch_udf(F.col("text")).alias("sketch")
        )
        sketches = scratch.store(sketches.select("id", "digest", "sketch.*"))
        eligible = sketches.where(F.col("id").isNotNull() & (F.col("size") > 0))
        components = _ComponentBuilder(similarity, block_weight, scratch).components(
            eligible, texts
        )
        result = _with_component(sketches, components).select(
            F.col("id").alias(doc_id),
            F.col("size").alias("n_shingles"),
            F.col("component").alias("component_id"),
            F.col("component").eqNullSafe(F.col("id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one unmodified row per group found by :func:`find_near_duplicate_groups`.

    If several rows share the group's smallest id, keep the one whose text sorts first.
    """
    groups = find_near_duplicate_groups(docs, similarity, doc_id=doc_id, text=text)
    id_counts = groups.dropna(subset=doc_id).groupBy(doc_id, "kept").count()
    duplicate_ids = materialize(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    unique_docs = docs.join(
        duplicate_ids, docs[doc_id] == duplicate_ids[doc_id], "left_anti"
    )
    tied_ids = duplicate_ids.where("kept")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = docs.join(tied_ids, docs[doc_id] == tied_ids[doc_id], "left_semi")
    first_row = F.min_by(F.struct("*"), F.coalesce(text, F.lit(""))).alias("row")
    return unique_docs.union(tied_docs.groupBy(doc_id).agg(first_row).select("row.*"))


class _ComponentBuilder:
    """Builds connected components from sketches, materializing results that are read twice."""

    def __init__(
        self, similarity: MinHashSimilarity, block_weight: int, scratch: ManagedFolder
    ):
        self._similarity = similarity
        self._block_weight = block_weight
        self._store = scratch.store

    def components(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for documents with at least one edge."""
        representatives = self._store(
            sketches.groupBy("digest", "size", "buckets").agg(
                F.min("id").alias("id"), F.count("*").alias("copies")
            )
        )
        duplicated = representatives.where(F.col("copies") > 1).select(
            "digest", F.col("id").alias("dst")
        )
        exact_edges = salted_join(
            sketches.select("digest", F.col("id").alias("src")), duplicated, "digest"
        )

        candidates = self._store(self._candidates(representatives))
        keys = broadcast_if_small(candidates.select("id", "digest"))
        candidate_texts = texts.join(keys, keys.columns, "left_semi").dropDuplicates(
            ["digest"]
        )
        texts = self._store(candidate_texts.select("id", "text"))
        followers = self._store(self._followers(candidates))
        edges = self._links_to_leaders(followers, texts).union(
            exact_edges.select("src", "dst")
        )
        components = connected_components(edges)

        members = _with_component(followers, components)
        unresolved = self._store(
            self._in_mixed_buckets(members, F.min("size").alias("smallest"))
        )
        if unresolved.isEmpty():
            return components
        tile_candidates = self._store(
            self._contests(unresolved, self._contenders(unresolved, texts))
        )
        if tile_candidates.isEmpty():
            return components
        spanning_edges = self._store(self._bridges(tile_candidates, texts))
        if spanning_edges.isEmpty():
            return components
        return connected_components(components.toDF("src", "dst").union(spanning_edges))

    def _candidates(self, representatives: DataFrame) -> DataFrame:
        """Return each text's non-singleton ``buckets`` and their total size as ``company``."""
        members = representatives.select("id", F.explode("buckets").alias("bucket"))
        bucket_sizes = self._store(
            members.groupBy("bucket").count().where(F.col("count") > 1)
        )
        collisions = salted_join(members, bucket_sizes, "bucket").where(
            F.col("count").isNotNull()
        )
        per_text = collisions.groupBy("id").agg(
            F.collect_set("bucket").alias("buckets"), F.sum("count").alias("company")
        )
        return per_text.join(representatives.select("id", "digest", "size"), "id")

    def _followers(self, candidates: DataFrame) -> DataFrame:
        """Pair each bucket's ``leader`` (highest ``company``) with the bucket's other members."""
        members = candidates.select(
            "id", "size", "company", F.explode("buckets").alias("bucket")
        )
        leader = F.min(F.struct(-F.col("company"), "id"))["id"]
        leaders = self._store(members.groupBy("bucket").agg(leader.alias("leader")))
        with_leader = salted_join(members.drop("company"), leaders, "bucket")
        return with_leader.where(F.col("id") != F.col("leader"))

    def _links_to_leaders(self, followers: DataFrame, texts: DataFrame) -> DataFrame:
        pairs = self._store(followers.select("id", "leader").distinct())
        text_pairs = salted_join(pairs, texts.toDF("leader", "leading"), "leader").join(
            texts, "id"
        )
        is_similar_udf = make_text_udf(
            texts.sparkSession, self._similarity.holds, "boolean"
        )
        matches = text_pairs.where(is_similar_udf(F.col("text"), F.col("leading")))
        return matches.select("id", "leader").toDF("src", "dst")

    def _in_mixed_buckets(self, members: DataFrame, *bucket_aggs: Column) -> DataFrame:
        """Filter to members of multi-component buckets and attach per-bucket aggregates."""
        is_mixed = (F.min("component") != F.max("component")).alias("mixed")
        buckets = members.groupBy("bucket").agg(is_mixed, *bucket_aggs).where("mixed")
        return (
            salted_join(members, self._store(buckets), "bucket")
            .where("mixed")
            .drop("mixed")
        )

    def _contenders(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Count each component's ``members`` and the shingles shared with others (``common``)."""
        similarity = self._similarity
        shingles_udf = make_text_udf(
            texts.sparkSession,
            lambda text: similarity.shingles(text).view(np.int64),
            "array<long>",
        )
        members = unresolved.select("id", "component").distinct()
        shingle_sets = members.join(texts, "id").select(
            "component", shingles_udf(F.col("text")).alias("set")
        )
        shingles = shingle_sets.select(
            "component", F.explode("set").alias("shingle")
        ).distinct()
        shingle_counts = shingles.groupBy("shingle").agg(
            F.min("component"), F.count("*")
        )
        unshared = shingle_counts.toDF("shingle", "component", "holders").where(
            F.col("holders") == 1
        )
        count_deltas = (
            members.select(
                "component", F.lit(1).alias("members"), F.lit(0).alias("common")
            )
            .union(shingles.select("component", F.lit(0), F.lit(1)))
            .union(unshared.select("component", F.lit(0), F.lit(-1)))
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("members", "common")]
        return self._store(count_deltas.groupBy("component").agg(*sum_exprs))

    def _contests(self, unresolved: DataFrame, component_stats: DataFrame) -> DataFrame:
        """Return texts that could still match another component, keyed by bucket ``host``.

        Pruning uses an upper bound on similarity: a text at best shares all of its component's
        common shingles with the smallest text in the bucket. The host is the bucket's largest
        component. Buckets with the same host are merged so that a large component is processed
        once rather than once per band.
        """
        with_stats = salted_join(unresolved, component_stats, "component")
        max_overlap = F.least("common", "size")
        min_union = F.col("size") + F.greatest(
            F.col("smallest") - max_overlap, F.lit(0)
        )
        candidates = with_stats.where(self._similarity.reached(max_overlap, min_union))
        host = F.max(F.struct("members", "component"))["component"].alias("host")
        with_host = self._in_mixed_buckets(candidates, host)
        return with_host.select("host", "id", "component", "size").distinct()

    def _bridges(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Find edges between components using tiled pairwise comparison.

        Texts outside the host component (``guest``) are compared with each other and with the
        host's texts.
        """
        is_guest = F.col("component") != F.col("host")

        def count_blocks(condition: Column) -> Column:
            weight = F.sum(F.when(condition, F.col("size") + _TEXT_WEIGHT))
            return F.ceil(weight / self._block_weight)

        block_counts = candidates.groupBy("host").agg(
            count_blocks(is_guest).alias("guest_blocks"),
            count_blocks(~is_guest).alias("own_blocks"),
        )
        guest_blocks = F.col("guest_blocks")
        host_blocks = F.col("own_blocks")
        block_id = F.when(is_guest, F.pmod(F.xxhash64("id"), guest_blocks)).otherwise(
            guest_blocks + F.pmod(F.xxhash64("id"), host_blocks)
        )
        replica_count = guest_blocks + F.when(is_guest, host_blocks).otherwise(0)
        replicated = (
            salted_join(candidates, self._store(block_counts), "host")
            .join(texts, "id")
            .withColumns({"block": block_id, "guest": is_guest})
            .withColumn("partner", F.explode(F.sequence(F.lit(0), replica_count - 1)))
        )
        tile_key = F.struct(
            "host", F.least("block", "partner"), F.greatest("block", "partner")
        )
        tiles = replicated.select(
            F.xxhash64(tile_key).alias("tile"), "guest", "component", "text"
        )
        similarity = self._similarity
        id_type = candidates.schema["id"].dataType.simpleString()
        return tiles.groupBy("tile").applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity),
            f"src {id_type}, dst {id_type}",
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _find_spanning_edges(tile: pa.Table, similarity: MinHashSimilarity) -> pa.Table:
    """Return a minimal set of edges connecting the components with similar texts in a tile."""
    tile = tile.sort_by([("guest", "descending")])
    guest_count = sum(tile["guest"].to_pylist())
    encoded = tile["component"].combine_chunks().dictionary_encode()
    components = encoded.dictionary
    component_indices = encoded.indices.to_numpy()
    roots = np.arange(len(components))
    for i, matches in enumerate(
        similarity.holds_between(tile["text"].to_pylist(), guest_count)
    ):
        roots[np.isin(roots, roots[component_indices[matches]])] = roots[
            component_indices[i]
        ]
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"src": components.take(merged), "dst": components.take(roots[merged])}
    )
