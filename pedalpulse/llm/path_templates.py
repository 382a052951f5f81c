"""Per-host URL path template trees, built level by level across all hosts at once."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.lookup import salted_join
from pedalpulse.storage import materialize, create_scratch_folder

# Matches hex ids and UUIDs: eight or more hex digits or hyphens, including a digit and a letter.
_HEX_ID_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*[0-9])(?=[0-9-]*[a-f])[0-9a-f-]{8,}+(?![a-z])"
)

# Siblings are pooled into 5% bands by bad-page rate before significance testing.
_BANDS = 20

_COUNT_COLUMNS = ("pages", "labelled", "bad")


def path_key(host: Column, path: Column) -> Column:
    """Build a key from host and path, replacing path ids with ``{id}`` and numbers with ``{n}``."""
    normalized = F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.struct(host.alias("host"), normalized.alias("shape"))


@dataclass(frozen=True)
class TemplateTree:
    """Generalizes paths into templates and estimates each template's bad-page rate."""

    min_pages: int = 5
    """Segments with fewer pages in their subtree are treated as variables and become ``*``."""
    significance: float = 2.58
    """Minimum z-score of the difference in bad-page rates to keep sibling branches separate."""
    smoothing: float = 5.0
    """Pseudo-count of pages, at the corpus-wide rate, added to each template's labelled pages."""
    max_depth: int = 8
    """Maximum tree depth. Deeper segments are collapsed into a single ``**``."""

    def learn(self, pages: DataFrame) -> DataFrame:
        """Return the ``template`` and its ``purity`` for each ``key`` in ``pages``.

        ``pages`` must have a :func:`path_key` column and a nullable ``bad`` label. Merged branches
        are named ``{first..last}`` and share a subtree. ``purity`` is the fraction of a template's
        labelled pages that are bad, smoothed towards the corpus-wide rate.
        """
        paths = pages.groupBy("key").agg(
            F.count("*").alias("pages"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        )
        segments = F.split("key.shape", "/")
        with create_scratch_folder(pages.sparkSession, "path-tree") as scratch:
            paths = scratch.store(paths.withColumn("template", F.col("key.host")))
            depth, prior = paths.agg(
                F.max(F.size(segments) - 1),
                F.try_divide(F.sum("bad"), F.sum("labelled")),
            ).first()
            for level in range(1, min(depth or 0, self.max_depth) + 1):
                node = F.struct("template", F.get(segments, level).alias("segment"))
                path_nodes = paths.withColumn("node", node)
                branches = scratch.store(self._branches(path_nodes))
                paths = scratch.store(_extend_templates(path_nodes, branches))
            suffix = F.when(F.size(segments) - 1 > self.max_depth, "**")
            paths = paths.withColumn("template", F.concat_ws("/", "template", suffix))
            smoothed_bad = F.sum("bad") + self.smoothing * (prior or 0.0)
            purity = F.try_divide(smoothed_bad, F.sum("labelled") + self.smoothing)
            purities = scratch.store(
                paths.groupBy("template").agg(purity.alias("purity"))
            )
            scored_paths = salted_join(paths, purities, "template")
            return materialize(
                scored_paths.select("key", "template", "purity"), "path-templates"
            )

    def _branches(self, path_nodes: DataFrame) -> DataFrame:
        """Assign a ``branch`` name to each ``node`` with at least ``min_pages`` pages.

        Only one row per band is collected for each parent, regardless of its number of children.
        """
        sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        band = F.floor(F.try_divide(_BANDS * F.col("bad"), F.col("labelled")))
        children = (
            path_nodes.where(F.col("node.segment").isNotNull())
            .groupBy("node")
            .agg(*sum_exprs)
            .where(F.col("pages") >= self.min_pages)
            .select(
                "node",
                "node.*",
                *_COUNT_COLUMNS,
                F.coalesce(band, F.lit(-1)).alias("band")
            )
        )
        pool = _build_pool(
            F.array("band"),
            F.sum("labelled"),
            F.sum("bad"),
            F.min("segment"),
            F.max("segment"),
        )
        bands = children.groupBy("template", "band").agg(pool.alias("pool"))
        sorted_pools = F.sort_array(F.collect_list("pool"))
        siblings = bands.groupBy("template").agg(sorted_pools.alias("pools"))
        initial = F.array().cast(siblings.schema["pools"].dataType.simpleString())
        merged = siblings.select(
            "template", F.inline(F.aggregate("pools", initial, self._absorb))
        )
        range_name = F.format_string("{%s..%s}", "first", "last")
        name = F.when(F.col("first") == F.col("last"), F.col("first")).otherwise(
            range_name
        )
        names = merged.select(
            "template", F.explode("bands").alias("band"), name.alias("branch")
        )
        return children.join(names, ["template", "band"]).select("node", "branch")

    def _absorb(self, acc: Column, pool: Column) -> Column:
        """Merge ``pool`` into the last branch, or append it if they differ significantly.

        Pools arrive in ascending order of bad-page rate.
        """
        previous = F.try_element_at(acc, F.lit(-1))
        combined = _build_pool(
            F.concat(previous["bands"], pool["bands"]),
            previous["labelled"] + pool["labelled"],
            previous["bad"] + pool["bad"],
            F.least(previous["first"], pool["first"]),
            F.greatest(previous["last"], pool["last"]),
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), combined)
        should_merge = _z_score(previous, pool) < self.significance
        return F.when(should_merge, merged).otherwise(F.array_append(acc, pool))


def _build_pool(
    bands: Column, labelled: Column, bad: Column, first: Column, last: Column
) -> Column:
    fields = {
        "bands": bands,
        "labelled": labelled,
        "bad": bad,
        "first": first,
        "last": last,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _z_score(left: Column, right: Column) -> Column:
    """Return the absolute two-proportion z-score, or null if either pool has no labels."""
    bad_rates = [F.try_divide(pool["bad"], pool["labelled"]) for pool in (left, right)]
    inverse_counts = [
        F.try_divide(F.lit(1), pool["labelled"]) for pool in (left, right)
    ]
    pooled_rate = F.try_divide(
        left["bad"] + right["bad"], left["labelled"] + right["labelled"]
    )
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (inverse_counts[0] + inverse_counts[1])
    )
    return F.try_divide(F.abs(bad_rates[0] - bad_rates[1]), std_error)


def _extend_templates(path_nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """Append the branch name, or a wildcard, to the template of each path reaching this level."""
    segment = F.when(
        F.col("node.segment").isNotNull(), F.coalesce("branch", F.lit("*"))
    )
    template = F.concat_ws("/", "template", segment).alias("template")
    return salted_join(path_nodes, branches, "node").select(
        "key", *_COUNT_COLUMNS, template
    )
