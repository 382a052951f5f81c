"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored
as ``NAME.parquet``.
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.llm.byte_bpe import ByteTokenizer
from pedalpulse.llm.knn_join import find_top_inner_products
from pedalpulse.llm.licenses import scan_licenses
from pedalpulse.llm.line_dedup import remove_repeated_lines
from pedalpulse.llm.minhash import MinHashSimilarity
from pedalpulse.llm.mixing import assign_cyclic_weights, plan_mix
from pedalpulse.llm.near_dedup import find_near_duplicate_groups
from pedalpulse.llm.pseudo_likelihood import MaskedTrainer
from pedalpulse.llm.quality import QualityRules
from pedalpulse.llm.text import word_count
from pedalpulse.llm.toxicity import ToxicityTrainer
from pedalpulse.llm.url_filter import UrlRule, classify_urls, is_low_quality_page
from pedalpulse.sources.tables import table_path
from pedalpulse.storage import materialize

URL_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)

SOURCE_WEIGHT_CYCLE = (1, 2, 3)

TOXIC_FROM = 0.7

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def load_multilingual_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> ByteTokenizer:
    """Load ``RANK_FILE`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return ByteTokenizer(spark, os.path.join(folder, RANK_FILE))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every 20th embedding, quantized to 1/64 steps."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(64 * value))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return find_top_inner_products(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its template's bad-page rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, is_low_quality_page(F.col("url"), F.col("html")), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and list the removed ranges."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir), window=3)
    ranges = F.transform(
        "removed_spans", lambda span: F.concat_ws("-", span.first, span.last)
    )
    return cleaned.select(
        "doc_id", "text", F.array_join(ranges, ",").alias("removed_lines")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on 3-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return find_near_duplicate_groups(
        docs, MinHashSimilarity(shingle_words=3, threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    scored = ToxicityTrainer().fit(docs, train_labels).score(docs)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and highest license notice containment score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier test."""
    return (
        QualityRules()
        .assess(read_corpus_table(spark, data_dir))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "distance",
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, in up to 3 epochs."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    doc_sizes = materialize(doc_sizes, "sizes")
    plan = plan_mix(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHT_CYCLE), F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked model trained on the full corpus."""
    docs = read_corpus_table(spark, data_dir)
    return MaskedTrainer().fit(docs).score(docs)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_multilingual_tokenizer(spark)
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return tokenizer.decode(tokenizer.encode(docs).drop("text")).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
