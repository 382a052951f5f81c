"""Pipeline that turns raw documents into a tokenised training mix.

Run it as ``python corpus_pipeline.py DATA OUTPUT``, with ``TOKENIZER_DIR`` set.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full text of every document from the
previous stage. All stages but the last preserve their input columns, including any extra ones. A
null id, language or source is treated as a regular value, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.llm.line_dedup import remove_repeated_lines
from pedalpulse.llm.minhash import MinHashSimilarity
from pedalpulse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from pedalpulse.llm.near_dedup import drop_near_duplicates
from pedalpulse.llm.quality import QualityRules
from pedalpulse.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    load_multilingual_tokenizer,
    read_corpus_table,
)
from pedalpulse.llm.rows import transform_with_passthrough
from pedalpulse.llm.text import WORD_PATTERN, word_count
from pedalpulse.session import build_session
from pedalpulse.storage import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers for their language and source.

    Duplicate rows are either all kept or all dropped.
    """
    return QualityRules().keep(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and update ``n_chars``.

    Documents left without words by the removal are dropped. Null and empty texts pass through
    unchanged, and duplicate rows have the same spans removed.
    """

    def remove_duplicate_spans(df: DataFrame) -> DataFrame:
        is_unchanged = F.size("removed_spans") == 0
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduplicated = remove_repeated_lines(df, window=3).withColumn(
            "n_chars", n_chars
        )
        return deduplicated.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))

    return transform_with_passthrough(
        docs, ["doc_id", "text", "n_chars"], remove_duplicate_spans
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Exact duplicates collapse to one row. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, MinHashSimilarity(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, using at most 3 epochs.

    Documents without words contribute nothing to the mix and are dropped.
    """

    def resample(df: DataFrame) -> DataFrame:
        weights = assign_cyclic_weights(df, SOURCE_WEIGHT_CYCLE)
        return apply_mix(plan_mix(df, weights, word_count(F.col("text")), max_epochs=3))

    return transform_with_passthrough(docs, ["doc_id", "text", "source"], resample)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed ``token_ids`` and flag whether they decode to the original text.

    Duplicate rows are encoded separately. A null or empty text produces no tokens.
    """
    decoded = load_multilingual_tokenizer(spark).round_trip(docs)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to the shared folder and deleted once the next
    stage's output has been written.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = folder.store(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training mix."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)
