"""Tests for the toxicity classifier. The insults and misspellings are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalpulse.llm import queries
from pedalpulse.llm.toxicity import ToxicityTrainer, hash_subwords
from pedalpulse.operators.records import create_local_dataframe
from tests.llm.corpus import documents, make_text, words
from tests.support.compare import assert_rows, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockhead", "nincompoop", "numbskull"]


def make_toxic_text(seed, insult):
    tokens = words(seed, 80) + [insult] * 3
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        make_toxic_text(n, INSULTS[n % 3]) if n % 4 == 0 else make_text(n)
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (999, 1)]
    return documents(spark, enumerate(texts)), create_local_dataframe(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    return ToxicityTrainer().fit(*corpus)


def test_subwords_respect_word_boundaries_and_ignore_case_and_punctuation():
    assert len(hash_subwords(b"abcd")) == 4 + 3 + 2 + 1
    expected = np.concatenate([hash_subwords(b"abcd"), hash_subwords(b"e")])
    assert sorted(hash_subwords(b"ABCD,\n e!")) == sorted(expected)
    assert len(hash_subwords(b"")) == 0


@pytest.mark.parametrize("spelling", [*INSULTS, "blockhed", "n1ncompoop", "NUMBSKULLZ"])
def test_generalizes_to_unseen_texts_and_misspellings(model, spelling):
    assert model.probability(make_toxic_text(1_000, spelling).encode()) >= 0.7
    assert model.probability(make_text(1_000).encode()) < 0.3


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    text_with_toxic_suffix = make_text(5, 40_000) + " numbskull" * 3_000
    docs = documents(
        spark, [(1, None), (None, ""), (2, "é"), (2, "é"), (3, text_with_toxic_suffix)]
    )
    scored_df = model.score(docs.withColumn("score", F.lit("old")))
    predictions_df = scored_df.select(
        "doc_id", F.col("score") > 0.5, F.col("score").between(0, 1)
    )
    assert_rows(
        predictions_df, [(doc_id, doc_id == 3, True) for doc_id in (1, None, 2, 2, 3)]
    )


def test_sample_is_bounded_and_independent_of_partitioning(corpus):
    docs, labels_df = corpus
    texts_df = docs.select("doc_id", F.col("text").cast("binary")).toDF("id", "text")
    renamed_labels_df = labels_df.toDF("id", "label")
    count_limited_trainer = ToxicityTrainer(max_texts_per_class=10)
    sample = collect_rows(count_limited_trainer._sample(texts_df, renamed_labels_df))
    assert len(sample) == 20
    assert_rows(
        count_limited_trainer._sample(
            texts_df.union(texts_df).repartition(5), renamed_labels_df
        ),
        sample,
    )
    size_limited_sample = collect_rows(
        ToxicityTrainer(max_bytes_per_class=2_000)._sample(texts_df, renamed_labels_df)
    )
    assert 2_000 < sum(len(text) for text, _ in size_limited_sample) <= 4_000


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0), (3, 0)], 0.2)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, corpus, labels, score):
    docs, _ = corpus
    model = ToxicityTrainer().fit(
        docs, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert_rows(model.score(docs).select("score").distinct(), [(score,)])
    assert model.score(docs.limit(0)).isEmpty()


def test_held_out_accuracy(spark, given_data):
    data_dir = str(given_data / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        collect_rows(predictions_df.groupBy("toxic").agg(F.avg("predicted")))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    docs, labels_df = corpus
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    scores = []
    for name, variant_df in {
        "true": labels_df,
        "flipped": labels_df.withColumn("toxic", flipped_label),
    }.items():
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        variant_df.write.parquet(str(tmp_path / name / "labels.parquet"))
        scores.append(
            sorted(collect_rows(queries.toxicity_scores(spark, str(tmp_path / name))))
        )
    assert scores[0] == scores[1]
