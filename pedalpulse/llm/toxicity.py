"""A bag-of-subwords toxicity classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): a text's
character n-gram embeddings are averaged and fed to a linear softmax classifier. This tolerates
misspellings, which share most of their n-grams with the spelling seen in training.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpulse.llm.optimizer import Adam
from pedalpulse.llm.text import HASH_MULTIPLIER, split_normalized_words, make_text_udf

_SHORTEST, _LONGEST = 3, 6
_BUCKET_BITS = 20

# Number of zero vectors added to every bag, so a single n-gram cannot dominate a short text.
_PADDING = 200

_SPACE = 0x20

# Long texts are chunked at word boundaries, since their n-grams take 25 times as much memory.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


@dataclass(frozen=True)
class ToxicityModel:
    """A softmax classifier over mean subword embeddings. Unknown subwords get the zero vector."""

    rows: np.ndarray
    """Maps each hash bucket to its row in ``vectors``, or -1 if it is out of vocabulary."""
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that the text as a whole is toxic.

        The score depends only on the text, so identical texts get identical scores. Null and empty
        texts are scored from the bias alone. An existing ``score`` column is replaced, and empty
        input gives empty output.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        udf = make_text_udf(
            docs.sparkSession, lambda text: model.value.probability(text), "double"
        )
        return docs.withColumn("score", udf(F.col(text_column)))

    def probability(self, text: bytes) -> float:
        """Return the probability that a single text is toxic."""
        subword_ids, weights = _build_subword_bag(text, self.rows)
        return float(
            _softmax(weights @ self.vectors[subword_ids] @ self.output + self.bias)[1]
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a :class:`ToxicityModel` on a bounded, reproducible sample of the labelled documents."""

    max_texts_per_class: int = 3_000
    max_bytes_per_class: int = 12_000_000
    """Texts are sampled without truncation until either per-class limit is reached."""
    min_evidence: float = 20.0
    """Minimum G-test statistic between a subword's presence and the label for it to be selected.

    Without this threshold, the model would overfit to the many subwords that occur only once.
    """
    min_lift: float = 3.0
    """Minimum ratio of a subword's frequency in toxic texts to its frequency in non-toxic texts."""
    min_subwords: int = 300
    """Select this many subwords even below ``min_evidence``, as small samples may not reach it."""
    max_subwords: int = 20_000
    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.1
    seed: int = 0

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityModel:
        """Jointly train the embeddings and the softmax layer with balanced class weights.

        Labels other than 0 and 1, and labels without a matching document, are ignored. Conflicting
        labels resolve to 1. If either class is missing, every score is the smoothed positive rate.
        """
        labels_df = labels.select(doc_id, F.col(label).cast("int")).toDF("id", "label")
        texts_df = docs.select(doc_id, F.coalesce(text, F.lit("")).cast("binary")).toDF(
            "id", "text"
        )
        sample = self._sample(texts_df, labels_df).toArrow()
        return self._train(sample["text"].to_pylist(), sample["label"].to_numpy())

    def _sample(self, texts: DataFrame, labels: DataFrame) -> DataFrame:
        by_id = labels.where(F.col("label").isin(0, 1)).groupBy("id")
        labels = by_id.agg(F.max("label").alias("label")).join(
            texts.select("id").distinct(), "id"
        )
        sample_key = F.xxhash64(F.lit(self.seed), "id")
        non_toxic, toxic = (
            labels.where(F.col("label") == label)
            .orderBy(sample_key)
            .limit(self.max_texts_per_class)
            for label in (0, 1)
        )
        sampled = texts.join(F.broadcast(non_toxic.union(toxic)), "id").distinct()
        class_window = Window.partitionBy("label").orderBy(sample_key, "text")
        n_bytes = F.octet_length("text")
        in_budget = (F.sum(n_bytes).over(class_window) <= self.max_bytes_per_class) & (
            F.row_number().over(class_window) <= self.max_texts_per_class
        )
        flagged = sampled.where(n_bytes <= self.max_bytes_per_class).withColumn(
            "fits", in_budget
        )
        return flagged.where("fits").select("text", "label")

    def _train(self, texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
        order = sorted(
            range(len(texts)), key=lambda index: (texts[index], labels[index])
        )
        texts, labels = [texts[index] for index in order], labels[order]
        class_sizes = np.bincount(labels, minlength=2)
        bucket_to_row = self._telling_subwords(texts, labels, class_sizes)
        vectors = np.zeros((bucket_to_row.max() + 1, self.dimensions))
        output = np.random.default_rng(self.seed).normal(size=(self.dimensions, 2))
        if not len(vectors):
            return ToxicityModel(
                bucket_to_row, vectors, output, np.log(class_sizes + 1.0)
            )

        bags = [_build_subword_bag(text, bucket_to_row) for text in texts]
        bag_ids = np.repeat(
            np.arange(len(bags)), [len(subwords) for subwords, _ in bags]
        )
        subword_ids, weights = map(np.concatenate, zip(*bags))

        def sparse_matmul(
            values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
        ):
            sums = [
                np.bincount(target, weights * column[source], size)
                for column in values.T
            ]
            return np.column_stack(sums)

        bias = np.zeros(2)
        optimizer = Adam([vectors, output, bias], self.learning_rate)
        for _ in range(self.steps):
            # Averaging is linear, so average each subword's two logits instead of its full vector.
            logits = (
                sparse_matmul(vectors @ output, subword_ids, bag_ids, len(bags)) + bias
            )
            logit_grad = (_softmax(logits) - np.eye(2)[labels]) / class_sizes[
                labels, None
            ]
            subword_grad = sparse_matmul(logit_grad, bag_ids, subword_ids, len(vectors))
            optimizer.step(
                [
                    subword_grad @ output.T,
                    vectors.T @ subword_grad,
                    logit_grad.sum(axis=0),
                ]
            )
        return ToxicityModel(bucket_to_row, vectors, output, bias)

    def _telling_subwords(
        self, texts: list[bytes], labels: np.ndarray, class_sizes: np.ndarray
    ) -> np.ndarray:
        """Map the buckets most predictive of toxicity to embedding rows, and all others to -1."""
        doc_freq = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for text, label in zip(texts, labels):
            doc_freq[label, np.concatenate([*_hash_subwords_by_chunk(text)])] += 1
        buckets = np.flatnonzero((doc_freq[1] > 1) & class_sizes.all())
        non_toxic_rate, toxic_rate = (doc_freq[:, buckets] + 0.5) / class_sizes[:, None]
        buckets = buckets[toxic_rate >= self.min_lift * non_toxic_rate]
        per_class_ll = sum(
            _log_likelihood(doc_freq[y, buckets], class_sizes[y]) for y in (0, 1)
        )
        g_stat = 2 * (
            per_class_ll
            - _log_likelihood(doc_freq[:, buckets].sum(axis=0), class_sizes.sum())
        )
        top_k = np.clip(
            (g_stat >= self.min_evidence).sum(), self.min_subwords, self.max_subwords
        )
        selected = buckets[np.argsort(-g_stat, kind="stable")[:top_k]]
        bucket_to_row = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_row[selected] = np.arange(len(selected))
        return bucket_to_row


def hash_subwords(text: bytes) -> np.ndarray:
    """Return the hash bucket of every 3- to 6-byte n-gram in each space-padded word."""
    padded = np.frombuffer(b" %b " % b" ".join(split_normalized_words(text)), np.uint8)
    ngrams = padded[:-1].astype(np.uint64) << np.uint64(8) | padded[1:]
    within_word = np.ones(len(ngrams), bool)
    buckets = []
    for length in range(_SHORTEST, _LONGEST + 1):
        ngrams = ngrams[:-1] << np.uint64(8) | padded[length - 1 :]
        within_word = within_word[:-1] & (padded[length - 2 : -1] != _SPACE)
        buckets.append(
            ngrams[within_word] * HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)
        )
    return np.concatenate(buckets, dtype=np.int32, casting="unsafe")


def _hash_subwords_by_chunk(text: bytes) -> Iterator[np.ndarray]:
    for chunk in _CHUNK_PATTERN.findall(text) or [text]:
        yield hash_subwords(chunk)


def _build_subword_bag(
    text: bytes, bucket_to_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices and bag weights of a text's in-vocabulary subwords."""
    known_ids, total = [], _PADDING
    for buckets in _hash_subwords_by_chunk(text):
        ids = bucket_to_row.take(buckets)
        known_ids.append(ids[ids >= 0])
        total += len(ids)
    subword_ids, counts = np.unique(np.concatenate(known_ids), return_counts=True)
    return subword_ids, counts / total


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _log_likelihood(counts: np.ndarray, trials: int) -> np.ndarray:
    """Return the binomial log-likelihood of ``counts`` at the observed rate ``counts / trials``."""
    return sum(
        n * np.log(np.maximum(n, 1) / max(trials, 1)) for n in (counts, trials - counts)
    )
