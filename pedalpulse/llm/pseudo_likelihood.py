"""Pseudo-likelihood document scoring: predict each word from its left and right context."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.llm.lexicon import EDGE, Lexicon, count_words, split_words
from pedalpulse.llm.optimizer import Adam
from pedalpulse.llm.window_network import WindowNetwork
from pedalpulse.operators.lookup import salted_join
from pedalpulse.session import prepare_python_workers
from pedalpulse.storage import materialize, create_scratch_folder

_TOKENS_PER_BATCH = 4_096

# Weights are packed into rows for averaging, because per-row overhead dominates shuffle cost.
_WEIGHTS_PER_ROW = 32


@dataclass(frozen=True)
class MaskedWordPredictor:
    """A lexicon and a network with ``reach`` context words on each side of the masked word.

    Its size is bounded by the trainer's settings, so it can be broadcast to every task.
    """

    lexicon: Lexicon
    network: WindowNetwork
    reach: int

    def read(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's ``n_tokens``, ``unlisted`` words and log-probability ``sum``.

        ``unlisted`` holds the out-of-vocabulary (OOV) words. The sum assumes that each of them has
        a corpus count of one.
        """
        words, doc_indices = split_words(texts)
        entries = self.lexicon.entries(words)
        log_probs = self.lexicon.log_shares[entries]
        for indices, contexts, targets in self.examples(
            entries, doc_indices, np.arange(len(entries))
        ):
            log_probs[indices] += self.network.log_probabilities(contexts, targets)
        is_oov = entries >= len(self.lexicon.words)
        offsets = np.searchsorted(doc_indices[is_oov], np.arange(len(texts) + 1))
        return pa.record_batch(
            {
                "n_tokens": np.bincount(doc_indices, minlength=len(texts)),
                "unlisted": pa.ListArray.from_arrays(offsets, words.filter(is_oov)),
                "sum": np.bincount(doc_indices, log_probs, len(texts)).astype(float),
            }
        )

    def examples(
        self,
        entries: np.ndarray,
        doc_indices: np.ndarray,
        order: np.ndarray,
        batch_size: int = _TOKENS_PER_BATCH,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (token indices, contexts, targets) per batch of ``order``, sorted by target."""
        positions = np.arange(len(entries)) + (doc_indices + 1) * self.reach
        padded = np.full(
            positions.max(initial=self.reach) + self.reach + 1, EDGE, np.uint16
        )
        padded[positions] = symbols = self.lexicon.symbols.take(entries)
        offsets = [offset for offset in range(-self.reach, self.reach + 1) if offset]
        contexts = np.column_stack(
            [padded.take(positions + offset) for offset in offsets]
        )
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            indices = indices.take(symbols.take(indices).argsort(kind="stable"))
            batch_contexts = contexts.take(indices, axis=0)
            targets = symbols.take(indices)
            yield indices, batch_contexts.astype(np.intp), targets.astype(np.intp)


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model where P(word | context) = P(symbol | context) * P(word | symbol)."""

    predictor: MaskedWordPredictor
    word_counts: DataFrame
    """Counts of all words in the corpus. Kept distributed because it grows with the corpus."""

    def score(
        self, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each row.

        Texts are tokenized on ASCII whitespace. ``log_likelihood`` is the sum of the natural logs
        of the tokens' conditional probabilities. ``perplexity`` is
        ``exp(-log_likelihood / n_tokens)``; lower values mean the text is more typical of the
        corpus. Unseen words are given a count of one.

        Null or empty texts have no tokens, a log-likelihood of 0 and a null perplexity. Rows are
        scored independently, regardless of id, and texts are not truncated. Other columns are
        ignored, and empty input produces an empty result.
        """
        with create_scratch_folder(docs.sparkSession, "readings") as scratch:
            base_scores = scratch.store(
                self._read(docs.select(doc_id, text).toDF("id", "text"))
            )
            log_likelihood = F.col("sum") + F.coalesce("log_counts", F.lit(0.0))
            scores = base_scores.join(
                self._unlisted_log_counts(base_scores), "row", "left"
            ).select(
                F.col("id").alias(doc_id),
                "n_tokens",
                log_likelihood.alias("log_likelihood"),
                F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("perplexity"),
            )
            return materialize(scores, "pseudo-likelihoods")

    def _read(self, texts: DataFrame) -> DataFrame:
        """Apply :meth:`MaskedWordPredictor.read`, add a unique ``row`` id and hash OOV words."""
        prepare_python_workers(texts.sparkSession)
        predictor_bc = texts.sparkSession.sparkContext.broadcast(self.predictor)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield predictor_bc.value.read(batch["text"]).append_column(
                    "id", batch["id"]
                )

        id_type = texts.schema["id"].dataType.simpleString()
        schema = f"n_tokens long, unlisted array<binary>, sum double, id {id_type}"
        oov_hashes = F.transform("unlisted", lambda word: F.xxhash64(word))
        return texts.mapInArrow(score_batches, schema).withColumns(
            {"unlisted": oov_hashes, "row": F.monotonically_increasing_id()}
        )

    def _unlisted_log_counts(self, base_scores: DataFrame) -> DataFrame:
        """Sum the log corpus counts of OOV words per ``row``. Words seen once contribute 0."""
        oov_words = base_scores.select("row", F.explode("unlisted").alias("word"))
        repeated_words = self.word_counts.where(F.col("count") > 1)
        # Use a sort-merge join: counts compress so well that file size understates broadcast size.
        counts = repeated_words.withColumn("word", F.xxhash64("word")).hint("merge")
        matched = salted_join(oov_words, counts, "word").where(
            F.col("count").isNotNull()
        )
        return matched.groupBy("row").agg(F.sum(F.log("count")).alias("log_counts"))


@dataclass(frozen=True)
class MaskedTrainer:
    """Trains a :class:`MaskedModel` on every word of a corpus, in parallel across executors."""

    reach: int = 2
    branching: tuple[int, ...] = (4, 16, 64)
    """Branching factor per level of the hierarchical softmax. The product is the symbol count."""
    max_words: int = 100_000
    """Size of the broadcast vocabulary. Counts for all other words are looked up with a join."""
    dimensions: int = 12
    units: int = 32
    epochs: int = 1
    merges_per_epoch: int = 3
    """Number of shards per epoch. Weights are averaged across tasks after each shard."""
    batch_tokens: int = _TOKENS_PER_BATCH
    learning_rate: float = 0.005
    seed: int = 0

    def fit(self, docs: DataFrame, text: str = "text") -> MaskedModel:
        """Count the words in ``docs`` and train a model on them. Texts are not deduplicated.

        Each task updates the current weights on its own partition, and the results are averaged,
        weighted by token count (McDonald et al., 2010). The weights therefore depend slightly on
        the partitioning, but task retries are deterministic.
        """
        symbol_count = math.prod(self.branching)
        if not 4 <= symbol_count <= 65_536:
            raise ValueError("the branching must give 4 to 65,536 symbols")
        prepare_python_workers(docs.sparkSession)
        texts = docs.select(F.col(text).alias("text"))
        word_counts = count_words(texts)
        lexicon = Lexicon.of(word_counts, symbol_count, self.max_words)
        counts = lexicon.counts.reshape(self.branching) + 0.01
        sizes = 2 * self.reach, self.dimensions, self.units
        predictor = MaskedWordPredictor(
            lexicon, WindowNetwork.initial(counts, *sizes, self.seed), self.reach
        )
        for epoch in range(self.epochs):
            shard_id = F.pmod(
                F.xxhash64(F.lit(self.seed + epoch), "text"), self.merges_per_epoch
            )
            for shard in range(self.merges_per_epoch):
                predictor = self._improve(predictor, texts.where(shard_id == shard))
        return MaskedModel(predictor, word_counts)

    def _improve(
        self, predictor: MaskedWordPredictor, texts: DataFrame
    ) -> MaskedWordPredictor:
        predictor_bc = texts.sparkSession.sparkContext.broadcast(predictor)
        task_weights = texts.mapInArrow(
            lambda batches: self._train_locally(predictor_bc.value, batches),
            "position long, weights array<float>, tokens long",
        )
        sum_exprs = [
            f"sum(double(weights[{i}]) * tokens)" for i in range(_WEIGHTS_PER_ROW)
        ]
        totals = (
            task_weights.groupBy("position")
            .agg(F.sum("tokens"), *map(F.expr, sum_exprs))
            .toArrow()
        )
        predictor_bc.destroy()
        if not len(totals):
            return predictor
        _, token_counts, *weighted_sums = (
            column.to_numpy() for column in totals.sort_by("position").columns
        )
        weights = (weighted_sums / token_counts).T.ravel()
        return replace(predictor, network=predictor.network.with_flat(weights))

    def _train_locally(
        self, predictor: MaskedWordPredictor, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        network = predictor.network.with_flat(predictor.network.flat())
        optimizer = Adam(network.weights, self.learning_rate)
        rng = np.random.default_rng(self.seed)
        token_count = 0
        for batch in batches:
            words, doc_indices = split_words(batch["text"])
            entries = predictor.lexicon.entries(words)
            order = rng.permutation(len(words))
            for _, *minibatch in predictor.examples(
                entries, doc_indices, order, self.batch_tokens
            ):
                optimizer.step(network.gradients(*minibatch))
            token_count += len(words)
        if token_count:
            yield _weights_to_record_batch(network.flat(), token_count)


def _weights_to_record_batch(weights: np.ndarray, token_count: int) -> pa.RecordBatch:
    padded = np.pad(weights, (0, -len(weights) % _WEIGHTS_PER_ROW))
    rows = pa.ListArray.from_arrays(
        np.arange(0, len(padded) + 1, _WEIGHTS_PER_ROW), padded
    )
    return pa.record_batch(
        {
            "position": np.arange(len(rows)),
            "weights": rows,
            "tokens": np.full(len(rows), token_count),
        }
    )
