"""Train a recurrent language model on a full corpus and use it to score full documents.

The network predicts symbols. When several words map to one symbol, its probability is split among
them in proportion to their smoothed counts, so the model is a distribution over all words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import flatten_lists, iter_text_chunks
from reelmart.llm.corpus import prepare_texts
from reelmart.llm.gru import Network
from reelmart.llm.staging import settle
from reelmart.llm.vocabulary import SMOOTHING, Vocabulary, count_tokens

_ENCODING_BYTES = 1 << 18
_SCORING_BYTES = 1 << 25
# Weight updates are quantized to this step so their average is independent of summation order.
_QUANTIZATION_STEP = 2.0**-20
# Shards trained in parallel use a lower learning rate so their weights stay close enough to average.
_SHARED_RATE_FACTOR = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``counts`` table of all training tokens.

    Texts are never truncated, in training or in scoring. A null text is treated as empty and has
    only the end-of-text token. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """

    network: Network
    weights: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        network: Network = Network(),
        shard_tokens: int = 1_000_000,
        learning_rate: float = 0.05,
        common_words: int = 200_000,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train for one epoch on ``(doc_id, text)``. Empty input gives a uniform model.

        The corpus is randomly partitioned into shards of about ``shard_tokens`` tokens. Training
        runs in rounds, each with four times as many shards as the last: all shards in a round start
        from the same weights, and the results are averaged. Only the ``common_words`` most frequent
        words are collected and broadcast.
        """
        texts = prepare_texts(docs)
        num_groups = 1 << network.symbols.bit_length() - 2
        counts = count_tokens(texts, num_groups)
        vocabulary = Vocabulary.of(counts, network.symbols, num_groups, common_words)
        num_shards = math.ceil(vocabulary.tokens / shard_tokens)
        doc_hash = F.xxhash64(F.lit(seed), "doc_id")
        encoded = settle(
            _encode_texts(texts, vocabulary).select(doc_hash.alias("draw"), "symbols")
        )
        encoded = encoded.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        weights = network.initial_weights(vocabulary.masses, seed)
        first_shard = 0
        while first_shard < num_shards:
            round_docs = encoded.where(
                F.col("shard").between(first_shard, 4 * first_shard)
            )
            weights = _train_round(
                round_docs,
                network,
                weights,
                learning_rate * _SHARED_RATE_FACTOR if first_shard else learning_rate,
            )
            first_shard = 4 * first_shard + 1
        return cls(network, weights, vocabulary, counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each document.

        ``score`` is the log10 probability of the full text under the model, and ``base_score`` under
        a smoothed unigram baseline. ``n_known`` counts the tokens seen in training.
        """
        scored = settle(self._run_network(prepare_texts(docs)))
        log_count_gain = F.log10(F.col("count") / SMOOTHING + 1).cast("decimal(18, 14)")
        rare_token_stats = (
            scored.select("doc_id", F.explode("rare").alias("key"))
            .join(self.counts, "key")
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("known"),
                F.sum(log_count_gain).cast("double").alias("gain"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
        smoothed_total = self.vocabulary.tokens + SMOOTHING * (
            self.vocabulary.distinct + 1
        )
        return scored.join(rare_token_stats, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            (F.col("log_symbols") + log_counts - F.col("log_masses")).alias("score"),
        )

    def _run_network(self, texts: DataFrame) -> DataFrame:
        network = self.network
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            (self.weights, vars(self.vocabulary))
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights = broadcast_model.value[0]
            vocabulary = Vocabulary(**broadcast_model.value[1])
            for chunk in iter_text_chunks(batches, _SCORING_BYTES):
                encoded = pa.concat_batches(list(_encode(vocabulary, [chunk])))
                symbols, lengths = flatten_lists(encoded["symbols"])
                log_probs = network.log_likelihoods(
                    weights, symbols, lengths
                ) / math.log(10)
                yield encoded.drop_columns("symbols").append_column(
                    "log_symbols", pa.array(log_probs)
                )

        return texts.mapInArrow(
            score_batches,
            "doc_id long, n_tokens long, n_known long, log_counts double, log_masses double,"
            " rare array<long>, log_symbols double",
        )


def _encode(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _ENCODING_BYTES):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], **vocabulary.encode(chunk["text"])}
        )


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in _encode(Vocabulary(**broadcast_vocabulary.value), batches):
            yield encoded.select(["doc_id", "symbols"])

    return texts.mapInArrow(encode_batches, "doc_id long, symbols array<short>")


def _train_round(
    round_docs: DataFrame, network: Network, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train on each shard independently and apply the mean of the per-shard weight updates."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, _ = flatten_lists(shard.sort_by("draw")["symbols"])
        scaled_delta = (
            network.train(weights, symbols, learning_rate) - weights
        ) / _QUANTIZATION_STEP
        return pa.table({"changes": [scaled_delta.round().astype(np.int32)]})

    mean_deltas = (
        round_docs.groupBy("shard")
        .applyInArrow(train_shard, "changes array<int>")
        .select(F.posexplode("changes").alias("weight", "change"))
        .groupBy("weight")
        .agg((F.sum("change") / F.count("*")).alias("change"))
        .toArrow()
    )
    updated_weights = weights.copy()
    updated_weights[mean_deltas["weight"].to_numpy()] += (
        mean_deltas["change"].to_numpy() * _QUANTIZATION_STEP
    )
    return updated_weights
