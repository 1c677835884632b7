"""Corpus-wide token counts and the mapping from tokens to model input symbols.

A text is tokenized into ASCII-lowercased words followed by one end token. Each word is identified
by a 64-bit hash key; the key modulo the group count gives its group of similarly spelled words. The
most frequent tokens get dedicated symbols. All others, including out-of-vocabulary tokens, share
their group's symbol.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    unflatten_lists,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    iter_text_chunks,
)
from reelmart.llm.gru import END_SYMBOL
from reelmart.llm.staging import settle
from reelmart.llm.words import Words

SMOOTHING = 0.1
_END_KEY = 0
_BANDS_PER_DOUBLING = 64
_TRAILING_PUNCTUATION = np.arange(256) * np.isin(
    np.arange(256), list(string.punctuation.encode())
)


def count_tokens(texts_df: DataFrame, n_groups: int) -> DataFrame:
    """Return ``(key, count)`` for every distinct token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, 1 << 24):
            chunks = iter_text_chunks([batch], 1 << 18)
            keys = np.concatenate(
                [_tokenize(chunk["text"], n_groups)[0] for chunk in chunks]
            )
            keys.sort()
            starts = find_run_starts(keys)
            yield pa.record_batch(
                {"key": keys[starts], "count": np.diff(starts, append=len(keys))}
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return settle(partial_counts_df.groupBy("key").agg(F.sum("count").alias("count")))


@dataclass(frozen=True)
class Vocabulary:
    """A summary of the token counts sent to every task. Its size is independent of the corpus.

    ``slots`` is a hash table of frequent words with their ``key``, ``count`` and ``symbol``; on a
    collision, the more frequent word is kept. ``masses`` is the total smoothed count of the tokens
    mapped to each symbol, including one out-of-vocabulary word per group.
    """

    tokens: int
    distinct: int
    slots: np.ndarray
    group_symbols: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls, counts_df: DataFrame, n_symbols: int, n_groups: int, size: int
    ) -> "Vocabulary":
        """Build a vocabulary of up to ``size`` words from the output of ``count_tokens``.

        Symbols are numbered by descending mass, after the end symbol.
        """
        totals_df = counts_df.groupBy(F.pmod("key", F.lit(n_groups))).agg(
            F.sum("count"), F.count("*")
        )
        group, tokens, distinct = (
            column.to_numpy() for column in totals_df.toArrow().columns
        )
        n_dedicated = n_symbols - n_groups
        masses = np.full(n_symbols, SMOOTHING)
        masses[n_dedicated + group] += tokens + SMOOTHING * distinct

        slots = np.zeros(
            2 << size.bit_length(), [("key", "i8"), ("count", "i8"), ("symbol", "i8")]
        )
        key, count = _get_most_frequent_tokens(counts_df, size)
        first_per_slot = np.sort(
            np.unique(_hash_slot(key, slots), return_index=True)[1]
        )
        key = key[first_per_slot]
        count = count[first_per_slot]
        symbol = n_dedicated + key % n_groups
        dedicated = np.arange(min(n_dedicated, len(key)))
        masses[dedicated] = count[dedicated] + SMOOTHING
        np.subtract.at(
            masses, symbol[dedicated], masses[dedicated] * (count[dedicated] > 0)
        )
        symbol[dedicated] = dedicated

        by_mass = np.lexsort((-masses.round(3), np.arange(n_symbols) != END_SYMBOL))
        renumbered = np.argsort(by_mass)
        slots[_hash_slot(key, slots)] = np.rec.fromarrays(
            [key, count, renumbered[symbol]]
        )
        return cls(
            int(tokens.sum()),
            int(distinct.sum()),
            slots,
            renumbered[n_dedicated:],
            masses[by_mass],
        )

    def encode(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's ``symbols``, token statistics and ``rare`` token keys.

        ``n_known`` and ``log_counts`` (the summed log10 of smoothed counts) treat rare words as
        out-of-vocabulary. Distinguishing the two requires the full token count table.
        """
        n_groups = len(self.group_symbols)
        keys, lengths = _tokenize(texts, n_groups)
        entries = self.slots.take(_hash_slot(keys, self.slots))
        in_vocab = entries["key"] == keys
        counts = entries["count"] * in_vocab
        symbols = np.where(
            in_vocab, entries["symbol"], self.group_symbols[keys & (n_groups - 1)]
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

        n_known = sum_per_text(counts > 0)
        return {
            "symbols": unflatten_lists(symbols.astype(np.int16), lengths),
            "n_tokens": lengths,
            "n_known": n_known,
            "log_counts": sum_per_text(np.log10(counts + SMOOTHING)),
            "log_masses": sum_per_text(np.log10(self.masses)[symbols]),
            "rare": unflatten_lists(keys[counts == 0], lengths - n_known),
        }


def _tokenize(texts: pa.Array, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all token keys and the token count per text. ``n_groups`` must be a power of two.

    Words are grouped by their first two bytes and trailing punctuation, which hint at the language.
    """
    words = Words(texts, lower=True)
    first, last = words.starts, words.ends - 1
    prefix = (
        words.data[first].astype(np.int64) << 8
        | words.data[np.minimum(first + 1, last)]
    )
    group = mix64(
        prefix << 8 | _TRAILING_PUNCTUATION.take(words.data[last])
    ) >> np.uint64(32)
    group_mask = np.uint64(n_groups - 1)
    keys = (words.hashes() & ~group_mask | group & group_mask).view(np.int64)
    return np.insert(keys, np.cumsum(words.counts), _END_KEY), words.counts + 1


def _hash_slot(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return keys >> 32 & len(slots) - 1


def _get_most_frequent_tokens(
    counts_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and counts for the end token, then up to ``limit`` words by descending count.

    The count threshold comes from a histogram, because a top-k query would send ``limit`` words
    from every partition to a single task.
    """
    band = F.floor(_BANDS_PER_DOUBLING * F.log2("count"))
    histogram = sorted(
        counts_df.groupBy(band).agg(F.count("*")).collect(), reverse=True
    )
    totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (band_id for (band_id, _), total in zip(histogram, totals) if total > limit), -1
    )
    frequent = counts_df.where((band > cutoff) | (F.col("key") == _END_KEY)).toArrow()
    if not len(frequent):
        return np.array([_END_KEY]), np.array([0])
    key = frequent["key"].to_numpy()
    count = frequent["count"].to_numpy()
    order = np.lexsort((key, -count, key != _END_KEY))
    return key[order], count[order]
