"""Remove repeated byte strings with longest-previous-factor arrays (Crochemore and Ilie, 2008).

A suffix's longest earlier match is one of two candidates: the nearest suffix on either side in the
suffix array that starts at a smaller offset. The suffix array is built per block; see
``reference_blocks``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import flatten_bytes
from reelmart.llm.corpus import prepare_texts
from reelmart.llm.reference_blocks import Block, Matcher, with_repeated_spans
from reelmart.llm.spans import find_gaps
from reelmart.llm.suffix_array import SuffixArray


def dedup_suffixes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int = 512,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. If ``keep_first`` is false, the
    first occurrence is removed too. Matches may overlap but never cross documents. ``crowd`` limits
    the number of duplicates per block and does not affect the result.

    Returns ``(doc_id, kept, text, n_bytes, spans)``: the remaining bytes, their decoded text with
    U+FFFD for truncated characters, the original size, and the removed ``(start, end)`` ranges.
    Texts of any length are processed in full, and null text is treated as empty. Rows with a null
    id are dropped, ids are deduplicated, and other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    matcher = Matcher(
        _ByteTokens, partial(_find_repeats, keep_first), min_bytes, min_bytes, crowd
    )
    spans_df = with_repeated_spans(prepare_texts(docs, id_col, text_col), matcher)
    retained_segments = F.transform(
        find_gaps(F.col("spans"), F.length("bytes")),
        lambda gap: F.substr(F.col("bytes"), gap["start"] + 1, gap["length"]).cast(
            "string"
        ),
    )
    return (
        spans_df.withColumn("bytes", F.col("text").cast("binary"))
        .withColumn("rest", F.array_join(retained_segments, ""))
        .select(
            "doc_id",
            F.col("rest").cast("binary").alias("kept"),
            F.make_valid_utf8("rest").alias("text"),
            F.length("bytes").cast("long").alias("n_bytes"),
            "spans",
        )
    )


def longest_previous_factors(
    index: SuffixArray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and offset of the longest earlier match for suffixes sorted as ``order``."""
    candidates = _previous_smaller(order), _previous_smaller(order[::-1])[::-1]
    left_lcp, right_lcp = (
        np.where(source < order, index.common_prefix(order, source), 0)
        for source in candidates
    )
    return np.maximum(left_lcp, right_lcp), np.where(left_lcp >= right_lcp, *candidates)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return each element's nearest smaller value to the left, or the element itself if none."""
    padded = np.append(-1, values).astype(np.int32)
    # Sparse table: minima[k][i] is the minimum of the 2**k values ending at i.
    minima = [padded]
    while (width := 1 << len(minima) - 1) < len(values):
        prev = minima[-1]
        minima.append(
            np.concatenate([prev[:width], np.minimum(prev[width:], prev[:-width])])
        )
    nearest = padded[:-1].copy()
    pending = np.flatnonzero(nearest > values)
    cursor = pending.copy()
    bound = padded[pending + 1]
    for level in reversed(range(len(minima))):
        cursor -= (minima[level][cursor] > bound) << level
    nearest[pending] = padded[cursor]
    return np.where(nearest < 0, values, nearest)


class _ByteTokens:
    def __init__(self, texts: pa.Array):
        self.data, offsets = flatten_bytes(texts)
        self.counts = np.diff(offsets)

    def ids(self) -> np.ndarray:
        return self.data

    def hashes(self) -> np.ndarray:
        return self.data

    def byte_range(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return first, last + 1


def _find_repeats(keep_first: bool, block: Block) -> np.ndarray:
    order = block.sorted_windows()
    lengths, sources = longest_previous_factors(block.index, order)
    is_dup = lengths >= block.window
    # Identical windows are sorted by offset, so the first occurrence is the source of the second.
    return (
        order[is_dup]
        if keep_first
        else np.concatenate([order[is_dup], sources[is_dup]])
    )
