"""Word-level substring deduplication using relative Lempel-Ziv parsing.

Documents are greedily factorised against reference blocks indexed by a suffix array (Hoobin,
Puglisi and Zobel, 2011). The blocks are built from the corpus itself. Each part of a document is
compared with every block that could contain a long match; see ``reference_blocks`` for why the
other blocks can be skipped.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import concat_ranges
from reelmart.llm.corpus import WORD, prepare_texts
from reelmart.llm.reference_blocks import Block, Matcher, with_repeated_spans
from reelmart.llm.spans import find_gaps
from reelmart.llm.words import Words


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int = 1024,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    All copies are removed, including repeats within a document. Words are split on ASCII whitespace
    and compared without normalisation. ``crowd`` is the salting threshold (copies per block) and
    doesn't affect the result.

    Returns ``(doc_id, text, n_words, spans)``: the remaining words joined by spaces, the original
    word count, and the removed ``(start, end)`` word ranges. Texts are never truncated, and null
    text is treated as empty. Rows with a null ID are dropped, rows are deduplicated by ID, and
    other columns are ignored. Empty input returns an empty result.
    """
    matcher = Matcher(
        _WordTokens, _find_repeated_windows, min_words, 2 * min_words, crowd
    )
    with_spans = with_repeated_spans(prepare_texts(docs, id_col, text_col), matcher)
    retained_slices = F.transform(
        find_gaps(F.col("spans"), F.size("words")),
        lambda gap: F.slice("words", gap["start"] + 1, gap["length"]),
    )
    return with_spans.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD), 0)
    ).select(
        "doc_id",
        F.array_join(F.flatten(retained_slices), " ").alias("text"),
        F.size("words").cast("long").alias("n_words"),
        "spans",
    )


class _WordTokens(Words):
    def ids(self) -> np.ndarray:
        return self.numbered()[0]

    def byte_range(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[first], self.ends[last]


def _find_repeated_windows(block: Block) -> np.ndarray:
    """Return the positions of duplicate windows, both within factors and across their boundaries.

    Greedy factors are maximal, so a duplicate window crosses at most one factor boundary. Only the
    windows that cross one boundary need to be verified against the index.
    """
    window = block.window
    longest_match = _build_match_finder(block)
    starts, ends = _factorize_greedily(block, longest_match)
    contained = concat_ranges(starts, np.maximum(ends - starts - window + 1, 0))
    lower = np.maximum(starts, ends - window)[:-1] + 1
    upper = np.minimum(ends[:-1], ends[1:] - window + 1)
    candidates = concat_ranges(
        lower, np.maximum(upper - lower, 0) * (ends[:-1] == starts[1:])
    )
    return np.concatenate([contained, candidates[longest_match(candidates) >= window]])


def _build_match_finder(block: Block) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns each position's longest match length elsewhere in the block."""
    order = block.index.order
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    # Pad both ends with the final separator as a sentinel, since it never matches a word.
    neighbours = np.concatenate([block.ends[-1:], order, block.ends[-1:]])

    def longest_match(positions: np.ndarray) -> np.ndarray:
        prev_pos, next_pos = (neighbours[rank[positions] + offset] for offset in (0, 2))
        common_prefix = block.index.common_prefix
        return np.maximum(
            common_prefix(positions, prev_pos), common_prefix(positions, next_pos)
        )

    return longest_match


def _factorize_greedily(
    block: Block, longest_match: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Split pieces into longest matches and single unmatched words, vectorised across pieces."""
    cursors, limits = block.starts, block.ends
    starts, ends = [], []
    while len(cursors):
        factor_ends = np.minimum(
            cursors + np.maximum(longest_match(cursors), 1), limits
        )
        starts.append(cursors)
        ends.append(factor_ends)
        cursors = factor_ends[factor_ends < limits]
        limits = limits[factor_ends < limits]
    return np.sort(np.concatenate(starts)), np.sort(np.concatenate(ends))
