"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa

from reelmart.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from reelmart.llm.words import Words


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the set sizes.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = Words(texts, lower=True)
    offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_ngrams(padded, width)[concat_ranges(offsets[:-1], counts)].view(
        np.int64
    )
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    text_idx = parent_indices(counts)
    distinct = find_run_starts(text_idx, shingles)
    return shingles[distinct], np.bincount(text_idx[distinct], minlength=len(texts))
