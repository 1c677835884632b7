"""Tokenize a batch of texts into words without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII bytes.
SPACES = string.whitespace.encode()
SPACES_AND_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The flattened words of a batch of texts; text ``t`` has ``counts[t]`` words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, where ``data`` holds each text followed by a space.
    ``separators`` must include the space. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = SPACES, lower: bool = False
    ):
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        data, offsets = flatten_bytes(padded)
        raw = data.tobytes().lower() if lower else data.tobytes()
        word_mask = raw.translate(bytes(code not in separators for code in range(256)))
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.data = np.frombuffer(raw, np.uint8)
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.counts = np.diff(np.searchsorted(self._edges, offsets)) // 2

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the batch vocabulary."""
        words_and_gaps = unflatten_bytes(
            self.data, np.append(self._edges, len(self.data))
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view.take(starts) & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            return mix64(mix64(chunks) ^ remaining.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes
