"""Suffix array for a block of tokens, built by prefix doubling (Manber and Myers, 1993)."""

import numpy as np


class SuffixArray:
    """The suffixes of ``tokens``, sorted by their first ``depth`` tokens and then by position.

    Tokens are non-negative integers, and the block is zero-padded at the end. ``order`` lists the
    positions in suffix order. Each iteration ranks longer prefixes by packing as many ranks of
    shorter prefixes as fit in 64 bits (at least two). The ranks from every iteration are retained
    to compute the longest common prefix (LCP) of any two suffixes in logarithmic time.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        size = len(tokens)
        self.depth = depth
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_bits = size.bit_length()
        self._strides: list[tuple[int, np.ndarray]] = []
        ranks = np.pad(tokens.astype(np.uint32), (0, depth + 1))
        length = 1
        while length < depth:
            rank_bits = max(1, int(ranks.max()).bit_length())
            n_parts = min(
                max(2, (64 - self._position_bits) // rank_bits), -(-depth // length)
            )
            keys = ranks[:size].astype(np.uint64)
            for part in range(1, n_parts):
                offset = min(part * length, depth - length)
                keys <<= np.uint64(rank_bits)
                keys |= ranks[offset : offset + size]
                self._strides.append((length, ranks))
            ranks = self._sort(keys, n_parts * rank_bits)
            length = min(n_parts * length, depth)
        self._names = ranks

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP lengths of the suffixes at ``a`` and ``b``, capped at ``depth``."""
        lcp = np.full(len(a), self.depth)
        mismatch_idx = np.flatnonzero(self._names[a] != self._names[b])
        a = a[mismatch_idx]
        b = b[mismatch_idx]
        n_matched = 0
        for length, ranks in reversed(self._strides):
            n_matched += (ranks[a + n_matched] == ranks[b + n_matched]) * length
        lcp[mismatch_idx] = n_matched
        return lcp

    def _sort(self, keys: np.ndarray, key_bits: int) -> np.ndarray:
        """Sort the positions by key and return dense ranks, reserving rank 0 for key 0."""
        if key_bits + self._position_bits <= 64:
            # Packing the position into the key and sorting is several times faster than argsort.
            shift = np.uint64(self._position_bits)
            keys <<= shift
            keys |= self._positions
            keys.sort()
            self.order = (keys & np.uint64((1 << self._position_bits) - 1)).view(
                np.int64
            )
            keys >>= shift
        else:
            self.order = np.argsort(keys, kind="stable")
            keys = keys[self.order]
        ranks = np.zeros(len(keys) + self.depth + 1, np.uint32)
        ranks[self.order] = np.append(keys[0] > 0, keys[1:] != keys[:-1]).cumsum(
            dtype=np.uint32
        )
        return ranks
