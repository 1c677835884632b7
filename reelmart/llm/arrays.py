"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each flattened element, given the item lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column changes value, including the first index."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def iter_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by at most its last item."""
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about ``target_bytes`` of ``text``, which must not contain nulls."""
    for batch in batches:
        for row_slice in iter_slices(
            pc.binary_length(batch["text"]).to_numpy() + 1, target_bytes
        ):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and the length of each list. Null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths.astype(np.int64)


def unflatten_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array from values and lengths. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each bit into higher and lower bits."""
    values = values.astype(np.uint64, copy=False) * np.uint64(_HASH_MULTIPLIER)
    values ^= values >> np.uint64(29)
    values *= np.uint64(_HASH_MULTIPLIER)
    return values


def hash_ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each token n-gram in O(log ``ngram_size``) passes."""
    if len(tokens) < ngram_size:
        return np.empty(0, np.uint64)
    hashes, span = mix64(tokens), 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        multiplier = mix64(np.array([span])) | np.uint64(3)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        span += step
    return hashes


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
