"""Partition a corpus into small indexed blocks so that identical windows are co-located.

A window's *anchor* is the minimum hash of its short n-grams, so it depends only on the window's
content (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Consecutive windows with the same
anchor form a *piece*. Every window belongs to exactly one piece, and pieces are partitioned into
blocks by anchor. Hashes are used only for partitioning: duplicates are detected within each block
by comparing the actual text.

A piece whose anchor occurs only once can't contain duplicates, so its text is never extracted.
Skewed anchors are salted across multiple blocks. Each of those blocks emits one copy of each
distinct window, and the copies are searched in another pass, anchored by the full window's hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    unflatten_lists,
    hash_ngrams,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    iter_slices,
    sliding_minimum,
    iter_text_chunks,
)
from reelmart.llm.staging import settle
from reelmart.llm.suffix_array import SuffixArray

_CHUNK_BYTES = 1 << 17
# Keeps most blocks under 2**16 tokens, so three prefix ranks and a position fit in 64 bits.
_BLOCK_TOKENS = 50_000


class Tokens(Protocol):
    """The concatenated tokens of a batch of texts, where text ``t`` has ``counts[t]`` tokens."""

    counts: np.ndarray
    data: np.ndarray

    def ids(self) -> np.ndarray:
        """Return small integer IDs that uniquely identify each distinct token in this batch."""

    def hashes(self) -> np.ndarray:
        """Return token hashes that are consistent across batches."""

    def byte_range(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets in ``data`` of the given token ranges."""


@dataclass(frozen=True)
class Block:
    """Separator-terminated pieces in corpus order. Piece ``p`` spans ``starts[p]:ends[p]``."""

    index: SuffixArray
    starts: np.ndarray
    ends: np.ndarray
    window: int

    def window_starts(self) -> np.ndarray:
        """Return the start positions of all full windows in corpus order."""
        return concat_ranges(self.starts, self.ends - self.starts - self.window + 1)

    def sorted_windows(self) -> np.ndarray:
        """Return the start positions of all full windows in suffix order."""
        is_window_start = np.zeros(len(self.index.order), bool)
        is_window_start[self.window_starts()] = True
        return self.index.order[is_window_start[self.index.order]]


@dataclass(frozen=True)
class Matcher:
    """Duplicate detection settings. ``repeats(block)`` returns the window positions to remove.

    Blocks are indexed to ``depth`` tokens. Anchors with more than ``crowd`` pieces are salted.
    """

    tokenize: Callable[[pa.Array], Tokens]
    repeats: Callable[[Block], np.ndarray]
    window: int
    depth: int
    crowd: int

    def __post_init__(self):
        if self.window < 2 or self.crowd < 2:
            raise ValueError(
                "a window needs two tokens and a crowd two pieces at least"
            )


def with_repeated_spans(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Add ``spans`` to ``(doc_id, text)``: the maximal ``(start, end)`` token ranges to remove."""
    passages = texts.select(
        "doc_id", F.lit(0).alias("offset"), F.col("text").cast("binary")
    )
    gram = max(1, matcher.window // 3)
    duplicates_by_pass = []
    while True:
        results = settle(
            _search_blocks(_find_shared_pieces(passages, matcher, gram), matcher)
        )
        duplicates_by_pass.append(results.where(F.col("text").isNull()))
        passages = results.where(F.col("text").isNotNull()).drop("length")
        if passages.isEmpty():
            break
        gram = matcher.window
    span = F.struct(
        F.col("offset").alias("start"), (F.col("offset") + F.col("length")).alias("end")
    )
    spans = (
        reduce(DataFrame.union, duplicates_by_pass)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    merged = spans.mapInArrow(
        _merge_spans, "doc_id long, spans array<struct<start: int, end: int>>"
    )
    return texts.join(merged, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _find_shared_pieces(passages: DataFrame, matcher: Matcher, gram: int) -> DataFrame:
    """Return ``(key, salted, doc_id, offset, length, text)`` for pieces with a repeated anchor."""
    piece_type = "struct<anchor: long, start: int, length: int, periodic: boolean>"
    schema = f"doc_id long, offset int, pieces array<{piece_type}>"
    piece_metadata = settle(
        passages.mapInArrow(partial(_outline_passages, matcher, gram), schema)
    )
    pieces = piece_metadata.select("doc_id", "offset", F.inline("pieces"))
    repeated_anchors = settle(
        pieces.groupBy("anchor")
        .agg(F.count("*").alias("count"), F.bool_or("periodic").alias("periodic"))
        .where((F.col("count") > 1) | F.col("periodic"))
        .select("anchor", F.ceil(F.col("count") / matcher.crowd).alias("salts"))
    )
    salt = F.pmod(F.xxhash64("doc_id", "offset", "start", "salts"), F.col("salts"))
    key = F.xxhash64("anchor", salt).alias("key")
    is_salted = (F.col("salts") > 1).alias("salted")
    candidates = settle(
        pieces.join(repeated_anchors, "anchor")
        .groupBy("doc_id", "offset")
        .agg(
            F.collect_list(F.struct(key, is_salted, "start", "length")).alias("pieces")
        )
    )
    return passages.join(candidates, ["doc_id", "offset"]).mapInArrow(
        partial(_extract_pieces, matcher),
        "key long, salted boolean, doc_id long, offset int, length int, text binary",
    )


def _search_blocks(pieces: DataFrame, matcher: Matcher) -> DataFrame:
    """Return duplicate spans (null ``text``) and spans for the next pass (non-null ``text``)."""
    return (
        pieces.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_search_partition, matcher),
            "doc_id long, offset int, length int, text binary",
        )
    )


def _outline_passages(
    matcher: Matcher, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    window = matcher.window
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        tokens = matcher.tokenize(chunk["text"])
        n_windows = np.maximum(tokens.counts - window + 1, 0)
        offsets = lengths_to_offsets(tokens.counts)[:-1]
        ngram_hashes = hash_ngrams(tokens.hashes(), gram)
        anchors = sliding_minimum(ngram_hashes, window - gram + 1)
        bounds = np.unique(
            np.concatenate([find_run_starts(anchors), offsets, offsets + n_windows])
        )
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_valid = bounds[:-1] < (offsets + n_windows)[rows]
        starts = bounds[:-1][is_valid]
        ends = bounds[1:][is_valid]
        rows = rows[is_valid]
        # Periodic text has the same anchor throughout, so split long runs to bound piece length.
        parts = -((starts - ends) // window)
        run = parent_indices(parts)
        starts = starts[run] + concat_ranges(np.zeros_like(parts), parts) * window
        rows = rows[run]
        last_starts = np.minimum(ends[run], starts + window) - 1
        # A piece can contain internal duplicates only if its anchor n-gram slides out of one
        # window and still occurs in the next.
        repeats = np.flatnonzero(ngram_hashes[: len(anchors[1:])] == anchors[1:])
        pieces = {
            "anchor": anchors[starts].view(np.int64),
            "start": (starts - offsets[rows]).astype(np.int32),
            "length": (last_starts - starts + window).astype(np.int32),
            "periodic": np.searchsorted(repeats, starts)
            < np.searchsorted(repeats, last_starts),
        }
        counts = np.bincount(rows, minlength=len(chunk))
        piece_lists = unflatten_lists(pa.record_batch(pieces).to_struct_array(), counts)
        yield chunk.select(["doc_id", "offset"]).append_column("pieces", piece_lists)


def _extract_pieces(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 8 * _CHUNK_BYTES):
        pieces = chunk["pieces"].flatten()
        starts, lengths = (
            pieces.field(name).to_numpy() for name in ("start", "length")
        )
        rows = chunk["pieces"].value_parent_indices().to_numpy()
        spans = _locate_spans(
            chunk, rows, starts, lengths, matcher.tokenize(chunk["text"])
        )
        yield pa.record_batch(
            {name: pieces.field(name) for name in ("key", "salted")} | spans
        )


def _search_partition(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces in _iter_blocks(batches):
        pieces = pieces.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
        tokens = matcher.tokenize(pieces["text"])
        delimited_ids = np.insert(
            tokens.ids().astype(np.int32) + 1, np.cumsum(tokens.counts), 0
        )
        starts = lengths_to_offsets(tokens.counts + 1)[:-1]
        index = SuffixArray(delimited_ids, matcher.depth)
        block = Block(index, starts, starts + tokens.counts, matcher.window)
        yield pa.record_batch(
            _locate_spans(pieces, *_find_window_runs(block, matcher.repeats(block)))
        )
        is_salted = pieces["salted"].to_numpy(zero_copy_only=False)
        if is_salted.any():
            positions = _find_first_occurrences(block)
            positions = positions[is_salted[np.searchsorted(block.ends, positions)]]
            yield pa.record_batch(
                _locate_spans(pieces, *_find_window_runs(block, positions), tokens)
            )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted pieces into blocks without splitting a key across blocks."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = np.append(find_run_starts(batch["key"].to_numpy()), len(batch))
        tokens_per_key = np.add.reduceat(batch["length"].to_numpy(), bounds[:-1])
        groups = iter_slices(tokens_per_key, _BLOCK_TOKENS)
        *completed, pending = (
            batch[bounds[keys.start] : bounds[keys.stop]] for keys in groups
        )
        yield from completed
    if pending is not None:
        yield pending


def _find_first_occurrences(block: Block) -> np.ndarray:
    """Return the earliest position of each distinct window."""
    order = block.sorted_windows()
    differs = block.index.common_prefix(order[:-1], order[1:]) < block.window
    return np.minimum.reduceat(order, np.flatnonzero(np.append(True, differs)))


def _find_window_runs(
    block: Block, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, offset in the piece and length of each run of adjacent windows."""
    mask = np.zeros(len(block.index.order), bool)
    mask[windows] = True
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    piece_idx = np.searchsorted(block.ends, starts)
    return piece_idx, starts - block.starts[piece_idx], ends - starts + block.window - 1


def _locate_spans(
    passages: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    tokens: Tokens | None = None,
) -> dict[str, np.ndarray | pa.Array]:
    """Map spans in ``passages`` to document offsets. Include their text if ``tokens`` is given."""
    texts = pa.nulls(len(rows), pa.binary())
    if tokens:
        token_starts = lengths_to_offsets(tokens.counts)[rows] + starts
        begins, ends = tokens.byte_range(token_starts, token_starts + lengths - 1)
        raw = tokens.data.tobytes()
        texts = pa.array(
            [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()
        )
    return {
        "doc_id": passages["doc_id"].take(rows),
        "offset": (passages["offset"].to_numpy()[rows] + starts).astype(np.int32),
        "length": lengths.astype(np.int32),
        "text": texts,
    }


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans. Spans must be sorted."""
    for batch in batches:
        spans, rows = (
            batch["spans"].flatten(),
            batch["spans"].value_parent_indices().to_numpy(),
        )
        starts, ends = (
            rows << 32 | spans.field(name).to_numpy() for name in ("start", "end")
        )
        group_starts = np.flatnonzero(
            starts > np.append(-1, np.maximum.accumulate(ends)[:-1])
        )
        merged = {
            "start": starts[group_starts],
            "end": np.maximum.reduceat(ends, group_starts),
        }
        spans = pa.record_batch(
            {name: value.astype(np.int32) for name, value in merged.items()}
        )
        span_lists = unflatten_lists(
            spans.to_struct_array(), np.bincount(rows[group_starts])
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": span_lists})
