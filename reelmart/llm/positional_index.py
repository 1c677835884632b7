"""A positional inverted index with exact phrase and proximity search.

The index is partitioned by document, as in a search engine: each row is a segment with the postings
for a few megabytes of text. Building and searching need no shuffle, and the posting list of even
the most frequent term is distributed across all segments.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    unflatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    iter_slices,
    iter_text_chunks,
)
from reelmart.llm.corpus import prepare_texts
from reelmart.llm.staging import settle
from reelmart.llm.words import SPACES_AND_PUNCTUATION, Words
from reelmart.session import scratch_path

_SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<binary>, frequencies array<int>,"
    " positions array<int>"
)
# Parquet v2 delta-encodes the positions. Rows are large, so each row group holds only a few.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_SEGMENT_BYTES = 1 << 22
_CANDIDATE_BATCH_SIZE = 1 << 20


def extract_terms(text: str) -> Column:
    """Tokenize a column as the index does: lowercase ASCII and split on non-alphanumeric ASCII."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Index segments, each with ``doc_ids``, their ``lengths`` and ``positions`` grouped by term."""

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "PositionalIndex":
        """Index every word and write Parquet to a new ``path`` or the shared scratch directory.

        Documents are never split across segments, and a null text has no words. Rows with a null id
        are dropped, rows are deduplicated by id, and other columns are ignored.
        """
        path = path or scratch_path(docs.sparkSession, "positional-index")
        segments = prepare_texts(docs, id_col, text_col).mapInArrow(
            _build_inverted_index, _SEGMENT_SCHEMA
        )
        segments.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``(doc_id, n_words)`` for every indexed document."""
        return self.segments.select(F.inline(F.arrays_zip("doc_ids", "lengths"))).toDF(
            "doc_id", "n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 1 << 25
    ) -> DataFrame:
        """Return all matches ``(doc_id, phrase_id, start, end)`` for ``(phrase_id, terms)``.

        ``start`` and ``end`` are word offsets. Terms must appear in order, with at most ``slop``
        intervening words in total. Each start is reported once, with its earliest end. Empty phrases
        never match. Phrases are broadcast in blocks of about ``block_bytes``, one block at a time.
        """
        phrases = settle(
            phrases.where(F.size("terms") > 0).select("phrase_id", "terms")
        )
        phrase_bytes = F.octet_length(F.array_join("terms", "")) + 16 * F.size("terms")
        num_blocks = math.ceil(
            (phrases.agg(F.sum(phrase_bytes)).first()[0] or 1) / block_bytes
        )
        block_id = F.pmod(F.xxhash64("phrase_id", "terms"), F.lit(num_blocks))
        block_matches = (
            self._search_block(phrases.where(block_id == i), slop)
            for i in range(num_blocks)
        )
        return reduce(DataFrame.union, block_matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        broadcast_phrases = phrases.sparkSession.sparkContext.broadcast(
            phrases.toArrow()
        )

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            phrase_ids, term_lists = (
                column.combine_chunks() for column in broadcast_phrases.value.columns
            )
            terms = (
                term_lists.flatten()
                .cast(pa.binary())
                .dictionary_encode(null_encoding="encode")
            )
            lengths = term_lists.value_lengths().to_numpy()
            for row in (row for batch in batches for row in batch.to_struct_array()):
                segment = _Segment(
                    **{name: value.values for name, value in row.items()}
                )
                term_ids = segment.look_up(terms.dictionary)[terms.indices.to_numpy()]
                for phrase_idx, first_pos, last_pos in segment.intersect(
                    term_ids, lengths, slop
                ):
                    yield segment.locate(
                        phrase_ids.take(phrase_idx), first_pos, last_pos
                    )

        id_type = phrases.schema["phrase_id"].dataType.simpleString()
        match_schema = f"doc_id long, phrase_id {id_type}, start int, end int"
        matches = settle(self.segments.mapInArrow(search_segments, match_schema))
        broadcast_phrases.unpersist()
        return matches


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _SEGMENT_BYTES):
        words = Words(chunk["text"], SPACES_AND_PUNCTUATION, lower=True)
        term_ids, terms = words.numbered()
        postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
        columns = {
            "doc_ids": chunk["doc_id"],
            "lengths": words.counts,
            "terms": terms,
            "frequencies": np.bincount(term_ids).astype(np.int32),
            "positions": postings.astype(np.int32),
        }
        yield pa.record_batch(
            {
                name: unflatten_lists(values, [len(values)])
                for name, values in columns.items()
            }
        )


class _Segment:
    """An in-memory index segment. Positions are numbered consecutively across its documents."""

    def __init__(
        self,
        doc_ids: pa.Array,
        lengths: pa.Array,
        terms: pa.Array,
        frequencies: pa.Array,
        positions: pa.Array,
    ):
        self._doc_ids, self._terms = doc_ids, terms
        self._doc_starts = lengths_to_offsets(lengths.to_numpy())
        # Append a sentinel term with no postings to represent out-of-vocabulary terms.
        self._frequencies = np.append(frequencies.to_numpy(), 0)
        self._list_starts = lengths_to_offsets(self._frequencies)
        postings = parent_indices(self._frequencies) << 32 | positions.to_numpy()
        self._postings = np.append(postings, len(self._frequencies) << 32)

    def look_up(self, words: pa.Array) -> np.ndarray:
        word_idx = pc.index_in(self._terms, words).fill_null(len(words)).to_numpy()
        term_ids = np.full(len(words) + 1, len(self._terms))
        term_ids[word_idx] = np.arange(len(self._terms))
        return term_ids[:-1]

    def intersect(
        self, terms: np.ndarray, lengths: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Match flattened phrases, yielding arrays of phrase index, first and last position."""
        phrase_offsets = lengths_to_offsets(lengths)[:-1]
        min_frequencies = np.minimum.reduceat(self._frequencies[terms], phrase_offsets)
        for length in np.unique(lengths[min_frequencies > 0]):
            same_length_idx = np.flatnonzero(
                (lengths == length) & (min_frequencies > 0)
            )
            for batch_slice in iter_slices(
                min_frequencies[same_length_idx] * (slop + 1), _CANDIDATE_BATCH_SIZE
            ):
                phrases = terms[
                    phrase_offsets[same_length_idx[batch_slice], None]
                    + np.arange(length)
                ]
                phrase_idx, first_pos = self._candidates(phrases, slop)
                last_pos = first_pos
                for offset in range(1, length):
                    last_pos = self._next(phrases[phrase_idx, offset], last_pos + 1)
                    within_slop = last_pos - first_pos <= offset + slop
                    phrase_idx = phrase_idx[within_slop]
                    first_pos = first_pos[within_slop]
                    last_pos = last_pos[within_slop]
                yield same_length_idx[batch_slice][phrase_idx], first_pos, last_pos

    def locate(
        self, phrase_ids: pa.Array, first_pos: np.ndarray, last_pos: np.ndarray
    ) -> pa.RecordBatch:
        """Convert matches to document-relative positions, dropping any that span documents."""
        doc_idx = np.searchsorted(self._doc_starts, first_pos, "right") - 1
        matches = {
            "doc_id": self._doc_ids.take(doc_idx),
            "phrase_id": phrase_ids,
            "start": (first_pos - self._doc_starts[doc_idx]).astype(np.int32),
            "end": (last_pos + 1 - self._doc_starts[doc_idx]).astype(np.int32),
        }
        return pa.record_batch(matches).filter(last_pos < self._doc_starts[doc_idx + 1])

    def _candidates(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate phrase starts by intersecting shifted posting lists, rarest term first."""
        offsets_by_frequency = np.argsort(self._frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_frequency[:, 0]]
        phrase_idx = parent_indices(self._frequencies[rarest_terms])
        postings = self._postings[
            concat_ranges(
                self._list_starts[rarest_terms], self._frequencies[rarest_terms]
            )
        ]
        candidate_starts = (
            postings.astype(np.int32) - offsets_by_frequency[phrase_idx, 0]
        )[:, None] - np.arange(slop + 1)
        packed_pairs = np.sort(
            (phrase_idx[:, None] << 32 | candidate_starts)[candidate_starts >= 0]
        )
        phrase_idx, first_pos = np.divmod(
            packed_pairs[find_run_starts(packed_pairs)], 1 << 32
        )
        for offsets in offsets_by_frequency.T:
            offset = offsets[phrase_idx]
            gap = (
                self._next(phrases[phrase_idx, offset], first_pos + offset)
                - first_pos
                - offset
            )
            within_slop = gap <= slop * (offset > 0)
            phrase_idx = phrase_idx[within_slop]
            first_pos = first_pos[within_slop]
        return phrase_idx, first_pos

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after its position, or at least 2**32 if none."""
        term_prefixes = terms << 32
        return (
            self._postings[np.searchsorted(self._postings, term_prefixes | positions)]
            - term_prefixes
        )
