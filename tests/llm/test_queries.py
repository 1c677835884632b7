"""Test the built-in reports on a generated corpus against Python reference implementations."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmart.llm import queries
from tests.compare import collect_sorted
from tests.llm.brute_force import (
    cluster_all_pairs,
    terms,
    is_within_edit_distance,
    remove_repeated_spans,
)
from tests.llm.corpora import lower, split_words

REPORTS = (
    queries.near_duplicates,
    queries.nearest_neighbours,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.quality_scores,
    queries.contamination,
    queries.repeated_bytes,
    queries.repeated_lines,
    queries.shard_layout,
    queries.source_mix,
)


@pytest.fixture(scope="module")
def result(spark, sample):
    """Run the reports concurrently, since each is too small to use all cores."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            report_fn: pool.submit(
                lambda report: collect_sorted(report(spark, sample)), report_fn
            )
            for report_fn in REPORTS
        }
    return lambda report: futures[report].result()


@pytest.fixture(scope="module")
def column(sample):
    """Return a function that reads a corpus table column. Document and embedding IDs start at 0."""
    return lambda table, name: pq.read_table(f"{sample}/{table}.parquet")[
        name
    ].to_pylist()


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


def test_near_duplicates(result, column):
    assert result(queries.near_duplicates) == cluster_all_pairs(
        column("documents", "text")
    )


def test_nearest_neighbours(result, column):
    matrix = np.array(column("embeddings", "embedding"))
    products = matrix @ matrix.T
    np.fill_diagonal(products, -np.inf)
    expected = {
        (q, neighbour)
        for q in range(0, len(matrix), 20)
        for neighbour in np.argsort(-products[q])[:20]
    }
    actual = {
        (query, neighbour)
        for query, _, neighbour, _ in result(queries.nearest_neighbours)
    }
    assert len(actual) == len(expected) and len(actual & expected) > 0.98 * len(
        expected
    )


def test_repeated_passages(result, column):
    texts = [split_words(text) for text in column("documents", "text")]
    assert result(queries.repeated_passages) == [
        (
            n,
            len(texts[n]),
            len(texts[n]) - len(deduped),
            digest(" ".join(deduped).encode()),
        )
        for n, (deduped, _) in enumerate(remove_repeated_spans(texts, 35))
    ]


def test_repeated_bytes(result, column):
    texts = [text.encode() for text in column("documents", "text")]
    assert result(queries.repeated_bytes) == [
        (
            n,
            len(texts[n]),
            len(texts[n]) - len(deduped),
            len(spans),
            digest(bytes(deduped)),
        )
        for n, (deduped, spans) in enumerate(remove_repeated_spans(texts, 400))
    ]


def test_repeated_lines(result, column):
    seen, expected = defaultdict(set), []
    for doc_id, text in enumerate(column("documents", "text")):
        lines, deduped = text.split("\n"), []
        for line in lines:
            lengths = range(len(line) - 2, len(line) + 3)
            is_near_duplicate = any(
                is_within_edit_distance(line, other, 2)
                for length in lengths
                for other in seen[length]
            )
            if not split_words(line) or not (
                is_near_duplicate or line in seen[len(line)]
            ):
                deduped.append(line)
            if split_words(line):
                seen[len(line)].add(line)
        expected.append(
            (doc_id, len(lines), len(lines) - len(deduped), "\n".join(deduped))
        )
    assert result(queries.repeated_lines) == expected


def test_language_model_scores(result, column):
    tokenized_docs = [
        [*split_words(lower(text)), None] for text in column("documents", "text")
    ]
    held_out = [
        crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(tokenized_docs))
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = result(queries.language_model_scores)
    for doc_id, (row, tokens) in enumerate(zip(rows, tokenized_docs, strict=True)):
        baseline = pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        )
        num_in_vocab = sum(token in counts for token in tokens)
        assert row[:6] == (
            doc_id,
            held_out[doc_id],
            len(tokens),
            num_in_vocab,
            counts.total(),
            baseline,
        )
    gains = [
        (score - baseline) / length
        for _, is_held_out, length, _, _, baseline, score in rows
        if is_held_out
    ]
    assert np.median(gains) > 0.1


def test_quality_scores(result, column):
    labels = dict(zip(column("labels", "doc_id"), column("labels", "quality")))
    rows = result(queries.quality_scores)
    assert [row[:2] for row in rows] == [
        (doc_id, crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id in column("documents", "doc_id")
    ]
    correct = [
        predicted == labels[doc_id]
        for doc_id, is_held_out, _, predicted in rows
        if is_held_out and doc_id in labels
    ]
    assert np.mean(correct) > 0.9


def test_contamination(result, column):
    items_by_ngram = defaultdict(set)
    for item_id, text in zip(
        column("benchmark", "item_id"), column("benchmark", "text")
    ):
        for start in range(max(len(terms(text)) - 9, 1)):
            items_by_ngram[tuple(terms(text)[start : start + 10])].add(str(item_id))
    expected = []
    widths = {len(ngram) for ngram in items_by_ngram}
    for doc_id, words in enumerate(map(terms, column("documents", "text"))):
        hit_positions, item_ids = set(), set()
        for start, width in (
            (start, width)
            for width in widths
            for start in range(len(words) - width + 1)
        ):
            if matched_ids := items_by_ngram.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                item_ids |= matched_ids
        items_digest = digest(",".join(sorted(item_ids)).encode())
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                items_digest,
                bool(hit_positions),
            )
        )
    assert result(queries.contamination) == expected and any(
        row[-1] for row in expected
    )


def test_shard_layout(result, column):
    rows = result(queries.shard_layout)
    texts = [t.encode() for t in column("documents", "text")]
    assert [row[:4] for row in rows] == [
        (n, len(t) + 8, crc32(t), "key") for n, t in enumerate(texts)
    ]
    sizes = Counter(row[4] for row in rows)
    assert {row[4:6] for row in rows} == {
        (s, slot) for s in range(24) for slot in range(sizes[s])
    }
    assert all(new_shard in (shard, 24) for *_, shard, _, new_shard in rows)


def test_source_mix(result, column):
    sizes = [len(split_words(text)) for text in column("documents", "text")]
    available_words = Counter()
    sampled_words = Counter()
    for source, size in zip(column("documents", "source"), sizes):
        available_words[source] += size
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(available_words))
    }
    capped = {}
    for _ in available_words:
        scale = (1.5 * sum(sizes) - sum(capped.values())) / sum(
            weights[s] for s in available_words - Counter(capped)
        )
        capped = {
            s: 2 * size
            for s, size in available_words.items()
            if scale * weights[s] > 2 * size
        }
    targets = {
        source: capped.get(source, scale * weight) for source, weight in weights.items()
    }
    for row, size in zip(result(queries.source_mix), sizes, strict=True):
        source = row[-1]
        assert row[1:4] == (
            size,
            available_words[source],
            pytest.approx(targets[source]),
        )
        assert row[4] in (0, size, 2 * size)
        sampled_words[source] += row[4]
    assert sampled_words == pytest.approx(targets, abs=max(sizes) / 2)
