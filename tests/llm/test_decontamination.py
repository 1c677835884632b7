"""Test phrase search against a brute-force scan, and benchmark overlap detection."""

import random

import pytest

from reelmart.llm import positional_index
from reelmart.llm.decontamination import find_benchmark_overlap
from reelmart.llm.positional_index import PositionalIndex
from tests.compare import assert_rows
from tests.llm.brute_force import find_phrase_matches, terms
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_dirty_data,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_every_occurrence(spark, tmp_path, monkeypatch, slop):
    monkeypatch.setattr(positional_index, "_SEGMENT_BYTES", 500)
    rng = random.Random(slop)
    texts = [
        ", ".join(generate_words(rng, rng.randrange(30), 5)) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    phrases = [generate_words(rng, rng.randrange(6), 6) for _ in range(60)]
    phrases += [terms(text)[:4] for text in EDGE_CASE_TEXTS]
    PositionalIndex.build(
        with_dirty_data(documents(spark, texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))

    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id int, terms array<string>"
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for span in find_phrase_matches(terms(text), phrase, slop)
    ]
    assert_rows(index.search(phrases_df, slop, block_bytes=2000), expected)
    assert_rows(index.documents(), enumerate(len(terms(text)) for text in texts))


def test_overlap_counts_each_matched_word_and_item_once(spark):
    texts = [
        "x A-b, c d e y c d e",
        "a b",
        "c d",
        "a b q c",
        "z " * 300_000 + "É",
        "é nameless",
        None,
    ]
    items = [
        (10, "a b c d"),
        (9, "c d e"),
        (9, "c d e"),
        (2, "É!"),
        (None, "Nameless"),
        (3, "?"),
        (4, None),
    ]
    index = PositionalIndex.build(documents(spark, texts))
    items = with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    assert sorted(find_benchmark_overlap(index, items, window=3).collect()) == [
        (0, 10, 8, ["10", "9"], [(1, 4), (2, 5), (3, 6), (7, 10)]),
        (1, 2, 0, [], []),
        (2, 2, 0, [], []),
        (3, 4, 0, [], []),
        (4, 300_001, 1, ["2"], [(300_000, 300_001)]),
        (5, 2, 1, [], [(1, 2)]),
        (6, 0, 0, [], []),
    ]
    slop_overlap_df = find_benchmark_overlap(index, items, window=3, slop=1).where(
        "doc_id = 3"
    )
    assert slop_overlap_df.collect() == [(3, 4, 4, ["10"], [(0, 4)])]
    assert find_benchmark_overlap(index, items.limit(0)).where(
        "n_hit = 0"
    ).count() == len(texts)
    assert (
        find_benchmark_overlap(
            PositionalIndex.build(documents(spark, [])), items
        ).collect()
        == []
    )
