"""Test word-level and byte-level span deduplication against a brute-force sliding window."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.substring_dedup import dedup_substrings
from reelmart.llm.suffix_array import SuffixArray
from reelmart.llm.suffix_dedup import dedup_suffixes, longest_previous_factors
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_dirty_data,
    split_words,
)


def corpus(seed):
    """Generate shared passages, near-duplicates, random repeats of two words and a long text."""
    rng = random.Random(seed)
    passage = generate_words(rng, 40)
    long_doc = generate_words(rng, 30_000)
    texts = [
        generate_words(rng, rng.randrange(9))
        + apply_random_edits(rng, passage, rng.randrange(3))[rng.randrange(20) :]
        + generate_words(rng, rng.randrange(9))
        for _ in range(60)
    ]
    texts += [rng.choices(["a", "é"], k=rng.randrange(50)) for _ in range(40)]
    texts += [passage] * 15 + [long_doc + long_doc[100:150]]
    rng.shuffle(texts)
    return [
        rng.choice([" ", " ", "\n\t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(("window", "crowd"), [(11, 6), (35, 1024), (2, 500)])
def test_removes_duplicate_word_spans(spark, spread_out, window, crowd):
    texts = corpus(window)
    words = [split_words(text) for text in texts]
    expected = [
        (doc_id, " ".join(deduped), len(words[doc_id]), spans)
        for doc_id, (deduped, spans) in enumerate(remove_repeated_spans(words, window))
    ]
    actual_df = dedup_substrings(
        with_dirty_data(documents(spark, texts)), window, crowd=crowd
    )
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize(
    ("window", "crowd", "keep_first"), [(27, 8, True), (27, 8, False), (100, 512, True)]
)
def test_removes_duplicate_byte_spans(spark, spread_out, window, crowd, keep_first):
    texts = corpus(window)
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            bytes(deduped),
            bytes(deduped).decode(errors="replace"),
            len(encoded[doc_id]),
            spans,
        )
        for doc_id, (deduped, spans) in enumerate(
            remove_repeated_spans(encoded, window, keep_first)
        )
    ]
    actual_df = dedup_suffixes(
        with_dirty_data(documents(spark, texts)), window, keep_first, crowd=crowd
    )
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize(
    ("dedup", "joiner"), [(dedup_substrings, " "), (dedup_suffixes, "")]
)
def test_detects_self_overlapping_repeats(spark, dedup, joiner):
    texts = ["a" * 12, "b" * 13, "cde" * 4 + "cd", "fgh" * 5, "x" + "ij" * 7 + "y"]
    actual_df = dedup(documents(spark, [joiner.join(text) for text in texts]), 12)
    assert sorted(row.doc_id for row in actual_df.collect() if row.spans) == [1, 3, 4]


@pytest.mark.parametrize("dedup", [dedup_substrings, dedup_suffixes])
def test_empty_input(spark, dedup):
    assert dedup(documents(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 70_000]), min_size=1, max_size=60),
    st.integers(2, 70),
)
def test_suffix_order_and_longest_previous_factors(tokens, depth):
    index = SuffixArray(np.array(tokens), depth)
    suffixes = [tokens[start : start + depth] for start in range(len(tokens))]
    assert index.order.tolist() == sorted(range(len(tokens)), key=suffixes.__getitem__)
    for start, length, source in zip(
        index.order, *longest_previous_factors(index, index.order)
    ):
        lcp_lengths = [
            len(commonprefix([suffixes[start], earlier]))
            for earlier in suffixes[:start]
        ]
        assert length == max(lcp_lengths, default=0)
        assert length == 0 or lcp_lengths[source] == length
