"""Brute-force reference implementations used to verify the operators."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from os.path import commonprefix

from tests.llm.corpora import lower, split_words


def cluster_all_pairs(texts, threshold=Fraction(3, 4), shingle_size=5):
    shingle_sets = []
    for words in (split_words(lower(text)) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    component_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            degrees[i] += 1
            degrees[j] += 1
            min_label, max_label = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, degrees)
    )


def remove_repeated_spans(sequences, window_size, keep_first=False):
    """Yield the retained items and the maximal removed spans for each sequence."""
    occurrences_by_ngram = defaultdict(list)
    for sequence_id, sequence in enumerate(sequences):
        for start in range(len(sequence) - window_size + 1):
            ngram = sequence[start : start + window_size]
            key = ngram if isinstance(ngram, bytes) else tuple(ngram)
            occurrences_by_ngram[key].append((sequence_id, start))
    removed_by_sequence = [set() for _ in sequences]
    for occurrences in occurrences_by_ngram.values():
        if len(occurrences) > 1:
            for sequence_id, start in occurrences[keep_first:]:
                removed_by_sequence[sequence_id].update(
                    range(start, start + window_size)
                )
    for sequence, removed_positions in zip(sequences, removed_by_sequence):
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        retained_items = [
            item for pos, item in enumerate(sequence) if pos not in removed_positions
        ]
        yield retained_items, list(zip(starts, ends))


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_phrase_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if [word] == phrase[:1]):
        remaining_terms = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining_terms = remaining_terms[word == remaining_terms[0] :]
            if not remaining_terms:
                yield start, end
                break


def is_within_edit_distance(a, b, max_edits):
    prefix_length = len(commonprefix([a, b])) if max_edits else 0
    a, b = a[prefix_length:], b[prefix_length:]
    suffix_pairs = (a[1:], b), (a, b[1:]), (a[1:], b[1:])
    return (
        a == b
        or max_edits > 0
        and any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
    )
