"""Test the generic operators against brute-force Python implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.operators import near_match
from reelmart.operators.as_of import as_of_join
from reelmart.operators.components import connected_components
from reelmart.operators.day_sets import count_distinct_dates, get_distinct_valid_dates
from reelmart.operators.dedup import deduplicate_by_key
from reelmart.operators.near_match import nearest_within_one_edit
from reelmart.operators.ranking import top_k_with_share, with_position, with_rank
from reelmart.operators.regression import fit_ridge
from tests.compare import assert_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.mark.parametrize("ascending", [False, True])
def test_deduplicate_by_key_uses_sort_order_and_breaks_ties_on_other_columns(
    spark, ascending
):
    rng = random.Random(1)
    rows = [tuple(rng.choices([None, 1, 2, 3], k=5)) for _ in range(60)]

    def sort_key(row):
        order_value = row[3] and (-row[3] if ascending else row[3])
        return [(value is not None, value) for value in (order_value, row[2], row[4])]

    expected = {row[:2]: row for row in sorted(rows, key=sort_key)}.values()
    df = spark.createDataFrame(rows, "k1 int, k2 int, a int, time int, b int")
    assert_rows(
        deduplicate_by_key(df, ["k1", "k2"], "time", ascending=ascending), expected
    )
    projected_df = deduplicate_by_key(
        df, ["k1", "k2"], "time", ascending=ascending, columns=["a"]
    )
    assert_rows(projected_df, [row[:3] for row in expected])


def test_date_bitmasks_match_python_sets_across_blocks_and_before_epoch(spark):
    rng = random.Random(7)
    days = [date(1970, 1, 1) + timedelta(offset) for offset in range(-130, 130)]
    valid_dates = {str(day): day for day in [*days, date.min, date.max]}
    date_strings = [*valid_dates, None, "", "1970-02-30", "1970-1-1"]
    rows = [
        (key, text) for key in ("a", None) for text in rng.choices(date_strings, k=400)
    ]
    rows += [("every", text) for text in date_strings]
    df = spark.createDataFrame(rows, "key string, text string")
    assert_rows(
        count_distinct_dates(df, "key", "text"),
        Counter(key for key, _ in set(rows)).items(),
    )
    expected = {(key, valid_dates[text]) for key, text in rows if text in valid_dates}
    assert_rows(get_distinct_valid_dates(df, "key", "text"), expected)


def test_top_k_computes_share_of_returned_rows_and_breaks_ties_by_name(spark):
    tied_df = spark.createDataFrame(
        [(name, 5) for name in "ihgfedcba"], "name string, n int"
    )
    expected = [(rank, name, 5, 12.5) for rank, name in enumerate("abcdefgh", 1)]
    assert_rows(top_k_with_share(tied_df, 8, "n", "name"), expected)


def test_with_position_numbers_rows_across_partitions_in_code_point_order(spark):
    initials = "aZ\N{CLAPPER BOARD}\N{FULLWIDTH TILDE}"
    names = [f"{initial}{n}" for initial in initials for n in range(300)]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    expected = [(name, position) for position, name in enumerate(sorted(names), 1)]
    assert_rows(with_position(df, "name"), expected)


@pytest.mark.parametrize("ties", [[], [-65_536, 0, 65_536, 70_000]])
def test_with_rank_counts_higher_rows_across_range_buckets(spark, ties):
    rng = random.Random(2)
    values = [
        -(2**63),
        -65_537,
        -65_536,
        -1,
        0,
        0,
        0,
        1,
        65_535,
        65_536,
        65_537,
        2**63 - 1,
    ]
    rows = [(n, rng.randrange(3), rng.choice(values)) for n in range(200)]
    expected = [
        (n, g, v, 1 + sum(h == g and w > v for _, h, w in rows)) for n, g, v in rows
    ]
    df = spark.createDataFrame(rows, "n int, g int, v long")
    assert_rows(with_rank(df, "g", "v", "n", ties), expected)


def test_as_of_join_uses_entire_latest_state_at_or_before_row_time(spark):
    states = [
        ("a", 2, "two"),
        ("a", 4, None),
        ("a", None, "timeless"),
        (None, 1, "keyless"),
    ]
    rows = [("a", 1), ("a", 2), ("a", 3), ("a", 5), ("a", None), ("b", 9), (None, 9)]
    joined_df = as_of_join(
        spark.createDataFrame(rows, "key string, time int"),
        spark.createDataFrame(states, "key string, time int, state string"),
        "key",
        "time",
    )
    assert_rows(
        joined_df,
        [(*row, "two" if row in (("a", 2), ("a", 3)) else None) for row in rows],
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def folded(name: str) -> str:
    return "".join(
        c.lower() if c.isascii() else c for c in name if c.isalnum() or not c.isascii()
    )


def find_nearest_matches(spark, names, candidates):
    input_dfs = (
        spark.createDataFrame(zip(values), "name string")
        for values in (names, candidates)
    )
    return nearest_within_one_edit(*input_dfs, "name")


@pytest.mark.parametrize("longest_span", [1, near_match.LONGEST_SPAN])
def test_fuzzy_matching_agrees_with_pairwise_comparison(
    spark, monkeypatch, longest_span
):
    monkeypatch.setattr(near_match, "LONGEST_SPAN", longest_span)
    rng = random.Random(3)
    alphabet = "abB?É\N{CLAPPER BOARD}"
    words = [
        "".join(word) for size in range(5) for word in product(alphabet, repeat=size)
    ]
    names = words[:7] + rng.sample(words[7:], 300)
    candidates = rng.sample(words, 40)
    expected = []
    for name in filter(folded, names):
        scored_candidates = [
            (edit_distance(folded(name), folded(c)), c)
            for c in filter(folded, candidates)
        ]
        distance, match = min(scored_candidates)
        if distance <= 1:
            expected.append((name, match, distance))
    assert 50 < len(expected) < len(names)
    assert_rows(find_nearest_matches(spark, names, candidates), expected)


def test_fuzzy_matching_finds_single_edit_anywhere_in_long_name(spark):
    text = "".join(random.Random(6).choices("abcdé", k=40_000))
    distances = {
        text.upper().replace("É", "é"): 0,
        text[:-1]: 1,
        text + "x": 1,
        "x" + text: 1,
    }
    for index in (0, 12_345, 20_000):
        distances |= {
            text[:index] + replacement + text[index + 1 :]: 1
            for replacement in ("", "x", "x" + text[index])
        }
    names = [*distances, text[:100] + "xx" + text[102:]]
    expected = [(name, text, distance) for name, distance in distances.items()]
    assert_rows(find_nearest_matches(spark, names, [text]), expected)


def test_connected_components_of_long_chain_star_and_pairs(spark):
    nodes = [f"n{n}" for n in random.Random(4).sample(range(700), 700)]
    chain = nodes[:300]
    spokes = nodes[300:600]
    pairs = list(zip(nodes[600::2], nodes[601::2]))
    edges = [*zip(chain, chain[1:]), *(("hub", spoke) for spoke in spokes), *pairs]
    edges += [("loop", "loop"), ("hub", None), pairs[0][::-1]]

    nodes_by_component = {}
    labels_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), 20
    )
    for node, component in collect_sorted(labels_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, ["hub", *spokes], *pairs])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_ridge_fits_linear_target_and_predicts_zero_without_training_data(spark):
    points = np.random.default_rng(5).normal(size=(200, 2)).tolist()
    df = spark.createDataFrame(points, "x double, y double").selectExpr(
        "*", "3 + 2*x - y AS z"
    )
    prediction = fit_ridge(df, ["x", "y"], "z", penalty=1e-9)
    assert df.agg(F.max(F.abs(prediction - F.col("z")))).first()[0] < 1e-6
    assert df.select(fit_ridge(df.limit(0), ["x", "y"], "z")).first()[0] == 0
