"""Test HNSW search against brute-force inner product search."""

import math

import numpy as np
import pytest

from reelmart.llm import nearest_neighbours
from reelmart.llm.hnsw import Graph
from reelmart.llm.nearest_neighbours import VectorIndex, filter_valid_vectors
from tests.compare import assert_rows, collect_sorted
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_across_shards_with_varying_norms_and_heavily_duplicated_vector(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 32)) * np.exp(rng.normal(0, 0.3, (3000, 1)))
    matrix[::3] = matrix[0]
    vectors = filter_valid_vectors(
        spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    )
    VectorIndex.build(vectors).nodes.write.parquet(str(tmp_path / "index"))
    index = VectorIndex(spark.read.parquet(str(tmp_path / "index")))
    num_shards, num_indexed = index.nodes.selectExpr(
        "count(DISTINCT shard)", "sum(size(vec_ids))"
    ).first()
    assert (num_shards, num_indexed) == (2, 3000)

    monkeypatch.setattr(nearest_neighbours, "_NUMBERS_PER_TASK", 64 * 60)
    actual = collect_sorted(index.search(vectors.where("vec_id % 20 = 0")))
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 21)
    ]
    assert all(
        score == sum(matrix[query] * matrix[neighbour])
        for query, _, neighbour, score in actual
    )
    expected = set()
    for query in range(0, 3000, 20):
        order = np.argsort(-(matrix * matrix[query]).sum(axis=1), kind="stable")
        expected.update((query, neighbour) for neighbour in order[order != query][:20])
    recall = len(
        expected & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) / len(expected)
    assert index.recall(vectors.where("vec_id % 20 = 0")) == recall > 0.97


def test_search_handles_small_input_invalid_vectors_and_ties(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (2, [-1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows += [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    vectors = filter_valid_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    )
    index = VectorIndex.build(vectors)
    query = vectors.where("vec_id = 1")
    assert_rows(index.search(query), [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1e30)])
    assert_rows(
        index.search(query, k=3, skip_self=False).where("rank = 3"), [(1, 3, 1, 1.0)]
    )

    empty_df = filter_valid_vectors(spark.createDataFrame([], VECTOR_SCHEMA))
    assert_rows(index.search(empty_df), [])
    assert_rows(VectorIndex.build(empty_df).search(query), [])


@pytest.mark.parametrize("size", [1, 2, 9, 700])
def test_layers_shrink_geometrically_and_have_no_duplicate_edges(size):
    vectors = np.random.default_rng(size).uniform(-0.3, 0.3, (size, 8))
    layers = Graph.build(vectors, degree=4, beam=16).layers
    assert [len(layer) for layer in layers] == [
        size // 4**level for level in range(len(layers))
    ]
    for layer in layers:
        for node, slots in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in slots if neighbour >= 0]
            assert len(set(neighbours) - {node}) == len(neighbours) and max(
                slots
            ) < len(layer)
