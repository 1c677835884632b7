"""Approximate maximum inner product search (MIPS) with one HNSW graph per shard."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from reelmart.llm.hnsw import Graph
from reelmart.llm.staging import settle

# A task holds one shard and one query block, each with up to about this many vector components.
_NUMBERS_PER_TASK = 1 << 22
_QUERY_BATCH_SIZE = 256
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class VectorIndex:
    """A table with one row ``(shard, node, vec_ids, vector, level, neighbours)`` per graph node.

    ``neighbours`` is a flattened adjacency list: ``2 * degree`` slots for the bottom layer, then
    ``degree`` slots for each layer up to ``level``. Duplicate vectors within a shard share a node.
    The table can be stored as Parquet.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, degree: int = 16, beam: int = 64
    ) -> "VectorIndex":
        """Index the output of ``filter_valid_vectors``, sharding by id to spread duplicates evenly."""
        if degree < 2 or beam < 2 * degree:
            raise ValueError(
                "degree must be at least 2 and beam at least twice the degree"
            )
        num_shards = _choose_num_partitions(vectors)
        # Shards are small but compute-heavy, so give each its own task and prevent coalescing.
        nodes = vectors.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).repartitionById(num_shards, "shard")
        return cls(
            settle(
                nodes.groupBy("shard").applyInArrow(
                    lambda rows: _build_shard(rows, degree, beam),
                    "shard int, node int, vec_ids array<long>, vector array<double>, level int,"
                    " neighbours array<int>",
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam: int | None = 160,
        skip_self: bool = True,
    ) -> DataFrame:
        """Return the top ``k`` matches found per query as ``(query_id, rank, vec_id, score)``.

        ``queries`` is the output of ``filter_valid_vectors``. Each query block runs against every
        shard, and the per-shard results are merged. The score is the exact inner product in double
        precision; ties go to the smaller id. ``skip_self`` excludes the row with the query's own
        id. Without a ``beam`` the search is brute force. Returns no rows if the index or
        ``queries`` is empty.
        """
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        num_blocks = _choose_num_partitions(queries)
        graphs = self.nodes.withColumn("block", _explode_partition_ids(num_blocks))
        shard_queries = queries.select(
            "vec_id", "vector", _explode_partition_ids(num_shards).alias("shard")
        )
        shard_block_id = F.col("shard").cast("long") * num_blocks + F.col("block")
        num_tasks = min(num_shards * num_blocks, _MAX_TASKS)
        graphs, shard_queries = (
            df.withColumn("task", (shard_block_id % num_tasks).cast("int"))
            .repartitionById(num_tasks, "task")
            .groupBy("task", "shard", "block")
            for df in (
                graphs,
                shard_queries.withColumn("block", _hash_partition_id(num_blocks)),
            )
        )
        candidates = graphs.cogroup(shard_queries).applyInArrow(
            partial(_search_shard, k + skip_self, beam and max(beam, k + 1)),
            "query_id long, vec_id long, score double",
        )
        if skip_self:
            candidates = candidates.where(F.col("query_id") != F.col("vec_id"))
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked.where(F.col("rank") <= k)

    def recall(self, queries: DataFrame, k: int = 20, beam: int = 160) -> float | None:
        """Return recall@k for the given ``beam`` width, measured against brute-force search."""
        join_keys = ["query_id", "vec_id"]
        ground_truth = self.search(queries, k, beam=None).select(join_keys)
        joined = ground_truth.join(self.search(queries, k, beam), join_keys, "left")
        return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]


def filter_valid_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return one row ``(vec_id, vector)`` per id with a valid vector, ignoring other columns.

    Drops rows with a null id and vectors that are null, are all zeros, contain a null or non-finite
    component, or differ from the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically greatest vector.
    """
    vectors = (
        rows.select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
        )
        .where(F.col("vec_id").isNotNull())
        .where(
            F.forall("vector", lambda x: F.abs(x) < math.inf)
            & F.exists("vector", lambda x: x != 0)
        )
    )
    dimension = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    valid_vectors = vectors.where(F.size("vector") == F.lit(dimension))
    return settle(valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _choose_num_partitions(vectors: DataFrame) -> int:
    """Choose the number of partitions for the vectors.

    Every query searches every shard, so fewer shards search faster while more build faster. The
    count grows with the square root of the row count until partitions reach the per-task limit.
    """
    num_rows, num_components = vectors.agg(
        F.count("*"), F.sum(F.greatest(F.size("vector"), F.lit(64)))
    ).first()
    return max(
        1,
        math.ceil(math.sqrt(num_rows) / 32),
        math.ceil((num_components or 0) / _NUMBERS_PER_TASK),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["vector"])[0].reshape(len(rows), -1)


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors uniformly so single precision suffices, preserving inner product ranking."""
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=-1).max()


def _build_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    vectors, inverse_indices = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors, row_to_node = (
        vectors[permutation],
        np.argsort(permutation)[inverse_indices],
    )
    vec_ids = rows["vec_id"].to_numpy()
    layers = Graph.build(_scale_to_unit_ball(vectors), degree, beam).layers
    node_ids = np.arange(len(vectors), dtype=np.int32)
    levels = sum((node_ids < len(layer)).astype(np.int32) for layer in layers) - 1
    slot_counts = (levels + 2) * degree
    neighbours = np.hstack(
        [np.pad(layer, ((0, len(vectors) - len(layer)), (0, 0))) for layer in layers]
    )
    return pa.table(
        {
            "shard": rows["shard"][: len(vectors)],
            "node": node_ids,
            "vec_ids": unflatten_lists(
                vec_ids[np.lexsort((vec_ids, row_to_node))], np.bincount(row_to_node)
            ),
            "vector": unflatten_lists(vectors.ravel(), np.full(*vectors.shape)),
            "level": levels,
            "neighbours": unflatten_lists(
                neighbours[np.arange(neighbours.shape[1]) < slot_counts[:, None]],
                slot_counts,
            ),
        }
    )


def _load_layers(nodes: pa.Table) -> list[np.ndarray]:
    neighbours, slot_counts = flatten_lists(nodes["neighbours"])
    levels = nodes["level"].to_numpy()
    offsets = lengths_to_offsets(slot_counts)[:-1, None]
    degree = slot_counts[0] // (levels[0] + 2)
    layer_slots = np.split(
        np.arange(slot_counts[0]), range(2 * degree, slot_counts[0], degree)
    )
    return [
        neighbours[offsets[levels >= level] + slots]
        for level, slots in enumerate(layer_slots)
    ]


def _search_shard(
    k: int, beam: int | None, nodes: pa.Table, queries: pa.Table
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(nodes):
        return schema.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes)
    members = flatten_lists(nodes["vec_ids"])
    graph = Graph(_scale_to_unit_ball(vectors), _load_layers(nodes))
    components = vectors.T.copy()
    result_batches = []
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_vectors = _to_matrix(batch)
        if query_vectors.shape[1] != vectors.shape[1]:
            raise ValueError("the queries and the index differ in dimension")
        if beam:
            candidates = graph.search(
                np.stack([_scale_to_unit_ball(query) for query in query_vectors]), beam
            )
        else:
            candidates = np.stack(
                [
                    np.argsort(vectors @ -query)[: 2 * k].copy()
                    for query in query_vectors
                ]
            )
        # Sum the components in a fixed order so that scores are identical across shards.
        scores = sum(
            index_values[candidates] * query_values[:, None]
            for index_values, query_values in zip(components, query_vectors.T)
        )
        query_idx, top_ids, top_scores = _select_top_k_members(
            k, candidates, scores, *members
        )
        result_batches.append(
            pa.record_batch(
                [batch["vec_id"].take(query_idx), top_ids, top_scores], schema
            )
        )
    return pa.Table.from_batches(result_batches, schema)


def _select_top_k_members(
    k: int,
    found: np.ndarray,
    scores: np.ndarray,
    member_ids: np.ndarray,
    member_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand the candidate nodes in ``found`` to their vector ids and keep the top ``k`` per query."""
    capped_counts = np.where(found < 0, 0, np.minimum(member_counts[found], k))
    query_idx = parent_indices(capped_counts.sum(axis=1))
    vec_ids = member_ids[
        concat_ranges(
            lengths_to_offsets(member_counts)[found.ravel()], capped_counts.ravel()
        )
    ]
    vec_scores = np.repeat(scores.ravel(), capped_counts.ravel())
    ranks = (
        np.arange(len(query_idx))
        - lengths_to_offsets(capped_counts.sum(axis=1))[query_idx]
    )
    top_k_idx = np.lexsort((vec_ids, -vec_scores, query_idx))[ranks < k]
    return query_idx[top_k_idx], vec_ids[top_k_idx], vec_scores[top_k_idx]
