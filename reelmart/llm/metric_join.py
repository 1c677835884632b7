"""An exact similarity join in the metric space of sets under Jaccard distance.

Each region is partitioned into the Voronoi cells of a few pivots. Two matching sets lie either in
the same cell or, by the triangle inequality, in the windows along the boundary between their cells.
Each cell and each pair of opposite windows becomes a region at the next level, so every match is
found exactly once (Jacox and Samet, "Metric space similarity joins", 2008; Silva, Reed and Tsosie,
"MRSimJoin", 2012).

Sets within half the radius of a pivot form a separate cell, the pivot's core. They are guaranteed
to match each other, so a core of any size needs no pairwise comparisons.

In a loose cluster of near-duplicates, most sets fall in most windows, so each split replicates them
without saving comparisons. Such regions are divided into tiles, which are compared in batches.
"""

import math
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    mix64,
)
from reelmart.llm.staging import prepare_lookup_table, settle

# A region is either a self-join or a join between its left and right sides.
_BOTH, _LEFT, _RIGHT = 0, -1, 1
_MEMBER_COLUMNS = ["node", "copies", "shingles"]
_PIVOTS = 8
# A set adds one extra unit of load to its region per this many shingles.
_SHINGLES_PER_UNIT = 1024
# Task capacity as a multiple of the leaf size, the load at which splitting stops.
_LEAVES_PER_TASK = 16
# Stop splitting a region once its cumulative replication factor exceeds this.
_MAX_SPREAD = 4
# A batch of tiles may always fill this many tasks, even for small inputs.
_TASKS_PER_WAVE = 256
# The lookup tables for all levels are in memory at once, so only small ones are broadcast.
_MAX_BROADCAST_REGIONS = 1 << 17
_COLUMN_BATCH_SIZE = 4096
_EPSILON = 1e-9


def join_regions(members: DataFrame, threshold: Fraction, leaf_size: int) -> DataFrame:
    """Match sets ``(region, node, copies, shingles)`` per region at similarity >= ``threshold``.

    Returns rows ``(node, root, links)``. The node-to-root edges have the same connected components
    as the full match graph. Summed per node, ``links`` is the total ``copies`` of its matches.
    Regions are split while they have more than ``leaf_size`` sets on both sides.
    """
    task_capacity = _LEAVES_PER_TASK * leaf_size
    level = members.select(
        "region", F.lit(_BOTH).alias("side"), *_MEMBER_COLUMNS
    ).withColumns(
        {"core": F.lit(False), "goal": F.lit(None).cast("double"), "spread": F.lit(1.0)}
    )
    cores, leaves, level_totals = [], [], []
    while True:
        level = settle(level)
        region_stats = prepare_lookup_table(
            _compute_region_stats(level, leaf_size), _MAX_BROADCAST_REGIONS
        )
        with_stats = level.join(region_stats, "region")
        cores.append(level.where("core"))
        leaves.append(with_stats.where(~F.col("split")))
        level_totals.append(_totals(region_stats, task_capacity))
        if not level_totals[-1].splits:
            break
        assignments = settle(
            _assign_voronoi_cells(with_stats.where("split"), threshold, task_capacity)
        )
        level = _build_next_level(_prune_empty_cells(assignments))
    tiles = _build_next_level(
        _assign_tiles(reduce(DataFrame.union, leaves), task_capacity)
    )
    load_per_batch = max(level_totals[0].load, _TASKS_PER_WAVE * task_capacity)
    num_batches = math.ceil(
        sum(totals.tiled for totals in level_totals) / load_per_batch
    )
    tile_edges = [
        _link_tiles(
            tiles.where(F.pmod("region", F.lit(num_batches)) == batch_idx), threshold
        )
        for batch_idx in range(num_batches)
    ]
    return reduce(
        DataFrame.union, tile_edges, _link_cores(reduce(DataFrame.union, cores))
    )


def _estimate_load() -> Column:
    return 1 + F.floor(F.size("shingles") / _SHINGLES_PER_UNIT)


def _compute_region_stats(level: DataFrame, leaf_size: int) -> DataFrame:
    """Compute the per-side load and ``split`` flag of each region that needs comparisons.

    If a region's load exceeds the ``goal`` set by its parent split, pivots can't separate its sets.
    It is tiled instead, which keeps the depth logarithmic.
    """
    load = _estimate_load()
    meets_goal = F.coalesce(F.col("load") <= F.col("goal"), F.lit(True))
    return (
        level.where(~F.col("core"))
        .groupBy("region")
        .agg(
            F.sum(load).alias("load"),
            F.sum(F.when(F.col("side") != _RIGHT, load)).alias("left"),
            F.sum(F.when(F.col("side") != _LEFT, load)).alias("right"),
            F.max("goal").alias("goal"),
        )
        .dropna(subset=["left", "right"])
        .withColumn("split", meets_goal & (F.least("left", "right") > leaf_size))
        .drop("goal")
    )


def _totals(region_stats: DataFrame, task_capacity: int) -> Row:
    """Return a level's total ``load``, number of ``splits`` and ``tiled`` load of leaf regions."""
    smaller_load = F.least("left", "right")
    larger_load = F.greatest("left", "right")
    tiled_load = smaller_load * F.ceil(larger_load / task_capacity) + (
        F.col("load") - smaller_load
    ) * F.ceil(smaller_load / task_capacity)
    totals = region_stats.agg(
        F.sum("load").alias("load"),
        F.count_if("split").alias("splits"),
        F.sum(F.when(~F.col("split"), tiled_load)).alias("tiled"),
    )
    return totals.fillna(0).first()


def _assign_voronoi_cells(
    members: DataFrame, threshold: Fraction, task_capacity: int
) -> DataFrame:
    """Sample pivots by hash and add each set's cell (``home``) and candidate cells (``reach``)."""
    member_hash = F.xxhash64("region", "node")
    num_salts = F.ceil(F.col("load") / task_capacity)
    pivots = (
        members.withColumn(
            "pivot",
            F.row_number().over(Window.partitionBy("region").orderBy(member_hash)),
        )
        .where(F.col("pivot") <= _PIVOTS)
        .select(
            F.col("region").alias("pivot_region"),
            F.explode(_index_sequence(num_salts)).alias("salt"),
            "pivot",
            F.col("shingles").alias("pivot_shingles"),
        )
    )
    salt = F.pmod(member_hash, num_salts).alias("salt")
    salted = members.select("region", salt, "side", *_MEMBER_COLUMNS, "load", "spread")
    return (
        salted.groupBy("region", "salt")
        .cogroup(pivots.groupBy("pivot_region", "salt"))
        .applyInArrow(
            partial(_locate_cells, float(1 - threshold)),
            "region long, salt long, side int, node long, copies long, shingles array<long>,"
            " load long, spread double, home long, reach array<long>",
        )
    )


def _locate_cells(radius: float, members: pa.Table, pivots: pa.Table) -> pa.Table:
    """Append ``home`` and ``reach``. Pivot ``p`` has cell id ``p`` and core id ``p - len(pivots)``."""
    shingles, sizes = flatten_lists(members["shingles"])
    distances = np.empty((len(members), len(pivots)))
    for pivot_idx, pivot in enumerate(pivots.sort_by("pivot")["pivot_shingles"]):
        intersection_sizes = np.add.reduceat(
            np.isin(shingles, pivot.values.to_numpy()), lengths_to_offsets(sizes)[:-1]
        )
        distances[:, pivot_idx] = 1 - intersection_sizes / (
            sizes + len(pivot) - intersection_sizes
        )
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    seeds = mix64(members["node"].to_numpy() ^ members["region"].to_numpy())
    tie_breakers = mix64(seeds[:, None] + np.arange(len(pivots), dtype=np.uint64))
    nearest_pivot = np.where(
        excess_distances == 0, tie_breakers | np.uint64(1), 0
    ).argmax(axis=1)
    in_core = distances <= radius / 2 - _EPSILON
    home_cell = np.where(
        in_core.any(axis=1), in_core.argmax(axis=1) - len(pivots), nearest_pivot
    )
    in_window = np.hstack(
        [
            distances <= 1.5 * radius + _EPSILON,
            excess_distances <= 2 * radius + _EPSILON,
        ]
    )
    candidate_cells = unflatten_lists(
        np.nonzero(in_window)[1] - len(pivots), in_window.sum(axis=1)
    )
    return members.append_column("home", pa.array(home_cell)).append_column(
        "reach", candidate_cells
    )


def _prune_empty_cells(assignments: DataFrame) -> DataFrame:
    """Remove empty cells from ``reach`` and set ``goal``, the target load of child regions.

    The target is half the region's load. It is set to 0, which stops further splits, if nearly all
    sets fall in all windows or the cumulative replication factor (``spread``) is too high.
    """
    num_windows = F.size(F.filter("reach", lambda cell: cell >= 0))
    region_stats = assignments.groupBy("region").agg(
        F.collect_set("home").alias("occupied"),
        (F.avg(num_windows) > 0.95 * _PIVOTS).alias("blurred"),
    )
    pruned = assignments.join(
        prepare_lookup_table(region_stats, _MAX_BROADCAST_REGIONS), "region"
    ).withColumn("reach", F.array_intersect("reach", "occupied"))
    replication_factor = F.sum(_estimate_load() * F.size("reach")) / F.sum(
        _estimate_load()
    )
    region_replication = pruned.groupBy("region").agg(
        (F.max("spread") * replication_factor).alias("spread")
    )
    stop_splitting = F.col("blurred") | (F.col("spread") > _MAX_SPREAD)
    return (
        pruned.drop("spread")
        .join(
            prepare_lookup_table(region_replication, _MAX_BROADCAST_REGIONS), "region"
        )
        .withColumn("goal", F.when(stop_splitting, 0.0).otherwise(F.col("load") / 2))
    )


def _assign_tiles(members: DataFrame, task_capacity: int) -> DataFrame:
    """Hash-partition each side into task-sized cells, each paired with all cells on the other side."""
    num_left_cells, num_right_cells = (
        F.ceil(F.col(side) / task_capacity) for side in ("left", "right")
    )
    is_left = F.col("side") == _LEFT
    home_cell = F.pmod(
        F.xxhash64("node", "region"),
        F.when(is_left, num_left_cells).otherwise(num_right_cells),
    )
    return members.withColumns(
        {
            "home": home_cell,
            "reach": _index_sequence(
                F.when(is_left, num_right_cells).otherwise(num_left_cells)
            ),
        }
    )


def _build_next_level(assignments: DataFrame) -> DataFrame:
    """Replicate each set into one child region per pair of its ``home`` cell and a ``reach`` cell."""
    home_cell = F.col("home")
    other_cell = F.col("other")
    self_join_side = F.signum(home_cell - other_cell).cast("int")
    side = F.when(F.col("side") == _BOTH, self_join_side).otherwise(F.col("side"))
    cell_pair = F.when(side == _RIGHT, F.array(other_cell, home_cell)).otherwise(
        F.array(home_cell, other_cell)
    )
    return assignments.withColumn("other", F.explode("reach")).select(
        F.xxhash64("region", cell_pair).alias("region"),
        side.alias("side"),
        *_MEMBER_COLUMNS,
        ((home_cell == other_cell) & (home_cell < 0)).alias("core"),
        "goal",
        "spread",
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _link_cores(members: DataFrame) -> DataFrame:
    """Link each set in a core to all sets on the opposite join side, without comparing them."""
    opposite_side_stats = members.groupBy("region", (-F.col("side")).alias("side")).agg(
        F.min("node").alias("root"), F.sum("copies").alias("partners")
    )
    self_matches = F.when(F.col("side") == _BOTH, F.col("copies")).otherwise(0)
    link_count = (F.col("partners") - self_matches).alias("links")
    return members.join(opposite_side_stats, ["region", "side"]).select(
        "node", "root", link_count
    )


def _link_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the sets in each tile, then free the disk space used by the replicated rows."""
    edges = tiles.groupBy("region").applyInArrow(
        lambda tile: _compare(tile, threshold), "node long, root long, links long"
    )
    return settle(edges)


def _compare(tile: pa.Table, threshold: Fraction) -> pa.Table:
    shingles, sizes = flatten_lists(tile["shingles"])
    nodes, sides, copies = (
        tile[name].to_numpy() for name in ("node", "side", "copies")
    )
    intersection_sizes = _intersection_sizes(shingles, sizes)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    adjacency = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    adjacency &= (sides[:, None] == -sides) & (nodes[:, None] != nodes)
    roots = nodes
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = new_roots
    link_counts = adjacency @ copies
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles.

    Only off-diagonal entries are valid.
    """
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = parent_indices(sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch_start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= batch_start) & (
            columns < batch_start + _COLUMN_BATCH_SIZE
        )
        incidence = np.zeros(
            (len(sizes), columns[in_batch].max() - batch_start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
