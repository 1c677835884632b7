"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import checkpoint, checkpoint_with_size_stats


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label every node connected to another node in ``edges`` (columns ``a`` and ``b``).

    Returns ``(node, component)``, where the component id is an arbitrary member node. Each
    iteration contracts nodes into a nearby node with a lower random priority, shrinking the graph
    by a constant factor. Even a long chain therefore converges in a logarithmic number of
    iterations, and completed components add no further cost. One task fully contracts up to
    ``edges_per_task`` edges, so iteration ends once the remaining edges fit in a single task.
    """
    edges = checkpoint_with_size_stats(checkpoint(_normalize_edges(edges)))
    mappings: list[DataFrame] = []
    while n_tasks := math.ceil(edges.count() / edges_per_task):
        mapping_df = checkpoint(
            _find_representatives(edges.repartition(n_tasks), seed=len(mappings))
        )
        mappings.append(
            checkpoint_with_size_stats(mapping_df) if n_tasks > 1 else mapping_df
        )
        if n_tasks == 1:
            break
        edges = checkpoint(
            _normalize_edges(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )
    if not mappings:
        return edges.toDF("node", "component")
    labels_df = mappings.pop()
    while mappings:
        labels_df = _relabel(mappings.pop(), "component", labels_df)
    return labels_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges, dropping self-loops and edges with a null endpoint."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unmatched nodes unchanged."""
    return (
        df.join(labels_df.toDF(node_col, "_label"), node_col, "left")
        .withColumn(node_col, F.coalesce("_label", node_col))
        .select(*df.columns)
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable within a single partition."""

    # Nested so that Spark pickles it by value and workers need only NumPy and pandas.
    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(batches):
            edges_pdf = pd.concat(frames)
            endpoints = [edges_pdf[[side, f"{side}_priority"]] for side in "ab"]
            nodes = pd.concat(
                [pdf.set_axis(["node", "priority"], axis=1) for pdf in endpoints]
            )
            nodes = nodes.drop_duplicates("node").sort_values(
                "priority", ignore_index=True
            )
            a, b = (
                pd.Index(nodes["node"]).get_indexer(edges_pdf[side]) for side in "ab"
            )
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            representatives = nodes.iloc[root].rename(columns={"node": "component"})
            yield representatives.assign(node=nodes["node"].to_numpy())

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {f"{side}_priority": F.xxhash64(F.lit(seed), side) for side in "ab"}
        )
        .mapInPandas(
            contract_partition,
            f"component {node_type}, priority bigint, node {node_type}",
        )
        .groupBy("node")
        .agg(F.min(F.struct("priority", "component"))["component"].alias("component"))
    )
