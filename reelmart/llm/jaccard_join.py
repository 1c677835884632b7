"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Links are computed by the pivot join in ``metric_join``. Unrelated texts are all at distance 1 from
each other, so no pivot can separate them. A blocking step therefore first partitions the corpus
into regions that provably have no links between them, and the join starts from those regions.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import unflatten_lists, parent_indices, iter_text_chunks
from reelmart.llm.corpus import prepare_texts
from reelmart.llm.metric_join import join_regions
from reelmart.llm.shingles import build_shingle_sets
from reelmart.llm.staging import settle
from reelmart.operators.components import connected_components
from reelmart.operators.joins import bloom_prefilter, skew_aware_join

_CHUNK_BYTES = 1 << 20
_FILTER_WORDS = 1 << 17
# A set's initial cluster (``family``) is estimated from the shingles whose cumulative fraction of
# the set, most frequent first, lies between this multiple of the threshold and the full threshold.
_TYPICAL_THRESHOLD = Fraction(7, 8)


def jaccard_join(
    docs_df: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_size: int = 32,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``(doc_id, n_shingles, component_id, n_links)``: each document's shingle set size, the
    smallest id in its connected component, and the number of directly linked documents.
    ``leaf_size`` is the size at which regions stop being split, and doesn't affect the result.

    Texts are never truncated. A null text or one without words has an empty set and no links. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty
    input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = prepare_texts(docs_df, id_col, text_col)
    # Sample enough for a non-duplicate text to show more unique shingles than a linked one can have.
    sample_fraction = 1.4 * (1 - threshold) + 0.01
    sketches_df = settle(
        texts_df.mapInArrow(
            partial(_compute_sketches, shingle_words, sample_fraction),
            "doc_id long, n_shingles long, digest binary, sample array<long>",
        )
    )
    distinct_sets_df = settle(
        sketches_df.where(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    candidates_df = settle(_prune_unique_sets(distinct_sets_df, sketches_df, ratio))
    sets_df = settle(
        bloom_prefilter(
            texts_df.toDF("node", "text"), candidates_df, ["node"], _FILTER_WORDS
        )
        .join(candidates_df, "node")
        .mapInArrow(
            partial(_compute_shingle_sets, shingle_words),
            "node long, copies long, shingles array<long>",
        )
    )
    links_df = settle(
        join_regions(
            sets_df.join(_assign_regions(sets_df, ratio), "node"), ratio, leaf_size
        )
    )
    components_df = distinct_sets_df.join(
        _summarize_components(links_df), "node", "left"
    ).select(
        "digest",
        F.coalesce("first", "node").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return sketches_df.join(components_df, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _meets_min_overlap(overlap: Column, size: Column, threshold: Fraction) -> Column:
    """Check whether ``overlap`` shared shingles let a set of ``size`` reach ``threshold``."""
    return overlap * threshold.denominator >= size.cast("long") * threshold.numerator


def _prune_unique_sets(
    sets_df: DataFrame, sketches_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop sets that have too many corpus-unique shingles to reach the threshold.

    All documents sample the same hash range, so a shingle that is unique among the samples is
    unique in the corpus. A set is kept unless its sample rules it out, so the result stays exact.
    """
    unique_counts_df = (
        sketches_df.select("doc_id", F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("holders"))
        .where(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("unique"))
    )
    size = F.col("n_shingles")
    return (
        sets_df.join(unique_counts_df, "node", "left")
        .where(
            _meets_min_overlap(size - F.coalesce("unique", F.lit(0)), size, threshold)
        )
        .select("node", "copies")
    )


def _assign_regions(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, region)`` assignments such that linked sets are in the same region.

    Shingles with identical posting lists form a ``bundle``. With bundles ordered rarest first, all
    shingles common to two linked sets lie at or after their first shared bundle. It is therefore
    enough to connect each set to the bundles at which enough of its shingles remain to reach the
    threshold (prefix filtering).

    These prefixes include phrases that a near-duplicate shares with other texts by chance, which in
    a large corpus would chain unrelated texts into one region. Sets are therefore first clustered
    (``family``) by their ``typical`` bundles, and the prefix filter counts only bundles that span
    multiple clusters. Poor clustering loses no links, since sets in different clusters have no
    other bundles in common.
    """
    postings_df = sets_df.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    bundles_df = settle(
        postings_df.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("bundle")
        )
        .where(F.col("holders") > 1)
    )
    node_window = Window.partitionBy("node")
    size = F.col("size")
    suffix_size = F.sum("count").over(node_window.orderBy(F.desc("holders"), "bundle"))
    is_typical = _meets_min_overlap(suffix_size, size, threshold * _TYPICAL_THRESHOLD)
    is_typical &= ~_meets_min_overlap(suffix_size - F.col("count"), size, threshold)
    node_bundles_df = settle(
        postings_df.join(bundles_df, "shingle")
        .groupBy("node", "size", "holders", "bundle")
        .count()
        .withColumns(
            {"typical": is_typical, "shared": F.sum("count").over(node_window)}
        )
        .where(_meets_min_overlap(F.col("shared"), size, threshold))
        .drop("shared")
    )
    typical_bundles_df = node_bundles_df.where("typical")
    clusters_df = settle(
        typical_bundles_df.select("node")
        .distinct()
        .join(_connect_by_bundle(typical_bundles_df, "node"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("family"))
    )
    clustered_bundles_df = node_bundles_df.join(clusters_df, "node")
    cross_cluster_df = (
        clustered_bundles_df.groupBy("bundle")
        .agg((F.min("family") != F.max("family")).alias("crosses"))
        .where("crosses")
    )
    prefixes_df = (
        skew_aware_join(clustered_bundles_df, cross_cluster_df, "bundle")
        .withColumn("rest", suffix_size)
        .where(_meets_min_overlap(F.col("rest"), size, threshold))
    )
    return clusters_df.join(
        _connect_by_bundle(prefixes_df, "family"), "family", "left"
    ).select("node", F.coalesce("component", "family").alias("region"))


def _connect_by_bundle(bundles_df: DataFrame, id_col: str) -> DataFrame:
    """Return each id's connected ``component``, where ids sharing a ``bundle`` are connected."""
    edges_df = settle(bundles_df.select(id_col, "bundle").toDF("a", "b"))
    return connected_components(edges_df).toDF(id_col, "component")


def _summarize_components(links_df: DataFrame) -> DataFrame:
    """Return each node with its component's minimum node (``first``) and its total ``links``."""
    labels_df = connected_components(
        links_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    min_nodes_df = settle(
        labels_df.groupBy("component").agg(F.min("node").alias("first"))
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    return labels_df.join(min_nodes_df, "component").join(link_counts_df, "node")


def _compute_sketches(
    width: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        shingles, sizes = build_shingle_sets(chunk["text"], width)
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        sample_mask = shingles.view(np.uint64) <= share * 2.0**64
        sample_sizes = np.bincount(
            parent_indices(sizes)[sample_mask], minlength=len(sizes)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    hashlib.blake2b(s, digest_size=16).digest() for s in shingle_sets
                ],
                "sample": unflatten_lists(shingles[sample_mask], sample_sizes),
            }
        )


def _compute_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        shingle_sets = unflatten_lists(*build_shingle_sets(chunk["text"], width))
        yield chunk.select(["node", "copies"]).append_column("shingles", shingle_sets)
