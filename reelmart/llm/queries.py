"""Predefined reports that each run one operator on a corpus directory with production settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``NAME.parquet``. Texts are reported as digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.corpus import assign_fold
from reelmart.llm.decontamination import find_benchmark_overlap
from reelmart.llm.jaccard_join import jaccard_join
from reelmart.llm.line_dedup import dedup_lines
from reelmart.llm.lm_scoring import LanguageModel
from reelmart.llm.mixing import compute_document_sizes, plan_mix, compute_source_targets
from reelmart.llm.nearest_neighbours import VectorIndex, filter_valid_vectors
from reelmart.llm.positional_index import PositionalIndex
from reelmart.llm.quality import Classifier, get_labelled_texts
from reelmart.llm.sharding import assign_shards, assign_rendezvous_shard
from reelmart.llm.spans import covered_length
from reelmart.llm.substring_dedup import dedup_substrings
from reelmart.llm.suffix_dedup import dedup_suffixes

SHARDS = 24
# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = [3, 1, 2]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(
        table(spark, data_dir, "documents"), threshold=0.75, shingle_words=5
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = filter_valid_vectors(table(spark, data_dir, "embeddings"))
    return VectorIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicate passages of at least 35 words."""
    return dedup_substrings(table(spark, data_dir, "documents"), min_words=35).select(
        "doc_id",
        "n_words",
        covered_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of the corpus."""
    docs = table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 10) == 0
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    classifier = Classifier.fit(
        get_labelled_texts(docs.where(~held_out), labels, "quality")
    )
    return classifier.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items matched."""
    index = PositionalIndex.build(table(spark, data_dir, "documents"))
    return find_benchmark_overlap(
        index, table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all copies of duplicate 400-byte substrings."""
    docs = table(spark, data_dir, "documents")
    return dedup_suffixes(docs, min_bytes=400, keep_first=False).select(
        "doc_id",
        "n_bytes",
        covered_length("spans").alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line.

    There is no minimum line length. Blank lines are always kept and never match other lines.
    """
    deduplicated = dedup_lines(table(spark, data_dir, "documents"), edits=2)
    return deduplicated.select(
        "doc_id", "n_lines", _array_size("removed_lines").alias("n_removed"), "text"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot with 24 equal shards, and its shard with 25."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = assign_rendezvous_shard(F.col("doc_id"), SHARDS + 1)
    return assign_shards(records, SHARDS).withColumn("grown_shard", shard_after_resize)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the training mix and its source's target."""
    sizes = compute_document_sizes(table(spark, data_dir, "documents"))
    targets = compute_mix_targets(sizes)
    copies = plan_mix(sizes, targets).select(
        *sizes.columns, F.col("size").alias("taken")
    )
    sampled = (
        sizes.withColumn("taken", F.lit(0))
        .unionByName(copies)
        .groupBy(*sizes.columns)
        .agg(F.sum("taken").alias("taken"))
    )
    targets = targets.withColumnRenamed("source", "target_source")
    return sampled.join(
        targets, F.col("source").eqNullSafe(F.col("target_source"))
    ).select("doc_id", "size", "source_size", "target", "taken", "source")


def compute_mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute source targets totalling 1.5x the corpus size, capped at two epochs per source."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(SOURCE_WEIGHTS)[source_idx % len(SOURCE_WEIGHTS)]
    weights = sizes.select("source").distinct().withColumn("weight", weight)
    return compute_source_targets(sizes, weights, budget=1.5, max_epochs=2)


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("long")
