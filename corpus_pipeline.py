"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the previous stage's full output. All but the last preserve the schema of ``docs``.

Extra columns pass through regardless of name, except ``shard`` and ``slot``, which the last stage
overwrites. Null text is treated as empty, a null source is treated as a distinct source, and text
is never truncated. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.corpus import deduplicate_by_id
from reelmart.llm.decontamination import find_benchmark_overlap
from reelmart.llm.jaccard_join import jaccard_join
from reelmart.llm.mixing import apply_mix, compute_document_sizes, plan_mix
from reelmart.llm.positional_index import PositionalIndex
from reelmart.llm.quality import Classifier, get_labelled_texts
from reelmart.llm.queries import SHARDS, compute_mix_targets, table
from reelmart.llm.sharding import assign_shards, write_shards
from reelmart.llm.staging import with_small_arrow_batches, prepare_lookup_table
from reelmart.session import build_session, scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows accepted by a classifier trained on ``labels``, or all rows if it has no labels."""
    docs = with_small_arrow_batches(docs)
    classifier = Classifier.fit(
        get_labelled_texts(docs, table(spark, sf_dir, "labels"), "quality")
    )
    return (
        classifier.classify(_with_row_struct(docs, "text"))
        .where(F.col("predicted") == 1)
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null ids are dropped."""
    docs = deduplicate_by_id(with_small_arrow_batches(docs))
    return _exclude_docs(
        docs, jaccard_join(docs).where(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Documents with no words are kept."""
    index = PositionalIndex.build(with_small_arrow_batches(docs))
    overlap = find_benchmark_overlap(index, table(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, overlap.where(F.col("n_hit") > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, using a row at most twice. Drop rows with no words."""
    sizes = compute_document_sizes(docs)
    plan = plan_mix(sizes, compute_mix_targets(sizes))
    return apply_mix(_with_row_struct(docs, "doc_id", "source"), plan).select("doc.*")


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` based on its id and a ``slot`` within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.corpus), options.output)


def _with_row_struct(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select ``input_columns`` plus the full row as a struct, so new columns can't overwrite it."""
    return docs.select(*input_columns, F.struct("*").alias("doc"))


def _exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = prepare_lookup_table(rejected.select("doc_id"))
    return (
        _with_row_struct(docs, "doc_id")
        .join(rejected_ids, "doc_id", "left_anti")
        .select("doc.*")
    )


if __name__ == "__main__":
    main()
