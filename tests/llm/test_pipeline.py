"""Test the pipeline end to end on known cases. All texts, including low-quality ones, are synthetic."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from tests.compare import collect_sorted
from tests.llm.corpora import (
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def write_corpus(spark, corpus_dir, docs, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(docs, DOCUMENT_SCHEMA)
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return tables["documents"].dtypes


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: generate_words(rng, 100) for n in range(60)} | {
        60: generate_words(rng, 50_000)
    }
    low_quality = {
        n: [f"{word}###" for word in generate_words(rng, 80)] for n in range(100, 130)
    }
    duplicates = {200: clean[0], 201: apply_random_edits(rng, clean[1], 1)}
    question = generate_words(rng, 14)
    contaminated = {300: generate_words(rng, 50) + question + generate_words(rng, 50)}
    docs = [
        (doc_id, " ".join(words), None, ["a", "b", None][doc_id % 3])
        for doc_id, words in (clean | low_quality | duplicates | contaminated).items()
    ]
    docs += [
        docs[2],
        (None, " ".join(generate_words(rng, 90)), "en", "a"),
        (400, None, None, None),
    ]
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *low_quality, 400]
        if doc_id % 2 == 0
    ]
    input_dtypes = write_corpus(
        spark, tmp_path, docs, labels, [(1, " ".join(question))]
    )

    shards = corpus_pipeline.run(spark, str(tmp_path))
    output_dir = Path(urlparse(shards.inputFiles()[0]).path).parents[1]
    *stages, _ = (
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage.dtypes == input_dtypes for stage in stages)
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row[0] for row in collect_sorted(stage.select("doc_id")))
        for stage in [*stages, shards]
    )
    assert filtered == Counter([*clean, *duplicates, *contaminated, 2, None])
    assert deduplicated == Counter([*clean, *contaminated])
    assert decontaminated == Counter(list(clean))
    assert mixed.keys() == clean.keys() and all(mixed[n] == 2 for n in clean if n % 3)
    assert (
        sharded == mixed
        and shards.select("shard", "slot").distinct().count() == mixed.total()
    )


def test_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
