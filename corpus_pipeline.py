"""Prepare a training corpus: drop poor texts and near duplicates, decontaminate, mix sources and shard.

Every stage works on all documents that its predecessor kept.  Its result is
written to the shared scratch folder and read again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import bound_text_batches
from eventlake.llm.decontaminate import remove_contamination
from eventlake.llm.jobs import GOOD_FROM, SHARDS
from eventlake.llm.mixing import mixed_documents
from eventlake.llm.ngram_join import keep_one_of_each
from eventlake.llm.quality import score_quality, train_quality
from eventlake.llm.sharding import shard_rows
from eventlake.llm.staging import free_name, staged
from eventlake.sources.tables import read_table, table_path


MOST_COVERED = 0.1


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad; it learns from all labels."""
    bound_text_batches(spark)
    scorer = train_quality(docs, read_table(spark, table_path(sf_dir, "labels")))
    score = free_name(docs, "_score")
    return score_quality(docs, scorer, score).where(F.col(score) >= GOOD_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    bound_text_batches(spark)
    return keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; documents made of them by more than a tenth go."""
    bound_text_batches(spark)
    clean = remove_contamination(docs, read_table(spark, table_path(sf_dir, "benchmark")), max_coverage=MOST_COVERED)
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target shares."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix into equally large random shards, each in random order."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
