"""The training-corpus pipeline: documents in, sampled encodings of the clean ones out.

Each stage gets the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns the encodings. Stages are
written to shared storage and read back, so a lost executor costs at most the
work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayline.llm import decontamination, exact_dedup, near_duplicates, quality, sampled_pieces
from relayline.llm.queries import piece_model
from relayline.session import new_work_dir, unique_name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled by their likeness to those labelled good and not toxic."""
    return quality.keep_sampled(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_exact_copies(exact_dedup.DigestIndex(spark, unique_name("corpus_digests")), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable part of a benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, with their piece ids."""
    return sampled_pieces.sample_segmentations(docs, piece_model(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
