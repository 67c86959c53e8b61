"""A training corpus from raw documents: keep good texts, drop copies and leaks, mix sources.

Each stage takes the documents its predecessor kept and returns documents with the same
columns; the last adds how the mix uses each one. ``run`` applies all stages to a tables
folder, writing each result under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from revscope.llm.staging import staged, unused_name
from revscope.plans import tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    sample = quality.label_sample(
        tables.load(spark, sf_dir, "documents"), tables.load(spark, sf_dir, "labels"), "quality"
    )
    score = unused_name(docs, "score")
    scored = quality.score_quality(docs, quality.train_quality(sample), score=score)
    return scored.where(F.col(score) >= 0.5).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more over five-word shingles."""
    return near_dedup.drop_near_copies(docs, shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, tables.load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What the mix takes: each chosen document once, with its number of copies."""
    return mixing.mix_sources(docs, [5, 2, 1], share=1.5, most=2.0).where("copies > 0")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = tables.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
