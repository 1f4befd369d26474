"""The corpus pipeline: from raw documents to a tokenised training sequence.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet
and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.llm import mixing, near_copies, pieces, quality_rules, suffixes
from moodlens.llm.common import read_table, saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality_rules.keep_good_documents(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_of_each(spark, docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that stand earlier in the corpus."""
    return suffixes.cut_repeats(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order, each as often as its source's target asks for."""
    return mixing.training_sequence(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the ids are the training data, and ``place`` is their order in training."""
    return pieces.encode_texts(mixing.with_places(docs), texts=True, carry=("place",)).drop("decoded")


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("repeated strings", repeated_strings),
          ("source mix", mix), ("sentence pieces", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
