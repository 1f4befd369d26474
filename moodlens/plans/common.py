"""Shared reading steps of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.scoring import Lexicon, load_lexicon
from moodlens.functions.text import truncate_at_links
from moodlens.sources.statuses import first_arrivals, original_posts, posts_in_language
from moodlens.sources.tables import read_table


def lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    return load_lexicon(read_table(spark, base_dir, "lexicon"))



def posts(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """First arrivals of ``statuses`` under ``base_dir`` with the listed columns."""
    return first_arrivals(read_table(spark, base_dir, "statuses"), columns)


def cleaned_posts(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """First arrivals with ``text`` cut at the first 'http', all languages."""
    cols = list(dict.fromkeys((columns or []) + ["text"]))
    return posts(spark, base_dir, cols).withColumn("text", truncate_at_links(F.col("text")))


def english_posts(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    cols = list(dict.fromkeys(columns + ["lang"]))
    return posts_in_language(posts(spark, base_dir, cols), "en")


def analysis_posts(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """English original posts (first arrivals) with text cut at the first 'http'.

    These are the posts of the analysis tables over the whole feed.
    """
    cols = list(dict.fromkeys((columns or []) + ["lang", "is_repost", "text"]))
    first = original_posts(posts_in_language(posts(spark, base_dir, cols), "en"))
    return first.withColumn("text", truncate_at_links(F.col("text")))
