"""Sentence-level jobs over the post feed.

Every job reads ``statuses`` and ``lexicon`` from ``base_dir``, keeps the first
arrival of each post, and splits and scores its text. Scoring is a projection,
so the only shuffle is the first-arrival dedupe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.scoring import load_lexicon, sentiment_class
from moodlens.operators.sentences import score_sentences
from moodlens.operators.sentences import status_sentences as split_sentences
from moodlens.operators.shares import filter_polarity, filter_score_range, polarity_shares
from moodlens.plans import common
from moodlens.plans.sentence_sql import (ENGLISH_CLEANED_CTE, FIRST_ARRIVALS_CTE, SCORED_ALL,
                                         scoring_ctes, sentence_ctes, with_ctes)
from moodlens.sources.tables import read_table


def scored_sentences(spark: SparkSession, base_dir: str, keep: list[str] | None = None,
                     lo: float = 0.2, hi: float = 0.2) -> DataFrame:
    """Scored sentences of all first arrivals (text cut at the first 'http')."""
    keep = keep or ["status_id"]
    posts = common.cleaned_posts(spark, base_dir, [c for c in keep if c != "status_id"])
    return score_sentences(posts, load_lexicon(read_table(spark, base_dir, "lexicon")), keep=keep, lo=lo, hi=hi)


def status_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's raw text split into ordered sentences with their length in code points."""
    return split_sentences(common.posts(spark, base_dir, ["text"]))


STATUS_SENTENCES_SQL = with_ctes(
    FIRST_ARRIVALS_CTE, "\nsrc AS (SELECT status_id, text FROM first_arrivals)", sentence_ctes("src")) + """
SELECT status_id, sentence_id, sentence, CAST(length(sentence) AS INTEGER) AS length FROM sent"""


def sentence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score and polarity (default 0.2 thresholds) of every sentence of every post."""
    return scored_sentences(spark, base_dir).select(
        "status_id", "sentence_id", "sentence", "word_count", "score", "polarity")


SENTENCE_SCORES_SQL = SCORED_ALL + """
SELECT status_id, sentence_id, sentence, word_count, score, polarity FROM scored"""


def sentence_polarity_symmetric(spark: SparkSession, base_dir: str,
                                lo: float = -0.2, hi: float = 0.2) -> DataFrame:
    """Polarity with symmetric thresholds, so a zero score is Neutral."""
    return scored_sentences(spark, base_dir, lo=lo, hi=hi).select(
        "status_id", "sentence_id", "score", "polarity")


SENTENCE_POLARITY_SYMMETRIC_SQL = SCORED_ALL + """
SELECT status_id, sentence_id, score,
  CASE WHEN score < -0.2 THEN 'Negative' WHEN score > 0.2 THEN 'Positive' ELSE 'Neutral' END AS polarity
FROM scored"""


def sentence_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-step sentiment class (0 very negative .. 4 very positive) of every sentence."""
    return scored_sentences(spark, base_dir).select(
        "status_id", "sentence_id", "score", sentiment_class(F.col("score")).alias("sentiment_class"))


SENTENCE_CLASSES_SQL = SCORED_ALL + """
SELECT status_id, sentence_id, score,
  CAST(CASE WHEN score < -0.5 THEN 0 WHEN score < -0.05 THEN 1 WHEN score <= 0.05 THEN 2
            WHEN score <= 0.5 THEN 3 ELSE 4 END AS INTEGER) AS sentiment_class
FROM scored"""


def negative_sentences(spark: SparkSession, base_dir: str, value: str = "Negative") -> DataFrame:
    """Sentences of one polarity (Negative by default), for review."""
    return filter_polarity(scored_sentences(spark, base_dir), value).select(
        "status_id", "sentence_id", "sentence", "score")


NEGATIVE_SENTENCES_SQL = SCORED_ALL + """
SELECT status_id, sentence_id, sentence, score FROM scored WHERE polarity = 'Negative'"""


def english_polarity_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of in-range sentences of English posts that are Negative, Neutral or Positive."""
    posts = common.english_posts(spark, base_dir, ["text"]).withColumn(
        "text", F.substring_index(F.col("text"), "http", 1))
    kept = filter_score_range(score_sentences(posts, load_lexicon(read_table(spark, base_dir, "lexicon"))))
    return polarity_shares(kept)


def _shares_sql(body_ctes: str, rows: str) -> str:
    return body_ctes + f""",
kept AS ({rows}),
counts AS (SELECT polarity, count(*) AS n FROM kept GROUP BY polarity)
SELECT polarity, n, n / sum(n) OVER () AS share,
  CAST(floor((n * 2000 + sum(n) OVER ()) / (2 * sum(n) OVER ())) AS BIGINT) AS tenths
FROM counts"""


ENGLISH_POLARITY_SHARES_SQL = """
SELECT polarity, n, share, CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%' AS percent
FROM (""" + _shares_sql(
    with_ctes(FIRST_ARRIVALS_CTE, ENGLISH_CLEANED_CTE, scoring_ctes("src")),
    "SELECT * FROM scored WHERE score BETWEEN -1 AND 1") + ")"


__all__ = ["english_polarity_shares", "negative_sentences", "scored_sentences",
           "sentence_classes", "sentence_polarity_symmetric", "sentence_scores",
           "status_sentences"]
