"""Sentence splitting and scoring of posts.

Each post's sentences are computed as one array column of structs
``(sentence_id, sentence, length, word_count, score)``. Post-level jobs
(averages, highlights, labels) read that array directly with higher-order
functions; sentence-level jobs explode it. Neither needs a shuffle: posts are
already partitioned by ``status_id`` after the first-arrival dedupe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.arrays import explode_once
from moodlens.functions.scoring import Lexicon, polarity, score_text
from moodlens.functions.text import sentences

SENTENCE_ARRAY = "sentence_rows"


def sentence_array(text: Column, split: Callable[[Column], Column] = sentences) -> Column:
    """array<struct<sentence_id int, sentence string, length int>> of a text, cut by ``split``."""
    return F.transform(split(text), lambda s, i: F.struct(
        (i + 1).cast("int").alias("sentence_id"),
        s.alias("sentence"),
        F.length(s).cast("int").alias("length")))


_EXPRESSIONS: dict = {}


def _cached(kind: str, text_col: str, lex: Lexicon, build) -> Column:
    """Reuse a built expression for the same column, lexicon and running Spark application.

    The scoring expression is large; building it costs more driver time than
    running it on small inputs.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (kind, text_col, lex.key(), id(sc), sc.applicationId if sc else None)
    if key not in _EXPRESSIONS:
        _EXPRESSIONS[key] = build()
    return _EXPRESSIONS[key]


def scored_sentences_of(text_col: str, lex: Lexicon) -> Column:
    """``scored_sentence_array`` of the named column, built once per lexicon and application."""
    return _cached("scored", text_col, lex, lambda: scored_sentence_array(F.col(text_col), lex))


def scored_sentence_array(text: Column, lex: Lexicon) -> Column:
    """array<struct<sentence_id, sentence, length, word_count, score>> of a text."""
    def one(s: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).cast("int").alias("sentence_id"),
            s.alias("sentence"),
            F.length(s).cast("int").alias("length"),
            score_text(s, lex).alias("scored"))
    flat = F.transform(F.transform(sentences(text), one), lambda r: F.struct(
        r["sentence_id"].alias("sentence_id"), r["sentence"].alias("sentence"),
        r["length"].alias("length"), r["scored"]["word_count"].alias("word_count"),
        r["scored"]["score"].alias("score")))
    return flat


def with_scored_sentences(posts: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    """Adds the per-post array of scored sentences as column ``sentence_rows``."""
    return posts.withColumn(SENTENCE_ARRAY, scored_sentences_of(text_col, lex))


def explode_sentences(df: DataFrame, keep: list[str], array_col: str = SENTENCE_ARRAY) -> DataFrame:
    """One row per element of the sentence array, with the ``keep`` columns of its post."""
    return explode_once(df, F.col(array_col), keep, "_s").select(*keep, "_s.*")


def status_sentences(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """(status_id, sentence_id, sentence, length) for every sentence of every post."""
    with_arr = posts.select("status_id", sentence_array(F.col(text_col)).alias(SENTENCE_ARRAY))
    return explode_sentences(with_arr, ["status_id"])


def score_sentences(posts: DataFrame, lex: Lexicon, keep: list[str] | None = None,
                    text_col: str = "text", lo: float = 0.2, hi: float = 0.2) -> DataFrame:
    """(keep..., sentence_id, sentence, length, word_count, score, polarity) per sentence."""
    keep = keep or ["status_id"]
    scored = posts.select(*keep, scored_sentences_of(text_col, lex).alias(SENTENCE_ARRAY))
    rows = explode_sentences(scored, keep)
    return rows.withColumn("polarity", polarity(F.col("score"), lo, hi))
