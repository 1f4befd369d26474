"""Post-level rollups computed from each post's array of scored sentences.

A post's sentences never leave its row: averages, highlights, term lists and
the longest-sentence label are higher-order functions over the sentence array,
so these operators add no shuffle. Account-level rollups pre-aggregate per post
and then group with partial aggregation, which keeps a heavy account from
landing in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.arrays import let
from moodlens.functions.scoring import Lexicon, class_label, score_text, sentiment_class
from moodlens.functions.terms import highlight, sentiment_terms
from moodlens.functions.text import sentences, words
from moodlens.models.sentence_models import SentenceModel
from moodlens.operators.sentences import SENTENCE_ARRAY, sentence_array

EXACT_SUM = "decimal(28,9)"


def _exact_sum(values: Column) -> Column:
    """Sum of 9-decimal scores as an exact decimal (independent of order)."""
    return F.aggregate(values, F.lit(0).cast(EXACT_SUM),
                       lambda acc, x: (acc + x.cast("decimal(20,9)")).cast(EXACT_SUM))


def score_stats(arr: Column) -> Column:
    """struct<n, word_count, total (exact), nonzero, zeros> of a scored-sentence array."""
    def stats(a: Column) -> Column:
        scores = F.transform(a, lambda s: s["score"])
        return F.struct(
            F.size(a).cast("bigint").alias("n"),
            F.aggregate(a, F.lit(0).cast("bigint"), lambda acc, s: acc + s["word_count"]).alias("word_count"),
            _exact_sum(scores).alias("total"),
            F.size(F.filter(scores, lambda x: x != 0)).cast("bigint").alias("nonzero"),
            F.size(F.filter(scores, lambda x: x == 0)).cast("bigint").alias("zeros"))
    return let(arr, stats)


def down_weighted(total: Column, nonzero: Column, zeros: Column) -> Column:
    """sum / (non-zero count + sqrt(ln(1 + zero count)))."""
    return total.cast("double") / (nonzero + F.sqrt(F.log1p(zeros.cast("double"))))


def down_weighted_score(arr: Column) -> Column:
    """The post's down-weighted average score from its sentence array; null without sentences."""
    return let(score_stats(arr), lambda st: F.when(st["n"] > 0, down_weighted(
        st["total"], st["nonzero"], st["zeros"])))


def sample_sd(arr: Column) -> Column:
    """Sample standard deviation of the array's scores; null for fewer than two."""
    def sd(scores: Column) -> Column:
        n = F.size(scores)
        mean = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x) / n
        ss = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
        return F.when(n < 2, F.lit(None).cast("double")).otherwise(F.sqrt(ss / (n - 1)))
    return let(F.transform(arr, lambda s: s["score"]), sd)


def post_average_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Per post with a sentence: n_sentences, word_count, ave_score, mean_score, sd."""
    st = scored_posts.select("status_id", score_stats(F.col(SENTENCE_ARRAY)).alias("st"),
                             sample_sd(F.col(SENTENCE_ARRAY)).alias("sd"))
    return st.where(F.col("st.n") > 0).select(
        "status_id",
        F.col("st.n").alias("n_sentences"),
        F.col("st.word_count").alias("word_count"),
        down_weighted(F.col("st.total"), F.col("st.nonzero"), F.col("st.zeros")).alias("ave_score"),
        (F.col("st.total").cast("double") / F.col("st.n")).alias("mean_score"),
        "sd")


def post_highlights(scored_posts: DataFrame) -> DataFrame:
    """Per post with a sentence: down-weighted average and the marked-up text."""
    arr = F.col(SENTENCE_ARRAY)
    st = score_stats(arr)
    markup = F.array_join(F.transform(arr, lambda s: highlight(s["sentence"], s["score"])), " ")
    return (scored_posts.where(F.size(arr) > 0)
            .select("status_id", st.alias("st"), markup.alias("markup"))
            .select("status_id",
                    down_weighted(F.col("st.total"), F.col("st.nonzero"), F.col("st.zeros")).alias("ave_score"),
                    "markup"))


def sentence_sentiment_terms(sentence_rows: DataFrame, lex: Lexicon) -> DataFrame:
    """Per sentence: sorted negative, positive and neutral word lists."""
    return (sentence_rows
            .select("status_id", "sentence_id", sentiment_terms(words(F.col("sentence")), lex).alias("t"))
            .select("status_id", "sentence_id", "t.negative", "t.positive", "t.neutral"))


def post_sentiment_terms(posts_with_sentences: DataFrame, lex: Lexicon) -> DataFrame:
    """Per post with a sentence: the word lists pooled over its sentences."""
    arr = F.col(SENTENCE_ARRAY)
    pooled = F.flatten(F.transform(arr, lambda s: words(s["sentence"])))
    return (posts_with_sentences.where(F.size(arr) > 0)
            .select("status_id", sentiment_terms(pooled, lex).alias("t"))
            .select("status_id", "t.negative", "t.positive", "t.neutral"))


def longest_sentence(posts: DataFrame, keep: list[str], text_col: str = "text",
                     split: Callable[[Column], Column] = sentences) -> DataFrame:
    """(status_id, keep..., best) with each post's longest sentence: struct<length, neg_id, sentence_id, sentence>.

    Length counts code points and the earliest sentence wins a tie; ``best`` is null for a
    post without a sentence.
    """
    best = F.array_max(F.transform(sentence_array(F.col(text_col), split), lambda s: F.struct(
        s["length"].alias("length"), (-s["sentence_id"]).alias("neg_id"),
        s["sentence_id"].alias("sentence_id"), s["sentence"].alias("sentence"))))
    return posts.select("status_id", *keep, best.alias("best"))


def label_by_longest_sentence(posts: DataFrame, model: SentenceModel, keep: list[str] | None = None,
                              without_sentence: str = "Negative") -> DataFrame:
    """(status_id, keep..., label) per post: what ``model`` says of its longest sentence.

    Any sentence model will do. It sees one sentence per post and no other text, and posts
    without a sentence never reach it. A projection, so it runs unchanged on a stream.
    """
    keep = [c for c in (keep or []) if c != "status_id"]
    sentence = F.col("best.sentence")
    return longest_sentence(posts, keep).select(
        "status_id", *keep, F.when(sentence.isNull(), without_sentence).otherwise(model(sentence)).alias("label"))


def longest_sentence_label(posts: DataFrame, lex: Lexicon, text_col: str = "text",
                           keep: list[str] | None = None, empty_class: int = 0,
                           split: Callable[[Column], Column] = sentences) -> DataFrame:
    """(status_id, keep..., longest_sentence_id, sentiment_class, label) per post.

    The post takes the lexicon class of its longest sentence; only that one is scored. No
    sentence (null, empty or blank text) gives ``empty_class`` (0, Negative, by default; 2
    reads such posts as Neutral). A pure projection, so it runs unchanged on a stream.
    """
    keep = [c for c in (keep or []) if c != "status_id"]
    picked = longest_sentence(posts, keep, text_col, split)
    cls = F.coalesce(let(score_text(F.col("best.sentence"), lex)["score"], sentiment_class), F.lit(0))
    return picked.select(
        "status_id", *keep,
        F.col("best.sentence_id").alias("longest_sentence_id"),
        F.when(F.col("best").isNull(), F.lit(empty_class)).otherwise(cls).cast("int").alias("sentiment_class"),
    ).withColumn("label", class_label(F.col("sentiment_class")))


def account_average_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Per account with a sentence: posts, sentences, down-weighted and plain mean score.

    Each post is reduced to five numbers first; the account aggregate then runs
    partially on every task, so a heavy account is merged from per-task partial
    sums rather than shuffled as raw rows.
    """
    per_post = (scored_posts.select("user_id", score_stats(F.col(SENTENCE_ARRAY)).alias("st"))
                .where(F.col("st.n") > 0))
    acc = per_post.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("st.n").alias("n_sentences"),
        F.sum("st.total").alias("total"),
        F.sum("st.nonzero").alias("nonzero"),
        F.sum("st.zeros").alias("zeros"))
    return acc.select(
        "user_id", "n_posts", "n_sentences",
        down_weighted(F.col("total"), F.col("nonzero"), F.col("zeros")).alias("ave_score"),
        (F.col("total").cast("double") / F.col("n_sentences")).alias("mean_score"))


def average_sentiment(sentence_rows: DataFrame, by: list[str]) -> DataFrame:
    """Down-weighted average, plain mean and spread of sentence scores per ``by`` group.

    Works on exploded sentence rows with any grouping (a sentence, a post, an
    account, a day). Every aggregate is algebraic, so it runs partially on each
    task before the shuffle and a heavy group is merged from partial sums.
    """
    score = F.col("score")
    agg = sentence_rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_sentences"),
        F.sum("word_count").alias("word_count"),
        F.sum(score.cast("decimal(20,9)")).alias("_total"),
        F.count_if(score != 0).alias("_nonzero"),
        F.count_if(score == 0).alias("_zeros"),
        F.stddev_samp(score).alias("sd"))
    return agg.select(
        *by, "n_sentences", "word_count",
        down_weighted(F.col("_total"), F.col("_nonzero"), F.col("_zeros")).alias("ave_score"),
        (F.col("_total").cast("double") / F.col("n_sentences")).alias("mean_score"), "sd")
