"""Jobs on what drives opinion: stated reasons, word leanings, surges, spread and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.dates import utc_date, utc_hour_start
from moodlens.functions.text import truncate_at_links, words
from moodlens.operators import keywords as kw
from moodlens.operators.posts import down_weighted_score, longest_sentence_label
from moodlens.operators.sentences import SENTENCE_ARRAY, with_scored_sentences
from moodlens.plans import common
from moodlens.plans.post_jobs import POST_AVERAGE_SENTIMENT_SQL, POST_LABELS_SQL
from moodlens.plans.search_jobs import _MATCHES_CTE
from moodlens.plans.sentence_sql import FIRST_ARRIVALS_CTE, WORD_REGEX, with_ctes
from moodlens.plans.stream_jobs import LABEL_WINDOW_COUNTS_SQL
from moodlens.sources.labelled import load_labelled_posts
from moodlens.sources.tables import read_table
from moodlens.streaming.label_feed import RECORD_KEYS, valid_labels

SURGE_Z = 3.0
BASELINE_SECONDS = 24 * 3600


def negative_reason_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each stated reason among an airline's negative ratings."""
    rated = read_table(spark, base_dir, "rated_posts")
    negative = (rated.where((F.col("airline_sentiment") == "negative") & F.col("negativereason").isNotNull())
                .select("tweet_id", "airline", F.col("negativereason").alias("reason")).distinct())
    counts = negative.groupBy("airline", "reason").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("airline")))


NEGATIVE_REASON_MIX_SQL = """
WITH r AS (SELECT DISTINCT tweet_id, airline, negativereason AS reason FROM rated_posts
           WHERE airline_sentiment = 'negative' AND negativereason IS NOT NULL)
SELECT airline, reason, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share
FROM r GROUP BY airline, reason"""


def rated_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the longest-sentence label agrees with the human rating, per rating."""
    rated = load_labelled_posts(read_table(spark, base_dir, "rated_posts")).where(F.col("sentiment").isNotNull())
    labelled = longest_sentence_label(rated.withColumnRenamed("id", "status_id"), common.lexicon(spark, base_dir),
                                      keep=["sentiment"])
    counts = labelled.groupBy("sentiment", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("sentiment", "label", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("sentiment"))).alias("share"),
                         (F.lower("sentiment") == F.lower("label")).alias("agrees"))


def negative_surges(spark: SparkSession, base_dir: str, threshold: float = SURGE_Z) -> DataFrame:
    """Hours in which a topic's labels were more negative than in the 24 hours before.

    The hour's negative labels are compared with what the earlier share predicts, in
    standard deviations of a binomial count. Records are counted per topic and hour first,
    so the window over a busy topic has one row for each hour.
    """
    records = read_table(spark, base_dir, "label_feed").dropDuplicates(RECORD_KEYS)
    hours = (valid_labels(records).groupBy("topic", utc_hour_start(F.col("timestamp")).alias("window_start"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == "Negative").alias("negative")))
    before = (Window.partitionBy("topic").orderBy(F.unix_seconds("window_start"))
              .rangeBetween(-BASELINE_SECONDS, -1))
    p = F.col("baseline_share")
    z = (F.col("negative") - F.col("n") * p) / F.sqrt(F.col("n") * p * (1 - p))
    return (hours.withColumn("baseline_share", F.sum("negative").over(before) / F.sum("n").over(before))
            .withColumn("z", F.when((p > 0) & (p < 1), F.round(z, 6)))
            .withColumn("is_surge", F.coalesce(F.col("z") > threshold, F.lit(False))))


NEGATIVE_SURGES_SQL = f"""
WITH h AS (SELECT topic, window_start, CAST(sum(n) AS BIGINT) AS n,
             CAST(coalesce(sum(n) FILTER (WHERE label = 'Negative'), 0) AS BIGINT) AS negative
           FROM ({LABEL_WINDOW_COUNTS_SQL}) GROUP BY ALL),
b AS (SELECT h.topic, h.window_start, h.n, h.negative, sum(e.negative) / sum(e.n) AS p
      FROM h LEFT JOIN h e ON e.topic = h.topic AND e.window_start < h.window_start
        AND e.window_start >= h.window_start - INTERVAL 24 HOUR GROUP BY ALL),
s AS (SELECT *, CASE WHEN p > 0 AND p < 1 THEN round((negative - n * p) / sqrt(n * p * (1 - p)), 6) END AS z FROM b)
SELECT topic, window_start, n, negative, p AS baseline_share, z, coalesce(z > 3, false) AS is_surge FROM s"""


def repost_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reposts, accounts and time span of each reposted post, with that post's own label.

    Only reposted posts are labelled; the label is null for those not in English or not in
    the feed.
    """
    reposts = common.posts(spark, base_dir, ["created_at", "user_id", "repost_of_id"]).where(
        F.col("repost_of_id").isNotNull())
    spread = reposts.groupBy(F.col("repost_of_id").alias("status_id")).agg(
        F.count(F.lit(1)).alias("reposts"), F.countDistinct("user_id").alias("accounts"),
        F.min("created_at").alias("first_repost_at"), F.max("created_at").alias("last_repost_at"))
    named = common.english_posts(spark, base_dir, ["text"]).join(spread.select("status_id"), "status_id", "left_semi")
    labels = longest_sentence_label(named, common.lexicon(spark, base_dir)).select("status_id", "label")
    return spread.join(labels, "status_id", "left")


REPOST_SPREAD_SQL = with_ctes(FIRST_ARRIVALS_CTE, f"""
labels AS ({POST_LABELS_SQL}),
spread AS (SELECT repost_of_id AS status_id, count(*) AS reposts, count(DISTINCT user_id) AS accounts,
             min(created_at) AS first_repost_at, max(created_at) AS last_repost_at
           FROM first_arrivals WHERE repost_of_id IS NOT NULL GROUP BY 1)""") + """
SELECT spread.*, l.label FROM spread LEFT JOIN labels l USING (status_id)"""


def word_leaning_from_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each word leans to positive or negative ratings, beside its lexicon weight.

    The leaning is the log ratio of the smoothed shares of positive and negative posts that
    hold the word.
    """
    rated = load_labelled_posts(read_table(spark, base_dir, "rated_posts")).where(
        F.col("sentiment").isin("negative", "positive"))
    sides = [F.count_if(F.col("sentiment") == side).alias(f"{side}_posts") for side in ("negative", "positive")]
    totals = rated.agg(*sides).first()
    found = rated.select("sentiment", F.explode(F.array_distinct(words(truncate_at_links(F.col("text"))))).alias("word"))
    share = {side: F.log((F.col(f"{side}_posts") + 1) / (totals[f"{side}_posts"] + 2)) for side in ("negative", "positive")}
    weights = read_table(spark, base_dir, "lexicon").where("kind = 'polar'").select(
        F.col("term").alias("word"), F.col("weight").alias("lexicon_weight"))
    return (found.groupBy("word").agg(*sides).withColumn("leaning", share["positive"] - share["negative"])
            .join(weights, "word", "left"))


WORD_LEANING_SQL = f"""
WITH r AS (SELECT DISTINCT tweet_id, text, airline_sentiment AS side FROM rated_posts
           WHERE text IS NOT NULL AND airline_sentiment IN ('negative', 'positive')),
t AS (SELECT count(*) FILTER (WHERE side = 'negative') AS neg, count(*) FILTER (WHERE side = 'positive') AS pos FROM r),
w AS (SELECT side, unnest(list_distinct(regexp_extract_all(lower(split_part(text, 'http', 1)), '{WORD_REGEX}'))) AS word
      FROM r),
c AS (SELECT word, count(*) FILTER (WHERE side = 'negative') AS negative_posts,
        count(*) FILTER (WHERE side = 'positive') AS positive_posts FROM w GROUP BY word)
SELECT c.*, ln((positive_posts + 1) / (pos + 2)) - ln((negative_posts + 1) / (neg + 2)) AS leaning, l.weight
FROM c CROSS JOIN t LEFT JOIN lexicon l ON l.term = c.word AND l.kind = 'polar'"""


def term_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean score of English posts per tracked term, with a trailing seven-day mean.

    Each post weighs the same in both means; days without posts have no row.
    """
    posts = with_scored_sentences(
        common.english_posts(spark, base_dir, ["created_at", "text"]).withColumn("cut", truncate_at_links(F.col("text"))),
        common.lexicon(spark, base_dir), "cut")
    scored = posts.select("status_id", "created_at", "text", down_weighted_score(F.col(SENTENCE_ARRAY)).alias("score"))
    matched = kw.keyword_matches(scored.where(F.col("score").isNotNull()), read_table(spark, base_dir, "tracked_terms"),
                                 keep=["created_at", "score"])
    daily = matched.groupBy("term_id", utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("score").alias("total"))
    week = Window.partitionBy("term_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("term_id", "day", "posts", (F.col("total") / F.col("posts")).alias("mean_score"),
                        (F.sum("total").over(week) / F.sum("posts").over(week)).alias("trailing_score"))


TERM_SENTIMENT_TREND_SQL = with_ctes(FIRST_ARRIVALS_CTE, _MATCHES_CTE, f"""
ave AS ({POST_AVERAGE_SENTIMENT_SQL}),
d AS (SELECT m.term_id, CAST(timezone('UTC', p.created_at) AS DATE) AS day, count(*) AS posts, sum(a.ave_score) AS total
      FROM matches m JOIN first_arrivals p USING (status_id) JOIN ave a USING (status_id)
      WHERE p.lang = 'en' AND a.ave_score IS NOT NULL GROUP BY ALL)""") + """
SELECT d.term_id, d.day, d.posts, d.total / d.posts AS mean_score, sum(e.total) / sum(e.posts) AS trailing_score
FROM d JOIN d e ON e.term_id = d.term_id AND e.day BETWEEN d.day - 6 AND d.day
GROUP BY d.term_id, d.day, d.posts, d.total"""
