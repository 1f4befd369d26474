"""The analysis tables: series, summaries, densities, box plots and polarity shares.

"Analysis posts" are English original posts (first arrivals, text cut at the
first 'http'); over the whole feed they are numbered newest first as
``element_id``. ``analyze_term_posts`` runs the same analysis on one search
result and writes the sentence table once, deriving every side table from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.dates import utc_date
from moodlens.functions.terms import highlight
from moodlens.functions.text import truncate_at_links
from moodlens.operators import keywords as kw
from moodlens.operators import posts as post_ops
from moodlens.operators import stats
from moodlens.operators.ranking import global_row_number
from moodlens.operators.sentences import score_sentences, with_scored_sentences
from moodlens.operators.shares import filter_score_range, polarity_counts as count_polarity, \
    polarity_shares as share_polarity
from moodlens.plans import common
from moodlens.plans.post_jobs import POST_AVERAGE_SENTIMENT_SQL, POST_LABELS_SQL
from moodlens.plans.sentence_sql import FIRST_ARRIVALS_CTE, SCORED_ANALYSIS, WORD_REGEX, scoring_ctes, with_ctes
from moodlens.plans.search_jobs import _MATCHES_CTE
from moodlens.session import new_output_dir
from moodlens.sources.statuses import first_arrivals
from moodlens.sources.tables import read_table

SENTENCE_COLUMNS = ["status_id", "sentence_id", "element_id", "sentence", "word_count", "score", "polarity"]


def analysis_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored sentences of all analysis posts (no element_id)."""
    posts = common.analysis_posts(spark, base_dir)
    return score_sentences(posts, common.lexicon(spark, base_dir))


def sentiment_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence scores against the post's position (1 = newest) among all analysis posts.

    Positions come from a distributed global numbering (range partitioning plus
    per-partition offsets), never from a single-partition window.
    """
    posts = common.analysis_posts(spark, base_dir, ["created_at"])
    numbered = global_row_number(spark, posts.select("status_id", "created_at"),
                                 kw.recency_order(), "element_id")
    sents = score_sentences(posts, common.lexicon(spark, base_dir))
    return sents.join(numbered.select("status_id", "element_id"), "status_id").select(
        "element_id", "status_id", "sentence_id", "score", "polarity")


SENTIMENT_SERIES_SQL = SCORED_ANALYSIS + """
SELECT element_id, status_id, sentence_id, score, polarity FROM series"""


def _counts(spark: SparkSession, base_dir: str, in_range: bool) -> DataFrame:
    sents = analysis_sentences(spark, base_dir)
    if in_range:
        sents = filter_score_range(sents)
    return stats.value_counts(sents, "score").checkpoint(eager=True)


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of all analysis sentence scores."""
    return stats.summary_from_counts(spark, _counts(spark, base_dir, False))


SCORE_SUMMARY_SQL = SCORED_ANALYSIS + """
SELECT min(score) AS min, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
  avg(score) AS mean, quantile_cont(score, 0.75) AS q3, max(score) AS max FROM series"""


def approx_score_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of analysis sentence scores from a mergeable sketch (rank error <= n/accuracy)."""
    return stats.approx_quantiles(analysis_sentences(spark, base_dir), "score",
                                  {"q25": 0.25, "q50": 0.5, "q75": 0.75}, accuracy)


def score_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact Gaussian kernel density of in-range analysis scores on a 512-point grid."""
    return stats.score_density_from_counts(spark, _counts(spark, base_dir, True))


def _density_sql(filtered: bool, cut: float) -> str:
    where = "WHERE score BETWEEN -1 AND 1" if filtered else ""
    return SCORED_ANALYSIS + f""",
vals AS (SELECT score AS v FROM series {where}),
st AS (SELECT count(*) AS n, min(v) AS mn, max(v) AS mx, stddev_samp(v) AS sd,
              quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM vals),
bw AS (
  SELECT n, mn, mx, 0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                               WHEN sd > 0 THEN sd WHEN abs(mn) > 0 THEN abs(mn) ELSE 1 END)
                   * pow(n, -0.2) AS h
  FROM st WHERE n >= 2
),
grid AS (
  SELECT CAST(j AS INTEGER) AS grid_id,
    (mn - {cut} * h) + j * ((mx + {cut} * h) - (mn - {cut} * h)) / 511 AS x, h, n
  FROM bw, range(512) t(j)
)
SELECT grid_id, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS y
FROM grid, vals GROUP BY grid_id, x, h, n"""


SCORE_DENSITY_SQL = _density_sql(True, 3.0)


def binned_score_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of in-range analysis scores from linearly binned counts."""
    return stats.binned_density_from_counts(spark, _counts(spark, base_dir, True))


def average_score_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density of per-sentence averages (each sentence its own element) over [min, max]."""
    return stats.average_density_from_counts(spark, _counts(spark, base_dir, False))


AVERAGE_SCORE_DENSITY_SQL = _density_sql(False, 0.0)


def density_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score density with its positive [0, 1] and negative [-1, 0] parts marked."""
    return stats.density_regions(score_density(spark, base_dir))


DENSITY_REGIONS_SQL = f"""
SELECT grid_id, x, y, CASE WHEN x BETWEEN 0 AND 1 THEN x ELSE 0.0 END AS x_positive,
  CASE WHEN x BETWEEN -1 AND 0 THEN x ELSE 0.0 END AS x_negative
FROM ({SCORE_DENSITY_SQL})"""


def term_score_distributions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The density curve of in-range sentence scores for every tracked term, to compare the terms.

    Each term has its own bandwidth and grid. Posts are matched and scored where they are
    read, so only ids and scores are shuffled, and posts that match no term are never scored.
    Terms with the same words share one curve. The six-number summary and the curve of
    average scores per term, over all scores, are written beside the result under ``out_dir``.
    """
    terms = kw.load_terms(read_table(spark, base_dir, "tracked_terms"))
    lists = sorted({words for _, words in terms})
    of_list = spark.createDataFrame([(i, lists.index(words)) for i, words in terms], "term_id bigint, list int")
    wanted = (F.col("lang") == "en") & ~F.coalesce(F.col("is_repost"), F.lit(False))
    found = (read_table(spark, base_dir, "statuses").select("status_id", "received_at", F.when(wanted, F.col("text")).alias("text"))
             .withColumn("lists", kw.matching_lists(F.col("text"), lists)))
    cut = found.withColumn("text", F.when(F.size("lists") > 0, truncate_at_links(F.col("text"))))
    scored = with_scored_sentences(cut, common.lexicon(spark, base_dir)).select(
        "status_id", "received_at", "lists", F.col("sentence_rows.score").alias("scores"))
    scores = (first_arrivals(scored, ["lists", "scores"]).select("scores", F.explode("lists").alias("list"))
              .select("list", F.explode("scores").alias("score")))
    counts = stats.value_counts(scores, "score", ["list"]).checkpoint(eager=True)
    out_dir = out_dir or new_output_dir(spark, "term_distributions")
    tables = {"summary": stats.summary_from_counts(spark, counts, by=["list"]),
              "average_density": stats.average_density_from_counts(spark, counts, by=["list"]),
              "density": stats.density_regions(stats.score_density_from_counts(spark, filter_score_range(counts), by=["list"]))}
    for name, table in tables.items():
        of_list.join(table, "list").drop("list").write.parquet(os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "density"))


TERM_SCORE_DISTRIBUTIONS_SQL = SCORED_ANALYSIS + f""",
{_MATCHES_CTE},
vals AS (SELECT m.term_id, s.score AS v FROM matches m JOIN series s USING (status_id) WHERE s.score BETWEEN -1 AND 1),
st AS (SELECT term_id, count(*) AS n, min(v) AS mn, max(v) AS mx, stddev_samp(v) AS sd,
              quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM vals GROUP BY term_id),
bw AS (
  SELECT term_id, n, mn, mx, 0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                                        WHEN sd > 0 THEN sd WHEN abs(mn) > 0 THEN abs(mn) ELSE 1 END)
                            * pow(n, -0.2) AS h
  FROM st WHERE n >= 2
),
grid AS (
  SELECT term_id, CAST(j AS INTEGER) AS grid_id, (mn - 3 * h) + j * ((mx + 3 * h) - (mn - 3 * h)) / 511 AS x, h, n
  FROM bw, range(512) t(j)
)
SELECT term_id, grid_id, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS y,
  CASE WHEN x BETWEEN 0 AND 1 THEN x ELSE 0.0 END AS x_positive,
  CASE WHEN x BETWEEN -1 AND 0 THEN x ELSE 0.0 END AS x_negative
FROM grid JOIN vals USING (term_id) GROUP BY term_id, grid_id, x, h, n"""


def polarity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-range analysis sentences per polarity."""
    return count_polarity(filter_score_range(analysis_sentences(spark, base_dir)))


POLARITY_COUNTS_SQL = SCORED_ANALYSIS + """
SELECT polarity, count(*) AS n FROM series WHERE score BETWEEN -1 AND 1 GROUP BY polarity"""


def polarity_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share and percent label of each polarity among in-range analysis sentences."""
    return share_polarity(filter_score_range(analysis_sentences(spark, base_dir)))


POLARITY_SHARES_SQL = SCORED_ANALYSIS + """,
c AS (SELECT polarity, count(*) AS n FROM series WHERE score BETWEEN -1 AND 1 GROUP BY polarity),
s AS (SELECT polarity, n, n / sum(n) OVER () AS share,
        CAST(floor((n * 2000 + sum(n) OVER ()) / (2 * sum(n) OVER ())) AS BIGINT) AS tenths FROM c)
SELECT polarity, n, share, CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%' AS percent
FROM s"""


def polarity_position_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of post position (element_id) per polarity of in-range sentences."""
    series = filter_score_range(sentiment_series(spark, base_dir))
    vc = stats.value_counts(series, "element_id", ["polarity"]).checkpoint(eager=True)
    return stats.box_stats(spark, vc, "element_id", ["polarity"])


POLARITY_POSITION_BOX_SQL = SCORED_ANALYSIS + """,
v AS (SELECT polarity, CAST(element_id AS DOUBLE) AS v FROM series WHERE score BETWEEN -1 AND 1),
q AS (SELECT polarity, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY polarity),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.polarity, min(v) FILTER (WHERE v BETWEEN lf AND uf) AS low, q1, median, q3,
  max(v) FILTER (WHERE v BETWEEN lf AND uf) AS high,
  count(*) FILTER (WHERE NOT (v BETWEEN lf AND uf)) AS outliers
FROM v JOIN f USING (polarity) GROUP BY f.polarity, q1, median, q3"""


def analyze_posts(spark: SparkSession, sentence_rows: DataFrame, lex, out_dir: str) -> dict[str, DataFrame]:
    """Write the sentence table once, then derive and write every analysis side table.

    ``sentence_rows`` has status_id, sentence_id, element_id, sentence,
    word_count, score and polarity. Returns the written tables, read back.
    """
    sentences_path = os.path.join(out_dir, "sentences")
    sentence_rows.select(*SENTENCE_COLUMNS).write.parquet(sentences_path)
    rows = spark.read.parquet(sentences_path)
    in_range = filter_score_range(rows)
    vc_all = stats.value_counts(rows, "score").checkpoint(eager=True)
    vc_in = stats.value_counts(in_range, "score").checkpoint(eager=True)
    positions = stats.value_counts(in_range, "element_id", ["polarity"]).checkpoint(eager=True)
    side = {
        "terms": post_ops.sentence_sentiment_terms(rows, lex),
        "highlights": rows.select("status_id", "sentence_id", "score",
                                  highlight(F.col("sentence"), F.col("score")).alias("markup")),
        "series": rows.select("element_id", "status_id", "sentence_id", "score", "polarity"),
        "summary": stats.summary_from_counts(spark, vc_all),
        "average_density": stats.average_density_from_counts(spark, vc_all),
        "density": stats.density_regions(stats.score_density_from_counts(spark, vc_in)),
        "box": stats.box_stats(spark, positions, "element_id", ["polarity"]),
        "counts": count_polarity(in_range),
        "shares": share_polarity(in_range),
    }
    out = {"sentences": rows}
    for name, df in side.items():
        path = os.path.join(out_dir, name)
        df.write.parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def analyze_term_posts(spark: SparkSession, base_dir: str, term: str = "aerovane",
                       n: int = kw.DEFAULT_SEARCH_SIZE, lang: str = "en",
                       out_dir: str | None = None) -> DataFrame:
    """Score the newest ``n`` posts matching ``term`` and write the analysis tables.

    Returns the sentence table: one row per sentence of the searched posts, with
    the post's rank in the search result as ``element_id``.
    """
    lex = common.lexicon(spark, base_dir)
    posts = common.posts(spark, base_dir, ["created_at", "lang", "is_repost", "text"])
    found = kw.search_recent(posts, term, n, lang)
    cleaned = found.select("status_id", F.col("rank").alias("element_id"),
                           truncate_at_links(F.col("text")).alias("text"))
    rows = score_sentences(cleaned, lex, keep=["status_id", "element_id"])
    tables = analyze_posts(spark, rows, lex, out_dir or new_output_dir(spark, "analyze_term_posts"))
    return tables["sentences"]


ANALYZE_TERM_POSTS_SQL = with_ctes(FIRST_ARRIVALS_CTE, f"""
found AS (
  SELECT status_id, split_part(text, 'http', 1) AS text,
    CAST(row_number() OVER (ORDER BY created_at DESC, status_id DESC) AS INTEGER) AS element_id
  FROM first_arrivals
  WHERE lang = 'en' AND NOT coalesce(is_repost, false)
    AND list_has_all(regexp_extract_all(lower(text), '{WORD_REGEX}'), ['aerovane'])
  ORDER BY element_id LIMIT 1000
)""", scoring_ctes("found")) + """
SELECT s.status_id, s.sentence_id, f.element_id, s.sentence, s.word_count, s.score, s.polarity
FROM scored s JOIN found f USING (status_id)"""


def daily_post_sentiment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily English post counts per label and mean down-weighted post score, written by day.

    Each post's label (raw text) and average (text cut at the first 'http') are
    projections over its row, so the only shuffles are the dedupe and the
    per-day aggregate.
    """
    lex = common.lexicon(spark, base_dir)
    posts = common.english_posts(spark, base_dir, ["created_at", "text"])
    labelled = post_ops.longest_sentence_label(posts, lex, keep=["created_at", "text"])
    scored = with_scored_sentences(labelled.withColumn("cut", truncate_at_links(F.col("text"))), lex, "cut")
    per_post = scored.select(utc_date(F.col("created_at")).alias("day"), "label",
                             post_ops.down_weighted_score(F.col("sentence_rows")).alias("ave_score"))
    daily = per_post.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label") == "Negative").alias("negative"),
        F.count_if(F.col("label") == "Neutral").alias("neutral"),
        F.count_if(F.col("label") == "Positive").alias("positive"),
        F.avg("ave_score").alias("mean_ave_score"))
    path = os.path.join(out_dir or new_output_dir(spark, "daily_post_sentiment"), "daily")
    daily.write.partitionBy("day").parquet(path)
    return spark.read.schema(
        "posts bigint, negative bigint, neutral bigint, positive bigint, mean_ave_score double, day date"
    ).parquet(path).select("day", "posts", "negative", "neutral", "positive", "mean_ave_score")


DAILY_POST_SENTIMENT_SQL = with_ctes(FIRST_ARRIVALS_CTE, f"""
labels AS ({POST_LABELS_SQL})""", f"""
ave AS ({POST_AVERAGE_SENTIMENT_SQL})""") + """
SELECT CAST(timezone('UTC', f.created_at) AS DATE) AS day, count(*) AS posts,
  count(*) FILTER (WHERE l.label = 'Negative') AS negative,
  count(*) FILTER (WHERE l.label = 'Neutral') AS neutral,
  count(*) FILTER (WHERE l.label = 'Positive') AS positive,
  avg(a.ave_score) AS mean_ave_score
FROM labels l JOIN first_arrivals f USING (status_id) LEFT JOIN ave a USING (status_id)
GROUP BY 1"""
