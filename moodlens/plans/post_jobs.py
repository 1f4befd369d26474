"""Post- and account-level sentiment jobs over the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.terms import listed_word_count, load_term_list
from moodlens.functions.text import ABBREVIATIONS, sentences, sentences_with_abbreviations, words
from moodlens.operators import posts as post_ops
from moodlens.functions.scoring import load_lexicon
from moodlens.operators.sentences import explode_sentences, status_sentences, with_scored_sentences
from moodlens.plans import common
from moodlens.plans.sentence_sql import (FIRST_ARRIVALS_CTE, SCORED_ALL, SENTENCE_REGEX, WORD_REGEX,
                                         score_ctes, sentence_ctes, with_ctes)
from moodlens.sources.statuses import first_arrivals
from moodlens.sources.tables import read_table


def _scored_posts(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Cleaned first arrivals with their scored-sentence arrays."""
    posts = common.cleaned_posts(spark, base_dir, extra or [])
    return with_scored_sentences(posts, load_lexicon(read_table(spark, base_dir, "lexicon")))


def post_average_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Down-weighted average, plain mean and spread of each post's sentence scores."""
    return post_ops.post_average_sentiment(_scored_posts(spark, base_dir))


_DOWN_WEIGHTED = """CAST(sum(CAST(score AS DECIMAL(20,9))) AS DOUBLE)
    / (count(*) FILTER (WHERE score <> 0) + sqrt(ln(1 + count(*) FILTER (WHERE score = 0))))"""

POST_AVERAGE_SENTIMENT_SQL = SCORED_ALL + f"""
SELECT status_id, count(*) AS n_sentences, CAST(sum(word_count) AS BIGINT) AS word_count,
  {_DOWN_WEIGHTED} AS ave_score,
  CAST(sum(CAST(score AS DECIMAL(20,9))) AS DOUBLE) / count(*) AS mean_score,
  stddev_samp(score) AS sd
FROM scored GROUP BY status_id"""


def post_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's text with every sentence marked by the sign of its score."""
    return post_ops.post_highlights(_scored_posts(spark, base_dir))


POST_HIGHLIGHTS_SQL = SCORED_ALL + f"""
SELECT status_id, {_DOWN_WEIGHTED} AS ave_score,
  string_agg(CASE WHEN score > 0 THEN '<mark class="pos">' || esc || '</mark>'
                  WHEN score < 0 THEN '<mark class="neg">' || esc || '</mark>'
                  ELSE esc END, ' ' ORDER BY sentence_id) AS markup
FROM (SELECT *, replace(replace(replace(sentence, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS esc
      FROM scored)
GROUP BY status_id"""


def sentence_sentiment_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative, positive and neutral words of every sentence."""
    rows = status_sentences(common.cleaned_posts(spark, base_dir))
    return post_ops.sentence_sentiment_terms(rows, common.lexicon(spark, base_dir))


_TERM_WORDS = SCORED_ALL + f""",
sw AS (
  SELECT s.status_id, s.sentence_id, w.w, l.kind, l.weight
  FROM scored s
  LEFT JOIN (SELECT status_id, sentence_id,
                    unnest(regexp_extract_all(lower(sentence), '{WORD_REGEX}')) AS w FROM scored) w
    USING (status_id, sentence_id)
  LEFT JOIN lexicon l ON l.term = w.w
)"""

_TERM_LISTS = """
  list_sort(coalesce(list(w) FILTER (WHERE w IS NOT NULL AND kind = 'polar' AND weight < 0), [])) AS negative,
  list_sort(coalesce(list(w) FILTER (WHERE w IS NOT NULL AND kind = 'polar' AND weight > 0), [])) AS positive,
  list_sort(coalesce(list(w) FILTER (WHERE w IS NOT NULL
        AND NOT coalesce(kind = 'polar' AND weight <> 0, false)), [])) AS neutral"""

SENTENCE_SENTIMENT_TERMS_SQL = _TERM_WORDS + f"""
SELECT status_id, sentence_id, {_TERM_LISTS} FROM sw GROUP BY status_id, sentence_id"""


def post_sentiment_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative, positive and neutral words of every post, pooled over its sentences."""
    return post_ops.post_sentiment_terms(_scored_posts(spark, base_dir), common.lexicon(spark, base_dir))


POST_SENTIMENT_TERMS_SQL = _TERM_WORDS + f"""
SELECT status_id, {_TERM_LISTS} FROM sw GROUP BY status_id"""


def post_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label of each English post by the class of its longest sentence (raw text).

    Each delivery is labelled where it is read, so no text is shuffled to find first arrivals.
    """
    english = F.col("lang") == "en"
    rows = read_table(spark, base_dir, "statuses").select(
        "status_id", "received_at", F.coalesce(english, F.lit(False)).alias("english"), F.when(english, F.col("text")).alias("text"))
    labelled = post_ops.longest_sentence_label(rows, common.lexicon(spark, base_dir), keep=["received_at", "english"])
    first = first_arrivals(labelled, ["english", "longest_sentence_id", "sentiment_class", "label"])
    return first.where("english").drop("english")


_LONGEST = with_ctes(
    FIRST_ARRIVALS_CTE,
    "\nen AS (SELECT status_id, text FROM first_arrivals WHERE lang = 'en')",
    sentence_ctes("en").replace("sent AS", "all_sent AS", 1),
    """
sent AS (
  SELECT status_id, sentence_id, sentence FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY length(sentence) DESC, sentence_id) AS r
    FROM all_sent) WHERE r = 1
)""", score_ctes())

POST_LABELS_SQL = _LONGEST + """,
cls AS (
  SELECT status_id, sentence_id,
    CAST(CASE WHEN score < -0.5 THEN 0 WHEN score < -0.05 THEN 1 WHEN score <= 0.05 THEN 2
              WHEN score <= 0.5 THEN 3 ELSE 4 END AS INTEGER) AS c
  FROM scored
)
SELECT e.status_id, cls.sentence_id AS longest_sentence_id, CAST(coalesce(cls.c, 0) AS INTEGER) AS sentiment_class,
  CASE WHEN coalesce(cls.c, 0) < 2 THEN 'Negative' WHEN cls.c = 2 THEN 'Neutral' ELSE 'Positive' END AS label
FROM en e LEFT JOIN cls USING (status_id)"""


def sentence_split_changes(spark: SparkSession, base_dir: str,
                           abbreviations: tuple[str, ...] = ABBREVIATIONS) -> DataFrame:
    """English posts that get other sentences, and perhaps another label, once dots in decimals
    and after ``abbreviations`` end no sentence: the numbers of sentences and the labels, before and after.

    Posts are split and labelled where they are read, so no text is shuffled.
    """
    lex = common.lexicon(spark, base_dir)
    split = lambda text: sentences_with_abbreviations(text, abbreviations)
    rows = read_table(spark, base_dir, "statuses").select(
        "status_id", "received_at", F.when(F.col("lang") == "en", F.col("text")).alias("text"))
    both = rows.withColumn("before", sentences(F.col("text"))).withColumn("after", split(F.col("text")))
    changed = F.col("before") != F.col("after")
    counted = both.select("status_id", "received_at", F.size("before").alias("sentences_before"), F.size("after").alias("sentences_after"),
                          changed.alias("changed"), F.when(changed, F.col("text")).alias("text"))
    keep = ["received_at", "sentences_before", "sentences_after", "changed"]
    labelled = post_ops.longest_sentence_label(counted, lex, keep=[*keep, "text"]).withColumnRenamed("label", "label_before")
    labelled = post_ops.longest_sentence_label(
        labelled, lex, keep=[*keep, "label_before"], split=split)
    first = first_arrivals(labelled.withColumnRenamed("label", "label_after"),
                           ["sentences_before", "sentences_after", "label_before", "label_after", "changed"])
    return first.where("changed").drop("changed")


# The text with each protected dot replaced by a character that ends no sentence; digits twice, as matches can touch.
_MASKED = r"""regexp_replace(regexp_replace(regexp_replace(text,
    '([0-9])[.]([0-9])', '\1~\2', 'g'), '([0-9])[.]([0-9])', '\1~\2', 'g'),
    '(^|[^\p{L}\p{N}''])([mM][rR]|[mM][rR][sS]|[mM][sS]|[dD][rR]|[pP][rR][oO][fF]|[sS][tT]|[vV][sS])[.]', '\1\2~', 'g')
""".replace("~", "\uf8ff")

SENTENCE_SPLIT_CHANGES_SQL = f"""
WITH old AS ({POST_LABELS_SQL}),
new AS ({POST_LABELS_SQL.replace("SELECT status_id, text FROM", f"SELECT status_id, {_MASKED} AS text FROM")}),
{FIRST_ARRIVALS_CTE},
n AS (SELECT status_id, regexp_extract_all(text, '{SENTENCE_REGEX}') AS a,
             regexp_extract_all({_MASKED}, '{SENTENCE_REGEX}') AS b FROM first_arrivals WHERE lang = 'en')
SELECT n.status_id, CAST(len(a) AS INTEGER) AS sentences_before, CAST(len(b) AS INTEGER) AS sentences_after,
  old.label AS label_before, new.label AS label_after
FROM n JOIN old USING (status_id) JOIN new USING (status_id)
WHERE a <> list_transform(b, lambda s: replace(s, '\uf8ff', '.'))"""


def account_average_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average sentiment per author account over all sentences of its posts."""
    return post_ops.account_average_sentiment(_scored_posts(spark, base_dir, ["user_id"]))


ACCOUNT_AVERAGE_SENTIMENT_SQL = SCORED_ALL + f"""
SELECT f.user_id, count(DISTINCT s.status_id) AS n_posts, count(*) AS n_sentences,
  {_DOWN_WEIGHTED} AS ave_score,
  CAST(sum(CAST(score AS DECIMAL(20,9))) AS DOUBLE) / count(*) AS mean_score
FROM scored s JOIN first_arrivals f USING (status_id)
GROUP BY f.user_id"""


def sentence_profanity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each sentence's words that are listed profane terms or phrases."""
    terms = load_term_list(read_table(spark, base_dir, "profanity_terms"))
    rows = status_sentences(common.cleaned_posts(spark, base_dir)).withColumn("words", words(F.col("sentence")))
    counted = rows.select("status_id", "sentence_id", F.size("words").cast("bigint").alias("word_count"),
                          listed_word_count(F.col("words"), terms).alias("profanity_count"))
    return counted.withColumn(
        "profanity",
        F.when(F.col("word_count") == 0, F.lit(None).cast("double"))
         .otherwise(F.col("profanity_count") / F.col("word_count")))


SENTENCE_PROFANITY_SQL = SCORED_ALL + f""",
entry AS (
  SELECT DISTINCT regexp_extract_all(lower(trim(term)), '{WORD_REGEX}') AS ws
  FROM profanity_terms WHERE term IS NOT NULL
),
sw AS (SELECT status_id, sentence_id, word_count,
              regexp_extract_all(lower(sentence), '{WORD_REGEX}') AS ws FROM scored),
pos AS (SELECT status_id, sentence_id, ws, unnest(generate_series(1, len(ws))) AS i FROM sw WHERE len(ws) > 0),
hit AS (
  SELECT status_id, sentence_id, count(*) AS c FROM pos p
  WHERE EXISTS (SELECT 1 FROM entry e WHERE len(e.ws) = 1 AND e.ws[1] = p.ws[p.i])
     OR EXISTS (SELECT 1 FROM entry e, generate_series(0, len(e.ws) - 1) g(k)
                WHERE len(e.ws) > 1 AND p.i - g.k >= 1
                  AND p.ws[p.i - g.k : p.i - g.k + len(e.ws) - 1] = e.ws)
  GROUP BY status_id, sentence_id
)
SELECT sw.status_id, sw.sentence_id, sw.word_count, CAST(coalesce(hit.c, 0) AS BIGINT) AS profanity_count,
  CASE WHEN sw.word_count = 0 THEN NULL ELSE coalesce(hit.c, 0) / sw.word_count END AS profanity
FROM sw LEFT JOIN hit USING (status_id, sentence_id)"""


def source_polarity_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of English posts per longest-sentence label within each posting client (source).

    Compares clients such as web, mobile apps and schedulers; posts without a
    source form their own group. One pass: labels are projections over the
    deduplicated posts, then a small grouped count.
    """
    posts = common.english_posts(spark, base_dir, ["source", "text"])
    labelled = post_ops.longest_sentence_label(posts, common.lexicon(spark, base_dir), keep=["source"])
    counts = labelled.groupBy("source", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("source"))
    return counts.select("source", "label", "n", (F.col("n") / total).alias("share"))


SOURCE_POLARITY_SHARES_SQL = with_ctes(FIRST_ARRIVALS_CTE, f"""
labels AS ({POST_LABELS_SQL}),
c AS (SELECT f.source, l.label, count(*) AS n FROM labels l JOIN first_arrivals f USING (status_id) GROUP BY ALL)""") + """
SELECT source, label, n, n / sum(n) OVER (PARTITION BY source) AS share FROM c"""
