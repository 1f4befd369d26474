"""SQL statements of the sentence jobs, for checking them on a second engine.

They state the same rules in plain set-based SQL (DuckDB dialect) over tables
registered under their own names: one row per token, window frames for the
shifter context, and a decimal sum per sentence. They are written independently
of the Spark code path, which works on arrays instead.
"""

from __future__ import annotations

SENTENCE_REGEX = r"[^.!? \t\r\n](?:[^.!?]*[^.!? \t\r\n])?(?:[ \t\r\n]*[.!?]+)?"
TOKEN_REGEX = r"[\p{L}\p{N}'']+|[,;:]"
WORD_REGEX = r"[\p{L}\p{N}'']+"

FIRST_ARRIVALS_CTE = """
first_arrivals AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS _rn
    FROM statuses) WHERE _rn = 1
)"""


def sentence_ctes(source: str) -> str:
    """CTEs ``sent`` (status_id, sentence_id, sentence, length) from CTE ``source``(status_id, text)."""
    return f"""
sent AS (
  SELECT status_id, unnest(arr) AS sentence, CAST(generate_subscripts(arr, 1) AS INTEGER) AS sentence_id
  FROM (SELECT status_id, regexp_extract_all(text, '{SENTENCE_REGEX}') AS arr FROM {source})
)"""


def scoring_ctes(source: str) -> str:
    """CTEs ending in ``scored`` (status_id, sentence_id, sentence, word_count, score, polarity)."""
    return sentence_ctes(source) + "," + score_ctes()


def score_ctes() -> str:
    """CTEs scoring the rows of an existing CTE ``sent`` (status_id, sentence_id, sentence)."""
    return f"""
tok AS (
  SELECT status_id, sentence_id, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
  FROM (SELECT status_id, sentence_id, regexp_extract_all(lower(sentence), '{TOKEN_REGEX}') AS t FROM sent)
),
tok_kind AS (
  SELECT tok.*, tok IN (',', ';', ':') AS is_mark, l.kind, l.weight,
         sum(CASE WHEN tok IN (',', ';', ':') THEN 1 ELSE 0 END)
           OVER (PARTITION BY status_id, sentence_id ORDER BY pos) AS clause
  FROM tok LEFT JOIN lexicon l ON l.term = tok.tok
),
word AS (
  SELECT *,
    CAST(coalesce(kind = 'negator', false) AS INTEGER) AS is_n,
    CAST(coalesce(kind = 'amplifier', false) AS INTEGER) AS is_a,
    CAST(coalesce(kind = 'deamplifier', false) AS INTEGER) AS is_d,
    CAST(coalesce(kind = 'adversative', false) AS INTEGER) AS is_v
  FROM tok_kind WHERE NOT is_mark
),
ctx AS (
  SELECT status_id, sentence_id, kind, weight,
    coalesce(sum(is_n) OVER ar, 0) AS n,
    coalesce(sum(is_a) OVER ar, 0) AS a,
    coalesce(sum(is_d) OVER ar, 0) AS d,
    coalesce(sum(is_v) OVER bf, 0) AS b,
    coalesce(sum(is_v) OVER af, 0) AS f
  FROM word
  WINDOW ar AS (PARTITION BY status_id, sentence_id, clause ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 2 FOLLOWING),
         bf AS (PARTITION BY status_id, sentence_id, clause ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         af AS (PARTITION BY status_id, sentence_id, clause ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING)
),
contrib AS (
  SELECT status_id, sentence_id, count(*) AS wc,
    sum(CASE WHEN kind = 'polar' THEN
      coalesce(weight, 0) * (1 - 2 * (n % 2))
      * (1 + 0.8 * a * (1 - n % 2) - least(1, 0.8 * (d + a * (n % 2))))
      * (1 + 0.25 * (b - f)) END) AS total
  FROM ctx GROUP BY status_id, sentence_id
),
scored AS (
  SELECT s.status_id, s.sentence_id, s.sentence, CAST(length(s.sentence) AS INTEGER) AS length,
    CAST(coalesce(c.wc, 0) AS BIGINT) AS word_count,
    CASE WHEN coalesce(c.wc, 0) = 0 OR c.total IS NULL THEN 0.0
         ELSE round(CAST(c.total AS DOUBLE) / sqrt(c.wc), 9) END AS score,
    CASE WHEN coalesce(c.wc, 0) = 0 OR c.total IS NULL THEN 'Negative'
         WHEN round(CAST(c.total AS DOUBLE) / sqrt(c.wc), 9) < 0.2 THEN 'Negative'
         WHEN round(CAST(c.total AS DOUBLE) / sqrt(c.wc), 9) > 0.2 THEN 'Positive'
         ELSE 'Neutral' END AS polarity
  FROM sent s LEFT JOIN contrib c USING (status_id, sentence_id)
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CLEANED_POSTS_CTE = """
src AS (SELECT status_id, split_part(text, 'http', 1) AS text FROM first_arrivals)"""

ENGLISH_CLEANED_CTE = """
src AS (SELECT status_id, split_part(text, 'http', 1) AS text FROM first_arrivals WHERE lang = 'en')"""

ANALYSIS_CTE = """
analysis_posts AS (
  SELECT status_id, created_at, split_part(text, 'http', 1) AS text,
         row_number() OVER (ORDER BY created_at DESC, status_id DESC) AS element_id
  FROM first_arrivals WHERE lang = 'en' AND NOT coalesce(is_repost, false)
),
src AS (SELECT status_id, text FROM analysis_posts)"""

# Scored sentences of all first arrivals, text cut at the first 'http'.
SCORED_ALL = with_ctes(FIRST_ARRIVALS_CTE, CLEANED_POSTS_CTE, scoring_ctes("src"))
# Scored sentences of the analysis posts (English originals), with element_id.
SCORED_ANALYSIS = with_ctes(FIRST_ARRIVALS_CTE, ANALYSIS_CTE, scoring_ctes("src")) + """,
series AS (
  SELECT p.element_id, s.* FROM scored s JOIN analysis_posts p USING (status_id)
)"""
