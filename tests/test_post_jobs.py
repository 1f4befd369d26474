"""Post-level rollups checked against SQL, plus worked examples."""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import assert_same_rows, duck, rows_of
from moodlens.functions.scoring import load_lexicon
from moodlens.functions.terms import listed_word_count, load_term_list
from moodlens.functions.text import words
from moodlens.operators import posts as post_ops
from moodlens.operators.sentences import with_scored_sentences
from moodlens.plans import post_jobs as jobs
from pyspark.sql import functions as F

CASES = [
    (jobs.post_average_sentiment, jobs.POST_AVERAGE_SENTIMENT_SQL),
    (jobs.post_highlights, jobs.POST_HIGHLIGHTS_SQL),
    (jobs.sentence_sentiment_terms, jobs.SENTENCE_SENTIMENT_TERMS_SQL),
    (jobs.post_sentiment_terms, jobs.POST_SENTIMENT_TERMS_SQL),
    (jobs.post_labels, jobs.POST_LABELS_SQL),
    (jobs.account_average_sentiment, jobs.ACCOUNT_AVERAGE_SENTIMENT_SQL),
    (jobs.sentence_profanity, jobs.SENTENCE_PROFANITY_SQL),
    (jobs.source_polarity_shares, jobs.SOURCE_POLARITY_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    expected = duck(base).sql(sql).fetchall()
    assert_same_rows(rows_of(job(spark, base)), expected)


@pytest.fixture(scope="module")
def lex(spark):
    rows = [("good", Decimal("0.75"), "polar"), ("nice", Decimal("0.6"), "polar"),
            ("bad", Decimal("-0.75"), "polar"), ("poor", Decimal("-0.5"), "polar"),
            ("very", None, "amplifier")]
    return load_lexicon(spark.createDataFrame(rows, "term string, weight decimal(6,3), kind string"))


def test_longest_sentence_labels(spark, lex):
    posts = spark.createDataFrame(
        [(1, "Good. The crew was very bad."), (2, "Nice day. Poor day."), (3, "Good. The plane left."),
         (4, None), (5, ""), (6, "...")], "status_id long, text string")
    got = {r.status_id: (r.longest_sentence_id, r.sentiment_class, r.label)
           for r in post_ops.longest_sentence_label(posts, lex).collect()}
    assert got == {1: (2, 0, "Negative"), 2: (1, 3, "Positive"), 3: (2, 2, "Neutral"),
                   4: (None, 0, "Negative"), 5: (None, 0, "Negative"), 6: (None, 0, "Negative")}


def test_down_weighted_average(spark, lex):
    posts = spark.createDataFrame([(3, "Good. The plane left.")], "status_id long, text string")
    row = post_ops.post_average_sentiment(with_scored_sentences(posts, lex)).collect()[0]
    assert round(row.ave_score, 9) == 0.409264747
    assert row.mean_score == 0.375


def test_highlight_escapes_and_marks(spark, lex):
    posts = spark.createDataFrame([(1, "Good <b>&. Bad! Plain")], "status_id long, text string")
    row = post_ops.post_highlights(with_scored_sentences(posts, lex)).collect()[0]
    assert row.markup == ('<mark class="pos">Good &lt;b&gt;&amp;.</mark> '
                          '<mark class="neg">Bad!</mark> Plain')


def test_profanity_phrases_count_once(spark):
    # made-up word list and sentence for the test
    terms = load_term_list(spark.createDataFrame([(" Junk ",), ("junk",), ("scum bag",), ("bag lady",)],
                                                 "term string"))
    df = spark.createDataFrame([("junk scum bag lady bag",)], "s string")
    n = df.select(listed_word_count(words(F.col("s")), terms)).collect()[0][0]
    assert n == 4


def test_empty_class_parameter(spark, lex):
    posts = spark.createDataFrame([(1, None), (2, "")], "status_id long, text string")
    got = {r.status_id: (r.sentiment_class, r.label)
           for r in post_ops.longest_sentence_label(posts, lex, empty_class=2).collect()}
    assert got == {1: (2, "Neutral"), 2: (2, "Neutral")}


def test_kafka_helpers_explain_missing_connector(spark):
    from moodlens.sources import kafka
    try:
        kafka.read_label_topics(spark, "localhost:1", "labels")
    except RuntimeError as exc:
        assert "connector" in str(exc)


def test_grouped_average_matches_post_rollup(spark, small_dir):
    from moodlens.operators.sentences import explode_sentences
    scored = jobs._scored_posts(spark, small_dir)
    rows = explode_sentences(scored, ["status_id"])
    grouped = post_ops.average_sentiment(rows, ["status_id"]).select(
        "status_id", "n_sentences", "word_count", "ave_score", "mean_score", "sd")
    assert_same_rows(rows_of(grouped), rows_of(jobs.post_average_sentiment(spark, small_dir)))


def test_word_lists_need_no_scores(spark, small_dir):
    plan = jobs.sentence_sentiment_terms(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "|[,;:], 0)" not in plan
