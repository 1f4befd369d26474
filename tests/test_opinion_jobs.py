"""Opinion jobs against SQL on tables with nulls and repeats, and their laws."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, rows_of
from moodlens.plans import opinion_jobs as jobs

PAIRS = [(jobs.negative_reason_mix, jobs.NEGATIVE_REASON_MIX_SQL), (jobs.negative_surges, jobs.NEGATIVE_SURGES_SQL),
         (jobs.repost_spread, jobs.REPOST_SPREAD_SQL), (jobs.word_leaning_from_ratings, jobs.WORD_LEANING_SQL),
         (jobs.term_sentiment_trend, jobs.TERM_SENTIMENT_TREND_SQL)]


@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(rows_of(job(spark, odd_dir)), duck(odd_dir).sql(sql).fetchall())


def test_agreement_counts_every_rated_post(spark, odd_dir):
    rows = jobs.rated_label_agreement(spark, odd_dir).collect()
    posts = duck(odd_dir).sql("SELECT count(DISTINCT tweet_id) FROM rated_posts "
                              "WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL").fetchall()[0][0]
    assert sum(r.n for r in rows) == posts
    for sentiment in {r.sentiment for r in rows}:
        assert abs(sum(r.share for r in rows if r.sentiment == sentiment) - 1) < 1e-12
    assert all(r.agrees == (r.sentiment.lower() == r.label.lower()) for r in rows)
