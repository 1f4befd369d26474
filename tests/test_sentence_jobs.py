"""Sentence splitting and scoring, checked against set-based SQL on DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, rows_of
from moodlens.plans import sentence_jobs as jobs

CASES = [
    (jobs.status_sentences, jobs.STATUS_SENTENCES_SQL),
    (jobs.sentence_scores, jobs.SENTENCE_SCORES_SQL),
    (jobs.sentence_polarity_symmetric, jobs.SENTENCE_POLARITY_SYMMETRIC_SQL),
    (jobs.sentence_classes, jobs.SENTENCE_CLASSES_SQL),
    (jobs.negative_sentences, jobs.NEGATIVE_SENTENCES_SQL),
    (jobs.english_polarity_shares, jobs.ENGLISH_POLARITY_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    expected = duck(base).sql(sql).fetchall()
    assert_same_rows(rows_of(job(spark, base)), expected)


def test_shares_sum_to_one(spark, small_dir):
    rows = jobs.english_polarity_shares(spark, small_dir).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12


def times_scored(df) -> int:
    """How often a plan takes a text's scoring tokens."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("|[,;:], 0)")


def test_polarity_scores_each_sentence_once(spark, small_dir):
    assert times_scored(jobs.sentence_polarity_symmetric(spark, small_dir)) == 1


def test_classes_score_each_sentence_once(spark, small_dir):
    assert times_scored(jobs.sentence_classes(spark, small_dir)) == 1
