"""Analysis tables checked against SQL, plus statistic worked examples and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from moodlens.operators import stats
from moodlens.operators.ranking import global_row_number
from moodlens.plans import analysis_jobs as jobs

CASES = [
    (jobs.sentiment_series, jobs.SENTIMENT_SERIES_SQL),
    (jobs.score_summary, jobs.SCORE_SUMMARY_SQL),
    (jobs.score_density, jobs.SCORE_DENSITY_SQL),
    (jobs.average_score_density, jobs.AVERAGE_SCORE_DENSITY_SQL),
    (jobs.density_regions, jobs.DENSITY_REGIONS_SQL),
    (jobs.polarity_counts, jobs.POLARITY_COUNTS_SQL),
    (jobs.polarity_shares, jobs.POLARITY_SHARES_SQL),
    (jobs.polarity_position_box, jobs.POLARITY_POSITION_BOX_SQL),
    (jobs.analyze_term_posts, jobs.ANALYZE_TERM_POSTS_SQL),
    (jobs.daily_post_sentiment, jobs.DAILY_POST_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    expected = duck(base).sql(sql).fetchall()
    assert_same_rows(rows_of(job(spark, base)), expected, rel=1e-7)


SCORES = [-1.5, -1.0, -0.25, 0.0, 0.0, 0.1, 0.2, 0.5, 1.0, 1.25]


def test_summary_worked_example(spark):
    vc = stats.value_counts(spark.createDataFrame([(x,) for x in SCORES], "score double"), "score")
    row = stats.summary_from_counts(spark, vc).collect()[0]
    assert (row.min, row.q1, row.median, row.q3, row.max) == (-1.5, -0.1875, 0.05, 0.425, 1.25)
    assert abs(row.mean - 0.03) < 1e-12


def test_density_worked_example(spark):
    kept = [x for x in SCORES if -1 <= x <= 1]
    vc = stats.value_counts(spark.createDataFrame([(x,) for x in kept], "score double"), "score")
    bw = stats.density_inputs(spark, vc).first()
    assert abs(bw.h - 0.149552) < 1e-6
    curve = sorted(stats.score_density_from_counts(spark, vc).collect(), key=lambda r: r.grid_id)
    assert len(curve) == 512 and abs(curve[0].x + 1.448657) < 1e-6
    peak = max(curve, key=lambda r: r.y)
    assert peak.grid_id == 265 and abs(peak.y - 1.196047) < 1e-6
    step = curve[1].x - curve[0].x
    assert abs(sum(r.y for r in curve) * step - 0.99966) < 1e-4
    binned = {r.grid_id: r.y for r in stats.binned_density_from_counts(spark, vc).collect()}
    assert max(abs(binned[r.grid_id] - r.y) for r in curve) <= 0.01 * peak.y


def test_box_worked_example(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5, 100]], "g string, v double")
    row = stats.box_stats(spark, stats.value_counts(df, "v", ["g"]), "v", ["g"]).collect()[0]
    assert (row.q1, row.median, row.q3, row.low, row.high, row.outliers) == (2.25, 3.5, 4.75, 1.0, 5.0, 1)


def test_exact_quantiles_match_percentile(spark):
    df = spark.range(0, 3000).select((F.col("id") % 7).alias("g"), ((F.col("id") * 37) % 101).alias("v"))
    vc = stats.value_counts(df, "v", ["g"])
    got = {r.g: (r.q1, r.q3) for r in stats.exact_quantiles(spark, vc, "v", {"q1": 0.25, "q3": 0.75}, ["g"]).collect()}
    want = {r.g: tuple(r.p) for r in df.groupBy("g").agg(F.percentile("v", [0.25, 0.75]).alias("p")).collect()}
    assert got == want


def test_global_row_number_is_dense(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("status_id"), ((F.col("id") * 7919) % 500).alias("created_at"))
    from moodlens.operators.keywords import recency_order
    got = [r.status_id for r in global_row_number(spark, df, recency_order(), "n", partitions=5).orderBy("n").collect()]
    want = [r.status_id for r in df.orderBy(*recency_order()).collect()]
    assert got == want


def test_approx_quantiles_rank_error(spark, small_dir):
    sents = jobs.analysis_sentences(spark, small_dir)
    scores = sorted(r.score for r in sents.select("score").collect())
    n = len(scores)
    row = jobs.approx_score_quantiles(spark, small_dir).collect()[0]
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        positions = [i + 1 for i, s in enumerate(scores) if s == q]
        assert positions and min(abs(i - p * n) for i in positions) <= 0.001 * n + 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_binned_density_within_one_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {r.grid_id: (r.x, r.y) for r in jobs.score_density(spark, base).collect()}
    binned = {r.grid_id: (r.x, r.y) for r in jobs.binned_score_density(spark, base).collect()}
    assert set(exact) == set(binned) == set(range(512))
    peak = max(y for _, y in exact.values())
    for g, (x, y) in exact.items():
        assert binned[g][0] == x
        assert abs(binned[g][1] - y) <= 0.01 * peak


@pytest.mark.parametrize("term", ["aerovane", "nobodywritesthis"])
def test_term_analysis_marks_every_sentence(spark, odd_dir, tmp_path, term):
    sentences = jobs.analyze_term_posts(spark, odd_dir, term, out_dir=str(tmp_path / "out"))
    marked = spark.read.parquet(str(tmp_path / "out" / "highlights"))
    ids = ["status_id", "sentence_id"]
    assert sorted(rows_of(marked.select(*ids))) == sorted(rows_of(sentences.select(*ids)))
