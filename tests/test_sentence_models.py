"""Sentence models in batch and stream, the stored classifier on the feed, and protected dots."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from moodlens.functions.text import sentences, sentences_with_abbreviations
from moodlens.models import features as fx
from moodlens.models import selection as sel
from moodlens.models.sentence_models import batch_model
from moodlens.operators import keywords as kw
from moodlens.operators import stats
from moodlens.operators.posts import label_by_longest_sentence
from moodlens.plans import analysis_jobs, common, post_jobs, stream_jobs, training_jobs
from moodlens.session import ship_package
from moodlens.streaming import posts as post_streams


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (post_jobs.sentence_split_changes, post_jobs.SENTENCE_SPLIT_CHANGES_SQL),
    (analysis_jobs.term_score_distributions, analysis_jobs.TERM_SCORE_DISTRIBUTIONS_SQL)], ids=["split_changes", "distributions"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, base)), duck(base).sql(sql).fetchall(), 1e-7)


def test_any_model_labels_batch_and_stream_alike(spark, odd_dir, tmp_path):
    ship_package(spark)
    # A stand-in model: labels a sentence by whether its length is even.
    model = batch_model(lambda: lambda texts: texts.map(lambda t: "Even" if len(t or "") % 2 == 0 else "Odd"))
    batch = label_by_longest_sentence(common.english_posts(spark, odd_dir, ["text"]), model)
    for _ in range(2):  # the second run finds nothing new
        _, path = post_streams.label_all_posts(spark, odd_dir, model, str(tmp_path / "out"))
    streamed = spark.read.schema("status_id bigint, label string").parquet(path)
    assert_same_rows(rows_of(streamed), rows_of(batch))
    assert {r.label for r in batch.collect()} == {"Even", "Odd", "Negative"}


def test_trained_sentence_model_follows_the_naive_bayes_rule(spark, small_dir):
    table = training_jobs.naive_bayes_model(spark, small_dir).toPandas()
    prior = np.log(table.groupby("label")["prior"].first().to_numpy())
    chances = np.log(table.pivot(index="label", columns="bucket", values="likelihood").to_numpy())
    model = stream_jobs.trained_sentence_model(spark, small_dir)
    texts = spark.read.parquet(os.path.join(small_dir, "rated_posts.parquet")).where("text is not null").select("text").distinct()
    rows = texts.select("text", model(F.col("text")).alias("label"))
    for stage in fx.feature_pipeline().getStages()[:4]:
        rows = stage.transform(rows)
    labels = [label.capitalize() for label in fx.label_values(stream_jobs.training_rows(spark, small_dir)[0])]
    got = rows.select("label", fx.feature_array(F.col("features_vec")).alias("counts")).collect()
    assert all(r.label == labels[int(np.argmax(prior + chances @ np.array(r.counts)))] for r in got) and len(got) > 100


def test_stored_model_labels_the_feed_like_the_test_side(spark, small_dir, tmp_path):
    grid = [c for c in sel.candidate_grid() if c.candidate_id in (41, 80)]
    run = training_jobs.train_and_predict(spark, small_dir, 2, str(tmp_path / "run"), grid)
    assert spark.read.json(os.path.join(run["out_dir"], "reports")).count() == 1
    held = run["predictions"].select("text", "prediction", "predicted_sentiment").distinct().collect()
    # Made up for the test: the rated texts arrive as posts, one of them twice, others in another language or empty.
    posts = [(i, datetime(2026, 3, 1, i % 24), "en", r.text) for i, r in enumerate(held)]
    posts += [(0, datetime(2026, 3, 9), "en", "later text"), (-1, datetime(2026, 3, 1), "fr", "x"),
              (-2, datetime(2026, 3, 1), "en", None), (-3, datetime(2026, 3, 1), None, "x"), (-4, datetime(2026, 3, 1), "en", "")]
    statuses = spark.createDataFrame(posts, "status_id long, received_at timestamp, lang string, text string")
    got = {r.status_id: (r.prediction, r.predicted_sentiment)
           for r in training_jobs.apply_stored_model(spark, statuses, run["out_dir"]).collect()}
    assert got.pop(-4) is not None
    assert got == {i: (r.prediction, r.predicted_sentiment) for i, r in enumerate(held)}


def test_one_count_gives_the_accuracies_of_separate_fits(spark, small_dir):
    _, train, _ = training_jobs._train_test(spark, small_dir)
    got = sel.naive_bayes_fold_accuracies(train, [15.0, 25.0])
    for smoothing, accuracy in got.items():
        fits = []
        for fold in range(fx.NUM_FOLDS):
            model = sel.estimator("naive_bayes", {"smoothing": smoothing}).fit(train.where(F.col("fold") != fold))
            fits.append(sel.accuracy_evaluator().evaluate(model.transform(train.where(F.col("fold") == fold))))
        assert accuracy == pytest.approx(np.mean(fits), abs=1e-12)


def test_protected_dots(spark):
    cases = {"Dr. Lee paid 3.50.": 1, "I paid 3.50. Then MR. X left vs. us!": 2, "1.2.3 is fine": 1, "Addr. is no title. OK": 3,
             "St.Gallen": 1, "dr.": 1, "...": 0, "a . b": 2, "the end of 5. A new one": 2}
    df = spark.createDataFrame(list(cases), "string").select(
        "value", sentences_with_abbreviations(F.col("value")).alias("new"), sentences(F.col("value")).alias("old"),
        sentences_with_abbreviations(F.col("value"), ()).alias("decimals"))
    rows = {r.value: r for r in df.collect()}
    assert {text: len(r.new) for text, r in rows.items()} == cases
    assert rows["a . b"].new == rows["a . b"].old == ["a .", "b"]
    assert rows["Dr. Lee paid 3.50."].new == ["Dr. Lee paid 3.50."] and len(rows["Dr. Lee paid 3.50."].old) == 3
    assert rows["Dr. Lee paid 3.50."].decimals == ["Dr.", "Lee paid 3.50."]


def test_term_index_equals_a_search_for_every_term(spark):
    words = ["air", "sky", "late", "bag", "été", "q1", "fee", "gate"]
    lists = sorted({tuple(sorted({words[i % 8], words[(i * 3) % 8], words[(i // 4) % 8]})) for i in range(40)} | {("air",)})
    texts = [" ".join(words[(i * k) % 8] for k in range(1, 2 + i % 5)).upper() for i in range(30)] + ["", "none"]
    rows = spark.createDataFrame(texts, "string").select("value", F.array_sort(kw.matching_lists(F.col("value"), lists)).alias("at")).collect()
    for r in rows:
        own = set(r.value.lower().split())
        assert r["at"] == [i for i, needed in enumerate(lists) if own.issuperset(needed)]


def test_grouped_curves_equal_each_groups_own(spark):
    values = {"a": [0.1, 0.5, 0.5, -0.3, 0.9], "b": [0.2, 0.2], "c": [0.7], "d": [0.0, 0.4, -1.0]}
    df = spark.createDataFrame([(g, v) for g, own in values.items() for v in own], "g string, score double")
    counts = stats.value_counts(df, "score", ["g"])
    for curve in (stats.score_density_from_counts, stats.average_density_from_counts, stats.binned_density_from_counts):
        grouped = rows_of(curve(spark, counts, by=["g"]))
        alone = [(g, *r) for g in values for r in rows_of(curve(spark, counts.where(F.col("g") == g).drop("g")))]
        assert_same_rows(grouped, alone)
        assert {r[0] for r in grouped} == {"a", "b", "d"}
    summaries = [(g, *rows_of(stats.summary_from_counts(spark, counts.where(F.col("g") == g).drop("g")))[0]) for g in values]
    assert_same_rows(rows_of(stats.summary_from_counts(spark, counts, by=["g"])), summaries)
