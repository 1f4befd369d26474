"""Training pieces: loading, tokens, hashing, split, naive Bayes closed form, models, metrics."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayes
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from moodlens.models import features as fx
from moodlens.models import selection as sel
from moodlens.plans import training_jobs as jobs

CASES = [
    (jobs.load_labelled, jobs.LOAD_LABELLED_POSTS_SQL),
    (jobs.label_numbering, jobs.LABEL_NUMBERING_SQL),
    (jobs.holdout_split, jobs.HOLDOUT_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, base)), duck(base).sql(sql).fetchall())


def test_tokens_and_stop_words(spark):
    # made-up post text for the test
    df = spark.createDataFrame([(1, "@SkyAir I can't wait, you're GREAT! #fail2019 http://t.co/Ab1"),
                                (2, "don't we've 2hours 24h a1 it's 'quoted' café naïve foo_bar"),
                                (3, "the and but"), (4, "")], "id long, text string")
    stages = fx.feature_pipeline().getStages()
    out = {r.id: (r.words, r.clean_words) for r in stages[1].transform(stages[0].transform(df)).collect()}
    assert out[1] == (["skyair", "can", "wait", "you", "'re", "great", "fail2019", "http", "ab1"],
                      ["skyair", "wait", "'re", "great", "fail2019", "http", "ab1"])
    assert out[2][0] == ["don", "'ve", "hours", "'quoted", "caf", "foo_bar"]
    assert out[3] == (["the", "and", "but"], []) and out[4] == ([], [])


def test_features_are_computed_once_and_only_for_the_rows_in_use(spark, small_dir):
    assert fx.bucket_sql().count("hash(") == 1
    _, train, test = jobs._train_test(spark, small_dir)
    assert train.columns == ["id", "label", "features", "fold"]
    plan = test._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("md5(") > plan.rindex("clean_words")  # the split lies below the features


def test_hash_buckets(spark):
    df = spark.createDataFrame([(1, ["bad", "late", "great", "flight"])], "id long, clean_words array<string>")
    row = spark.createDataFrame([("x",)], "t string")
    buckets = df.select(F.transform("clean_words", lambda w: F.pmod(F.hash(w), F.lit(50))).alias("b")).collect()
    assert buckets[0].b == [36, 29, 10, 10]
    assert row is not None


def test_hashed_counts_sum_to_clean_words(spark, small_dir):
    feats = jobs.hashed_features(spark, small_dir).join(jobs.feature_tokens(spark, small_dir), "id")
    for r in feats.collect():
        assert sum(r.features) == len(r.clean_words) and len(r.features) == 50


def test_naive_bayes_closed_form_matches_spark(spark, small_dir):
    table = {(r.label, r.bucket): (r.prior, r.likelihood) for r in jobs.naive_bayes_model(spark, small_dir).collect()}
    _, train, _ = jobs._train_test(spark, small_dir)
    model = NaiveBayes(smoothing=15.0, modelType="multinomial").fit(train)
    pi, theta = model.pi.toArray(), model.theta.toArray()
    for (label, bucket), (prior, like) in table.items():
        assert math.isclose(math.log(prior), pi[int(label)], rel_tol=1e-9)
        assert math.isclose(math.log(like), theta[int(label)][bucket], rel_tol=1e-9)
    labels = {k[0] for k in table}
    assert abs(sum(table[(l, 0)][0] for l in labels) - 1) < 1e-12
    for l in labels:
        assert abs(sum(table[(l, b)][1] for b in range(50)) - 1) < 1e-12


def test_closed_form_worked_example(spark):
    df = spark.createDataFrame([(0.0, [2.0, 0.0]), (0.0, [1.0, 1.0]), (1.0, [0.0, 3.0])],
                               "label double, features_arr array<double>")
    got = {(r.label, r.bucket): (r.prior, r.likelihood) for r in sel.naive_bayes_table(df, 15, 2).collect()}
    assert math.isclose(got[(0.0, 0)][0], 17 / 33) and math.isclose(got[(1.0, 0)][0], 16 / 33)
    assert math.isclose(got[(0.0, 0)][1], 18 / 34) and math.isclose(got[(0.0, 1)][1], 16 / 34)
    assert math.isclose(got[(1.0, 0)][1], 15 / 33) and math.isclose(got[(1.0, 1)][1], 18 / 33)


def test_weighted_metrics_worked_example(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)],
                               "label double, prediction double")
    r = sel.weighted_metrics(df).collect()[0]
    assert math.isclose(r.accuracy, 0.5) and round(r.weighted_f1, 6) == 0.452381
    assert round(r.weighted_precision, 6) == 0.416667 and math.isclose(r.weighted_recall, 0.5)


def test_grid_order_and_size():
    grid = sel.candidate_grid()
    assert len(grid) == 91
    assert [c.family for c in grid[:40]] == ["random_forest"] * 40
    assert [c.family for c in grid[40:43]] == ["naive_bayes"] * 3
    assert grid[0].params == {"maxDepth": 1, "numTrees": 5} and grid[42].params == {"smoothing": 25.0}


def test_best_candidate_tie_goes_to_smallest_id(spark):
    df = spark.createDataFrame([(1, "a", "{}", 0.5), (2, "b", "{}", 0.7), (3, "c", "{}", 0.7)], sel.CV_SCHEMA)
    assert sel.best_candidate(df).collect()[0].candidate_id == 2


def test_logistic_model_laws_and_reload(spark, small_dir, tmp_path):
    _, train, test = jobs._train_test(spark, small_dir)
    model = sel.estimator("logistic_regression", jobs.LOGISTIC_WINNER).fit(train)
    rows = jobs._scored_test(model, test).collect()
    for r in rows:
        assert abs(sum(r.probability) - 1) < 1e-9 and all(0 <= p <= 1 for p in r.probability)
        assert r.prediction == max(range(len(r.probability)), key=lambda i: r.probability[i])
    path = str(tmp_path / "lr")
    model.write().overwrite().save(path)
    again = jobs._scored_test(LogisticRegressionModel.load(path), test).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_forest_is_reproducible(spark, small_dir):
    _, train, test = jobs._train_test(spark, small_dir)
    a = jobs._scored_test(sel.estimator("random_forest", jobs.FOREST_SETTINGS).fit(train), test).collect()
    b = jobs._scored_test(sel.estimator("random_forest", jobs.FOREST_SETTINGS).fit(train), test).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_search_shares_fits_and_scores_as_separate_ones(spark, small_dir, monkeypatch):
    _, train, _ = jobs._train_test(spark, small_dir)
    train = train.where("fold < 2").persist()
    grid = [c for c in sel.candidate_grid() if c.candidate_id in (1, 9, 37, 44, 68, 91)]
    fit, fitted = sel.estimator, []
    monkeypatch.setattr(sel, "estimator", lambda *settings: fitted.append(settings) or fit(*settings))
    got = {r.candidate_id: r.mean_accuracy for r in sel.cross_validate(spark, train, grid).collect()}
    assert len(fitted) == 2, "one forest per fold serves all depths, and no logistic model is fitted alone"
    for c in grid:
        own = [sel.accuracy_evaluator().evaluate(fit(c.family, c.params).fit(train.where(f"fold != {f}")).transform(train.where(f"fold = {f}")))
               for f in (0, 1)]
        assert math.isclose(got[c.candidate_id], sum(own) / 2, abs_tol=1e-12), c


def test_small_search_end_to_end(spark, small_dir, tmp_path):
    grid = [c for c in sel.candidate_grid() if c.candidate_id in (1, 41, 91)]
    run = jobs.train_and_predict(spark, small_dir, 3, str(tmp_path / "run"), grid)
    assert run["cv"].count() == 3
    preds = run["predictions"]
    test_ids = {r.id for r in jobs.holdout_split(spark, small_dir).where("side = 'test'").collect()}
    assert {r.id for r in preds.collect()} == test_ids
    feature_model = PipelineModel.load(os.path.join(run["out_dir"], "feature_model"))
    assert fx.label_values(feature_model) == fx.label_values(run["feature_model"])


def test_stored_run_reloads_and_predicts_the_same(spark, small_dir, tmp_path):
    from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel, RandomForestClassificationModel
    grid = [c for c in sel.candidate_grid() if c.candidate_id in (1, 42, 80)]
    run = jobs.train_and_predict(spark, small_dir, 3, str(tmp_path / "run2"), grid)
    loader = {"random_forest": RandomForestClassificationModel, "naive_bayes": NaiveBayesModel,
              "logistic_regression": LogisticRegressionModel}[run["winner"].family]
    feature_model = PipelineModel.load(os.path.join(run["out_dir"], "feature_model"))
    best = loader.load(os.path.join(run["out_dir"], "best_model"))
    _, _, test = jobs._train_test(spark, small_dir)
    again = jobs._predict(feature_model, best, test)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, run["predictions"].collect()))
