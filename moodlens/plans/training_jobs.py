"""The training job and its parts: labelled features, split, models, search, predictions.

All jobs read ``rated_posts`` from ``base_dir``. The label numbering is fitted
on every labelled row before the split (only the numbering is learned there);
the split and the folds come from hashes of the post id, so they do not depend
on partitioning or row order.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel, RandomForestClassificationModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.models import features as fx
from moodlens.models import selection as sel
from moodlens.operators.partitioning import right_size
from moodlens.session import new_output_dir, output_root, path_exists
from moodlens.sources.labelled import load_labelled_posts
from moodlens.sources.statuses import first_arrivals
from moodlens.sources.tables import read_table, table_path


def labelled_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_labelled_posts(read_table(spark, base_dir, "rated_posts"))


def load_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled posts as the training job loads them: (id, text, sentiment)."""
    return labelled_posts(spark, base_dir)


LOAD_LABELLED_POSTS_SQL = """
SELECT DISTINCT tweet_id AS id, text, airline_sentiment AS sentiment FROM rated_posts WHERE text IS NOT NULL"""


def _training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_posts(spark, base_dir).where(F.col("sentiment").isNotNull())


def _featurized(model: PipelineModel, rows: DataFrame, side: str | None = None) -> DataFrame:
    """``rows`` with their features; those on the other ``side`` of the split are left out before any are computed."""
    if side is not None:
        rows = rows.where(fx.holdout_side(F.col("id")) == side)
    return model.transform(rows).withColumnRenamed("features_vec", "features")


def feature_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifier tokens and stop-word-free tokens of every labelled post."""
    pipeline = fx.feature_pipeline()
    rows = labelled_posts(spark, base_dir)
    tokenizer, remover = pipeline.getStages()[0], pipeline.getStages()[1]
    return remover.transform(tokenizer.transform(rows)).select("id", "words", "clean_words")


def hashed_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw counts of each post's clean words in 50 hashed buckets."""
    out = labelled_posts(spark, base_dir)
    for stage in fx.feature_pipeline().getStages()[:4]:
        out = stage.transform(out)
    return out.select("id", fx.feature_array(F.col("features_vec")).alias("features"))


def label_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index of each label value: most frequent first, ties alphabetical."""
    rows = _training_rows(spark, base_dir)
    model = fx.fit_features(rows)
    labels = fx.label_values(model)
    index = spark.createDataFrame([(v, float(i)) for i, v in enumerate(labels)], "sentiment string, label double")
    counts = rows.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(index, "sentiment").select("sentiment", "n", "label")


LABEL_NUMBERING_SQL = f"""
WITH l AS ({LOAD_LABELLED_POSTS_SQL}),
c AS (SELECT sentiment, count(*) AS n FROM l WHERE sentiment IS NOT NULL GROUP BY sentiment)
SELECT sentiment, n, CAST(row_number() OVER (ORDER BY n DESC, sentiment) - 1 AS DOUBLE) AS label FROM c"""


def labelled_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature table of every labelled post; the fitted feature model is saved."""
    rows = _training_rows(spark, base_dir)
    model = fx.fit_features(rows)
    model.write().save(os.path.join(out_dir or new_output_dir(spark, "features"), "feature_model"))
    return _featurized(model, rows).select("id", "text", "sentiment", "words", "clean_words",
                                           fx.feature_array(F.col("features")).alias("features"), "label")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """'train' or 'test' for each labelled id: about 90/10 by a hash with seed 11."""
    return _training_rows(spark, base_dir).select("id", fx.holdout_side(F.col("id")).alias("side"))


HOLDOUT_SPLIT_SQL = f"""
WITH l AS ({LOAD_LABELLED_POSTS_SQL})
SELECT id, CASE WHEN CAST(('0x' || substr(md5('11:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.9
  THEN 'train' ELSE 'test' END AS side
FROM l WHERE sentiment IS NOT NULL"""


def _train_test(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The fitted feature steps, what learners need of the training side (kept in memory), and the test side."""
    rows = _training_rows(spark, base_dir)
    model = fx.fit_features(rows)
    train = _featurized(model, rows, "train").select("id", "label", "features", fx.fold_of(F.col("id")).alias("fold"))
    return model, right_size(train, "id").persist(), _featurized(model, rows, "test")


def training_rows(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The fitted feature steps and the featurized training side of the rated posts."""
    rows = _training_rows(spark, base_dir)
    model = fx.fit_features(rows)
    return model, _featurized(model, rows, "train")


def naive_bayes_model(spark: SparkSession, base_dir: str, smoothing: float = 15.0) -> DataFrame:
    """Priors and likelihoods of multinomial naive Bayes on the training side."""
    _, train, _ = _train_test(spark, base_dir)
    train = train.withColumn("features_arr", fx.feature_array(F.col("features")))
    return sel.naive_bayes_table(train, smoothing, fx.NUM_FEATURES)


def naive_bayes_search(spark: SparkSession, base_dir: str, parallelism: int = 3) -> DataFrame:
    """Cross-validated accuracy of the three naive Bayes settings with deterministic folds."""
    _, train, _ = _train_test(spark, base_dir)
    grid = [c for c in sel.candidate_grid() if c.family == "naive_bayes"]
    grid = [sel.Candidate(i + 1, c.family, c.params) for i, c in enumerate(grid)]
    res = sel.cross_validate(spark, train, grid, parallelism)
    order = Window.orderBy(F.col("mean_accuracy").desc(), F.col("candidate_id").asc())
    return res.select("candidate_id",
                      F.get_json_object("params", "$.smoothing").cast("double").alias("smoothing"),
                      "mean_accuracy", (F.row_number().over(order) == 1).alias("is_best"))


def _fit_family(train: DataFrame, family: str, params: dict):
    return sel.estimator(family, params).fit(train)


def _scored_test(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select(
        "id", "label", fx.feature_array(F.col("probability")).alias("probability"), "prediction")


LOGISTIC_WINNER = {"maxIter": 35, "regParam": 0.005, "elasticNetParam": 0.7}
FOREST_SETTINGS = {"maxDepth": 10, "numTrees": 20}


def logistic_regression_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial elastic-net logistic regression on the training side, scored on the test side."""
    _, train, test = _train_test(spark, base_dir)
    return _scored_test(_fit_family(train, "logistic_regression", LOGISTIC_WINNER), test)


def random_forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest (entropy, 50 bins, depth 10, 20 trees, fixed seed) scored on the test side."""
    _, train, test = _train_test(spark, base_dir)
    return _scored_test(_fit_family(train, "random_forest", FOREST_SETTINGS), test)


def _cv_results(spark: SparkSession, train: DataFrame, parallelism: int, out_dir: str,
                candidates: list | None = None) -> DataFrame:
    res = sel.cross_validate(spark, train, candidates or sel.candidate_grid(), parallelism)
    path = os.path.join(out_dir, "cv_results")
    res.write.parquet(path)
    return spark.read.schema(sel.CV_SCHEMA).parquet(path)


def cross_validation_results(spark: SparkSession, base_dir: str, parallelism: int = 8) -> DataFrame:
    """Mean 5-fold accuracy of each of the 91 candidates on the training side, kept as a table."""
    return stored_or_new_run(spark, base_dir, parallelism)["cv"]


def _winner(cv: DataFrame) -> sel.Candidate:
    row = sel.best_candidate(cv).collect()[0]
    return sel.Candidate(row.candidate_id, row.family, json.loads(row.params))


def _predict(feature_model: PipelineModel, model, test: DataFrame) -> DataFrame:
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_sentiment",
                             labels=fx.label_values(feature_model))
    return to_label.transform(model.transform(test)).select(
        "id", "text", "label", "prediction", "predicted_sentiment")


def _input_fingerprint(spark: SparkSession, base_dir: str) -> str:
    """Identity of a training run: the input file's path, size and modification time, every
    setting of the feature steps and the learners, the search space, the split and the
    folds. A change in any of them gives a new run."""
    path = table_path(base_dir, "rated_posts")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    stamp = max(int(st.getModificationTime()) for st in fs.listStatus(hpath))
    steps = [*fx.feature_pipeline().getStages(), *(sel.estimator(family) for family, _ in sel.GRID_SPEC)]
    settings = [sorted((p.name, str(v)) for p, v in step.extractParamMap().items()) for step in steps]
    key = json.dumps([str(fs.makeQualified(hpath).toString()), int(summary.getLength()), stamp, settings,
                      sel.GRID_SPEC, fx.TRAIN_SHARE, fx.SPLIT_SEED, fx.NUM_FOLDS])
    return hashlib.sha1(key.encode()).hexdigest()[:16]


RUN_MARKER = "_RUN_COMPLETE"


def _runs_dir(spark: SparkSession, base_dir: str) -> str:
    """Folder holding every attempt of the training run for this input."""
    return os.path.join(output_root(spark), "training-runs", _input_fingerprint(spark, base_dir))


def _complete_attempt(spark: SparkSession, runs_dir: str) -> str | None:
    """The first attempt folder under ``runs_dir`` whose outputs are all written, if any."""
    if not path_exists(spark, runs_dir):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(runs_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), RUN_MARKER + "/_SUCCESS")
        if status.isDirectory() and fs.exists(marker):
            return status.getPath().toString()
    return None


def train_and_predict(spark: SparkSession, base_dir: str, parallelism: int = 8,
                      out_dir: str | None = None, candidates: list | None = None) -> dict:
    """Run the whole training job and store its outputs; returns tables, models and numbers.

    Outputs go to ``out_dir`` (by default a new attempt folder under the run
    folder named by the input's fingerprint): the results of the search, the predictions,
    the feature model, the best model and one report row (stages, best parameters,
    accuracies). A marker is written last, so a complete run can be reused.
    """
    out_dir = out_dir or os.path.join(_runs_dir(spark, base_dir), f"attempt-{uuid.uuid4().hex[:12]}")
    feature_model, train, test = _train_test(spark, base_dir)
    cv = _cv_results(spark, train, parallelism, out_dir, candidates)
    win = _winner(cv)
    best = _fit_family(train, win.family, win.params)
    predictions = _predict(feature_model, best, test)
    pred_path = os.path.join(out_dir, "holdout_predictions")
    predictions.write.parquet(pred_path)
    predictions = spark.read.parquet(pred_path)
    feature_model.write().save(os.path.join(out_dir, "feature_model"))
    best.write().save(os.path.join(out_dir, "best_model"))
    n_train, n_test = train.count(), test.count()
    run = {"out_dir": out_dir, "feature_model": feature_model, "best_model": best, "winner": win,
           "cv": cv, "n_train": n_train, "n_test": n_test, "predictions": predictions}
    stages = [type(step).__name__ for step in (*feature_model.stages, best)]
    report = (_summary(spark, run).withColumn("run_at", F.lit(datetime.now(timezone.utc).isoformat()))
              .withColumn("stages", F.lit(json.dumps(stages))))
    report.coalesce(1).write.mode("append").json(os.path.join(out_dir, "reports"))
    spark.createDataFrame([(win.candidate_id, n_train, n_test)],
                          "candidate_id int, n_train bigint, n_test bigint") \
        .coalesce(1).write.json(os.path.join(out_dir, RUN_MARKER))
    return run


def stored_or_new_run(spark: SparkSession, base_dir: str, parallelism: int = 8) -> dict:
    """The complete stored run for this input, or a new run when there is none."""
    out_dir = _complete_attempt(spark, _runs_dir(spark, base_dir))
    if out_dir is None:
        return train_and_predict(spark, base_dir, parallelism)
    cv = spark.read.schema(sel.CV_SCHEMA).parquet(os.path.join(out_dir, "cv_results"))
    meta = spark.read.json(os.path.join(out_dir, RUN_MARKER)).collect()[0]
    return {"out_dir": out_dir, "winner": _winner(cv), "cv": cv, "n_train": meta.n_train,
            "n_test": meta.n_test,
            "predictions": spark.read.parquet(os.path.join(out_dir, "holdout_predictions"))}


def holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-side predictions of the cross-validated winner refitted on all training rows."""
    return stored_or_new_run(spark, base_dir)["predictions"]


def weighted_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall of the hold-out predictions."""
    return sel.weighted_metrics(holdout_predictions(spark, base_dir))


def export_predictions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hold-out predictions (id, text, label, prediction) as a table and read it back."""
    path = os.path.join(out_dir or new_output_dir(spark, "predictions"), "predictions")
    holdout_predictions(spark, base_dir).select("id", "text", "label", "prediction").write.parquet(path)
    return spark.read.parquet(path)


MODEL_CLASSES = {"random_forest": RandomForestClassificationModel,
                 "naive_bayes": NaiveBayesModel,
                 "logistic_regression": LogisticRegressionModel}


def _summary(spark: SparkSession, run: dict) -> DataFrame:
    """One row with the winner, its accuracies and the numbers of rows."""
    win = run["winner"]
    cv_acc = run["cv"].where(F.col("candidate_id") == win.candidate_id).collect()[0].mean_accuracy
    acc = sel.weighted_metrics(run["predictions"]).collect()[0].accuracy
    return spark.createDataFrame(
        [(win.candidate_id, win.family, win.params_json(), float(cv_acc), float(acc or 0.0),
          int(run["n_train"]), int(run["n_test"]))],
        "best_candidate_id int, best_family string, best_params string, cv_accuracy double, "
        "test_accuracy double, n_train bigint, n_test bigint")


def train_sentiment_classifier(spark: SparkSession, base_dir: str, parallelism: int = 8,
                               out_dir: str | None = None) -> DataFrame:
    """Featurize, search 91 candidates by 5-fold accuracy, refit the winner, report test accuracy.

    With no ``out_dir``, a complete stored run for the same input and settings is reused
    (training is deterministic, so it would be identical).
    """
    return _summary(spark, train_and_predict(spark, base_dir, parallelism, out_dir) if out_dir
                    else stored_or_new_run(spark, base_dir, parallelism))


def classify_posts_with_trained_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every English post of the feed with the classifier trained on the rated posts.

    The stored feature steps and model are loaded and applied; nothing is fitted on the feed.
    Each delivery is classified where it is read, so only ids, times and predictions are
    shuffled to find a post's first arrival, not its text.
    """
    out_dir = stored_or_new_run(spark, base_dir)["out_dir"]
    return apply_stored_model(spark, read_table(spark, base_dir, "statuses"), out_dir)


def apply_stored_model(spark: SparkSession, statuses: DataFrame, run_dir: str, lang: str = "en") -> DataFrame:
    """(status_id, prediction, predicted_sentiment) of each post in ``lang`` with a text, by the model in ``run_dir``."""
    features = PipelineModel.load(os.path.join(run_dir, "feature_model"))
    winner = _winner(spark.read.schema(sel.CV_SCHEMA).parquet(os.path.join(run_dir, "cv_results")))
    model = MODEL_CLASSES[winner.family].load(os.path.join(run_dir, "best_model"))
    # The last feature step numbers the labels of rated posts.
    steps = PipelineModel(features.stages[:-1])
    wanted = F.coalesce(F.col("lang") == lang, F.lit(False)) & F.col("text").isNotNull()
    texts = statuses.select("status_id", "received_at", wanted.alias("wanted"), F.when(wanted, F.col("text")).otherwise("").alias("text"))
    predicted = model.transform(steps.transform(texts).withColumnRenamed("features_vec", "features"))
    first = first_arrivals(predicted, ["wanted", "prediction"]).where("wanted").drop("wanted")
    return IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=fx.label_values(features)).transform(first)
