"""Classifier families, the candidate grid, cross-validation and evaluation.

The grid has three families in a fixed order: random forest (entropy splits,
50 bins), multinomial naive Bayes, and multinomial elastic-net logistic
regression. Within a family, candidates enumerate the axes in the order listed,
the first axis varying slowest. Ties in mean accuracy go to the smallest
candidate id, so the family order decides between families.
"""

from __future__ import annotations

import itertools
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.models.fold_fits import FoldBlocks, forest_fold_accuracies, logistic_fold_accuracies

FOREST_SEED = 42

# The search space: family -> ordered axes and their values.
GRID_SPEC = [
    ("random_forest", [("maxDepth", list(range(1, 11))), ("numTrees", [5, 10, 15, 20])]),
    ("naive_bayes", [("smoothing", [15.0, 20.0, 25.0])]),
    ("logistic_regression", [("maxIter", [20, 25, 30, 35]),
                             ("regParam", [0.0005, 0.001, 0.005, 0.01]),
                             ("elasticNetParam", [0.7, 0.8, 0.9])]),
]


@dataclass(frozen=True)
class Candidate:
    candidate_id: int
    family: str
    params: dict = field(hash=False)

    def params_json(self) -> str:
        return json.dumps(self.params, sort_keys=True)


def candidate_grid(spec=GRID_SPEC) -> list[Candidate]:
    """All candidates, numbered from 1 in family order (91 for the default spec)."""
    out = []
    for family, axes in spec:
        names = [a for a, _ in axes]
        for values in itertools.product(*[v for _, v in axes]):
            out.append(Candidate(len(out) + 1, family, dict(zip(names, values))))
    return out


def estimator(family: str, params: dict | None = None):
    """A Spark ML classifier of ``family`` on ``features``/``label`` with fixed settings."""
    params = params or {}
    if family == "random_forest":
        est = RandomForestClassifier(featuresCol="features", labelCol="label", impurity="entropy",
                                     maxBins=50, seed=FOREST_SEED)
    elif family == "naive_bayes":
        est = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial")
    elif family == "logistic_regression":
        est = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial")
    else:
        raise ValueError(f"unknown family {family!r}")
    return est.copy({est.getParam(k): v for k, v in params.items()})


def accuracy_evaluator() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                             metricName="accuracy")


CV_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("mean_accuracy", T.DoubleType()),
])


def naive_bayes_fold_accuracies(train: DataFrame, smoothings: list[float], fold_col: str = "fold") -> dict[float, float]:
    """Mean fold accuracy of multinomial naive Bayes for each smoothing, from two passes over ``train``.

    The model is made of sums, so one grouped count per fold and label gives every fold's
    model: all counts less those of the fold itself. The second pass predicts each row with
    the models that haven't seen it. Of labels with equal chances the smallest wins.
    """
    features = vector_to_array("features")
    width = train.select(F.size(features)).first()[0]
    rows = train.groupBy(fold_col, "label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(features[j]) for j in range(width)]).alias("t")).collect()
    folds, labels = sorted({r[fold_col] for r in rows}), sorted({r.label for r in rows})
    docs, words = np.zeros((len(folds), len(labels))), np.zeros((len(folds), len(labels), width))
    for r in rows:
        at = folds.index(r[fold_col]), labels.index(r.label)
        docs[at], words[at] = r.n, r.t
    models = []
    for i, fold in enumerate(folds):
        n, t = docs.sum(0) - docs[i], words.sum(0) - words[i]
        seen = np.flatnonzero(n)
        settings = []
        for s in smoothings:
            prior = np.log((n[seen] + s) / (n.sum() + len(seen) * s))
            chance = np.log((t[seen] + s) / (t[seen].sum(1, keepdims=True) + width * s))
            settings.append([(float(labels[c]), float(p), row.tolist()) for c, p, row in zip(seen, prior, chance)])
        models.append((fold, settings))
    table = train.sparkSession.createDataFrame(
        models, T.StructType([train.schema[fold_col], T.StructField("models", T._parse_datatype_string(
            "array<array<struct<label:double,prior:double,chances:array<double>>>>"))]))

    def predicted(model):
        return F.array_max(F.transform(model, lambda m: F.struct(
            F.aggregate(F.zip_with("counts", m["chances"], lambda x, y: x * y), m["prior"], lambda a, x: a + x).alias("log"),
            (-m["label"]).alias("label"))))["label"]

    # One row per fold, so this side of the join is always small.
    judged = train.select(fold_col, "label", features.alias("counts")).join(F.broadcast(table), fold_col).select(
        fold_col, F.transform("models", lambda m: (predicted(m) == -F.col("label")).cast("double")).alias("right"))
    means = judged.groupBy(fold_col).agg(*[F.avg(F.col("right")[i]).alias(f"m{i}") for i in range(len(smoothings))]).collect()
    return {s: float(np.mean([r[f"m{i}"] for r in sorted(means, key=lambda r: r[fold_col])])) for i, s in enumerate(smoothings)}


def cross_validate(spark: SparkSession, train: DataFrame, candidates: list[Candidate],
                   parallelism: int = 8, fold_col: str = "fold") -> DataFrame:
    """Mean fold accuracy per candidate, from deterministic folds in ``fold_col``.

    Candidates share work where that gives the models of separate fits: naive Bayes ones share
    one count of the data, logistic ones with an L1 penalty each pass over it, and forests that
    differ only in depth are one forest, grown to the largest depth. Every other candidate is
    fitted once per fold. Up to ``parallelism`` fits run at a time, each a distributed Spark
    job with its own copy of the thread's job properties: fits that shared one would clear
    each other's. Returns (candidate_id, family, params, mean_accuracy).
    """
    folds = sorted(r[0] for r in train.select(fold_col).distinct().collect())
    smoothings = sorted({float(c.params.get("smoothing", 1.0)) for c in candidates if c.family == "naive_bayes"})
    bayes = naive_bayes_fold_accuracies(train, smoothings, fold_col) if smoothings else {}
    means = {c.candidate_id: bayes[float(c.params.get("smoothing", 1.0))] for c in candidates if c.family == "naive_bayes"}
    logistic = [c for c in candidates if c.family == "logistic_regression" and set(c.params) == {"maxIter", "regParam", "elasticNetParam"}
                and c.params["regParam"] * c.params["elasticNetParam"] > 0]
    forests: dict[str, list[Candidate]] = {}
    for c in candidates:
        if c.family == "random_forest" and "maxDepth" in c.params:
            forests.setdefault(json.dumps({k: v for k, v in c.params.items() if k != "maxDepth"}, sort_keys=True), []).append(c)
    alone = [c for c in candidates if c.family != "naive_bayes" and c not in logistic and not any(c in group for group in forests.values())]
    blocks = FoldBlocks(train, fold_col) if logistic or forests else None

    def fold_accuracies(group: list[Candidate], fold: int) -> list[float]:
        c = max(group, key=lambda c: c.params.get("maxDepth", 0))
        model = estimator(c.family, c.params).fit(train.where(F.col(fold_col) != fold))
        if group not in forests.values():
            return [accuracy_evaluator().evaluate(model.transform(train.where(F.col(fold_col) == fold)))]
        return forest_fold_accuracies(blocks, fold, model, [c.params["maxDepth"] for c in group])

    # The largest forests come first, so that none of them is left for the end.
    groups = sorted(forests.values(), key=lambda group: -group[0].params.get("numTrees", 0)) + [[c] for c in alone]
    with ThreadPoolExecutor(parallelism) as pool:
        fits = [(group, [pool.submit(inheritable_thread_target(spark)(fold_accuracies), group, fold) for fold in folds]) for group in groups]
        if logistic:
            means |= zip((c.candidate_id for c in logistic), logistic_fold_accuracies(blocks, folds, [c.params for c in logistic]))
        for group, own in fits:
            means |= zip((c.candidate_id for c in group), np.mean([f.result() for f in own], axis=0).tolist())
    if blocks:
        blocks.table.unpersist()
    return spark.createDataFrame([(c.candidate_id, c.family, c.params_json(), float(means[c.candidate_id])) for c in candidates], CV_SCHEMA)


def best_candidate(cv_results: DataFrame) -> DataFrame:
    """The row with the highest mean accuracy; the smallest candidate id wins ties."""
    return cv_results.orderBy(F.col("mean_accuracy").desc(), F.col("candidate_id").asc()).limit(1)


def weighted_metrics(predictions: DataFrame) -> DataFrame:
    """accuracy and support-weighted F1, precision and recall of (label, prediction) rows.

    Built on the confusion counts (a grouped count, one row per label pair), so
    nothing but that small table is combined in one place.
    """
    conf = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("c"))
    truth = conf.groupBy("label").agg(F.sum("c").alias("support"),
                                      F.sum(F.when(F.col("label") == F.col("prediction"), F.col("c"))
                                            .otherwise(0)).alias("tp"))
    predicted = conf.groupBy(F.col("prediction").alias("label")).agg(F.sum("c").alias("pred"))
    per = truth.join(predicted, "label", "left").select(
        "label", "support", "tp",
        F.when(F.coalesce(F.col("pred"), F.lit(0)) == 0, F.lit(0.0))
         .otherwise(F.col("tp") / F.col("pred")).alias("p"),
        (F.col("tp") / F.col("support")).alias("r"))
    per = per.withColumn("f1", F.when(F.col("p") + F.col("r") == 0, F.lit(0.0))
                         .otherwise(2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))))
    return per.agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
        (F.sum(F.col("p") * F.col("support")) / F.sum("support")).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("support")) / F.sum("support")).alias("weighted_recall"))


def naive_bayes_table(train: DataFrame, smoothing: float, num_features: int) -> DataFrame:
    """(label, bucket, prior, likelihood) of multinomial naive Bayes in closed form.

    prior = (n_c + s) / (n + K s); likelihood_j = (T_cj + s) / (T_c + V s), with
    K the labels present and V the number of buckets. Per-label bucket sums are a
    grouped aggregate (partial sums per task); the label x bucket result is tiny.
    """
    s = float(smoothing)
    per_label = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_c"),
        F.array(*[F.sum(F.col("features_arr")[j]) for j in range(num_features)]).alias("t"))
    everyone = Window.partitionBy()
    with_totals = per_label.select(
        "label", "n_c", "t",
        F.sum("n_c").over(everyone).alias("n"), F.count(F.lit(1)).over(everyone).alias("k"),
        F.aggregate("t", F.lit(0.0), lambda acc, x: acc + x).alias("t_c"))
    return with_totals.select(
        "label", F.posexplode("t").alias("bucket", "t_cj"), "n_c", "n", "k", "t_c").select(
        "label", F.col("bucket").cast("int"),
        ((F.col("n_c") + s) / (F.col("n") + F.col("k") * s)).alias("prior"),
        ((F.col("t_cj") + s) / (F.col("t_c") + num_features * s)).alias("likelihood"))
