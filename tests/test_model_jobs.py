"""Supplied-model inference: per-worker model reuse and per-row results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from moodlens.operators.inference import cached_model, model_column
from moodlens.plans import model_jobs


def test_model_built_once_per_key():
    built = []

    def factory():
        built.append(1)
        return lambda s: s.str.len()

    a = cached_model("test-once", factory)
    b = cached_model("test-once", factory)
    assert a is b and len(built) == 1


def test_stub_model_matches_direct_call(spark):
    df = spark.createDataFrame([(i, "x" * (i % 7)) for i in range(500)], "id long, t string").repartition(5)
    out = df.select("id", model_column(F.col("t"), lambda: (lambda s: s.str.len())).alias("n"))
    assert all(r.n == r.id % 7 for r in out.collect())


def test_word_weight_model_classes():
    model = model_jobs.WordWeightModel({"good": 0.75, "awful": -1.0})
    got = list(model(pd.Series(["good", "awful awful", "plain words here", None, "good good good good"])))
    assert got == [4, 0, 2, 2, 4]


def test_apply_to_all_sentences(spark, small_dir):
    out = model_jobs.apply_model_to_sentences(spark, small_dir)
    from moodlens.plans import sentence_jobs
    assert out.count() == sentence_jobs.status_sentences(spark, small_dir).count()
    assert {r.model_class for r in out.select("model_class").distinct().collect()} <= {0, 1, 2, 3, 4}
