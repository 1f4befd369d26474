"""Worked examples of the valence-shifter scorer and the label rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moodlens.functions.scoring import (class_label, load_lexicon, polarity, score_text,
                                        sentiment_class)
from moodlens.operators.sentences import score_sentences, status_sentences

LEXICON_ROWS = [
    ("good", Decimal("0.75"), "polar"), ("great", Decimal("1"), "polar"),
    ("nice", Decimal("0.6"), "polar"), ("bad", Decimal("-0.75"), "polar"),
    ("poor", Decimal("-0.5"), "polar"), ("awful", Decimal("-1"), "polar"),
    ("not", None, "negator"), ("never", None, "negator"), ("very", None, "amplifier"),
    ("hardly", None, "deamplifier"), ("but", None, "adversative"),
]

SCORES = [
    ("good", 1, 0.75, "Positive"),
    ("not good", 2, -0.530330086, "Negative"),
    ("very good", 2, 0.954594155, "Positive"),
    ("not very good", 3, -0.08660254, "Negative"),
    ("hardly good", 2, 0.106066017, "Negative"),
    ("not never good", 3, 0.433012702, "Positive"),
    ("not, good", 2, 0.530330086, "Positive"),
    ("good but bad", 3, -0.216506351, "Negative"),
    ("not a b c d good", 6, -0.306186218, "Negative"),
    ("not a b c d e good", 7, 0.283473355, "Positive"),
    ("nice crew on this long flight from here today", 9, 0.2, "Neutral"),
    ("the plane left", 3, 0.0, "Negative"),
    ("###", 0, 0.0, "Negative"),
]


@pytest.fixture(scope="module")
def lex(spark):
    df = spark.createDataFrame(LEXICON_ROWS, "term string, weight decimal(6,3), kind string")
    return load_lexicon(df)


def test_worked_scores(spark, lex):
    df = spark.createDataFrame([(s,) for s, *_ in SCORES], "s string")
    out = df.select("s", score_text(F.col("s"), lex).alias("r")).select(
        "s", "r.word_count", "r.score", polarity(F.col("r.score")).alias("p")).collect()
    got = {r.s: (r.word_count, r.score, r.p) for r in out}
    for s, wc, score, pol in SCORES:
        assert got[s] == (wc, score, pol), s


def test_contributions_are_summed_once(spark, lex):
    scored = spark.createDataFrame([(None,), ("",), ("good, not bad",)], "s string").select(score_text(F.col("s"), lex).alias("r"))
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
    assert [tuple(r.r) for r in scored.collect()] == [(0, 0.0), (0, 0.0), (3, 0.866025404)]


def test_symmetric_thresholds(spark):
    df = spark.createDataFrame([(-0.3,), (-0.2,), (0.0,), (0.2,), (0.25,)], "x double")
    got = [r[0] for r in df.select(polarity(F.col("x"), -0.2, 0.2)).collect()]
    assert got == ["Negative", "Neutral", "Neutral", "Neutral", "Positive"]


def test_classes_and_labels(spark):
    df = spark.createDataFrame([(-0.6,), (-0.5,), (-0.05,), (0.05,), (0.5,), (0.51,)], "x double")
    rows = df.select(sentiment_class(F.col("x")).alias("c")).select(
        "c", class_label(F.col("c")).alias("l")).collect()
    assert [r.c for r in rows] == [0, 1, 2, 2, 3, 4]
    assert [r.l for r in rows] == ["Negative", "Negative", "Neutral", "Neutral", "Positive", "Positive"]


def test_duplicate_lexicon_terms_rejected(spark):
    df = spark.createDataFrame([("good", Decimal("0.5"), "polar"), ("good", Decimal("0.2"), "polar")],
                               "term string, weight decimal(6,3), kind string")
    with pytest.raises(ValueError):
        load_lexicon(df)


def test_sentence_split_rules(spark):
    posts = spark.createDataFrame(
        [(1, "Dr. Li paid 3.50"), (2, None), (3, ""), (4, "  ...  "), (5, "One line\nstill one!! Two?")],
        "status_id long, text string")
    rows = sorted((r.status_id, r.sentence_id, r.sentence, r.length)
                  for r in status_sentences(posts).collect())
    assert rows == [(1, 1, "Dr.", 3), (1, 2, "Li paid 3.", 10), (1, 3, "50", 2),
                    (5, 1, "One line\nstill one!!", 20), (5, 2, "Two?", 4)]


def test_sentence_rows_survive_repartition(spark, lex):
    posts = spark.createDataFrame([(i, "Good. Not very good, but bad!") for i in range(40)],
                                  "status_id long, text string")
    a = sorted(tuple(r) for r in score_sentences(posts, lex).collect())
    b = sorted(tuple(r) for r in score_sentences(posts.repartition(7), lex).collect())
    assert a == b and len(a) == 80
