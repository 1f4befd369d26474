"""Keyword matching, searches and per-term reports checked against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from moodlens.operators import keywords as kw


def test_phrase_and_case_rules(spark):
    # made-up posts and terms for the test
    posts = spark.createDataFrame(
        [(1, "#AeroVane was DELAYED again"), (2, "aerovane's crew"), (3, None), (4, "delayed aerovane")],
        "status_id long, text string")
    terms = spark.createDataFrame([(1, "aerovane"), (2, "Aerovane delayed"), (3, "..."), (4, "aerovane's")],
                                  "term_id long, term string")
    got = sorted(tuple(r) for r in kw.keyword_matches(posts, terms).collect())
    assert got == [(1, 1), (1, 4), (2, 1), (2, 4), (4, 2)]


def test_top_n_per_group_salted(spark):
    df = spark.range(0, 5000).select(F.lit(1).alias("g"), F.col("id").alias("status_id"),
                                     (F.col("id") % 97).alias("created_at"))
    from moodlens.operators.ranking import top_n_per_group
    ranked = top_n_per_group(df, ["g"], kw.recency_order(), 25, salt_key="status_id", salts=8)
    got = [r.status_id for r in ranked.orderBy("rank").collect()]
    expected = [r.status_id for r in df.orderBy(*kw.recency_order()).limit(25).collect()]
    assert got == expected
