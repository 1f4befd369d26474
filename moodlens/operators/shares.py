"""Polarity counts and shares.

Counts are a grouped aggregate (partial aggregation before the shuffle); the
share step then works on the few aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_score_range(df: DataFrame, lo: float = -1.0, hi: float = 1.0,
                       score_col: str = "score") -> DataFrame:
    """Keep rows whose score lies in [lo, hi], both ends included; nothing is clamped."""
    return df.where(F.col(score_col).between(lo, hi))


def filter_polarity(df: DataFrame, value: str = "Negative") -> DataFrame:
    """Keep rows whose polarity equals ``value`` exactly."""
    return df.where(F.col("polarity") == F.lit(value))


def percent_label(n: Column, total: Column) -> Column:
    """n / total as a percentage with one decimal, half away from zero, plus '%'.

    Computed with integer arithmetic on the counts, so no floating-point rounding
    can move a value across a half.
    """
    tenths = F.floor((n * 2000 + total) / (total * 2)).cast("bigint")
    return F.concat((tenths / 10).cast("bigint").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"), F.lit("%"))


def polarity_counts(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., polarity, n); a polarity that does not occur has no row."""
    by = by or []
    return df.groupBy(*by, "polarity").agg(F.count(F.lit(1)).alias("n"))


def polarity_shares(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., polarity, n, share, percent) where shares sum to 1 within each group."""
    by = by or []
    counts = polarity_counts(df, by)
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    with_total = counts.withColumn("_total", total)
    return with_total.select(
        *by, "polarity", "n",
        (F.col("n") / F.col("_total")).alias("share"),
        percent_label(F.col("n"), F.col("_total")).alias("percent"))
