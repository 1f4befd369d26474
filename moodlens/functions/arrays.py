"""Small helpers for higher-order array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Inside higher-order functions a column expression is re-evaluated at each
    reference; binding it first keeps per-element work linear.
    """
    return F.transform(F.array(value), body)[0]


def explode_once(df: DataFrame, array: Column, keep: list[str], name: str) -> DataFrame:
    """The ``keep`` columns with each element of ``array`` as ``name``; elements must not be null.

    For a plain ``explode`` the optimizer first drops the rows with an empty array, and
    computes the whole array a second time to find them. The outer form computes it once.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())
