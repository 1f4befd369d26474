"""Connected components, within a task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import saved


def local_components(n: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches by links, going on from earlier ``roots``."""
    roots = np.arange(n) if roots is None else roots
    while True:
        a, b = roots[left], roots[right]
        open_links = a != b
        if not open_links.any():
            return roots
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def connected_components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b: ids that are linked): id and component, the smallest id it reaches.

    Links are rewired towards the smallest neighbour, first those to larger ids and then
    those to smaller ones, until all point to their component's smallest id. That takes a
    logarithmic number of rounds, each written to shared storage; no component meets in one
    task.
    """
    links = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()):
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).select("of", F.least("of", "m").alias("m"))
        links = both.join(least, F.col("a") == F.col("of")).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.distinct()
        least = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        links = saved(
            links.join(least, F.col("a") == F.col("of")).filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).distinct(), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
