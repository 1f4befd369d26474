"""Sizing partitions to the data.

Iterative learners run one Spark job per iteration over their cached input, so
per-task overhead dominates on small tables: a few thousand labelled rows fit
several times faster in one partition than in eight. Large tables keep many
partitions so every executor takes a share.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 200_000


def right_size(df: DataFrame, key: str, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` with about ``rows_per_partition`` rows per partition, dealt and sorted by ``key``.

    The same rows so lie in the same places whatever files they come from, and learners
    that draw at random by place give the same model.
    """
    partitions = max(1, math.ceil(df.count() / rows_per_partition))
    return df.repartition(partitions, key).sortWithinPartitions(key)
