"""Ordering helpers that stay distributed.

* ``top_n_per_group`` keeps the first ``n`` rows of each group in a two-stage
  plan: a salted first stage bounds every (group, salt) slice to ``n`` rows, so
  a group holding a large share of the data is ranked by many tasks, and the
  second stage ranks at most ``salts * n`` survivors per group.
* ``global_row_number`` numbers all rows 1..N in a total order without a
  single-partition window: rows are range-partitioned and sorted, each partition
  counts its rows, and partition offsets (one small row per partition) are
  added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: Column | int,
                    rank_col: str = "rank", salt_key: str | None = None,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (``n`` may be a column).

    ``salt_key`` is a column that spreads a group over ``salts`` first-stage
    slices (for example a unique id); without it the first stage is skipped.
    """
    limit = n if isinstance(n, Column) else F.lit(n)
    if salt_key is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts))
        first = Window.partitionBy(*group, salt).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(first)).where(F.col("_r1") <= limit).drop("_r1")
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= limit)


def global_row_number(spark: SparkSession, df: DataFrame, order: list[Column],
                      name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1..N in the total order ``order`` (which must have no ties).

    The range-partitioned, sorted rows are checkpointed to the shared checkpoint
    folder before numbering, so the per-partition counts and the numbered rows
    come from the same materialised data even if tasks are re-run.
    """
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))
