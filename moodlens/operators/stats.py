"""Distribution statistics: exact and approximate quantiles, kernel densities, box plots.

Every statistic starts from a value-count table ``(group..., value, c)`` built
with a grouped count, so repeated values (most sentence scores are 0) collapse
before anything is shuffled or sorted.

Exact quantiles avoid a single task holding a group's values: the value-count
table is range-partitioned and sorted, per-partition totals give each partition's
offset, and a running sum inside each partition gives every value's cumulative
count. The order statistics a quantile needs are then picked with a filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


GRID_POINTS = 512
EXACT = "decimal(38,9)"


def value_counts(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """(by..., value, c): how often each value occurs in each group; nulls are dropped."""
    by = by or []
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias("c")))


def cumulative_counts(spark: SparkSession, vc: DataFrame, order: list[str],
                      partitions: int | None = None) -> DataFrame:
    """Adds ``cum``: the count of rows up to and including this value in ``order``.

    Rows are range-partitioned on ``order`` and checkpointed, so the partition
    totals and the running sums come from the same materialised partitions.
    """
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order]
    ranged = (vc.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
                .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_pid").agg(F.sum("c").alias("_pc"))
    offsets = totals.select("_pid", F.coalesce(
        F.sum("_pc").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    running = Window.partitionBy("_pid").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_run", F.sum("c").over(running))
            .join(F.broadcast(offsets), "_pid")
            .withColumn("cum", F.col("_off") + F.col("_run"))
            .drop("_pid", "_off", "_run"))


def exact_quantiles(spark: SparkSession, vc: DataFrame, value: str, probs: dict[str, float],
                    by: list[str] | None = None) -> DataFrame:
    """(by..., n, <name>...) with linearly interpolated (type 7) quantiles per group.

    For sorted values v1..vn the quantile p sits at position h = 1 + (n - 1) p and
    is v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]).
    """
    by = by or []
    ranked = cumulative_counts(spark, vc, by + [value])
    groups = ranked.groupBy(*by).agg(F.min(F.col("cum") - F.col("c")).alias("_start"),
                                     F.sum("c").alias("n"))
    needs = []
    for name, p in probs.items():
        h = F.lit(1.0) + (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h).cast("bigint")
        needs.append(F.struct(F.lit(name).alias("q"), lo.alias("lo"),
                              F.least(lo + 1, F.col("n")).alias("hi"), (h - lo).alias("frac")))
    need = groups.select(*by, "_start", "n", F.explode(F.array(*needs)).alias("x")).select(
        *by, "_start", "n", "x.q", "x.frac",
        F.explode(F.array(F.struct(F.lit("lo").alias("side"), F.col("x.lo").alias("r")),
                          F.struct(F.lit("hi").alias("side"), F.col("x.hi").alias("r")))).alias("y")
    ).select(*by, "_start", "n", "q", "frac", "y.side", "y.r")
    key = by if by else None
    ranked_k = ranked if by else ranked.withColumn("_g", F.lit(0))
    need_k = need if by else need.withColumn("_g", F.lit(0))
    picked = ranked_k.join(need_k, key or ["_g"]).where(
        (F.col("cum") - F.col("c") - F.col("_start") < F.col("r"))
        & (F.col("r") <= F.col("cum") - F.col("_start")))
    sides = picked.groupBy(*by, "n", "q", "frac").agg(
        F.max(F.when(F.col("side") == "lo", F.col(value))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col(value))).alias("v_hi"))
    interp = sides.select(*by, "n", "q", (F.col("v_lo").cast("double") + F.col("frac")
                                          * (F.col("v_hi").cast("double") - F.col("v_lo").cast("double"))
                                          ).alias("v"))
    return interp.groupBy(*by, "n").pivot("q", list(probs)).agg(F.first("v"))


def moments(vc: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """(by..., n, min, max, mean, sd) from a value-count table; sd is the sample deviation.

    The mean uses an exact decimal sum; the deviation is a second pass over the
    (small) value-count table around that mean.
    """
    by = by or []
    keys = by or ["_g"]
    keyed = vc if by else vc.withColumn("_g", F.lit(0))
    first = keyed.groupBy(*keys).agg(
        F.sum("c").alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.sum(F.col(value).cast("decimal(20,9)") * F.col("c")).alias("_total"))
    first = first.withColumn("mean", F.col("_total").cast("double") / F.col("n")).drop("_total")
    dev = F.col(value) - F.col("mean")
    ss = (keyed.join(first.select(*keys, "mean"), keys)
          .groupBy(*keys).agg(F.sum(F.col("c") * dev * dev).alias("_ss")))
    return first.join(ss, keys).select(
        *by, "n", "min", "max", "mean",
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
         .when(F.col("min") == F.col("max"), F.lit(0.0))
         .otherwise(F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("sd"))


def density_inputs(spark: SparkSession, vc: DataFrame, value: str = "score", by: list[str] | None = None) -> DataFrame:
    """(by..., n, minimum, maximum, h) of each group with two values or more; without ``by`` one row at most.

    The bandwidth h is 0.9 min(sd, IQR / 1.34) n^(-1/5). Where that minimum is 0, the
    deviation, the smallest value's size or 1 takes its place.
    """
    by = by or []
    keys = by or ["n"]
    quartiles = exact_quantiles(spark, vc, value, {"q1": 0.25, "q3": 0.75}, by).select(*keys, "q1", "q3")
    spread = F.least("sd", (F.col("q3") - F.col("q1")) / 1.34)
    first = F.abs(F.col("min").cast("double"))
    width = F.when(spread > 0, spread).when(F.col("sd") > 0, F.col("sd")).when(first > 0, first).otherwise(1.0)
    return moments(vc, value, by).where("n >= 2").join(quartiles, keys).select(
        *by, "n", F.col("min").cast("double").alias("minimum"), F.col("max").cast("double").alias("maximum"),
        (0.9 * width * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))


def _with_inputs(vc: DataFrame, inputs: DataFrame, by: list[str] | None) -> DataFrame:
    """The rows of ``vc`` with their group's inputs. Without groups those are one row, which any task can hold."""
    return vc.join(inputs, by) if by else vc.join(F.broadcast(inputs), F.lit(True))


def kernel_density(weighted: DataFrame, cut: float, by: list[str] | None = None) -> DataFrame:
    """(by..., grid_id, x, y): Gaussian kernel density per group, on 512 even points from min - cut h to max + cut h.

    ``weighted`` has values v with weights w and their group's inputs. Each value adds its
    kernel to every grid point; the sum per grid point is a grouped aggregate with only 512
    keys a group, so map-side partial sums keep the shuffle to 512 rows per group and task.
    """
    by = by or []
    start = F.col("minimum") - cut * F.col("h")
    step = ((F.col("maximum") + cut * F.col("h")) - start) / (GRID_POINTS - 1)
    points = weighted.select(*by, "v", "w", "n", "h", start.alias("start"), step.alias("step"),
                             F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("grid_id"))
    z = (F.col("start") + F.col("grid_id") * F.col("step") - F.col("v")) / F.col("h")
    sums = points.groupBy(*by, "grid_id", "n", "h", "start", "step").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("k"))
    return sums.select(*by, F.col("grid_id").cast("int").alias("grid_id"), (F.col("start") + F.col("grid_id") * F.col("step")).alias("x"),
                       (F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2.0 * math.pi))).alias("y"))


def _values(value: str) -> list[Column]:
    return [F.col(value).cast("double").alias("v"), F.col("c").cast("double").alias("w")]


def score_density_from_counts(spark: SparkSession, vc: DataFrame, cut: float = 3.0, value: str = "score",
                              by: list[str] | None = None) -> DataFrame:
    """Exact kernel density; each group's grid runs from min - cut*h to max + cut*h. No rows for n < 2."""
    rows = _with_inputs(vc, density_inputs(spark, vc, value, by), by)
    return kernel_density(rows.select("*", *_values(value)), cut, by)


def binned_density_from_counts(spark: SparkSession, vc: DataFrame, cut: float = 3.0, value: str = "score",
                               min_bins: int = 4096, by: list[str] | None = None) -> DataFrame:
    """Kernel density on linearly binned counts: cost independent of the number of values.

    Bins are at most a tenth of the bandwidth wide, so the binning error stays far
    below a percent of the curve's peak.
    """
    rows = _with_inputs(vc, density_inputs(spark, vc, value, by), by)
    inputs = [*(by or []), "n", "minimum", "maximum", "h"]
    span = F.col("maximum") - F.col("minimum")
    bins = F.when(span > 0, F.greatest(F.lit(min_bins), F.ceil(span / (F.col("h") / 10.0)) + 1)).otherwise(1)
    placed = (rows.withColumn("bins", bins)
              .withColumn("delta", F.when(F.col("bins") > 1, span / (F.col("bins") - 1)).otherwise(1.0))
              .withColumn("pos", (F.col(value).cast("double") - F.col("minimum")) / F.col("delta"))
              .withColumn("k", F.least(F.floor("pos"), F.greatest(F.col("bins") - 2, F.lit(0))).cast("bigint"))
              .withColumn("t", F.col("pos") - F.col("k")))
    split = placed.select(*inputs, "delta", F.explode(F.array(
        F.struct(F.col("k").alias("b"), (F.col("c") * (1.0 - F.col("t"))).alias("w")),
        F.struct((F.col("k") + 1).alias("b"), (F.col("c") * F.col("t")).alias("w")))).alias("p"))
    binned = split.groupBy(*inputs, "delta", F.col("p.b").alias("b")).agg(F.sum("p.w").alias("w"))
    return kernel_density(binned.withColumn("v", F.col("minimum") + F.col("b") * F.col("delta")), cut, by)


def average_density_from_counts(spark: SparkSession, vc: DataFrame, value: str = "score",
                                by: list[str] | None = None) -> DataFrame:
    """Density whose grid spans exactly [min, max] of each group. No rows for n < 2."""
    return score_density_from_counts(spark, vc, 0.0, value, by)


def density_regions(curve: DataFrame) -> DataFrame:
    """Adds x_positive (x on [0, 1], else 0) and x_negative (x on [-1, 0], else 0); other columns stay."""
    x = F.col("x")
    return curve.select("*",
                        F.when(x.between(0, 1), x).otherwise(F.lit(0.0)).alias("x_positive"),
                        F.when(x.between(-1, 0), x).otherwise(F.lit(0.0)).alias("x_negative"))


def summary_from_counts(spark: SparkSession, vc: DataFrame, value: str = "score", by: list[str] | None = None) -> DataFrame:
    """(by..., min, q1, median, mean, q3, max) with type 7 quantiles. Without ``by`` one row, all null without values."""
    m = moments(vc, value, by).select(*(by or []), "n", "min", "max", "mean")
    q = exact_quantiles(spark, vc, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    both = m.join(q.drop("n"), by) if by else spark.range(1).join(m.join(q, "n"), F.lit(True), "left")
    return both.select(*(by or []), F.col("min").cast("double"), "q1", "median", "mean", "q3", F.col("max").cast("double"))


def box_stats(spark: SparkSession, vc: DataFrame, value: str, by: list[str]) -> DataFrame:
    """(by..., low, q1, median, q3, high, outliers) per group, whiskers at 1.5 IQR."""
    q = exact_quantiles(spark, vc, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    fences = q.select(*by, "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"))
    v = F.col(value).cast("double")
    inside = (v >= F.col("_lf")) & (v <= F.col("_uf"))
    agg = vc.join(fences, by).groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("low"), F.max(F.when(inside, v)).alias("high"),
        F.sum(F.when(~inside, F.col("c")).otherwise(0)).cast("bigint").alias("outliers"))
    return fences.join(agg, by).select(*by, "low", "q1", "median", "q3", "high", "outliers")


def approx_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row of approximate quantiles (Greenwald-Khanna sketch, rank error <= n/accuracy).

    Each returned value is one of the input values.
    """
    arr = F.percentile_approx(F.col(value), [float(p) for p in probs.values()], accuracy)
    row = df.agg(arr.alias("_q"))
    return row.select(*[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
