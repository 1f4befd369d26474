"""Mixing sources to target weights along a curriculum that changes over training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.llm.common import packed, read_table, saved

WORDS = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
PARTS = 1024
#: So many documents fill the gap between a source's queue and its target.
FILLS = 2


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words for each source of ``sizes`` (source, source_size).

    Sources in order of their names' code points, null last, weigh 1, 2, 3, repeating, and
    share the total size. A target stops at three times its source's size; the excess goes
    to the others by weight until none is above. With the sources sorted by size over
    weight, those that stop come first, so running totals find the level at which the
    rest share what is left. ``drift`` sets how a source's weight changes over training:
    early (-0.5), even (0) or late (0.5), by its weight.
    The table has one row per source, a few thousand at most, so it is sorted as a whole.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    full = F.col("source_size") * MAX_REPEATS
    by_need = Window.orderBy((full / F.col("weight")), "place")
    upto = by_need.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    shared = (
        sizes.withColumn("place", F.row_number().over(ordered))
        .withColumn("weight", (F.col("place") - 1) % 3 + 1)
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("stopped", F.sum(full).over(upto) - full)
        .withColumn("rest", F.sum("weight").over(every) - F.sum("weight").over(upto) + F.col("weight"))
        .withColumn("level", (F.col("total") - F.col("stopped")) / F.col("rest")))
    level = F.max("level").over(every)  # it rises while sources stop and falls from there on
    return shared.select(
        "source", "source_size", F.least(full.cast("double"), level * F.col("weight")).alias("target"),
        ((F.col("weight") - 2) / 2).alias("drift"))


def _sized(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their size in words and their part of the source's queue."""
    order = F.xxhash64(docs["doc_id"])
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORDS)), F.lit(0)).cast("long")
    return packed(docs, id=docs["doc_id"].cast("long"), source=docs["source"].cast("string"), order=order, size=size,
                  part=F.pmod(order, F.lit(PARTS)).cast("int"))


def _queued(sized: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the columns of ``parts`` and each row's end in its source's queue, in words."""
    within = (Window.partitionBy("source", "part").orderBy("order", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sized.withColumn("upto", F.sum("size").over(within))
            .join(parts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
            .withColumn("end", F.col("before") + F.col("upto")))


def _ends() -> Column:
    """Where a document ends in each round of the queue that leaves it within its source's target."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: F.col("end") + k * F.col("source_size"))
    return F.when(F.col("size") > 0, F.filter(ends, lambda end: end <= F.col("target"))).otherwise(F.array().cast("array<bigint>"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Give every document its places in a training run that mixes all sources to their targets.

    A source's documents queue in a fixed random order, again from the start when the
    queue ends, as long as they fit its target. The document that doesn't is passed over, and
    of all that are left the two that best fill the gap, one after the other, come last. A source's weight changes
    linearly over training; the integral of that schedule says how many of its words are due
    by any time, and the inverse gives each document's time, from 0 to 1. The queue's running
    totals come from the totals of 1,024 parts of each source, so no source passes through
    one task.

    One row for each input row: doc_id, source, size (words), source_size, target, taken
    (words the mix takes, repeats counted, three times its size at most), positions (times
    in training, one per repeat) and doc (the whole row). A null text has size 0; a document
    of size 0 isn't taken. Equal doc_ids are ordered by size.
    """
    narrow = saved(_sized(docs).drop("doc"), "document-sizes")
    parts = narrow.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(
        parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
        .select("of_source", F.col("part").alias("of_part"), "before", "source_size", "target", "drift"), "queue-parts")

    queue = saved(_queued(narrow, parts).select("source", "part", "order", "size", "end", "source_size", "target"), "queue")
    # The words that each source still lacks, and the documents that fill the gap, known by their ends.
    gaps = queue.groupBy(F.col("source").alias("in_source"), "source_size", "target").agg(
        F.coalesce(F.max(F.array_max(_ends())), F.lit(0)).alias("full")).select(
        "in_source", F.expr("floor(full / source_size) * source_size").alias("whole_rounds"), "full",
        (F.col("target") - F.col("full")).alias("gap"), F.array().cast("array<bigint>").alias("fills"))
    for _ in range(FILLS):
        miss = F.abs(F.col("gap") - F.col("size"))
        # A document that this round of the queue has taken would come twice in a row.
        fits = ((F.col("end") + F.col("whole_rounds") > F.col("full")) & (F.size(_ends()) < MAX_REPEATS) & (F.col("size") > 0)
                & (miss < F.abs("gap")) & ~F.array_contains("fills", F.col("end")))
        # By source and part, so that a large source is dealt to many tasks.
        by_part = parts.select("of_source", "of_part").join(gaps, F.col("of_source").eqNullSafe(F.col("in_source")))
        here = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("part") == F.col("of_part"))
        best = (queue.join(by_part, here).filter(fits).groupBy(F.col("in_source").alias("best_in"))
                .agg(F.min(F.struct(miss.alias("miss"), "order", "end", "size")).alias("best")))
        gaps = gaps.join(best, F.col("in_source").eqNullSafe(F.col("best_in")), "left").select(
            "in_source", "whole_rounds", "full", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
            F.when(F.col("best").isNull(), F.col("fills")).otherwise(F.array_append("fills", F.col("best.end"))).alias("fills"))
    parts = parts.join(gaps.select("in_source", "fills"), F.col("of_source").eqNullSafe(F.col("in_source"))).drop("in_source")

    share = lambda end: F.least((end - F.col("size") / 2) / F.col("target"), F.lit(1.0))
    # With weight 1 + d (2t - 1) at time t, the share due by then is t (1 - d) + d t^2.
    time = lambda x: F.when(F.col("drift") == 0, x).otherwise(
        (F.col("drift") - 1 + F.sqrt((1 - F.col("drift")) ** 2 + 4 * F.col("drift") * x)) / (2 * F.col("drift")))
    fills = F.when(F.array_contains("fills", F.col("end")) & (F.col("size") > 0), F.array(F.col("target") + F.col("size") / 2))
    due = F.concat(_ends().cast("array<double>"), F.coalesce(fills, F.array().cast("array<double>")))
    return _queued(_sized(docs), parts).withColumn("due", due).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.size("due") * F.col("size")).alias("taken"),
        F.transform("due", lambda end: time(share(end))).alias("positions"), "doc")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's part in the mix, in order of its first place in training."""
    return mix_documents(read_table(spark, base_dir, "documents")).drop("doc").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def training_sequence(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents in training order, each as often as the mix takes it.

    Spark reads a table's files in any order; ``with_places`` finds the order again.
    """
    placed = mix_documents(docs).select(F.explode("positions").alias("position"), "doc_id", "doc")
    return placed.orderBy("position", "doc_id").select("doc.*")


def with_places(docs: DataFrame) -> DataFrame:
    """``docs``, just read from files that Spark wrote in order, with each row's ``place`` in that order, from 0.

    It replaces a column of that name.

    Files are ordered by the numbers in their names (task, then file of that task), and
    rows by their index in the file. The table of files is small, so it is sorted as a whole.
    """
    number = lambda pattern: F.regexp_extract("file", pattern, 1).cast("long")
    placed = packed(docs.drop("place"), file=F.col("_metadata.file_name"), row=F.col("_metadata.row_index"))
    before = (Window.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)\."))
              .rowsBetween(Window.unboundedPreceding, -1))
    files = (placed.groupBy("file").agg(F.count("*").alias("rows"))
             .select(F.col("file").alias("of_file"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")))
    return (placed.join(F.broadcast(files), F.col("file") == F.col("of_file"))
            .select("doc.*", (F.col("before") + F.col("row")).alias("place")))
