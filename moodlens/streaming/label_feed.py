"""Streaming jobs over the published-label feed (records read from the label topics).

Replayed records are identical copies of earlier ones; each (topic, partition,
offset) counts once. Values are decoded as UTF-8
exactly, without trimming or case folding, and invalid byte sequences give null.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.dates import utc_date
from moodlens.session import path_exists
from moodlens.sources.tables import stream_table
from moodlens.streaming.sinks import checkpoint_path, read_all_snapshots, run, write_snapshot

LABELS = ("Negative", "Neutral", "Positive")
RECORD_KEYS = ["topic", "partition", "offset"]
WINDOW = "1 hour"
LATENESS = "10 minutes"


def utf8_text(raw: Column) -> Column:
    """The bytes decoded as UTF-8; null when null or not valid UTF-8."""
    s = raw.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def indexed_records(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, timestamp, key_text, value_text, day) of each record."""
    return records.select(
        *RECORD_KEYS, "timestamp", utf8_text(F.col("key")).alias("key_text"), utf8_text(F.col("value")).alias("value_text"),
        utc_date(F.col("timestamp")).alias("day"))


def add_new_records(spark: SparkSession, rows: DataFrame, path: str) -> list[Row]:
    """Append the records of a batch that the table at ``path`` lacks, and return the batch's (topic, day) pairs.

    A replayed record is a copy, with the same time, so it can only be stored under its own
    topic and day. Looking there keeps no state about records, however long the feed runs,
    and makes a repeated batch add nothing. Nothing is rewritten. Rows of one topic and day are
    brought together before they are written, as else every task would leave a file in each
    folder; a large day is still split.
    """
    rows = rows.dropDuplicates(RECORD_KEYS).persist()
    places = rows.select("topic", "day").distinct().collect()
    if places:
        new = rows
        if path_exists(spark, path):
            near = F.col("topic").isin([r.topic for r in places]) & F.col("day").isin([r.day for r in places])
            new = rows.join(spark.read.schema(rows.schema).parquet(path).where(near).select(*RECORD_KEYS), RECORD_KEYS, "left_anti")
        together = new.hint("rebalance", F.col("topic"), F.col("day"))
        together.write.mode("append").partitionBy("topic", "day").parquet(path)
    rows.unpersist()
    return places


def index_feed(spark: SparkSession, source_dir: str, out_dir: str,
               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Copy the feed, unfiltered, into Parquet partitioned by topic and day, once per record.

    Returns (query, path).
    """
    path = os.path.join(out_dir, "label_index")
    writer = (stream_table(spark, source_dir, "label_feed", max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, _: add_new_records(spark, indexed_records(batch), path))
              .option("checkpointLocation", checkpoint_path(out_dir, "label_index")))
    return run(writer, available_now), path


def valid_labels(records: DataFrame) -> DataFrame:
    """Records whose decoded value is exactly one of the three labels, as ``label``."""
    text = utf8_text(F.col("value"))
    return records.where(text.isin(*LABELS)).withColumn("label", text)


WINDOW_SCHEMA = "topic string, window_start timestamp, label string, n bigint, batch bigint"


def window_counts(spark: SparkSession, source_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Label counts per topic and UTC hour of record time, late records included.

    Each batch adds its new records to a table, counts the hours that it touches anew from
    there, and writes only those, so its output doesn't grow with the feed's history.
    ``read_window_counts`` gives the current counts. Returns (query, path).
    """
    records, path = os.path.join(out_dir, "window_records"), os.path.join(out_dir, "label_window_counts")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = valid_labels(batch).select(*RECORD_KEYS, F.window("timestamp", WINDOW)["start"].alias("window_start"), "label",
                                          utc_date(F.col("timestamp")).alias("day"))
        places = add_new_records(spark, rows, records)
        if places:
            near = F.col("topic").isin([r.topic for r in places]) & F.col("day").isin([r.day for r in places])
            touched = rows.select("topic", "window_start").distinct()
            counts = (spark.read.schema(rows.schema).parquet(records).where(near).groupBy("topic", "window_start", "label")
                      .agg(F.count(F.lit(1)).alias("n")).join(touched, ["topic", "window_start"], "left_semi"))
            write_snapshot(counts.withColumn("batch", F.lit(batch_id).cast("bigint")), path, batch_id)

    writer = (stream_table(spark, source_dir, "label_feed", max_files_per_trigger).writeStream.foreachBatch(update)
              .option("checkpointLocation", checkpoint_path(out_dir, "label_window_counts")))
    return run(writer, available_now), path


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """(topic, window_start, label, n): for each window the counts of the latest batch that touched it."""
    newest = read_all_snapshots(spark, path, WINDOW_SCHEMA).groupBy("topic", "window_start", "label").agg(F.max_by("n", "batch").alias("n"))
    return newest.select("topic", "window_start", "label", "n")


def window_counts_late(spark: SparkSession, source_dir: str, out_dir: str, lateness: str = LATENESS,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Hourly label counts emitted once per window in append mode, with allowed lateness.

    A window is written when the watermark (latest record time minus
    ``lateness``) passes its end; records arriving after that are dropped.
    Dedupe keys include the record time, so dedupe state is also evicted by the
    watermark and stays bounded. Returns (query, path).
    """
    stream = stream_table(spark, source_dir, "label_feed", max_files_per_trigger)
    records = (stream.withWatermark("timestamp", lateness)
               .dropDuplicates(RECORD_KEYS + ["timestamp"]))
    counts = (valid_labels(records).groupBy("topic", F.window("timestamp", WINDOW).alias("w"), "label")
              .agg(F.count(F.lit(1)).alias("n"))
              .select("topic", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "label", "n"))
    path = os.path.join(out_dir, "label_window_counts_late")
    writer = (counts.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint_path(out_dir, "label_window_counts_late")))
    return run(writer, available_now), path
