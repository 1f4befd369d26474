"""Stream plumbing: running to completion and append-only, replay-safe batch writes.

Nothing here deletes or replaces existing files. Batch outputs are either
appended after removing rows already stored (so a replayed batch adds nothing),
or written as a new snapshot folder per batch attempt, of which readers take one
committed attempt per batch.
"""

from __future__ import annotations

import logging
import os
import threading
import uuid

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodlens.session import path_exists

SNAPSHOT_PREFIX = "snapshot="


def run(writer: DataStreamWriter, available_now: bool = True,
        processing_time: str | None = None, follows: StreamingQuery | None = None) -> StreamingQuery:
    """Start a stream; with ``available_now`` it processes what is there and stops.

    A continuous stream that reads what the query ``follows`` writes ends when that one does.
    """
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    query = writer.trigger(processingTime=processing_time or "1 second").start()
    if follows is not None:
        threading.Thread(target=_end_together, args=(follows, query), daemon=True).start()
    return query


def _end_together(first: StreamingQuery, follower: StreamingQuery) -> None:
    """Wait for ``first`` to end, log its error if it failed, and stop ``follower``."""
    try:
        first.awaitTermination()
    except StreamingQueryException as error:
        logging.getLogger(__name__).error("Stream %s failed, so %s stops: %s", first.name or first.id, follower.id, error)
    finally:
        follower.stop()


def checkpoint_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "_checkpoints", name)


def write_snapshot(batch: DataFrame, path: str, batch_id: int) -> str:
    """Write one batch's output to a new folder ``snapshot=<batch>-<attempt>`` under ``path`` and return the folder."""
    folder = os.path.join(path, f"{SNAPSHOT_PREFIX}{int(batch_id):012d}-{uuid.uuid4().hex[:8]}")
    batch.write.parquet(folder)
    return folder


def _committed_snapshots(spark: SparkSession, path: str) -> dict:
    """batch id -> one committed attempt folder (the first by name)."""
    if not path_exists(spark, path):
        return {}
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict = {}
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(SNAPSHOT_PREFIX)):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        batch = int(name[len(SNAPSHOT_PREFIX):].split("-")[0])
        found.setdefault(batch, status.getPath().toString())
    return found


def read_latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed batch snapshot under ``path`` (empty if none)."""
    snaps = _committed_snapshots(spark, path)
    if not snaps:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snaps[max(snaps)])


def read_all_snapshots(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch's output once (one committed attempt per batch)."""
    snaps = _committed_snapshots(spark, path)
    if not snaps:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[snaps[b] for b in sorted(snaps)])


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: str, schema: str,
                    partition_by: list[str]) -> None:
    """Append the rows whose ``key`` is not stored under ``path`` yet.

    Rows already written, including by an interrupted earlier attempt of the
    same batch, are left out, so replays add nothing and nothing is rewritten.
    Keys here grow with time (ids are time-ordered), and files are sorted by
    key, so the range filter on the batch's keys lets Parquet skip the row
    groups of older batches.
    """
    rows = rows.persist()
    bounds = rows.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()[0]
    if bounds.lo is None:
        rows.unpersist()
        return
    new = rows
    if path_exists(spark, path):
        stored = (spark.read.schema(schema).parquet(path).select(key)
                  .where(F.col(key).between(bounds.lo, bounds.hi)))
        new = rows.join(stored, key, "left_anti")
    (new.sortWithinPartitions(*partition_by, key).write.mode("append")
     .partitionBy(*partition_by).parquet(path))
    rows.unpersist()
