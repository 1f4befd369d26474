"""Shared helpers: tables on shared storage and byte-level access to text columns in Arrow batches."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.session import ensure_checkpoint_dir, ship_package

BLOCK_BYTES = 1 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, so that an executor's loss later costs no recomputation of it.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """Each document's doc_id or, without one, a fingerprint of its whole row, which is below -2**62.

    Different rows without an id are different documents; equal ones are copies of one.
    """
    row = F.xxhash64(F.to_json(F.struct(*(docs[c] for c in docs.columns))))
    return F.coalesce(docs["doc_id"].cast("long"), F.shiftright(row, 2) - F.lit(3 << 61))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside each whole row of ``docs`` as the struct ``doc``, whose names can't clash with any others."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), *(c.alias(name) for name, c in columns.items()))


def with_text(docs: DataFrame) -> DataFrame:
    """``docs`` after a change of their texts: ``n_chars``, if there is one, follows."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
              schema: str | T.StructType, at_end: Callable[[], None] = lambda: None) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; it may yield any number of batches.

    Spark keeps Python workers for later tasks, so each task calls ``at_end`` to drop what it
    keeps between batches, and gives back what it has freed.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)
            del batch
        at_end()
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Return memory that Arrow and the C library hold for reuse to the operating system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the UTF-8 bytes of the run and each text's offsets in them;
    a null text counts as empty. A text longer than ``limit`` forms a run of its own.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def mixed(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """One 64-bit fingerprint for each pair of 64-bit values; the order within a pair counts."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + np.asarray(b, np.uint64)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h
