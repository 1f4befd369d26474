"""Quality rules: text measures, and lines that many documents of a host repeat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.common import map_arrow, mixed, packed, read_table, row_key, saved, text_blocks, with_text
from moodlens.llm.words import Fingerprints, repeated, sequences, word_spans

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def measure_block(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Measures for each text with a fingerprint of all its words, and for each of their lines with
    a word: text, line's place in it, words and fingerprint of the normalised line."""
    starts, ends = word_spans(data, offsets)
    by_text = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(by_text))
    prints = Fingerprints(data)
    words = prints.of(starts, ends)
    out = {"n_words": np.diff(by_text), "n_symbols": _sums(_IS_SYMBOL[data], offsets)}
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    out["word_chars"] = _sums(points[ends] - points[starts], by_text)

    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        within = np.flatnonzero(text_of[2:] == text_of[:-2])
        three = mixed(mixed(mixed(words[within], words[within + 1]), words[within + 2]), text_of[within])
        often = within[repeated(three)[0]]
        for i in range(3):
            covered[often + i] = True
    out["n_repeat_words"] = _sums(covered, by_text)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.append(line_starts[1:], len(data))
    line_ends -= data[line_ends - 1] == 10
    place = np.arange(len(line_starts)) - np.searchsorted(line_starts, offsets[line_text])
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = last > first
    line_starts, line_ends, line_text, place, first, last = (
        x[full] for x in (line_starts, line_ends, line_text, place, first, last))
    later = repeated(mixed(prints.of(line_starts, line_ends), line_text))[1]
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=len(offsets) - 1)

    lowered = Fingerprints(data, lower=True).of(starts, ends)
    out["content"] = sequences(lowered, by_text[:-1], by_text[1:]).view(np.int64)
    return out, [line_text, place, last - first, sequences(lowered, first, last).view(np.int64)]


def _measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    line = [("place", pa.int32()), ("words", pa.int32()), ("line", pa.int64())]
    for row, data, offsets in text_blocks(batch.column(2)):
        measures, (text, *lines) = measure_block(data, offsets)
        bounds = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
        struct = pa.StructArray.from_arrays([pa.array(x, t) for x, (_, t) in zip(lines, line)], [n for n, _ in line])
        own = batch.slice(row, len(offsets) - 1)
        yield pa.RecordBatch.from_arrays(
            [own.column(0), own.column(1), own.column(3), *(pa.array(measures[k], pa.int64()) for k in [*_MEASURES, "content"]),
             pa.ListArray.from_arrays(pa.array(bounds), struct)], ["key", "host", "doc_id", *_MEASURES, "content", "lines"])


def apply_quality_rules(docs: DataFrame, host: str = "source", min_documents: int = 5, max_share: float = 0.1,
                        min_left: float = 0.5, keys: bool = False) -> DataFrame:
    """Measure every whole text and reject documents that consist mostly of their host's boilerplate.

    Lines are normalised (lower case, single spaces) and hashed. A line is boilerplate
    where more than ``max_share`` of a host's documents, and ``min_documents`` at least,
    hold it. Documents with the same words throughout count as one, so that copies of one
    text don't turn each other's lines into boilerplate. A document
    fails the base rules with under 50 words, or with over half of its words in repeated
    three-word windows; it is depleted if less than ``min_left`` of its words are left
    without boilerplate lines.

    One row per doc_id (repeated rows of one id: the largest of each measure): the
    measures, n_removed_words, removed_lines (places in the text, from 0), base_failed
    and kept, with ``keys`` also key (the row's ``row_key``). Null texts count as empty, null
    hosts as a host of their own, and rows without a doc_id as documents of their own.
    """
    measured = saved(map_arrow(
        docs.select(row_key(docs).alias("key"), docs[host].cast("string").alias("host"), docs["text"],
                    docs["doc_id"].cast("long")), _measure,
        "key long, host string, doc_id long, " + ", ".join(f"{k} long" for k in _MEASURES)
        + ", content long, lines array<struct<place:int,words:int,line:bigint>>"), "line-measures")
    lines = measured.select("key", "host", "content", F.inline("lines"))
    in_host = measured.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    frequent = (
        lines.select("host", "line", "content").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("holding")).filter(F.col("holding") >= min_documents)
        .join(in_host.withColumnRenamed("host", "in_host"), F.col("host").eqNullSafe(F.col("in_host")))
        .filter(F.col("holding") > max_share * F.col("documents"))
        .select(F.col("host").alias("in_host"), F.col("line").alias("frequent")))
    removed = (
        lines.join(frequent, F.col("host").eqNullSafe(F.col("in_host")) & (F.col("line") == F.col("frequent")))
        .groupBy(F.col("key").alias("of_doc"))
        .agg(F.sum("words").alias("n_removed_words"), F.sort_array(F.collect_set("place")).alias("removed_lines")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = (
        measured.groupBy("key").agg(*(F.max(k).alias(k) for k in ["doc_id", *_MEASURES]))
        .join(removed, F.col("key") == F.col("of_doc"), "left").drop("of_doc")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed")
                    & (F.col("n_words") - F.col("n_removed_words") >= min_left * F.col("n_words"))))
    return judged if keys else judged.drop("key")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return apply_quality_rules(read_table(spark, base_dir, "documents"))


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, without their hosts' boilerplate lines."""
    rules = apply_quality_rules(docs, keys=True).filter("kept").select(F.col("key").alias("of_doc"), "removed_lines")
    left = F.filter(F.split("doc.text", "\n"), lambda line, place: ~F.array_contains("removed_lines", place))
    text = F.when(F.size("removed_lines") > 0, F.array_join(left, "\n")).otherwise(F.col("doc.text"))
    judged = packed(docs, key=row_key(docs)).join(rules, F.col("key") == F.col("of_doc"))
    return with_text(judged.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*"))
