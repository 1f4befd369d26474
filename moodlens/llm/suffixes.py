"""Removal of repeated byte strings by hashed buckets of the strings at every offset."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.common import map_arrow, mixed, read_table, row_key, saved, text_blocks, with_text

LENGTH = 100
GRAM = 32
PIECE_BYTES = 1 << 22
_POSITION = np.uint64((1 << 24) - 1)


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket identifiers of all ``GRAM``-byte strings of ``data``, by their starts.

    The initial buckets are the 8-byte strings themselves. Each refinement doubles the
    length: a start's new bucket is named by its old one and the old one of a later offset.
    """
    n = len(data)
    padded = np.zeros(n + 2 * GRAM + 8, np.uint8)
    padded[:n] = data
    buckets = np.empty((n + 2 * GRAM) // 8 * 8, np.uint64)
    for i in range(8):
        buckets[i::8] = np.frombuffer(padded[i:i + len(buckets)], "<u8")
    length = 8
    while length < GRAM:
        buckets = mixed(buckets[:-length], buckets[length:])
        length *= 2
    return buckets[:n]


def string_buckets(buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bucket identifiers of the ``LENGTH``-byte strings that start ``at``, from those of shorter ones."""
    return mixed(mixed(buckets[at], buckets[at + GRAM]), mixed(buckets[at + 2 * GRAM], buckets[at + LENGTH - GRAM]))


def string_checks(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Second fingerprints (32 bits) of the ``LENGTH``-byte strings that start ``at``.

    They are polynomials of the bytes modulo 2**64, read off running sums, and so don't
    depend on the bucket identifiers.
    """
    base = 0x9E3779B97F4A7C15
    powers, inverse = (np.full(len(data) + 1, x, np.uint64) for x in (base, pow(base, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    inverse[1:] *= data
    inverse[0] = 0
    np.cumsum(inverse, out=inverse)
    return (mixed((inverse[at + LENGTH] - inverse[at]) * powers[at]) >> np.uint64(32)).astype(np.uint32)


def find_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut all ``LENGTH``-byte strings of the texts into runs of neighbours that share an anchor.

    A string's anchor is its ``GRAM``-byte string with the smallest bucket identifier (the
    first of equals), so equal strings have equal anchors at equal places. Returns for each
    run its text, first start, number of strings, its anchor's bucket, and a name that
    stands for all of its bytes.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    buckets = gram_buckets(data)
    least = buckets & ~_POSITION | np.arange(len(data), dtype=np.uint64)
    reach, width = 1, LENGTH - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least[:len(data) - LENGTH + 1] & _POSITION).astype(np.int64)
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = anchors[1:] != anchors[:-1]
    for edge in (offsets, offsets - LENGTH + 1):
        new[edge[(edge >= 0) & (edge < len(anchors))]] = True
    starts = np.flatnonzero(new)
    starts, ends = starts[:-1], starts[1:]
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = starts + LENGTH <= offsets[text + 1]
    text, starts, ends = text[whole], starts[whole], ends[whole]
    names = mixed(mixed(string_buckets(buckets, starts), string_buckets(buckets, ends - 1)), ends - starts)
    return text, starts - offsets[text], ends - starts, buckets[anchors[starts]], names


def _pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, start in its text, bytes and offsets; a long text comes in overlapping pieces."""
    for row, data, offsets in text_blocks(column):
        if len(data) <= PIECE_BYTES:
            yield row, 0, data, offsets
        else:
            for start in range(0, len(data) - LENGTH + 1, PIECE_BYTES - LENGTH + 1):
                piece = data[start:start + PIECE_BYTES]
                yield row, start, piece, np.array([0, len(piece)])


def _emit(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, names: np.ndarray,
          **second: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for runs of strings, which hold each name once: for its first place in this batch.

    Strings are equal if their names and their ``second`` keys (bucket or check) are.

    Places of later ones are settled here. They become rows with a negative number of
    strings, one for each stretch, spread by their place. A bucket that fills a text, or is
    in every text, so sends few rows to the task that compares it. Rows keep the order of
    the texts, in which they compress best.
    """
    (label, keys), = second.items()
    order = np.lexsort((starts, ids, names))
    same = (names[order][1:] == names[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    own = same & (ids[order][1:] == ids[order][:-1]) & (starts[order][1:] == starts[order][:-1])
    later = np.zeros(len(ids), bool)
    later[order[1:]] = same & ~own  # a repeated row isn't an earlier text

    order = np.lexsort((starts[later], ids[later]))
    i, s, c = (x[later][order] for x in (ids, starts, counts))
    begins = np.ones(len(i), bool)
    begins[1:] = (i[1:] != i[:-1]) | (s[1:] != s[:-1] + c[:-1])
    begins = np.flatnonzero(begins)
    c = np.add.reduceat(c, begins) if len(begins) else c
    i, s = i[begins], s[begins]
    spread = mixed(i.view(np.uint64), s)
    yield pa.RecordBatch.from_pydict({
        "name": np.append(names[~later], spread).view(np.int64),
        label: np.append(keys[~later], spread.astype(keys.dtype)).view(f"i{keys.itemsize}"),
        "start": np.append(starts[~later], s), "strings": np.append(counts[~later], -c),
        "doc_id": np.append(ids[~later], i)})


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    found = []
    for row, begin, data, offsets in _pieces(batch.column(1)):
        text, starts, counts, buckets, names = find_runs(data, offsets)
        found.append((ids[row + text], starts + begin, counts, names, buckets))
    *runs, buckets = (np.concatenate(x) for x in zip(*found))
    yield from _emit(*runs, bucket=buckets)


def _strings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The single strings of the runs in column 2, named by their own buckets."""
    found = []
    for row in range(len(batch)):
        data = np.frombuffer(batch.column(1)[row].as_buffer(), np.uint8)
        runs = batch.column(2)[row].values
        starts, counts = (runs.field(k).to_numpy() for k in ("start", "strings"))
        order = np.argsort(starts)
        starts, counts = starts[order], counts[order]
        ends = starts + counts + LENGTH - 1
        cut = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))  # runs that touch are read together
        for a, b in zip(cut, np.append(cut[1:], len(starts))):
            part = data[starts[a]:ends[b - 1]]
            at = np.concatenate([np.arange(s, s + c) for s, c in zip(starts[a:b], counts[a:b])])
            found.append((np.full(len(at), batch.column(0)[row].as_py()), at,
                          string_buckets(gram_buckets(part), at - starts[a]), string_checks(part, at - starts[a])))
    ids, at, names, checks = (np.concatenate(x) for x in zip(*found))
    yield from _emit(ids, at, np.ones(len(at), np.int64), names, check=checks)


def _cut(data: np.ndarray, spans: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which bytes the strings that start in ``spans`` (starts, numbers of strings) cover."""
    change = np.zeros(len(data) + 1, np.int32)
    for starts, counts in spans:
        np.add.at(change, starts, 1)
        np.add.at(change, starts + counts + LENGTH - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _remove(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = []
    for row in range(len(batch)):
        text = batch.column(1)[row]
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        lists = [batch.column(c)[row].values for c in (2, 3) if batch.column(c)[row].is_valid]
        gone = _cut(data, [(x.field("start").to_numpy(), x.field("strings").to_numpy()) for x in lists])
        kept = data[~gone].tobytes() if lists else data.tobytes()
        rows.append((len(data), len(data) - len(kept), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
                     hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if text.is_valid else None))
    arrays = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), *arrays],
                                     ["key", "doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _repeats(runs: DataFrame) -> DataFrame:
    """Per document the runs that also start earlier, and those still to be refined, if there are buckets.

    Sorting a bucket by name puts equal runs together, the earliest first. The first of a
    name is refined if the bucket holds other names too; a bucket with one name is done.
    Single strings have a second fingerprint, check, instead of a bucket.
    """
    bucket = "bucket" in runs.columns
    runs = runs.repartition("bucket" if bucket else "name")  # first, so that the structs below aren't shuffled
    first = F.first(F.struct("doc_id", "start")).over(
        Window.partitionBy("bucket" if bucket else "check", "name").orderBy("doc_id", "start"))
    settled = F.col("strings") < 0
    lists = {"repeats": settled | (first != F.struct("doc_id", "start"))}
    if bucket:
        names = Window.partitionBy("bucket")
        lists["open"] = ~lists["repeats"] & (F.min("name").over(names) != F.max("name").over(names))
    run = F.struct("start", F.abs("strings").alias("strings"))
    return (runs.select("doc_id", run.alias("run"), *(when.alias(name) for name, when in lists.items()))
            .filter(" or ".join(lists)).groupBy(F.col("doc_id").alias("of_doc"))
            .agg(*(F.collect_list(F.when(F.col(name), F.col("run"))).alias(name) for name in lists)))


def remove_repeats(docs: DataFrame, whole: bool = False) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    The string at each offset gets a bucket identifier, a 64-bit fingerprint made from those
    of shorter strings: 8 bytes, then 16, 32 and 100. No suffixes are sorted, and those of one
    text need no other text. Each 100-byte string has an anchor, its 32-byte string with the
    smallest identifier; neighbours with the same anchor form a run. Runs are grouped by their
    anchors: those that agree as a whole are settled together, and only strings whose anchor
    stands in different surroundings are compared one by one, by two fingerprints of 96 bits
    in all.

    Earlier means a smaller doc_id, or an earlier start in the same text; overlaps count,
    strings are judged on the input and none crosses two texts. One row for each input
    row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    text, without characters that a cut has split). With ``whole``, doc has all columns but the
    text in place of doc_id. A null text counts as empty and stays null. Rows without a doc_id are
    documents of their own, ordered by their keys, which come before usual ids. Rows that
    repeat a doc_id with its text don't count as earlier than each other.
    """
    # Without the other columns, all that the key doesn't tell is whether the row has a doc_id.
    doc = F.struct(*(docs[c] for c in docs.columns if c != "text")) if whole else docs["doc_id"].isNotNull()
    texts_by_id = docs.select(row_key(docs).alias("doc_id"), docs["text"].cast("binary").alias("text"), doc.alias("doc"))
    as_text = texts_by_id.select("doc_id", F.col("text").cast("string"))
    places = "start long, strings long, doc_id long"
    found = saved(_repeats(map_arrow(as_text, _runs, "name long, bucket long, " + places)), "suffix-runs")
    dealt = texts_by_id.repartition("doc_id")
    refined = _repeats(map_arrow(
        dealt.join(found.filter(F.size("open") > 0), F.col("doc_id") == F.col("of_doc"))
        .select("doc_id", "text", "open", "doc"), _strings, "name long, check int, " + places))  # the same columns: one shuffle of texts
    measures = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    left = map_arrow(
        dealt.join(found, F.col("doc_id") == F.col("of_doc"), "left").drop("of_doc")
        .join(refined.withColumnRenamed("repeats", "single"), F.col("doc_id") == F.col("of_doc"), "left")
        .select("doc_id", "text", "repeats", "single", "doc"), _remove,
        T.StructType([T.StructField("key", T.LongType()), texts_by_id.schema["doc"], *T._parse_datatype_string(measures)]))
    return left.drop("key") if whole else left.select(F.when(F.col("doc"), F.col("key")).alias("doc_id"), *left.columns[2:])


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings that stand earlier in the corpus."""
    return remove_repeats(read_table(spark, base_dir, "documents")).drop("kept")


def cut_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without strings that stand earlier; those left without any text are dropped.

    A document that was empty before stays. Repeated rows of one doc_id stay repeated.
    """
    left = remove_repeats(docs, whole=True).filter("n_removed < n_bytes or n_bytes = 0")
    return with_text(left.select(*((F.col("kept") if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns)))
