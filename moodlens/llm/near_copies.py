"""Near-duplicate texts by BagMinHash signatures of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.llm.common import map_arrow, mixed, packed, read_table, saved, text_blocks
from moodlens.llm.graphs import connected_components
from moodlens.llm.words import Fingerprints, word_spans

SHINGLE = 5
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: So many of its rarest shingles does a text show to others before whole texts are compared.
HEAD = 128


def shingle_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, fingerprint and count of each text's distinct shingles of ``SHINGLE`` words.

    A shorter text has one shingle of all its words, a text without words none.
    """
    starts, ends = word_spans(data, offsets)
    by_text = np.searchsorted(starts, offsets)
    sizes = np.diff(by_text)
    words = np.append(Fingerprints(data).of(starts, ends), np.zeros(SHINGLE, np.uint64))
    text = np.repeat(np.arange(len(sizes)), np.where(sizes > 0, np.maximum(1, sizes - SHINGLE + 1), 0))
    at = np.arange(len(text)) - np.searchsorted(text, text) + by_text[text]
    keys = words[at]
    for i in range(1, SHINGLE):
        keys = mixed(keys, np.where(i < sizes[text], words[at + i], np.uint64(0)))
    order = np.argsort(mixed(keys, text), kind="stable")
    text, keys = text[order], keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(first)
    return text[first], keys[first], np.diff(np.append(first, len(keys)))


def signatures(texts: int, text: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """BagMinHash: registers that agree with a probability equal to the weighted Jaccard similarity.

    Each shingle has points in the plane of weight and time, at a density of one. A text
    sees those below the shingle's count; each falls into a random register, which keeps
    its earliest. Weights are cut at powers of two, so a count of n costs log n processes of
    points, and times beyond those that fill all registers aren't drawn.
    """
    low, high = np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64)
    parts = [(np.arange(len(keys)), low, high)]
    floor = 1
    while len(more := np.flatnonzero(counts > floor)):
        parts.append((more, np.full(len(more), floor), np.full(len(more), 2 * floor)))
        floor *= 2
    element, low, high = (np.concatenate(x) for x in zip(*parts))
    text, weight, seed = text[element], counts[element], mixed(keys[element], low)
    width = (high - low).astype(np.float64)
    total = np.bincount(text, weight * (low == 0), minlength=texts)
    out = np.full(texts * REGISTERS, np.inf)
    until = REGISTERS * (np.log(REGISTERS) + 2) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        left = np.flatnonzero(todo[text])
        time, state, k = np.zeros(len(left)), seed[left], 0
        while len(left):
            drawn = mixed(state, k)
            time -= np.log1p((drawn >> np.uint64(11)) * -2.0 ** -53) / width[left]
            early = time <= until[text[left]]
            left, time, state, k = left[early], time[early], drawn[early], k + 1
            drawn = mixed(state, REGISTERS)
            register = ((drawn >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
            height = low[left] + (drawn & np.uint64(0xFFFFFFFF)) * 2.0 ** -32 * width[left]
            seen = height < weight[left]
            np.minimum.at(out, text[left[seen]] * REGISTERS + register[seen], time[seen])
        todo &= np.isinf(out.reshape(texts, REGISTERS)).any(1)
        until *= 2
    return out.reshape(texts, REGISTERS)


def similarities(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of two texts in each row."""
    (text, keys, counts), (text_b, keys_b, counts_b) = shingle_counts(*left), shingle_counts(*right)
    texts = len(left[1]) - 1
    total = np.bincount(text, counts, minlength=texts) + np.bincount(text_b, counts_b, minlength=texts)
    text, counts = np.append(text, text_b), np.append(counts, counts_b)
    keys = mixed(np.append(keys, keys_b), text)
    order = np.argsort(keys, kind="stable")
    keys, text, counts = keys[order], text[order], counts[order]
    both = np.flatnonzero(keys[1:] == keys[:-1])
    shared = np.bincount(text[both], np.minimum(counts[both], counts[both + 1]), minlength=texts)
    return shared / np.maximum(1, total - shared)


def _sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_blocks(batch.column(1)):
        text, keys, counts = shingle_counts(data, offsets)
        texts = len(offsets) - 1
        content = [pa.array(np.bincount(text, counts, minlength=texts).astype(np.int64))]
        for salt in (1, 2):  # sums don't depend on the order of shingles
            sums = np.zeros(texts, np.uint64)
            np.add.at(sums, text, mixed(mixed(keys, salt), counts))
            content.append(pa.array(sums.view(np.int64)))
        rows = np.ascontiguousarray(signatures(texts, text, keys, counts)).view(np.uint64).reshape(texts, BANDS, ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (texts, 1))
        for i in range(ROWS):
            bands = mixed(bands, rows[:, :, i])
        bounds = pa.array(np.arange(texts + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).slice(row, texts), *content,
             pa.ListArray.from_arrays(bounds, pa.array(bands.ravel().view(np.int64)))],
            ["doc_id", "size", "content", "content_2", "bands"])


def _shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of a text; the second of two equal ones differs from the first."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for row, data, offsets in text_blocks(batch.column(1)):
        text, keys, counts = shingle_counts(data, offsets)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        yield pa.RecordBatch.from_pydict({
            "id": ids[row + np.repeat(text, counts)], "shingle": mixed(np.repeat(keys, counts), number).view(np.int64)})


def _sharing_rare_shingles(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs (id, leader) of different groups that can still be similar.

    Two similar texts share a part of their joint size. If each lists its shingles from the
    rarest on, they so have one in common among the first few: as many as a text may lack,
    with the smallest text in its buckets, and one more. Common passages come last in such
    a list, so texts that share only those don't meet.

    Texts that meet compare the heads of their lists. The head that ends earlier shows what
    its text has and the other lacks; a pair that lacks too much is dropped. The others pass
    once, at the first shingle that both have.
    """
    part = similarity / (1 + similarity)
    smallest = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    sizes = (members.join(smallest, "bucket").groupBy("id", "group", "size").agg(F.min("smallest").alias("smallest"))
             .withColumn("length", F.col("size") - F.ceil((F.col("size") + F.col("smallest")) * part - 1e-6) + 1))
    shingles = saved(map_arrow(texts.join(sizes.select("id"), "id"), _shingles, "id long, shingle long"), "shingles")
    holding = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    listed = (shingles.join(holding, "shingle").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("rarest")).join(sizes, "id"))
    head = F.slice("rarest", 1, HEAD)
    first = (listed.select("id", "group", "size", F.element_at(head, -1).alias("end"), head["shingle"].alias("head"),
                           F.explode(F.slice("rarest", F.lit(1), F.col("length").cast("int"))).alias("at"))
             .filter("at.texts > 1").select("*", F.col("at.shingle").alias("shingle")).drop("at"))
    first = saved(first, "rare-shingles")
    a, b = first.alias("a"), first.alias("b")
    both = F.array_intersect("a.head", "b.head")
    needed = F.ceil((F.col("a.size") + F.col("b.size")) * part - 1e-6)
    lacking = [F.size(f"{x}.head") - F.size(both) <= F.col(f"{x}.size") - needed for x in "ab"]
    alike = F.when(F.col("a.end") <= F.col("b.end"), lacking[0]).otherwise(lacking[1])
    once = (F.size(both) == 0) | (F.get(both, F.lit(0)) == F.col("a.shingle"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                   & (F.col("a.group") != F.col("b.group")) & alike & once)
            .select(F.col("a.group").alias("a"), F.col("b.group").alias("b"), F.col("a.id").alias("id"),
                    F.col("b.id").alias("leader")).distinct())


def _block(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return next(text_blocks(column, 1 << 60))[1:]


def _open_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one group."""
    several = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    return members.join(several.select("bucket"), "bucket")


def near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group texts whose five-word shingles, with their counts, are alike.

    BagMinHash signatures of 24 bands of 5 registers put alike texts into a common bucket;
    a pair at a similarity of 0.8 is missed once in 14,000 times. In each bucket the text
    that shares most buckets leads, and all others are compared with it, shingle by
    shingle. In buckets that still hold several groups, texts of different groups are
    compared if they share one of their rarest shingles, which similar texts must. So a
    bucket of thousands of copies costs few comparisons each, and no link is dropped. Texts
    with the same shingles are represented by their smallest doc_id.

    One row per doc_id: class_id (the smallest doc_id of its group, linked over any number
    of steps) and kept (whether it is that one). A null text counts as empty; texts without
    words are copies of each other. A null doc_id has no class and is kept. Repeated rows of
    one doc_id give one row.
    """
    given = docs.select(F.col("doc_id").cast("long"), "text")
    signed = saved(map_arrow(given.filter("doc_id is not null"), _sign,
                             "doc_id long, size long, content long, content_2 long, bands array<long>"), "signatures")
    first = signed.groupBy("content", "content_2").agg(F.min("doc_id").alias("id"))
    copies = signed.select("doc_id", "content", "content_2").distinct().join(first, ["content", "content_2"])
    bands = (signed.join(first.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
             .select(F.col("doc_id").alias("id"), "size", F.explode("bands").alias("bucket")).distinct())
    shared = bands.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = saved(bands.join(shared, "bucket"), "buckets")
    members = shared.join(shared.groupBy("id").agg(F.sum("members").alias("rank")), "id").select("bucket", "id", "size", "rank")
    groups = saved(shared.select("id", F.col("id").alias("group")).distinct(), "groups")
    texts = saved(given.join(groups, F.col("doc_id") == F.col("id")).select("id", "text").dropDuplicates(["id"]), "texts")

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in text_blocks(batch.column(2)):
            other = _block(batch.column(3).slice(row, len(offsets) - 1))
            alike = pa.array(similarities((data, offsets), other) >= similarity)
            yield pa.RecordBatch.from_arrays([c.slice(row, len(alike)).filter(alike) for c in batch.columns[:2]], ["a", "b"])

    def joined(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """The groups after comparing ``pairs``."""
        pairs = (pairs.join(texts, "id").withColumnRenamed("text", "text_a").drop("id")
                 .join(texts.withColumnRenamed("text", "text_b"), F.col("leader") == F.col("id")))
        links = map_arrow(pairs.select("a", "b", "text_a", "text_b"), compare, "a long, b long")
        moved = connected_components(links).withColumnRenamed("id", "group")
        return saved(groups.join(moved, "group", "left").select("id", F.coalesce("component", "group").alias("group")),
                     "groups")

    leading = (members.groupBy("bucket").agg(F.max(F.struct("rank", (-F.col("id")).alias("id"))).alias("first"))
               .select("bucket", (-F.col("first.id")).alias("leader")))
    groups = joined(groups, members.join(leading, "bucket").filter("id != leader")
                    .select(F.col("id").alias("a"), F.col("leader").alias("b"), "id", "leader").distinct())
    still_open = saved(_open_buckets(members.join(groups, "id")), "open-buckets")
    groups = joined(groups, _sharing_rare_shingles(still_open, texts, similarity))
    class_id = F.coalesce("group", "id")
    classes = copies.join(groups, "id", "left").select("doc_id", class_id.alias("class_id"))
    unnamed = given.filter("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("class_id"))
    return classes.union(unnamed).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_table(spark, base_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_copies(docs).filter("kept and doc_id is not null").select(F.col("doc_id").alias("of_doc"))
    named = packed(docs, key=docs["doc_id"].cast("long")).join(kept, F.col("key") == F.col("of_doc"), "left_semi")
    return named.select("doc.*").union(docs.filter("doc_id is null"))
