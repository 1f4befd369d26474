"""A byte-level language model (prediction by partial matching) and scores of documents under it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.common import map_arrow, read_table, saved, text_blocks
from moodlens.llm.words import Fingerprints, word_spans

#: A byte's longest context: so many bytes before it, whatever words they belong to.
ORDER = 5
FOLDS = 10
#: What occurs more often than this part of all training bytes is frequent: fewer than 2**24 sequences and words.
FREQUENT = 2.0 ** -23
#: Stands before and behind each text; UTF-8 has no such byte.
END = 255
#: Contexts are spread over so many groups by their last two bytes.
SHARDS = 256
BLOCK_BYTES = 1 << 21
#: Greater than all keys.
NO_KEY = np.iinfo(np.int64).max
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and key (a fingerprint below 0) of all words and of one empty word at the end of each text."""
    starts, ends = word_spans(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    last = offsets[1:]
    starts, ends, text = np.append(starts, last), np.append(ends, last), np.append(text, np.arange(len(last)))
    return text, Fingerprints(data, lower=True).of(starts, ends).view(np.int64) | np.int64(-1 << 63)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of all bytes and of each text's end, in their order.

    A key holds the ``ORDER`` bytes before and the byte itself.
    """
    texts = np.arange(len(offsets) - 1)
    ends = offsets[1:] + ORDER * texts
    own = np.ones(len(data) + ORDER * len(texts), bool)
    own[ends[:, None] + np.arange(ORDER)] = False
    padded = np.full(len(own) + 8, END, np.uint8)
    padded[ORDER:ORDER + len(own)][own] = _LOWERED[data]
    own[ends] = True
    keys = np.ndarray(len(own), ">u8", padded, strides=(1,))[own].astype(np.uint64)  # eight bytes from each place on
    return np.repeat(texts, np.diff(offsets) + 1), (keys >> np.uint64(56 - 8 * ORDER)).view(np.int64)


def _count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The distinct words and sequences of each run of texts, and how often they occur in training texts."""
    held = batch.column(0).to_numpy(zero_copy_only=False)
    for row, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
        for part in (_words, _sequences):
            text, keys = part(data, offsets)
            out = held[row + text]
            trained, times = np.unique(keys[~out], return_counts=True)
            others = np.setdiff1d(keys[out], trained)
            yield pa.RecordBatch.from_pydict({"key": np.append(trained, others), "n": np.append(times, np.zeros(len(others), np.int64))})


def _step(own: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """log10 chance of a byte or, if it is new in its context, of the escape.

    Every kind of follower gives half of one of its counts to the escape. A context without any costs nothing.
    """
    return np.log10(np.where(total > 0, np.where(own > 0, own - 0.5, kinds / 2), 1) / np.where(total > 0, total, 1))


def log_chances(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the chance of each sequence's last byte after the others.

    ``keys`` are distinct and hold all sequences whose contexts end with the same two bytes;
    ``pairs`` counts how often each byte follows another in the whole corpus.
    """
    out, new = np.zeros(len(keys)), np.ones(len(keys), bool)
    byte, last, singles = keys & 255, keys >> 8 & 255, pairs.sum(0)
    # What a longer context has ruled out: the counts that its followers have in the next shorter one, and their number.
    ruled_out, kinds_out = lambda own: 0, 0
    for order in range(ORDER, -1, -1):
        if order > 1:
            _, first, which = np.unique(keys & (1 << 8 * order + 8) - 1, return_index=True, return_inverse=True)
            own = np.bincount(which, counts)[which]
            context = np.unique(keys >> 8 & (1 << 8 * order) - 1, return_inverse=True)[1]
            known = first[own[first] > 0]
            over = lambda values, known=known, context=context: np.bincount(
                context[known], values[known], minlength=context.max(initial=0) + 1)[context]
            total, kinds = over(own), over(np.ones(len(keys)))
        elif order == 1:
            own, total, kinds = pairs[last, byte], pairs.sum(1)[last], (pairs > 0).sum(1)[last]
            over = lambda values: ((pairs > 0) @ singles)[last]
        else:
            own, total, kinds = singles[byte], singles.sum(), (singles > 0).sum()
        log = _step(own, total - ruled_out(own), kinds - kinds_out)
        out[new] += log[new]
        new &= own == 0
        ruled_out, kinds_out = over, kinds
    out[new] -= np.log10(256 - kinds_out)
    return out


class FrequentChances:
    """A hash table with one place for each hash; keys that find theirs taken are kept in a sorted list."""

    def __init__(self, keys: np.ndarray, chances: np.ndarray):
        self.shift = np.uint64(63 - len(keys).bit_length())
        places, first = np.unique(self._places(keys), return_index=True)
        self.keys = np.full(1 << 64 - int(self.shift), NO_KEY)
        self.chances = np.zeros(len(self.keys))
        self.keys[places], self.chances[places] = keys[first], chances[first]
        keys, chances = np.delete(keys, first), np.delete(chances, first)
        order = np.argsort(keys)
        self.others, self.their_chances = np.append(keys[order], NO_KEY), np.append(chances[order], 0)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        places >>= self.shift
        return places.view(np.int64)

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's chance, 0 for those that aren't frequent, and where these are."""
        places = self._places(keys)
        out, left = self.chances.take(places), np.flatnonzero(self.keys.take(places) != keys)
        at = np.searchsorted(self.others, keys[left])
        known = self.others[at] == keys[left]
        out[left] = np.where(known, self.their_chances[at], 0)
        return out, left[~known]


def is_held_out(doc_id: Column) -> Column:
    """One document in ``FOLDS``, by its id; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def train(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Count words and sequences of bytes, and give all that occur in ``docs`` a chance, held-out ones too.

    Returns a table (key, n: how often training texts have it, log10_chance: of a word by
    smoothed counts, of a sequence's last byte by the model), and the numbers of training
    tokens and bytes.
    """
    counts = map_arrow(docs.select(is_held_out(F.col("doc_id")), F.col("text").cast("string")), _count, "key long, n long")
    counts = saved(counts.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    words, sequences = counts.filter("key < 0"), counts.filter("key >= 0")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    found = sequences.groupBy((F.col("key") % 65536).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(65536)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(256, 256)

    def spell(table: pa.Table) -> pa.Table:
        chances = log_chances(table["key"].to_numpy(), table["n"].to_numpy(), pairs)
        return pa.table({"key": table["key"], "n": table["n"], "log10_chance": chances})

    spelled = (sequences.withColumn("shard", F.pmod(F.hash(F.shiftright("key", 8) % 65536), F.lit(SHARDS)))
               .groupBy("shard").applyInArrow(spell, "key long, n long, log10_chance double"))
    base = F.log10((F.col("n") + 0.1) / (tokens + 0.1 * (distinct + 1)))
    return saved(words.withColumn("log10_chance", base).union(spelled), "chances"), tokens, int(pairs.sum())


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every whole text with a model that learns from all documents but one in ten.

    The model predicts a text byte by byte, in lower case (A-Z), and then its end. A byte's
    context is the ``ORDER`` bytes before it, across words; if the byte is new there, the model
    escapes to the context that is one byte shorter, and so on to none, each time without the
    bytes that the longer context has ruled out. Each distinct sequence of a context and a byte
    gets its chance once. Frequent ones are sent to all tasks, and the others are joined.

    One row for each input row: doc_id, held_out, n_tokens (words and one end), n_known (those
    that training texts have), train_tokens, base_score (log10 probability by smoothed
    counts of tokens) and score (log10 probability by the model). A null text counts as
    empty, and has an end too. Without training texts all bytes are equally likely. Other
    columns are ignored.
    """
    chances, tokens, size = train(docs)
    frequent = chances.filter(F.col("n") > size * FREQUENT).toArrow().sort_by([("n", "descending"), ("key", "ascending")])
    keys, values = frequent["key"].to_numpy(), frequent["log10_chance"].to_numpy()

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table = FrequentChances(keys, values)
        for row, data, offsets in text_blocks(batch.column(3), BLOCK_BYTES // 8):
            texts = len(offsets) - 1
            text, key = _words(data, offsets)
            chance, rare = table.of(key)
            n_tokens, base = np.bincount(text, minlength=texts), np.bincount(text, chance, texts)
            known = n_tokens - np.bincount(text[rare], minlength=texts)
            owner, word = text[rare], key[rare]
            text, key = _sequences(data, offsets)
            chance, rare = table.of(key)
            model = np.bincount(text, chance, texts)
            owner, key = np.append(owner, text[rare]), np.append(word, key[rare])
            order = np.lexsort((key, owner))
            owner, key = owner[order], key[order]
            first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))[:len(key)])
            rest = pa.StructArray.from_arrays([pa.array(key[first]), pa.array(np.diff(np.append(first, len(key))).astype(np.int32))],
                                              ["key", "times"])
            bounds = np.searchsorted(owner[first], np.arange(texts + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, texts) for c in range(3)), *map(pa.array, (n_tokens, known, base, model)),
                 pa.ListArray.from_arrays(bounds, rest)],
                ["row", "doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"])

    scored = saved(map_arrow(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id")),
                    F.col("text").cast("string")), score,
        "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, model double, "
        "rare array<struct<key:bigint,times:int>>"), "scored-texts")
    is_word, log = F.col("key") < 0, F.col("times") * F.col("log10_chance")
    rare = (scored.select("row", F.inline("rare")).join(chances, "key").groupBy(F.col("row").alias("of_row"))
            .agg(F.sum(F.when(is_word & (F.col("n") > 0), F.col("times"))).alias("more_known"),
                 F.sum(F.when(is_word, log)).alias("more_base"), F.sum(F.when(~is_word, log)).alias("more_model")))
    both = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    return scored.join(rare, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "held_out", "n_tokens", both("known").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("model").alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is under a language model trained on nine documents in ten."""
    return score_documents(read_table(spark, base_dir, "documents"))
