"""Quality classifier: attention over a document's passages, learned from document labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.common import map_arrow, mixed, read_table, text_blocks
from moodlens.llm.words import Fingerprints, repeated, word_spans

PASSAGE_WORDS = 128
WIDTH = 24
#: Byte classes: lower case, upper case, digits, bytes of non-ASCII characters and control
#: characters share a class each; space, newline and the commonest marks have their own.
_CLASSES = np.zeros(256, np.int64)
for _class, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" ", b"\n", b".",
                                 b",", b"!?", b"#*$%&", b"|<>{}[]\\^~_", b"'\"`", b"()-:;", b"/=+@"), 1):
    _CLASSES[list(_bytes)] = _class
FEATURES = 256 + 1


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage of ``PASSAGE_WORDS`` words, and each text's first passage.

    Features are the square roots of the shares of pairs of neighbouring byte classes, and
    the share of words in three-word windows that the text repeats. A text without words
    has one passage.
    """
    starts, ends = word_spans(data, offsets)
    by_text = np.searchsorted(starts, offsets)
    counts = np.maximum(1, -(-np.diff(by_text) // PASSAGE_WORDS))
    first = np.append(0, np.cumsum(counts))
    text = np.repeat(np.arange(len(counts)), counts)
    word = by_text[text] + (np.arange(first[-1]) - first[text]) * PASSAGE_WORDS
    begins = np.append(starts, len(data))[word]
    begins[first[:-1]] = offsets[:-1]
    bounds = np.append(begins, len(data))
    passage = np.repeat(np.arange(first[-1]), np.diff(bounds))
    classes = _CLASSES[data]
    pairs = classes[:-1] * 16 + classes[1:]
    found = np.bincount(passage[:-1] * 256 + pairs, minlength=first[-1] * 256).reshape(-1, 256)
    out = np.zeros((first[-1], FEATURES), np.float32)
    out[:, :256] = np.sqrt(found / np.maximum(1, found.sum(1, keepdims=True)))
    if len(starts) > 2:
        words = Fingerprints(data).of(starts, ends)
        of = np.repeat(np.arange(len(counts)), np.diff(by_text))
        within = np.flatnonzero(of[2:] == of[:-2])
        often = within[repeated(mixed(mixed(mixed(words[within], words[within + 1]), words[within + 2]), of[within]))[0]]
        of_word = first[of] + (np.arange(len(starts)) - by_text[of]) // PASSAGE_WORDS
        out[:, 256] = np.bincount(of_word[often], minlength=first[-1]) / np.maximum(
            1, np.bincount(of_word, minlength=first[-1]))
    return out, first


class AttentionModel:
    """Gated attention: passages vote on where to look, their weighted mean decides."""

    def __init__(self, features: int = FEATURES, width: int = WIDTH, seed: int = 7):
        r = np.random.Generator(np.random.PCG64(seed))
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.centre, self.scale = np.zeros(features, np.float32), np.ones(features, np.float32)
        self.weights = {"encode": draw(features, width), "shift": np.zeros(width, np.float32), "look": draw(width, width),
                        "gate": draw(width, width), "attend": draw(width), "out": draw(width),
                        "bias": np.zeros(1, np.float32)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, counts = self.weights, first[:-1], np.diff(first)
        v = {"h": np.tanh(x @ w["encode"] + w["shift"])}
        v["t"], v["g"] = np.tanh(v["h"] @ w["look"]), 1 / (1 + np.exp(-(v["h"] @ w["gate"])))
        e = (v["t"] * v["g"]) @ w["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), counts))
        v["a"] = e / np.repeat(np.add.reduceat(e, starts), counts)
        v["z"] = np.add.reduceat(v["a"][:, None] * v["h"], starts)
        v["p"] = 1 / (1 + np.exp(-(v["z"] @ w["out"] + w["bias"])))
        return v

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self._forward((features - self.centre) * self.scale, first)["p"]

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400,
            rate: float = 0.01, decay: float = 0.01) -> AttentionModel:
        """Minimise the log loss of all documents with Adam."""
        self.centre = features.mean(0)
        self.scale = 1 / (features.std(0) + 0.02)
        x, w, counts = (features - self.centre) * self.scale, self.weights, np.diff(first)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        for step in range(1, steps + 1):
            v = self._forward(x, first)
            d = ((v["p"] - labels) / len(labels)).astype(np.float32)
            dz = np.repeat(d[:, None] * w["out"], counts, 0)
            da = (dz * v["h"]).sum(1)
            de = v["a"] * (da - np.repeat(np.add.reduceat(v["a"] * da, first[:-1]), counts))
            dt = de[:, None] * w["attend"] * v["g"] * (1 - v["t"] ** 2)
            dg = de[:, None] * w["attend"] * v["t"] * v["g"] * (1 - v["g"])
            dh = (v["a"][:, None] * dz + dt @ w["look"].T + dg @ w["gate"].T) * (1 - v["h"] ** 2)
            slopes = {"encode": x.T @ dh, "shift": dh.sum(0), "look": v["h"].T @ dt, "gate": v["h"].T @ dg,
                      "attend": (v["t"] * v["g"]).T @ de, "out": v["z"].T @ d, "bias": d.sum(keepdims=True)}
            for k, slope in slopes.items():
                m, s = moments[k]
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                w[k] -= rate * (m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8) + decay * w[k])
        return self


def _features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_blocks(batch.column(1)):
        features, first = passage_features(data, offsets)
        values = [features[a:b].tobytes() for a, b in zip(first, first[1:])]
        own = batch.slice(row, len(values))
        yield pa.RecordBatch.from_arrays([own.column(0), pa.array(values, pa.binary()), own.column(2)],
                                         ["doc_id", "features", "label"])


def train_quality_model(docs: DataFrame, labels: DataFrame, max_documents: int = 4096) -> AttentionModel:
    """Fit the model on ``max_documents`` labelled documents at most, in a fixed random order of their ids.

    Rows of ``labels`` (doc_id, quality) whose crc32(doc_id) is divisible by 5 are held out.
    Without any label all scores are 0.5.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("of_doc"), F.col("quality").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & ~is_held_out(F.col("of_doc"))).groupBy("of_doc").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("of_doc"), "of_doc").limit(max_documents))
    chosen = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("of_doc"))  # of max_documents rows at most
    rows = map_arrow(chosen.select(F.col("doc_id").cast("long"), "text", "label"), _features,
                     "doc_id long, features binary, label int").collect()
    model = AttentionModel()
    if rows:
        rows.sort(key=lambda r: (r["doc_id"], bytes(r["features"])))
        passages = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
        first = np.append(0, np.cumsum([len(p) for p in passages]))
        model.fit(np.concatenate(passages), first, np.array([r["label"] for r in rows], np.float32))
    return model


def is_held_out(doc_id):
    """Whether a document's label is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, model: AttentionModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1) and predicted, one row for each input row.

    Null texts count as empty and are scored as such. A null doc_id isn't held out. Only the
    text enters a score.
    """
    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in text_blocks(batch.column(1)):
            scores = model.score(*passage_features(data, offsets)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores)],
                                             ["doc_id", "score"])

    scored = map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the labelled documents and score every document."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, train_quality_model(docs, read_table(spark, base_dir, "labels")))
