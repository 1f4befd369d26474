"""Fold accuracies of many classifier settings at once, from few passes over the data.

Logistic settings and folds share each pass: every fit that waits for a loss and its
gradient gets them from the same job. Fits that differ only in the number of iterations
are one fit, looked at on its way. Forests that differ only in depth are one forest, read
down to each depth: a tree's upper levels don't depend on how deep it may grow.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import new_output_dir, ship_package

BLOCK_ROWS = 2048
#: Steps that the optimiser remembers, and values that it compares to see whether it still gets on.
MEMORY, VALUES = 10, 20
TOLERANCE = 1e-6


class FoldBlocks:
    """Rows of word counts with labels 0, 1, ... as matrices of a few thousand rows of one fold each."""

    def __init__(self, train: DataFrame, fold_col: str = "fold"):
        ship_package(train.sparkSession)
        rows = train.select(F.col(fold_col).cast("int").alias("fold"), F.col("label").cast("double").alias("label"),
                            vector_to_array("features", "float32").alias("features"))
        self.table = (rows.mapInArrow(_blocks, "fold int, labels binary, features binary")
                      .repartition(train.sparkSession.sparkContext.defaultParallelism).persist())
        self.width = rows.select(F.size("features")).first()[0]
        self.labels = int(rows.agg(F.max("label")).first()[0]) + 1

    def summed(self, of_block: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of an array made from a block's fold, labels and features."""
        width = self.width

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for fold, labels, features in zip(*(c.to_pylist() for c in batch.columns)):
                    own = of_block(fold, np.frombuffer(labels), np.frombuffer(features, np.float32).reshape(-1, width).astype(float))
                    total = own if total is None else total + own
            if total is not None:
                yield pa.RecordBatch.from_pydict({"total": [total.tobytes()], "shape": [list(total.shape)]})

        parts = self.table.mapInArrow(add, "total binary, shape array<bigint>").collect()
        return sum(np.frombuffer(p.total).reshape(p.shape) for p in parts)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fold, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
        features = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(fold), -1)
        out = [(int(f), labels[at].tobytes(), features[at].astype(np.float32).tobytes())
               for f in np.unique(fold) for own in [np.flatnonzero(fold == f)]
               for at in np.split(own, range(BLOCK_ROWS, len(own), BLOCK_ROWS))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))],
                                         ["fold", "labels", "features"]) if out else batch.slice(0, 0)


class _Stuck(Exception):
    """No step along a direction improves the loss enough."""


def _direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """The quasi-Newton step against ``gradient``, by the last steps and changes of the gradient (newest first)."""
    out, kept = gradient.copy(), []
    for step, change in history:
        kept.append((step @ out) / (step @ change))
        out -= kept[-1] * change
    if history:
        step, change = history[0]
        if not step @ change >= 0:
            raise _Stuck
        out *= (step @ change) / (change @ change)
    for (step, change), a in zip(reversed(history), reversed(kept)):
        out += (a - (change @ out) / (step @ change)) * step
    return -out


def sparse_minimum(x: np.ndarray, l1: np.ndarray, iterations: int) -> Generator[np.ndarray, tuple[float, np.ndarray], list[np.ndarray]]:
    """Minimise a smooth loss plus ``l1`` times the sizes of x (orthant-wise limited-memory quasi-Newton).

    Yields points, is sent their smooth loss and gradient, and returns the point after each
    iteration, the start first. The list is shorter than ``iterations`` if the search ends before.
    """

    def with_l1(at, value, gradient):
        pulled = np.where(at != 0, gradient + np.sign(at) * l1, np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0))
        return value + l1 @ np.abs(at), pulled

    value, gradient = yield x
    full, pulled = with_l1(x, value, gradient)
    first, path, history, values, failed = full, [x], deque(maxlen=MEMORY), deque([np.inf], maxlen=VALUES), False
    while len(path) <= iterations:
        if len(values) > 1 and abs(full - max(values)) <= TOLERANCE * first:
            break
        if np.linalg.norm(pulled) <= max(TOLERANCE * abs(full), 1e-8):
            break
        try:
            way = _direction(pulled, history)
            way = np.where(way * pulled < 0, way, 0)
            orthant = np.where(x != 0, np.sign(x), -np.sign(pulled))
            slope, start = pulled @ way, len(path) == 1
            size = 0.5 / np.linalg.norm(gradient) if start else 1.0
            for trial in range(21):
                new = x + size * way
                new = np.where(np.sign(new) == np.sign(orthant), new, 0)
                new_value, new_gradient = yield new
                new_full, new_pulled = with_l1(new, new_value, new_gradient)
                new_slope = new_pulled @ way
                # The first trial is judged by the loss before the step, as in Spark's classifier: the models stay the same.
                if (new_full if trial else value) > full + 1e-4 * size * slope or new_slope > -0.9 * slope:
                    size *= 0.1 if start else 0.5
                elif new_slope < 0.9 * slope:
                    size *= 2.1
                else:
                    break
                if not 1e-10 <= size <= 1e10:
                    raise _Stuck
            else:
                raise _Stuck
        except _Stuck:
            if failed:
                break
            failed = True
            history.clear()
            continue
        failed = False
        history.appendleft((new - x, new_gradient - gradient))
        x, value, gradient, full, pulled = new, new_value, new_gradient, new_full, new_pulled
        values.append(full)
        path.append(x)
    return path


def logistic_fold_accuracies(blocks: FoldBlocks, folds: list[int], settings: list[dict]) -> list[float]:
    """Mean fold accuracy of multinomial elastic-net logistic regression for each of ``settings``.

    A setting has maxIter, regParam and elasticNetParam, the last two above 0. Features are
    standardised within each fold's training rows, as Spark's own classifier does.
    """
    width, labels = blocks.width, blocks.labels

    def sums(fold, label, x):
        out = np.zeros((len(folds), labels + 2 * width))
        out[folds.index(fold)] = np.concatenate([np.bincount(label.astype(int), minlength=labels), x.sum(0), (x * x).sum(0)])
        return out

    per_fold = blocks.summed(sums)
    penalties = sorted({(s["regParam"], s["elasticNetParam"]) for s in settings})
    longest = max(s["maxIter"] for s in settings)
    fits, scale, paths, waiting = {}, {}, {}, {}
    for i, fold in enumerate(folds):
        total = per_fold.sum(0) - per_fold[i]
        seen, n = total[:labels], total[:labels].sum()
        mean, squares = total[labels:labels + width] / n, total[labels + width:]
        spread = np.sqrt(np.maximum(squares - n * mean ** 2, 0) / max(n - 1, 1))
        scale[fold] = n, mean, np.divide(1, spread, out=np.zeros(width), where=spread > 0)
        start = np.zeros((labels, width + 1))
        start[:, -1] = np.log1p(seen) - np.log1p(seen).mean()
        for reg, share in penalties:
            l1 = np.full((labels, width + 1), reg * share)
            l1[:, -1] = 0
            # With one label there is nothing to learn: the start gives it to every row.
            key = fold, reg, share
            fits[key] = sparse_minimum(start.ravel(), l1.ravel(), longest if (seen > 0).sum() > 1 else 0)
            waiting[key] = next(fits[key])

    def plain(fold: int, x: np.ndarray) -> np.ndarray:
        """Weights of the raw features and the intercept, from those of the standardised ones."""
        _, mean, by = scale[fold]
        x = x.reshape(labels, width + 1)
        weights = x[:, :-1] * by
        return np.column_stack([weights, x[:, -1] - weights @ mean])

    while waiting:
        keys = list(waiting)
        losses = blocks.summed(_losses(np.array([k[0] for k in keys]), np.stack([plain(k[0], waiting[k]) for k in keys])))
        for key, own in zip(keys, losses):
            fold, reg, share = key
            n, mean, by = scale[fold]
            x, l2 = waiting[key].reshape(labels, width + 1).copy(), reg * (1 - share)
            raw = own[1:].reshape(labels, width + 1) / n
            x[:, -1] = 0
            gradient = np.column_stack([(raw[:, :-1] - raw[:, -1:] * mean) * by, raw[:, -1]]) + l2 * x
            try:
                waiting[key] = fits[key].send((own[0] / n + l2 / 2 * (x * x).sum(), gradient.ravel()))
            except StopIteration as end:
                paths[key] = end.value
                del waiting[key]

    ends = [(fold, plain(fold, path[min(s["maxIter"], len(path) - 1)])) for s in settings for fold in folds
            for path in [paths[fold, s["regParam"], s["elasticNetParam"]]]]
    of, weights = np.array([fold for fold, _ in ends]), np.stack([w for _, w in ends])

    def right(fold, label, x):
        own = np.flatnonzero(of == fold)
        best = np.stack([x @ weights[own, c, :-1].T + weights[own, c, -1] for c in range(labels)]).argmax(0)
        out = np.zeros(len(of))
        out[own] = (best == label[:, None]).sum(0)
        return out

    sizes = np.tile(per_fold[:, :labels].sum(1), len(settings))
    return (blocks.summed(right) / sizes).reshape(len(settings), len(folds)).mean(1).tolist()


def _losses(held_out: np.ndarray, weights: np.ndarray) -> Callable:
    """Loss and gradient of each fit on the rows outside its held-out fold."""

    def of_block(fold, label, x):
        own = np.flatnonzero(held_out != fold)
        out = np.zeros((len(weights), 1 + weights[0].size))
        if not len(own):
            return out
        margins = np.stack([x @ weights[own, c, :-1].T + weights[own, c, -1] for c in range(weights.shape[1])])
        margins -= margins.max(0)
        out[own, 0] -= sum(m[label == c].sum(0) for c, m in enumerate(margins))
        chances = np.exp(margins, out=margins)
        total = chances.sum(0)
        out[own, 0] += np.log(total).sum(0)
        chances /= total
        gradient = out[:, 1:].reshape(weights.shape)
        for c, chance in enumerate(chances):
            chance[label == c] -= 1
            gradient[own, c, :-1], gradient[own, c, -1] = chance.T @ x, chance.sum(0)
        return out

    return of_block


def forest_fold_accuracies(blocks: FoldBlocks, fold: int, model, depths: list[int]) -> list[float]:
    """Share of a fold's rows that a fitted forest labels rightly if its trees end at each of ``depths``."""
    spark = blocks.table.sparkSession
    path = new_output_dir(spark, "forest")
    model.write().save(path)
    node = F.col("nodeData")
    nodes = spark.read.parquet(os.path.join(path, "data")).select(
        "treeID", node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"), node["prediction"].alias("label"),
        node["impurityStats"].alias("counts"), node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("most")).toPandas().sort_values(["treeID", "id"])
    roots, feature, most, left, right, votes = _trees(nodes, depths)

    def right_ones(of, label, x):
        out = np.zeros(len(depths) + 1)
        if of == fold:
            rows, total = np.arange(len(x)), 0
            for at in roots:
                at = np.full(len(x), at)
                for _ in range(max(depths)):
                    at = np.where(x[rows, feature[at]] <= most[at], left[at], right[at])
                total = total + votes[at]
            out[:-1], out[-1] = (total.argmax(2) == label[:, None]).sum(0), len(x)
        return out

    hits = blocks.summed(right_ones)
    return (hits[:-1] / hits[-1]).tolist()


def _trees(nodes, depths: list[int]) -> tuple[np.ndarray, ...]:
    """Roots, splits and children of all nodes (leaves are their own children), and a leaf's votes for each depth.

    Two leaves that give the same label become one, as in a forest fitted to that depth.
    """
    own, ids = np.arange(len(nodes)), nodes["id"].to_numpy()
    roots = np.flatnonzero(ids == 0)
    first = own - ids
    leaf = nodes["left"].to_numpy() < 0
    left, right = (np.where(leaf, own, first + nodes[side].to_numpy()) for side in ("left", "right"))
    levels = [roots]
    while len(inner := levels[-1][~leaf[levels[-1]]]):
        levels.append(np.concatenate([left[inner], right[inner]]))
    label, counts = nodes["label"].to_numpy(), np.stack(nodes["counts"].to_numpy())
    ends = np.repeat(leaf[:, None], len(depths), 1)
    for depth, at in reversed(list(enumerate(levels))):
        a, b = left[at], right[at]
        ends[at] |= (np.array(depths) <= depth) | (ends[a] & ends[b] & (label[a] == label[b])[:, None])
    end = np.repeat(own[:, None], len(depths), 1)
    for at in levels:
        at = at[~leaf[at]]
        for child in (left[at], right[at]):
            end[child] = np.where(ends[at], end[at], child[:, None])
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return roots, np.maximum(nodes["feature"].to_numpy(), 0), nodes["most"].fillna(0).to_numpy(), left, right, shares[end]
