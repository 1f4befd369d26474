"""Near duplicates among embeddings by products of quantised tiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.common import read_table, saved
from moodlens.llm.graphs import connected_components, local_components
from moodlens.session import ship_package

TILE = 4096
ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 100_000

_LINK = "of long, links long, reached long"
Codes = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantised(vectors: np.ndarray) -> Codes:
    """Int8 codes of unit vectors, their scales and the lengths of what the codes leave out."""
    scales = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(vectors - codes * scales[:, None], axis=1)


def linked_by_codes(left: Codes, right: Codes, threshold: float, unsure: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs whose codes prove a product of ``threshold`` or more, some rows at a time.

    With x = x' + e and y = y' + f for codes x', y', the products xy and x'y' differ by
    |e| + |f| + |e||f| at most. Pairs for which that leaves the answer open are marked in
    ``unsure``.
    """
    (a, scale_a, error_a), (b, scale_b, error_b) = left, right
    exact = np.float32 if a.shape[1] * 127 ** 2 < 1 << 24 else np.float64  # sums of codes stay whole numbers
    b = b.astype(exact).T
    slack = 1e-9  # for rounding in double precision
    for row in range(0, len(a), ROWS_AT_ONCE):
        rows = slice(row, row + ROWS_AT_ONCE)
        products = a[rows].astype(exact) @ b
        # The bound for a row's largest partner finds candidates in one pass over the products.
        lowest = threshold - error_a[rows] - error_b.max() * (1 + error_a[rows]) - slack
        i, j = np.nonzero(products * scale_b.astype(exact) >= (lowest / scale_a[rows] - 1e-3).astype(exact)[:, None])
        about = products[i, j].astype(np.float64) * scale_a[row + i] * scale_b[j]
        bound = error_a[row + i] + error_b[j] * (1 + error_a[row + i]) + slack
        linked = about - bound >= threshold
        left_open = ~linked & (about + bound >= threshold)
        unsure[row + i[left_open], j[left_open]] = True
        yield row + i[linked], j[linked]


def linked_exactly(left: np.ndarray, right: np.ndarray, unsure: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the ``unsure`` pairs of unit vectors with a product of ``threshold`` or more in double precision."""
    i, j = np.nonzero(unsure)
    for at in range(0, len(i), PAIRS_AT_ONCE):
        a, b = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
        linked = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
        yield a[linked], b[linked]


def _links(left: np.ndarray, right: np.ndarray, own: bool, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """For each vector with links its id, their number, and the smallest id that it reaches by them.

    ``left`` and ``right`` are the ids on both sides of ``pairs``. A tile's pairs with itself
    (``own``) come in both orders.
    """
    ids, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, j in pairs:
        i, j = place[i], place[len(left) + j]
        i, j = i[i != j], j[i != j]
        links += np.bincount(i, minlength=len(ids))
        if not own:
            links += np.bincount(j, minlength=len(ids))
        roots = local_components(len(ids), i, j, roots)
    found = np.flatnonzero(links)
    return pa.table({"of": ids[found], "links": links[found], "reached": ids[roots[found]]})


def _pack(table: pa.Table) -> pa.Table:
    """A tile's ids, codes and unit vectors, in order of their ids and without repeated rows."""
    ids = table["vec_id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    once = {(i, v.tobytes()): None for i, v in zip(ids.tolist(), vectors + 0.0)}  # -0.0 becomes 0.0
    ids, rows = zip(*sorted(once))
    codes = quantised(np.frombuffer(b"".join(rows)).reshape(len(ids), -1))
    return pa.table({
        "tile": table["tile"][:1].cast(pa.int64()), "size": table["size"][:1].cast(pa.int32()),
        "ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
        **{name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("codes", "scales", "errors"), codes)},
        "vectors": pa.array([[{"id": i, "vector": v} for i, v in zip(ids, rows)]],
                            pa.list_(pa.struct([("id", pa.int64()), ("vector", pa.binary())])))})


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more and keep one of each linked group.

    Tiles of some 4,096 vectors are multiplied pairwise as int8 codes with proven error
    bounds. Full vectors are fetched only for pairs that a bound leaves open, and multiplied in
    double precision. All pairs of tiles are compared, so the work grows with the square of
    the number of vectors, while a task holds two tiles and returns counts and one link per
    vector, however large a group is.

    One row for each input row: vec_id, n_links, component_id (the smallest vec_id reachable
    by links) and kept. Null and zero vectors, and those with null or non-finite components,
    link with nothing, nor do vectors of different lengths. Rows that repeat a vec_id with its
    vector count as one vector. Different vectors under one vec_id each have their links, which
    add up, but not with each other. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    every = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    fit = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = every.filter(F.col("vec_id").isNotNull() & fit)
    tiles = -(-usable.count() // TILE)
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, tiles)))
    sides = "ids binary, codes binary, scales binary, errors binary"
    packed = saved(
        usable.select(tile.alias("tile"), F.size("vector").alias("size"), "vec_id", "vector").groupBy("tile", "size")
        .applyInArrow(_pack, f"tile long, size int, {sides}, vectors array<struct<id: long, vector: binary>>"), "vector-tiles")
    coded = packed.drop("vectors")
    pairs = (
        coded.withColumn("partner", F.explode(F.sequence("tile", F.lit(max(0, tiles - 1)))))
        .join(coded.select(*(F.col(c).alias(f"{c}_b") for c in coded.columns)),
              (F.col("partner") == F.col("tile_b")) & (F.col("size") == F.col("size_b"))))

    def link(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        ids, codes = [], []
        for side in ("", "_b"):
            ids.append(np.frombuffer(row["ids" + side], np.int64))
            codes.append((np.frombuffer(row["codes" + side], np.int8).reshape(-1, row["size"]),
                          np.frombuffer(row["scales" + side]), np.frombuffer(row["errors" + side])))
        own = row["tile"] == row["tile_b"]
        unsure = np.zeros((len(ids[0]), len(ids[1])), bool)
        links = _links(*ids, own, linked_by_codes(*codes, threshold, unsure)).to_struct_array().combine_chunks()
        if own:
            unsure &= ids[0][:, None] != ids[1]
        places = [np.flatnonzero(unsure.any(axis)).astype(np.int32) for axis in (1, 0)]
        return pa.table({
            **{k: pa.array([row[k]], t) for k, t in (("tile", pa.int64()), ("tile_b", pa.int64()), ("size", pa.int32()))},
            "links": pa.ListArray.from_arrays(pa.array([0, len(links)], pa.int32()), links),
            **{k: pa.array([x], pa.list_(pa.int32())) for k, x in zip(("places", "places_b"), places)},
            "unsure": pa.array([np.packbits(unsure[np.ix_(*places)]).tobytes()], pa.binary())})

    def settle(pair: pa.Table, fetched: pa.Table) -> pa.Table:
        fetched = fetched.sort_by([("side", "ascending"), ("place", "ascending")])
        n = len(pair["places"][0])
        shape = n, len(fetched) - n
        unsure = np.unpackbits(np.frombuffer(pair["unsure"][0].as_py(), np.uint8), count=shape[0] * shape[1]).reshape(shape)
        ids = fetched["id"].to_numpy()
        unit = np.frombuffer(b"".join(fetched["vector"].to_pylist())).reshape(len(ids), -1)
        own = pair["tile"][0] == pair["tile_b"][0]
        return _links(ids[:n], ids[n:], own, linked_exactly(unit[:n], unit[n:], unsure, threshold))

    keys = ["tile", "tile_b", "size"]
    compared = saved(pairs.groupBy(*keys).applyInArrow(
        link, "tile long, tile_b long, size int, links array<struct<of: long, links: long, reached: long>>, "
              "places array<int>, places_b array<int>, unsure binary"), "vector-tile-pairs")
    still_open = compared.filter(F.size("places") > 0).drop("links")
    side = lambda n, tile, places: F.struct(F.lit(n).alias("side"), F.col(tile).alias("of_tile"), F.col(places).alias("places"))
    named = [F.col(k).alias(f"for_{k}") for k in keys]
    wanted = (still_open.select(*named, F.inline(F.array(side(0, "tile", "places"), side(1, "tile_b", "places_b"))))
              .withColumn("place", F.explode("places")).drop("places"))
    full = (packed.select(F.col("tile").alias("of_tile"), F.col("size").alias("for_size"), F.posexplode("vectors").alias("place", "v"))
            .select("of_tile", "for_size", "place", "v.id", "v.vector"))
    fetched = wanted.join(full, ["of_tile", "for_size", "place"]).groupBy(*(f"for_{k}" for k in keys))
    settled = still_open.groupBy(*keys).cogroup(fetched).applyInArrow(settle, _LINK)
    linked = saved(compared.select(F.inline("links")).union(settled), "vector-links")
    counts = linked.groupBy("of").agg(F.sum("links").alias("links"))
    components = connected_components(linked.select(F.col("of").alias("a"), F.col("reached").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (every.select("vec_id").join(counts, F.col("vec_id") == F.col("of"), "left")
            .join(components, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
