"""Exact top-k search on a bit-sliced index, and near-duplicate vectors by spherical k-means cells."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import Forest, components, written
from tessera.operators.ordering import hash_fraction
from tessera.operators.relational import of_known_size


def sound(vector) -> F.Column:
    """Whether a vector is there, not empty, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def unit_vector(vector) -> F.Column:
    """A vector of length 1 in the same direction. Components are divided by the largest one first, so that squares
    neither vanish nor overflow. Both divisors are lambda arguments, which Spark computes once a vector."""
    divided = lambda v, by: F.transform(F.array(by), lambda d: F.transform(v, lambda x: x / d))
    scaled = divided(vector, F.array_max(F.transform(vector, F.abs)))
    return F.transform(scaled, lambda v: divided(v, F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)))[0])[0]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("f8")
    return flat.reshape(len(column), -1)


def quantised(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    """Components as floor(scale * x); those beyond 2^62 count as 2^62."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(matrix(column) * scale), -(2.0**62), 2.0**62).astype("i8")


class BitSlicedIndex:
    """Whole-number attributes of many rows, each kept as one bitmap for every binary digit."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low = values.min(axis=0)
        above = (values - self.low).astype("u8")
        self.digits = max(1, int(above.max()).bit_length())
        words = -(-self.rows // 64)
        padded = np.zeros((words * 64, values.shape[1]), "u8")
        padded[: self.rows] = above
        self.slices = np.stack(
            [np.ascontiguousarray(np.packbits((padded >> np.uint64(i) & np.uint64(1)).astype("u1"), axis=0, bitorder="little").T).view("u8") for i in range(self.digits)]
        )  # digit, attribute, word
        self.everyone = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view("u8")

    def weighted_sum(self, weights: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Digits of sum(weight * attribute) for all rows at once, and the constant to add to it.

        A weight adds its attribute's slices once for each of its own digits, shifted; a negative one
        adds their complements. Slices of one place are added three at a time: their exclusive or stays
        in the place and their majority is carried to the next.
        """
        top = (1 << self.digits) - 1
        size = np.abs(weights)
        constant = sum(w * (low + top if w < 0 else low) for w, low in zip(weights.tolist(), self.low.tolist()))
        flip = np.where(weights < 0, ~np.uint64(0), np.uint64(0))[:, None]
        signed = self.slices ^ flip
        places: list[list[np.ndarray]] = [[] for _ in range(self.digits + int(size.max()).bit_length() + int(size.astype(bool).sum()).bit_length() + 1)]
        for j in range(int(size.max()).bit_length()):
            used = np.flatnonzero(size >> j & 1)
            if len(used):
                for i in range(self.digits):
                    places[i + j].append(signed[i, used])
        total = []
        for p, stack in enumerate(places):
            here = np.concatenate(stack) if stack else np.zeros((1, self.slices.shape[2]), "u8")
            while len(here) > 1:
                n = len(here) // 3
                if n:
                    a, b, c = here[:n], here[n : 2 * n], here[2 * n : 3 * n]
                    odd = a ^ b
                    carry = (a & b) | (c & odd)
                    here = np.concatenate([odd ^ c, here[3 * n :]])
                else:
                    carry, here = here[:1] & here[1:], here[:1] ^ here[1:]
                if p + 1 < len(places):
                    places[p + 1].append(carry)
            total.append(here[0])
        return total, constant

    def largest(self, total: list[np.ndarray], k: int, without: np.ndarray) -> np.ndarray:
        """Row numbers of the k largest sums, found from the most significant slice down.

        Rows still level after the last slice tie exactly; those that come first are taken.
        """
        level = self.everyone.copy()
        for row in without:
            level[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        chosen, n = np.zeros_like(level), 0
        for digits in reversed(total):
            ahead = level & digits
            more = int(np.bitwise_count(ahead).sum())
            if n + more > k:
                level = ahead
            else:
                chosen |= ahead
                n += more
                level &= ~digits
            if n == k:
                break
        rows = np.flatnonzero(np.unpackbits(chosen.view("u1"), bitorder="little"))
        ties = np.flatnonzero(np.unpackbits(level.view("u1"), bitorder="little"))[: k - n]
        return np.concatenate([rows, ties])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, tile_rows: int = 32_768, tile_queries: int = 1_024) -> DataFrame:
    """The k vectors with the largest inner product for every query, exact for quantised components.

    Both tables hold ``vec_id`` and ``embedding``; a component x counts as floor(scale * x). Rows are dealt
    into tiles with a bit-sliced index each, queries into blocks, and every block meets every tile in one
    task, which hands on k rows a query. A query is not compared with rows of its own vec_id, and vectors
    only with those of equal length. Vectors that are null, empty, or hold null or non-finite components
    take no part. Scores beyond 64 bits are given as the nearest number that fits.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller vec_id.
    """
    def usable(df: DataFrame) -> DataFrame:
        whole = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return whole.filter(sound("embedding") & F.col("vec_id").isNotNull()).withColumn("length", F.size("embedding"))

    rows, asked = usable(vectors), usable(queries)
    row_tiles, query_tiles = rows.count() // tile_rows + 1, asked.count() // tile_queries + 1

    def deal(df: DataFrame, own: str, tiles: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(tiles))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            left = left.sort_by("vec_id")
            ids, values = left.column("vec_id").to_numpy(), quantised(left.column("embedding"), scale)
            index = BitSlicedIndex(values)
            for query, weights in zip(right.column("vec_id").to_pylist(), quantised(right.column("embedding"), scale)):
                if weights.any():
                    total, constant = index.weighted_sum(weights)
                else:
                    total, constant = [np.zeros_like(index.everyone)], 0
                own = np.arange(*np.searchsorted(ids, [query, query + 1]))
                for row in index.largest(total, k, own).tolist():
                    score = sum((int(d[row >> 6]) >> (row & 63) & 1) << p for p, d in enumerate(total))
                    found.append((query, int(ids[row]), max(-(2**63), min(score + constant, 2**63 - 1))))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["length", "row_tile", "query_tile"]
    near = (
        deal(rows, "row_tile", row_tiles, "query_tile", query_tiles).groupBy(*keys)
        .cogroup(deal(asked, "query_tile", query_tiles, "row_tile", row_tiles).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def cell_centres(vectors: DataFrame, cells: int, share: float, seed: int = 7) -> np.ndarray:
    """Unit centres of spherical k-means, fitted on about ``share`` of the vectors (unit length), or all if it is 1 or more.

    The fit reads its rows several times, so they are chosen and written once."""
    chosen = written(vectors.filter(hash_fraction(["unit"], seed) < share).select("unit"), "sample")
    sample = chosen.select(array_to_vector("unit").alias("features"))
    model = KMeans(k=max(2, cells), distanceMeasure="cosine", seed=seed, maxIter=10).fit(sample)
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, cell_rows: int = 20_000, max_cells: int = 4_096, sample_rows: int = 100_000, tile_rows: int = 8_192, reach: float = 1.0
) -> DataFrame:
    """Link vectors of one label with a cosine of at least ``threshold`` and keep one of each group.

    Equal vectors collapse first. Spherical k-means, fitted on about ``sample_rows`` vectors (all, if fewer), gives every
    vector its cell. A vector is also a guest in each cell where a partner could live: two vectors that are
    ``threshold`` apart can lie on different sides of the border between two centres only if both are near
    it. Of two cells, only one sends its guests to the other, so that a pair meets once. With ``reach`` 1 this
    bound is the proven one and no link is lost; a smaller value visits fewer cells and may lose links between
    vectors that differ mostly across a border. In each cell, members and guests are compared in blocks of
    matrix products in double precision. Cells beyond ``tile_rows`` are split over several tasks.

    Returns one row per vector: ``vec_id, n_links`` (other vectors linked directly, copies included),
    ``component_id`` (smallest vec_id reachable) and ``kept``. Vectors without a label, null, zero, or with
    null or non-finite components link with nothing, and vectors of different lengths not with each other.
    """
    base = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = base.filter(sound("embedding") & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0))
    distinct = written(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).withColumn("unit", unit_vector("embedding")),
        "vectors",
    )
    alone = F.lit(0).cast("long").alias("n_links")
    n, width = distinct.agg(F.count("*"), F.max(F.size("unit"))).first()
    if not n:
        return base.select("vec_id", alone, F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    padded = F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("unit")))
    rows = distinct.select("label", F.size("unit").alias("size"), "first_id", "copies", padded.alias("unit"))
    centres = cell_centres(rows, min(max_cells, math.ceil(n / cell_rows)), sample_rows / n)
    between = np.maximum(0, 2 - 2 * centres @ centres.T)
    slope = math.sqrt(1 - threshold**2) / threshold * reach

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            near = matrix(pa.chunked_array([b.column(b.schema.get_field_index("unit"))])) @ centres.T
            home = near.argmax(axis=1)
            behind = near.max(axis=1, keepdims=True) - near  # along the line between the two centres
            across = np.sqrt(np.maximum(0, between[home] - behind**2))
            here, there = home[:, None], np.arange(len(centres))
            sends = (there == here) | ((there > here) == ((there + here) % 2 == 0))  # the smaller cell if their sum is even, else the larger
            row, cell = np.nonzero((behind <= slope * across + 1e-9) & sends)
            own = home[row] == cell
            missing = np.setdiff1d(np.arange(len(b)), row[own])  # a centre met twice
            row, cell, own = np.concatenate([row, missing]), np.concatenate([cell, home[missing]]), np.concatenate([own, np.ones(len(missing), bool)])
            out = b.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell.astype("i4")), pa.array(own)], names=[*out.schema.names, "cell", "member"])

    kind = dict(distinct.dtypes)["label"]
    guests = written(rows.mapInArrow(visit, f"label {kind}, size int, first_id long, copies long, unit array<double>, cell int, member boolean"), "cells")
    tiles = guests.groupBy("label", "size", "cell").agg(
        F.ceil(F.sum(F.col("member").cast("int")) / tile_rows).cast("int").alias("member_tiles"), F.ceil(F.count("*") / tile_rows).cast("int").alias("guest_tiles")
    ).filter("member_tiles > 0")
    cells = guests.join(of_known_size(tiles, "tiles"), ["label", "size", "cell"])

    def deal(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("first_id"), F.col(own + "s")).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1)))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return pa.table({n: pa.array([], pa.int64()) for n in ("first_id", "linked", "root")})
        ids, copies, units = left.column("first_id").to_numpy(), left.column("copies").to_numpy(), matrix(left.column("unit"))
        guest, guest_copies, points = right.column("first_id").to_numpy(), right.column("copies").to_numpy(), matrix(right.column("unit"))
        away = ~right.column("member").to_numpy()
        nodes, number = np.unique(np.concatenate([ids, guest]), return_inverse=True)
        sets, linked = Forest(len(nodes)), np.zeros(len(nodes), "i8")
        for i in range(0, len(guest), 512):
            a, b = np.nonzero(points[i : i + 512] @ units.T >= threshold)
            a += i
            other = guest[a] != ids[b]
            a, b = a[other], b[other]
            np.add.at(linked, number[len(ids) + a], copies[b])
            sets.link(number[len(ids) + a], number[b])
            a, b = a[away[a]], b[away[a]]  # two members meet twice, once with each as the guest
            np.add.at(linked, number[b], guest_copies[a])
        seen = np.flatnonzero(linked)
        return pa.table({"first_id": nodes[seen], "linked": linked[seen], "root": nodes[sets.root[seen]]})

    keys = ["label", "size", "cell", "member_tile", "guest_tile"]
    found = written(
        deal(cells.filter("member").toDF(*cells.columns), "member_tile", "guest_tile").groupBy(*keys)
        .cogroup(deal(cells, "guest_tile", "member_tile").groupBy(*keys))
        .applyInArrow(compare, "first_id long, linked long, root long"),
        "found",
    )
    linked = found.groupBy("first_id").agg(F.sum("linked").alias("linked"))
    reached = components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first_id")
    groups = distinct.select("label", "embedding", "first_id", "copies").join(linked, "first_id", "left").join(reached, "first_id", "left")
    groups = groups.filter("copies > 1 OR linked IS NOT NULL OR component IS NOT NULL")  # the others stand alone, as do vectors without a group
    links = F.coalesce(F.col("linked") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component", "first_id", "vec_id")
    hashed = F.xxhash64("embedding").alias("hash")  # first in the key, so that sorting hardly ever compares whole vectors
    return base.select("*", hashed).join(groups.select("*", hashed), ["hash", "label", "embedding"], "left").select(
        "vec_id", links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
