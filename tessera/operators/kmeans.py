"""Seeded k-means for several numbers of clusters and starts, in shared passes over the points.

MLlib draws the first centres of every start. All starts then take their steps together: each pass over the
points, held as NumPy blocks, hands on one small sum for every centre, whatever the number of points.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Squared distances held at a time, few enough for a core's cache.
HELD = 100_000


@dataclass(frozen=True)
class Clusters:
    """Centres found by k-means, and the summed squared distance of all points to their nearest centre in the last step."""

    centers: np.ndarray
    cost: float

    def nearest(self, cols: list[str]) -> Column:
        """The number of the centre that is nearest to the point with coordinates ``cols``."""
        centers = self.centers

        @F.pandas_udf("int")
        def number(at: pd.DataFrame) -> pd.Series:
            found = [_closeness(part, centers).argmin(axis=1) for part in _parts(at.to_numpy(dtype=float), len(centers))]
            return pd.Series(np.concatenate(found) if found else [], dtype="int32")

        return number(F.struct(*cols))


def _parts(x: np.ndarray, centers: int) -> Iterator[np.ndarray]:
    rows = max(1, HELD // centers)
    return (x[i : i + rows] for i in range(0, len(x), rows))


def _closeness(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every centre, less the row's own squared length."""
    return x @ (-2.0 * centers.T) + (centers * centers).sum(axis=1)


def _blocks(points: DataFrame):
    """The points as cached NumPy matrices."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                yield pa.RecordBatch.from_pylist([{"n": len(b), "at": b.column(0).flatten().to_numpy().tobytes()}])

    packed = points.select(vector_to_array("features").alias("at")).mapInArrow(pack, "n long, at binary")
    return packed.rdd.map(lambda r: np.frombuffer(r.at).reshape(r.n, -1)).persist(StorageLevel.MEMORY_AND_DISK)


def kmeans(points: DataFrame, starts: list[tuple[int, int]], steps: int = 100, tol: float = 1e-6) -> list[Clusters]:
    """Clusters of the vectors ``features`` for each ``(k, seed)`` of ``starts``.

    A start ends when no centre moves by more than ``tol``, or after ``steps``. Do not cache ``points``: the draws
    of the first centres then keep decoded copies of their own."""

    def first(start: tuple[int, int]) -> np.ndarray:
        return np.array(KMeans(k=start[0], seed=start[1], maxIter=0, featuresCol="features").fit(points).clusterCenters())

    with ThreadPoolExecutor(2) as pool:
        centers = list(pool.map(first, starts))
    costs, moving, blocks = [0.0] * len(starts), list(range(len(starts))), _blocks(points)
    for _ in range(steps):
        now = np.concatenate([centers[i] for i in moving])
        ends = np.cumsum([0, *[len(centers[i]) for i in moving]])

        def add(held: Iterator[np.ndarray], now: np.ndarray = now, ends: np.ndarray = ends) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            sums, cost = np.zeros((len(now), now.shape[1] + 1)), np.zeros(len(ends) - 1)
            for x in held:
                for part in _parts(x, len(now)):
                    close, rows = _closeness(part, now), np.arange(len(part))
                    member = np.zeros(close.shape)
                    for j, (a, b) in enumerate(zip(ends, ends[1:])):
                        near = a + close[:, a:b].argmin(axis=1)
                        member[rows, near] = 1.0
                        cost[j] += close[rows, near].sum()
                    cost += (part * part).sum()
                    sums += member.T @ np.column_stack([part, np.ones(len(part))])
            yield sums, cost

        found = blocks.mapPartitions(add).collect()  # a few numbers for each centre and partition
        sums, cost = (sum(parts) for parts in zip(*found))
        still = []
        for j, i in enumerate(moving):
            own = sums[ends[j] : ends[j + 1]]
            new = np.where(own[:, -1:] > 0, own[:, :-1] / np.maximum(own[:, -1:], 1), centers[i])
            if ((new - centers[i]) ** 2).sum(axis=1).max() > tol * tol:
                still.append(i)
            centers[i], costs[i] = new, float(cost[j])
        moving = still
        if not moving:
            break
    blocks.unpersist()
    return [Clusters(c, max(cost, 0.0)) for c, cost in zip(centers, costs)]
