"""Helpers that the operators share: intermediate tables, tiles of hot groups, components."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(col):
    """Lower-case A-Z only, whatever the locale; null becomes the empty text."""
    return F.translate(F.coalesce(col, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later stages start from the files, so a lost executor costs no recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tiled(df: DataFrame, key: str, member: str, rows: int) -> DataFrame:
    """Deal every group of ``key`` into pairs of tiles, so that no task holds a whole hot group.

    A group of n members has ceil(n / rows) tiles. Each member is sent once to every pair of
    tiles that holds its own, so any two members of the group meet in at least one pair.
    Adds ``tile`` (own), ``left`` and ``right`` (the pair). Groups with one member are left out:
    nothing in them can meet.
    """
    sizes = df.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1")
    tiles = F.ceil(F.col("_n") / rows).cast("int")
    return (
        df.join(sizes, key)
        .withColumn("tile", F.pmod(F.xxhash64(member, F.lit("tile")), tiles).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumn("left", F.least("tile", "_other"))
        .withColumn("right", F.greatest("tile", "_other"))
        .drop("_n", "_other")
    )


class Forest:
    """Union-find over the numbers 0..n-1, fed with arrays of links."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join a[i] with b[i]: hook the larger root onto the smaller until nothing changes."""
        root = self.root
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
            self.root = root

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from each joined number to the smallest of its set."""
        joined = np.flatnonzero(self.root != np.arange(len(self.root)))
        return joined, self.root[joined]


def components(links: DataFrame) -> DataFrame:
    """The smallest member of the connected component of every node in ``links`` (a, b: long).

    Alternates two star operations until the links stop changing: each node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour. Every step is a grouped minimum
    and a join, so no component is ever gathered in one place. Returns ``node, component``.
    """
    spark = links.sparkSession
    step = written(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = None
    while True:
        both = step.unionByName(step.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .filter("a != b")
            .distinct()
        )
        step = written(small, "links")
        now = step.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    ends = step.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(step.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def binary(parts: Iterable[np.ndarray], kind: str) -> list[bytes]:
    """Arrays as little-endian bytes, for binary columns."""
    return [np.ascontiguousarray(p, dtype=kind).tobytes() for p in parts]
