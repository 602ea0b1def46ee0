"""Language of texts by the nearest of several centroids of each language, in a space of letter trigrams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.operators.relational import of_known_size

#: Dimensions that trigrams are hashed to.
BITS = 14
#: Letters of a text that are counted at once.
STEP = 1 << 20


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool, sys.maxunicode + 1)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed trigram around a letter occurs; all that is no letter counts as a blank. None without any letter."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "u4")
    counts, letters = np.zeros(1 << BITS, "i8"), 0
    for i in range(0, len(points) - 2, STEP):
        part = points[i : i + STEP + 2]
        is_letter = letter_table()[part]
        part = part * is_letter
        mixed = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1]) * np.uint32(0x85EBCA6B) + part[2:]
        trigrams = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS))[is_letter[1:-1]]
        letters += len(trigrams)
        counts += np.bincount(trigrams.astype("i8"), minlength=1 << BITS)
    return counts if letters else None


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-30)


def spherical_means(points: np.ndarray, k: int, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` unit centroids of unit vectors and the smallest cosine of each to its own members.

    The first of the points, which come in no order, are the centres to start with.
    """
    centres = points[:k]
    for _ in range(steps):
        home = (points @ centres.T).argmax(axis=1)
        used = np.unique(home)
        new = unit(np.stack([points[home == c].sum(axis=0) for c in used]))
        if new.shape == centres.shape and np.allclose(new, centres, atol=1e-6):
            break
        centres = new
    near = points @ centres.T
    home = near.argmax(axis=1)
    used = np.unique(home)
    return centres[used], np.array([near[home == c, c].min() for c in used])


class Languages:
    """Centroids of all languages, and how each trigram is weighted."""

    def __init__(self, weight: np.ndarray, names: list[str], centres: np.ndarray, reach: np.ndarray):
        self.weight, self.names, self.centres, self.reach = weight, names, centres, reach

    def judge(self, texts: list[str | None]) -> list[tuple[str | None, float, bool]]:
        """Nearest language, cosine to its centroid and whether the text is farther from it than any learned one."""
        counts = [trigram_counts(t) for t in texts]
        known = [i for i, c in enumerate(counts) if c is not None]
        result: list[tuple[str | None, float, bool]] = [(None, 0.0, True)] * len(texts)
        if known and self.names:
            near = unit(np.log1p(np.stack([counts[i] for i in known]).astype("f4")) * self.weight) @ self.centres.T
            for i, row, c in zip(known, near, near.argmax(axis=1)):
                result[i] = (self.names[c], float(min(max(row[c], 0.0), 1.0)), bool(row[c] < self.reach[c]))
        return result


def fit(docs: DataFrame, sample_rows: int = 500, centroids: int = 8, seed: int = 3) -> Languages:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without a language are left out.

    Trigrams are weighted by the share of all documents that lack them. Each language's centroids come from
    spherical k-means over at most ``sample_rows`` of its texts, chosen at random; one task clusters one language.
    """
    known = docs.filter("lang IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of this task that have each trigram; the last row counts all texts."""
        n = np.zeros((1 << BITS) + 1, "i8")
        for b in batches:
            for text in b.column(0):
                if (counts := trigram_counts(text.as_py())) is not None:
                    n[:-1] += counts > 0
                    n[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["trigram", "n"])

    totals = np.zeros((1 << BITS) + 1)
    for trigram, n in known.select("text").mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n")).collect():
        totals[trigram] = n
    weight = np.log((1 + totals[-1]) / (1 + totals[:-1])).astype("f4") + 1

    # Only texts that chance puts among about twice as many as are wanted are ranked, however common their language is.
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11)
    sizes = of_known_size(known.groupBy("lang").agg(F.count(F.lit(1)).alias("_size")), "languages")
    drawn = known.select("doc_id", "lang").join(sizes, "lang").filter(place * F.col("_size").cast("double") <= F.lit(2.0**53 * (2 * sample_rows + 50)))
    ranks = drawn.withColumn("_n", F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id")))
    chosen = ranks.filter(F.col("_n") <= sample_rows)
    sample = known.join(written(chosen.select("doc_id").distinct(), "chosen"), "doc_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = [trigram_counts(t.as_py()) for t in b.column(2)]
            at = [None if c is None else np.flatnonzero(c).astype("i4") for c in counts]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(at, pa.list_(pa.int32())), pa.array([None if c is None else c[a] for c, a in zip(counts, at)], pa.list_(pa.int64()))],
                names=["lang", "place", "at", "counts"],
            )

    def cluster(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        points = np.zeros((len(table), 1 << BITS), "f4")
        for i, (at, n) in enumerate(zip(table.column("at"), table.column("counts"))):
            points[i, at.values.to_numpy()] = np.log1p(n.values.to_numpy())
        centres, reach = spherical_means(unit(points * weight), centroids)
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(centres), "centre": pa.array(list(centres), pa.list_(pa.float32())), "reach": reach.astype("f8")})

    found = sample.select("lang", place.alias("place"), "text").mapInArrow(vectors, "lang string, place long, at array<int>, counts array<long>").filter("at IS NOT NULL")
    rows = sorted(found.groupBy("lang").applyInArrow(cluster, "lang string, centre array<float>, reach double").collect())
    return Languages(weight, [r.lang for r in rows], np.array([r.centre for r in rows], "f4").reshape(len(rows), 1 << BITS), np.array([r.reach for r in rows]))


def identified(docs: DataFrame, languages: Languages) -> DataFrame:
    """Language of every whole text: ``doc_id, nearest, cosine, rejected``.

    ``nearest`` is the language of the nearest centroid, null for texts without a letter. A text that lies farther from
    that centroid than all texts it was made of is ``rejected``: it may be in none of the languages.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 200):
                part = b.slice(i, 200)
                nearest, cosine, rejected = zip(*languages.judge([t.as_py() for t in part.column(1)]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(nearest, pa.string()), pa.array(cosine, pa.float64()), pa.array(rejected)], names=["doc_id", "nearest", "cosine", "rejected"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(judge, "doc_id long, nearest string, cosine double, rejected boolean")
