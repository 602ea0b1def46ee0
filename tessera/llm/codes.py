"""Compress vectors to short codes: every part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.llm.whitening import by_length, whole_numbers
from tessera.operators.relational import of_known_size


def distances(values: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every entry."""
    return (values * values).sum(axis=1)[:, None] - 2 * (values @ book.T) + (book * book).sum(axis=1)


def nearest(values: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> None:
    """Bring ``code`` and ``error`` of one part up to date after the entries in ``moved`` have changed.

    A row whose own entry stayed where it was already knows its exact distance, and no other unmoved entry
    is nearer; only the moved ones can be. All other rows look at every entry. Ties go to the lower index.
    """
    active = np.flatnonzero(moved)
    if not len(active):
        return
    stale = moved[code]
    rows = np.flatnonzero(stale)
    far = distances(values[rows], book)
    code[rows] = far.argmin(axis=1)
    error[rows] = far[np.arange(len(rows)), code[rows]]
    rows = np.flatnonzero(~stale)
    far = distances(values[rows], book[active])
    at = far.argmin(axis=1)
    far, entry = far[np.arange(len(rows)), at], active[at]
    better = (far < error[rows]) | ((far == error[rows]) & (entry < code[rows]))
    code[rows[better]], error[rows[better]] = entry[better], far[better]


def compressed(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256.0) -> DataFrame:
    """Product codes of all vectors, with codebooks fitted to all of them by Lloyd's method.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; a component x counts as floor(scale * x). Vectors are
    cut into ``parts`` equal parts (if the length does not divide, the first ones are one longer). The codebook of
    each part starts as that part of the vectors with the smallest vec_ids. Every round assigns each part to the nearest entry and moves
    the entries to the floor of their parts' mean; unused ones stay. Parts are assigned again at the end.

    Returns ``vec_id, code`` (two hex digits for each part), ``error`` (squared distance to the entries),
    ``label_error`` (its sum over the vector's label, nulls being one label) and ``codebooks_sha256`` (of the final
    entries' components, joined by commas). Vectors that are null or empty, or hold null or non-finite
    components, are left out; those of different lengths have codebooks of their own. Components beyond 2^24
    after scaling are computed in unbounded whole numbers; an error that does not fit 64 bits stops the job.
    """
    kind = dict(vectors.dtypes)["label"]
    schema = f"vec_id long, label {kind}, x array<long>, code binary, part_error array<long>"
    found = f"vec_id long, label {kind}, code string, error long, codebooks_sha256 string"
    rows = whole_numbers(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"), scale)

    def matrix(column: pa.Array, kind: str = "i8") -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)

    def fit(rows: DataFrame) -> DataFrame:
        state = written(rows.select("vec_id", "label", "x", F.lit(b"").alias("code"), F.lit(None).cast("array<long>").alias("part_error")), "codes")
        first = np.array([r.x for r in state.select("vec_id", "x").orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()])
        books = np.array_split(first, parts, axis=1)
        moved = [np.ones(len(first), bool)] * parts
        cuts = np.cumsum([0, *[b.shape[1] for b in books]]).tolist()

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if not len(b):
                    continue
                x = matrix(b.column(2))
                small = max(np.abs(x).max(), *(np.abs(k).max() if k.size else 0 for k in books)) <= 2**24 / np.sqrt(x.shape[1])
                exact = "f8" if small else object  # doubles hold these sums exactly, and multiply faster
                known = b.column(4).null_count == 0
                code = np.frombuffer(b"".join(b.column(3).to_pylist()), "u1").reshape(len(b), parts).astype("i8") if known else np.zeros((len(b), parts), "i8")
                error = matrix(b.column(4), exact) if known else np.zeros((len(b), parts), exact)
                for p, book in enumerate(books):
                    nearest(x[:, cuts[p] : cuts[p + 1]].astype(exact), book.astype(exact), moved[p], code[:, p], error[:, p])
                errors = pa.ListArray.from_arrays(np.arange(len(b) + 1, dtype="i4") * parts, pa.array(error.ravel().tolist() if exact is object else error.ravel().astype("i8"), pa.int64()))
                yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array([c.tobytes() for c in code.astype("u1")], pa.binary()), errors], names=b.schema.names)

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """For each part and entry: how many parts it has in this task, and their sum."""
            sums, n = np.zeros((len(first), cuts[-1]), "i8"), np.zeros((parts, len(first)), "i8")
            for b in batches:
                x, code = matrix(b.column(0)), np.frombuffer(b"".join(b.column(1).to_pylist()), "u1").reshape(len(b), parts)
                for p in range(parts):
                    np.add.at(sums[:, cuts[p] : cuts[p + 1]], code[:, p], x[:, cuts[p] : cuts[p + 1]])
                    n[p] += np.bincount(code[:, p], minlength=len(first))
            part, entry = np.nonzero(n)
            of_part = [sums[e, cuts[p] : cuts[p + 1]].tolist() for p, e in zip(part, entry)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n[part, entry]), pa.array(of_part, pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

        for left in range(rounds, -1, -1):
            state = written(state.mapInArrow(assign, schema), "codes")
            if left:
                widest = max(b.shape[1] for b in books)
                sums = state.select("x", "code").mapInArrow(total, "part int, entry int, n long, sums array<long>")
                means = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(widest)]).alias("sums"))
                new = [b.copy() for b in books]
                for part, entry, n, s in means.collect():  # parts x entries rows at most
                    new[part][entry] = [v // n for v in s[: new[part].shape[1]]]
                moved = [(a != b).any(axis=1) for a, b in zip(books, new)]
                books = new
        text = ",".join(str(v) for book in books for v in book.ravel().tolist())
        error = F.aggregate("part_error", F.lit(0).cast("long"), lambda s, e: s + e)
        return state.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), error.alias("error"), F.lit(sha256(text.encode()).hexdigest()).alias("codebooks_sha256"))

    codes = by_length(rows, found, fit)
    by_label = of_known_size(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
