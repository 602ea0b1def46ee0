"""Exact quantiles of columns of any size, by narrowing value ranges over a few counting passes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx places a value within this share of the rows it has seen.
RANK_ERROR = 1e-4


@dataclass
class Range:
    """The values from low to high, known to hold the wanted position (counted from 0)."""

    position: float
    low: float
    high: float
    below: int  # rows under low
    rows: int  # rows from low to high
    inside: int  # rows strictly between them

    def holds(self, x) -> F.Column:
        return x.between(F.lit(self.low), F.lit(self.high))


def exact_quantiles(df: DataFrame, cols: list[str], probs: tuple[float, ...], range_rows: int = 1_000_000) -> dict[str, list[float | None]]:
    """Quantiles with linear interpolation between neighbours, equal to Spark's ``percentile``.

    ``percentile`` keeps every distinct value of a column in one buffer. Here, each round cuts the range that holds
    a wanted position to about a thousandth of its rows, between two approximate quantiles whose exact positions are
    then counted. Once at most ``range_rows`` rows lie strictly inside, ``percentile`` reads that range alone.
    Columns without values give nulls.
    """
    value = {c: F.col(c).cast("double") for c in cols}
    first = df.agg(*[f(value[c]).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]).first()
    ranges = {
        (c, p): Range((first[f"n{i}"] - 1) * p, first[f"low{i}"], first[f"high{i}"], 0, first[f"n{i}"], first[f"n{i}"])
        for i, c in enumerate(cols) if first[f"n{i}"] for p in probs
    }
    while wide := {k: r for k, r in ranges.items() if r.inside > range_rows}:
        near = df.agg(*[F.percentile_approx(F.when(r.holds(value[c]), value[c]), F.array(*map(F.lit, _around(r))), round(1 / RANK_ERROR)).alias(str(i)) for i, ((c, _), r) in enumerate(wide.items())]).first()
        counts = df.agg(*[
            F.count_if(test).alias(f"{name}{i}")
            for i, (c, _) in enumerate(wide)
            for name, test in (("under_low", value[c] < near[i][0]), ("to_low", value[c] <= near[i][0]), ("under_high", value[c] < near[i][1]), ("to_high", value[c] <= near[i][1]))
        ]).first()
        for i, r in enumerate(wide.values()):
            _narrow(r, *near[i], *(counts[f"{name}{i}"] for name in ("under_low", "to_low", "under_high", "to_high")))
    if not ranges:
        return {c: [None] * len(probs) for c in cols}
    found = df.agg(*[F.percentile(F.when(r.holds(value[c]), value[c]), (r.position - r.below) / max(r.rows - 1, 1)).alias(str(i)) for i, ((c, _), r) in enumerate(ranges.items())]).first()
    exact = dict(zip(ranges, found))
    return {c: [exact.get((c, p)) for p in probs] for c in cols}


def _around(r: Range) -> tuple[float, float]:
    """Shares of a range's rows that surely enclose the wanted position and the one after it."""
    at = (r.position - r.below) / r.rows
    return max(0.0, at - 3 * RANK_ERROR), min(1.0, at + 3 * RANK_ERROR + 2 / r.rows)


def _narrow(r: Range, low: float, high: float, under_low: int, to_low: int, under_high: int, to_high: int) -> None:
    """Take the two values as the new ends; if the position lies outside them, the side where it does lie."""
    end = r.below + r.rows
    if under_low > r.position:
        r.high, r.rows, r.inside = low, to_low - r.below, under_low - r.below
    elif to_high <= math.ceil(r.position):
        r.low, r.below, r.rows, r.inside = high, under_high, end - under_high, end - to_high
    else:
        r.low, r.high, r.below, r.rows, r.inside = low, high, under_low, to_high - under_low, max(0, under_high - to_low)
