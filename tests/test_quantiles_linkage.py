"""Exact quantiles by narrowing ranges, correlations with gaps, and single-linkage merge trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.stats import correlation_matrix

PROBS = (0.0, 0.25, 0.5, 0.731, 1.0)


def test_quantiles_equal_percentile(spark):
    n = F.col("id")
    df = spark.range(50_000).select(
        n.alias("unique"),
        F.when(n % 3 > 0, 7.0).otherwise(n % 1000).alias("one_value_in_most_rows"),
        F.when(n % 5 > 0, F.exp(n % 997 / 3.0)).alias("wide_and_with_gaps"),
        F.lit(None).cast("double").alias("none"),
        F.lit(2).alias("constant"),
    )
    want = df.agg(*[F.percentile(F.col(c).cast("double"), F.array(*map(F.lit, PROBS))).alias(c) for c in df.columns]).first()
    for range_rows in (100, 1_000_000):
        got = exact_quantiles(df, df.columns, PROBS, range_rows)
        assert got["none"] == [None] * len(PROBS)
        for c in set(df.columns) - {"none"}:
            assert got[c] == pytest.approx(want[c], rel=1e-12), (c, range_rows)


def test_correlations_with_gaps_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4)) + [0, 1e6, 0, 5]
    x[:, 2] += x[:, 0]
    x[:, 3] = np.where(np.arange(500) % 2, 0.1, np.nan)
    x[rng.random((500, 4)) < 0.2] = np.nan
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in x], "a double, b double, c double, d double").repartition(7)
    got = {(r.x, r.y): (r.n, r.r) for r in correlation_matrix(df, df.columns).collect()}
    assert len(got) == 16
    for i, a in enumerate("abcd"):
        for j, b in enumerate("abcd"):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            n, r = got[a, b]
            assert n == both.sum()
            assert r is None if "d" in (a, b) else r == pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], abs=1e-9)
    empty = correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert len(empty) == 4 and all(r.n == 0 and r.r is None for r in empty)


def brute_merges(ids, points):
    """Distances of all merges, and the clusters (as sets) after each distance, from all pairs."""
    away = np.sqrt(((points[:, None] - points[None]) ** 2).sum(-1))
    cluster = {i: frozenset([i]) for i in ids}
    distances, made = [], set()
    for a, b in sorted(((i, j) for i in range(len(ids)) for j in range(i)), key=lambda p: away[p]):
        one, two = cluster[ids[a]], cluster[ids[b]]
        if one != two:
            distances.append(away[a, b])
            made.add((min(min(one), min(two)), max(min(one), min(two)), len(one | two)))
            cluster |= dict.fromkeys(one | two, one | two)
    return distances, made
