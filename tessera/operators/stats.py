"""Statistics as distributed aggregations to sufficient statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.distributions import t_two_sided_p
from tessera.operators.ordering import average_ranks
from tessera.operators.relational import of_known_size


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null for a constant column
    (Spark's ``corr`` raises on a zero divisor in ANSI mode)."""
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    denom = F.sqrt(F.var_pop(xx) * F.var_pop(yy))
    return F.try_divide(F.covar_pop(xx, yy), F.when(denom > 0, denom))


PAIR = ("n", "mean_x", "mean_y", "xx", "yy", "xy", "low_x", "low_y", "high_x", "high_y")


def _pair_moments(x: np.ndarray) -> np.ndarray:
    """The ``PAIR`` figures of every two columns over the rows that have both, each as a matrix (xx, yy and xy
    are sums of products of deviations from the mean). NaN marks a missing value."""
    there = ~np.isnan(x)
    seen = there.astype("f8")
    shift = np.where(there, x, 0).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
    z = np.where(there, x - shift, 0)
    n, total, squares = seen.T @ seen, z.T @ seen, (z * z).T @ seen
    mean = total / np.maximum(n, 1)
    xx = np.maximum(squares - total * mean, 0)
    low, high = (np.stack([f(np.where(there & there[:, [j]], x, end), axis=0, initial=end) for j in range(x.shape[1])], axis=1) for f, end in ((np.min, np.inf), (np.max, -np.inf)))
    at = shift[:, None] + mean
    return np.stack([n, at, at.T, xx, xx.T, z.T @ z - total * mean.T, low, low.T, high, high.T])


def _joined_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``PAIR`` figures of two sets of rows together."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    dx, dy = b[1] - a[1], b[2] - a[2]
    apart = a[0] * share
    products = [a[3] + b[3] + apart * dx * dx, a[4] + b[4] + apart * dy * dy, a[5] + b[5] + apart * dx * dy]
    return np.stack([n, a[1] + share * dx, a[2] + share * dy, *products, *np.minimum(a[6:8], b[6:8]), *np.maximum(a[8:], b[8:])])


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns (diagonal included) over the rows that have both, in one scan.

    Each task multiplies its rows' value and presence matrices and hands on ten figures a pair. NaN counts
    as missing. r is null below two rows or if either column is constant there.
    """
    values = df.select(*[F.col(c).cast("double").alias(str(i)) for i, c in enumerate(cols)])
    nothing = df.sparkSession.range(1).select(*[F.lit(None).cast("double") for _ in cols])  # so that tables without rows have pairs, too

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = _pair_moments(np.zeros((0, len(cols))))
        for b in batches:
            moments = _joined_moments(moments, _pair_moments(np.column_stack([c.to_numpy(zero_copy_only=False).astype("f8") for c in b.columns])))
        x, y = np.indices(moments.shape[1:]).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (x, y, *moments.reshape(len(PAIR), -1))], names=["x", "y", *PAIR])

    def correlate(table: pa.Table) -> pa.Table:
        x, y = (cols[table.column(c)[0].as_py()] for c in "xy")
        n, _, _, xx, yy, xy, *ends = reduce(_joined_moments, np.column_stack([table.column(c).to_numpy() for c in PAIR]))
        varies = n >= 2 and ends[0] < ends[2] and ends[1] < ends[3] and xx * yy > 0
        return pa.table({"x": [x], "y": [y], "n": [int(n)], "r": pa.array([float(xy / np.sqrt(xx * yy)) if varies else None], pa.float64())})

    parts = values.unionAll(nothing).mapInArrow(measure, "x long, y long, " + ", ".join(f"{c} double" for c in PAIR))
    return parts.groupBy("x", "y").applyInArrow(correlate, "x string, y string, n long, r double")


def spearman_against(df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """Pearson and Spearman (average-rank) correlation of ``y`` with each of ``xs``.

    Ranks come from distinct-value tables with bucketed running counts, then are
    joined back to the rows; no single-task global sort. ``df`` is computed once and
    kept, as every column is read several times."""
    cols = [y] + xs
    ranked = rows = of_known_size(df.select(*cols), "measures")
    for c in cols:
        rk = of_known_size(average_ranks(rows, c, f"_rk_{c}"), "ranks")
        ranked = ranked.join(rk, c, "left")
    aggs = []
    for i, x in enumerate(xs):
        aggs += [
            F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull()).alias(f"_n{i}"),
            safe_corr(F.col(x), F.col(y)).alias(f"_p{i}"),
            safe_corr(F.col(f"_rk_{x}"), F.col(f"_rk_{y}")).alias(f"_s{i}"),
        ]
    wide = ranked.agg(*aggs)
    rows = [
        F.struct(F.lit(x).alias("x"), F.col(f"_n{i}").cast("long").alias("n"), F.col(f"_p{i}").alias("pearson"),
                 F.col(f"_s{i}").alias("spearman"))
        for i, x in enumerate(xs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def paired_t(df: DataFrame, a: str, b: str, by: list[str]) -> DataFrame:
    """Paired t test of a - b per group over complete pairs (two-sided p)."""
    d = (F.col(a) - F.col(b)).cast("double")
    s = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean_d"), F.stddev_samp(d).alias("sd_d")
    )
    ok = (F.col("n") >= 2) & (F.col("sd_d") > 0)
    t = F.when(ok, F.col("mean_d") / (F.col("sd_d") / F.sqrt(F.col("n"))))
    out = s.select(*by, F.col("n").cast("long"), "mean_d", F.when(F.col("n") >= 2, F.col("sd_d")).alias("sd_d"),
                   t.alias("t"), (F.col("n") - 1).cast("long").alias("df"))
    return out.withColumn("p", F.when(F.col("t").isNotNull(), t_two_sided_p(F.col("t"), F.col("df").cast("double"))))


def pooled_t(df: DataFrame, value: str, group: str, a, b, by: list[str] | None = None) -> DataFrame:
    """Pooled-variance two-sample t test of ``value`` between group levels a and b."""
    by = by or []
    x = F.col(value).cast("double")
    ga, gb = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    s = df.groupBy(*by).agg(
        F.count_if(ga & x.isNotNull()).alias("n1"), F.avg(F.when(ga, x)).alias("mean1"),
        F.var_samp(F.when(ga, x)).alias("var1"),
        F.count_if(gb & x.isNotNull()).alias("n2"), F.avg(F.when(gb, x)).alias("mean2"),
        F.var_samp(F.when(gb, x)).alias("var2"),
    )
    dfree = F.col("n1") + F.col("n2") - 2
    sp2 = ((F.col("n1") - 1) * F.col("var1") + (F.col("n2") - 1) * F.col("var2")) / dfree
    se = F.sqrt(sp2 * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    t = F.when(ok & (se > 0), (F.col("mean1") - F.col("mean2")) / se)
    out = s.select(*by, F.col("n1").cast("long"), "mean1", F.sqrt("var1").alias("std1"), F.col("n2").cast("long"),
                   "mean2", F.sqrt("var2").alias("std2"), t.alias("t"), dfree.cast("long").alias("df"))
    return out.withColumn("p", F.when(F.col("t").isNotNull(), t_two_sided_p(F.col("t"), F.col("df").cast("double"))))


def pooled_t_columns(df: DataFrame, values: list[str], group: str, a, b) -> DataFrame:
    """Pooled-variance two-sample t test of each column in ``values`` between
    group levels a (suffix 1) and b (suffix 0): one scan, one row per column."""
    ga, gb = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    aggs = []
    for i, v in enumerate(values):
        x = F.col(v).cast("double")
        aggs += [
            F.count_if(ga & x.isNotNull()).alias(f"n1_{i}"), F.avg(F.when(ga, x)).alias(f"m1_{i}"),
            F.var_samp(F.when(ga, x)).alias(f"v1_{i}"),
            F.count_if(gb & x.isNotNull()).alias(f"n0_{i}"), F.avg(F.when(gb, x)).alias(f"m0_{i}"),
            F.var_samp(F.when(gb, x)).alias(f"v0_{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(v).alias("column_name"), F.col(f"n1_{i}").alias("n1"), F.col(f"n0_{i}").alias("n0"),
                 F.col(f"m1_{i}").alias("mean1"), F.col(f"m0_{i}").alias("mean0"), F.col(f"v1_{i}").alias("v1"),
                 F.col(f"v0_{i}").alias("v0"))
        for i, v in enumerate(values)
    ]
    long = wide.select(F.inline(F.array(*rows)))
    dfree = F.col("n1") + F.col("n0") - 2
    sp2 = ((F.col("n1") - 1) * F.col("v1") + (F.col("n0") - 1) * F.col("v0")) / dfree
    se = F.sqrt(sp2 * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n0")))
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2)
    t = F.when(ok & (se > 0), (F.col("mean1") - F.col("mean0")) / se)
    out = long.select("column_name", F.col("n1").cast("long"), F.col("n0").cast("long"), "mean1", "mean0",
                      t.alias("t"), dfree.cast("long").alias("df"))
    return out.withColumn("p", F.when(F.col("t").isNotNull(), t_two_sided_p(F.col("t"), F.col("df").cast("double"))))


def moments(x: Column) -> list[Column]:
    """Centre, spread and shape aggregates of one column."""
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [
        F.count(x).alias("n"), F.avg(x).alias("mean"), q.alias("_q"), F.var_pop(x).alias("var_pop"),
        F.var_samp(x).alias("var_samp"), F.stddev_pop(x).alias("std_pop"), F.stddev_samp(x).alias("std_samp"),
        F.skewness(x).alias("skewness"), F.kurtosis(x).alias("kurtosis"),
    ]


def one_sample_z(df: DataFrame, value: str, by: list[str], mu0: float, sigma: float) -> DataFrame:
    """One-sample z test per group with a known sigma: n, mean, z, lower-tail and
    two-sided p-values. The data reduce to (n, mean) per group first."""
    summary = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("mean")
    )
    return z_from_summary(summary, mu0, sigma)


def z_from_summary(summary: DataFrame, mu0: float, sigma: float) -> DataFrame:
    """z = (mean - mu0) / (sigma / sqrt(n)) and its normal tail probabilities."""
    from tessera.functions.distributions import normal_cdf

    z = (F.col("mean") - F.lit(float(mu0))) / (F.lit(float(sigma)) / F.sqrt(F.col("n").cast("double")))
    out = summary.withColumn("z", z).withColumn("p_lower", normal_cdf(F.col("z")))
    return out.withColumn("p_two", F.lit(2.0) * F.least(F.col("p_lower"), F.lit(1.0) - F.col("p_lower")))
