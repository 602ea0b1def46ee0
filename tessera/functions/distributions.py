"""Probability distributions applied to summary rows.

Statistics are first reduced to small per-group summary rows by Spark
aggregates; these functions then turn those summaries into probabilities.
Spark SQL has no ``erf`` or incomplete beta function, so the normal and
Student t tails run as vectorised pandas UDFs over the summary rows only.
Binomial terms are plain Spark expressions with literal coefficients.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def normal_quantile(q: float) -> float:
    """Standard normal quantile, used as a literal in plans."""
    return NormalDist().inv_cdf(q)


def _phi(x: float) -> float:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


@F.pandas_udf(DoubleType())
def normal_cdf(x: pd.Series) -> pd.Series:
    """Standard normal distribution function."""
    return x.map(lambda v: None if pd.isna(v) else _phi(float(v))).astype("float64")


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """Two-sided Student t probability P(|T| >= |t|)."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@F.pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    out = [
        None if (pd.isna(a) or pd.isna(b)) else t_two_sided(float(a), float(b))
        for a, b in zip(t, df)
    ]
    return pd.Series(out, dtype="float64")


def binomial_pmf(n: int, k: int, p: Column) -> Column:
    """P(X = k) for X ~ Binomial(n, p)."""
    if k < 0 or k > n:
        return F.lit(0.0)
    return F.lit(float(math.comb(n, k))) * F.pow(p, F.lit(k)) * F.pow(F.lit(1.0) - p, F.lit(n - k))


def binomial_cdf(n: int, k: int, p: Column) -> Column:
    """P(X <= k) for X ~ Binomial(n, p)."""
    if k < 0:
        return F.lit(0.0)
    k = min(k, n)
    total = binomial_pmf(n, 0, p)
    for i in range(1, k + 1):
        total = total + binomial_pmf(n, i, p)
    return total


def binomial_sf_inclusive(n: int, k: int, p: Column) -> Column:
    """P(X >= k), summed directly over the upper terms for accuracy."""
    if k <= 0:
        return F.lit(1.0)
    if k > n:
        return F.lit(0.0)
    total = binomial_pmf(n, k, p)
    for i in range(k + 1, n + 1):
        total = total + binomial_pmf(n, i, p)
    return total


def normal_cdf_np(x: np.ndarray) -> np.ndarray:
    """NumPy version for use inside Arrow batches."""
    return np.array([_phi(float(v)) for v in np.asarray(x, dtype="float64")])
