"""Model fitting helpers on MLlib, plus exact linear-model search from
sufficient statistics.

Feature scaling is fitted on training rows and applied as literal expressions
before ``VectorAssembler``, so the same statistics score every row. Penalised
least squares over long parameter grids uses one distributed scan for per-fold
Gram matrices (X'X, X'y, y'y); the p x p solves are tiny and run on the driver,
whatever the number of rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.features import ScaleStats


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def standardized(df: DataFrame, stats: ScaleStats, cols: list[str], keep: list[str]) -> DataFrame:
    """Columns ``keep`` plus each feature standardised with the fitted statistics."""
    return df.select(*keep, *[stats.standard(c).alias(c) for c in cols])


def minmaxed(df: DataFrame, stats: ScaleStats, cols: list[str], keep: list[str]) -> DataFrame:
    return df.select(*keep, *[stats.minmax(c).alias(c) for c in cols])


def prob_of(col: str = "probability", index: int = 1) -> Column:
    """Probability of one class from an MLlib probability vector."""
    return vector_to_array(F.col(col))[index]


def gram_by_fold(df: DataFrame, features: list[str], label: str, fold: str) -> dict:
    """Per-fold sums n, X'1, X'X, X'y, y'1, y'y from one aggregation (one scan)."""
    p = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    out = {}
    for r in df.groupBy(fold).agg(*aggs).collect():
        d = r.asDict()
        xx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xx[i, j] = xx[j, i] = d[f"sxx{i}_{j}"]
        out[d[fold]] = dict(
            n=float(d["n"]), sy=d["sy"], syy=d["syy"], sx=np.array([d[f"sx{i}"] for i in range(p)]),
            sxy=np.array([d[f"sxy{i}"] for i in range(p)]), sxx=xx,
        )
    return out


def add_stats(parts: list[dict]) -> dict:
    keys = ("n", "sy", "syy", "sx", "sxy", "sxx")
    return {k: sum(p[k] for p in parts) for k in keys}


def elastic_net_from_stats(s: dict, alpha: float, l1_ratio: float, tol: float = 1e-10, max_iter: int = 10_000,
                           start: np.ndarray | None = None):
    """Minimise 1/(2n)||y - b - Xw||^2 + alpha*r*||w||_1 + alpha*(1-r)/2*||w||^2 with
    features standardised (population std) by the statistics themselves.

    Returns (intercept, coefficients) in original feature units. Coordinate
    descent on the standardised covariance matrix (p x p); ``start`` (standardised
    coefficients, e.g. the solution at a nearby alpha) warm-starts it."""
    n = s["n"]
    mean_x = s["sx"] / n
    mean_y = s["sy"] / n
    cov = s["sxx"] / n - np.outer(mean_x, mean_x)
    cxy = s["sxy"] / n - mean_x * mean_y
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    ok = sd > 1e-12
    scale = np.where(ok, sd, 1.0)
    G = cov / np.outer(scale, scale)
    c = cxy / scale
    p = len(c)
    w = np.zeros(p) if start is None else np.where(ok, start * scale, 0.0)
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if not ok[j]:
                continue
            rho = c[j] - G[j] @ w + G[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (G[j, j] + l2)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    coef = np.where(ok, w / scale, 0.0)
    return mean_y - coef @ mean_x, coef


def elastic_net_path(s: dict, alphas: list[float], l1_ratio: float, tol: float = 1e-10, max_iter: int = 10_000):
    """``elastic_net_from_stats`` for many alphas at once: coordinate descent with
    every coordinate update applied to all alphas together (vectorised over the
    path). Returns (intercepts, coefficients) with one row per alpha."""
    n = s["n"]
    mean_x = s["sx"] / n
    mean_y = s["sy"] / n
    cov = s["sxx"] / n - np.outer(mean_x, mean_x)
    cxy = s["sxy"] / n - mean_x * mean_y
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    ok = sd > 1e-12
    scale = np.where(ok, sd, 1.0)
    G = cov / np.outer(scale, scale)
    c = cxy / scale
    a = np.asarray(alphas, dtype=float)
    l1, l2 = a * l1_ratio, a * (1 - l1_ratio)
    w = np.zeros((len(a), len(c)))
    active = np.ones(len(a), dtype=bool)
    for _ in range(max_iter):
        delta = np.zeros(len(a))
        for j in np.where(ok)[0]:
            rho = c[j] - w @ G[j] + G[j, j] * w[:, j]
            new = np.sign(rho) * np.maximum(np.abs(rho) - l1, 0.0) / (G[j, j] + l2)
            new = np.where(active, new, w[:, j])
            delta = np.maximum(delta, np.abs(new - w[:, j]))
            w[:, j] = new
        active &= delta >= tol
        if not active.any():
            break
    coef = np.where(ok[None, :], w / scale[None, :], 0.0)
    return mean_y - coef @ mean_x, coef


def least_squares_from_stats(s: dict):
    """Ordinary least squares with intercept from sufficient statistics."""
    n = s["n"]
    p = len(s["sx"])
    A = np.zeros((p + 1, p + 1))
    A[0, 0] = n
    A[0, 1:] = A[1:, 0] = s["sx"]
    A[1:, 1:] = s["sxx"]
    b = np.concatenate([[s["sy"]], s["sxy"]])
    sol = np.linalg.lstsq(A, b, rcond=None)[0]
    return sol[0], sol[1:]


def sse_from_stats(s: dict, intercept: float, coef: np.ndarray) -> float:
    """Sum of squared errors of (intercept, coef) on the rows summarised by ``s``."""
    n = s["n"]
    beta = np.concatenate([[intercept], coef])
    A = np.zeros((len(beta), len(beta)))
    A[0, 0] = n
    A[0, 1:] = A[1:, 0] = s["sx"]
    A[1:, 1:] = s["sxx"]
    b = np.concatenate([[s["sy"]], s["sxy"]])
    return float(max(s["syy"] - 2 * beta @ b + beta @ A @ beta, 0.0))


def linear_prediction(intercept: float, coef, features: list[str]) -> Column:
    expr = F.lit(float(intercept))
    for c, w in zip(features, coef):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr
