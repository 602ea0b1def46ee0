"""Used-car price regression: linear, ridge, lasso and elastic net; coefficients,
cross-validation and an elastic-net penalty search."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import ScaleStats, one_hot_columns
from tessera.operators.metrics import regression_metrics
from tessera.operators.models import (
    add_stats, assemble, elastic_net_path, gram_by_fold, least_squares_from_stats, linear_prediction, sse_from_stats, standardized,
)
from tessera.operators.ordering import OCC, content_key, expand_occurrences, hash_fraction
from tessera.plans.cars import CATEGORIES, REFERENCE_YEAR
from tessera.sources import read_table

SEED = 42
TEST_FRACTION = 0.3
LABEL = "price"
# Penalised models of the comparison: (name, alpha, l1 ratio); alpha 0 is least squares.
MODELS = [("linear", 0.0, 0.0), ("ridge", 1.0, 0.0), ("lasso", 1.0, 1.0), ("elastic_net", 1.0, 0.5)]


def car_design(spark: SparkSession, data_dir: str, seed: int = SEED) -> tuple[DataFrame, list[str]]:
    """Model rows: features, label (price x 1000), a row key and the train/test part."""
    raw = read_table(spark, data_dir, "car_listings")
    base = expand_occurrences(raw, raw.columns)
    keyed = base.withColumn("_u", hash_fraction(raw.columns, seed, OCC)).withColumn(
        "row_key", content_key(raw.columns, seed)
    )
    ind = one_hot_columns(raw, CATEGORIES, drop_first=True)
    df = keyed.select(
        "row_key",
        F.when(F.col("_u") < TEST_FRACTION, F.lit("test")).otherwise(F.lit("train")).alias("part"),
        F.col("Present_Price").cast("double").alias("Present_Price"),
        F.col("Kms_Driven").cast("double").alias("Kms_Driven"),
        F.col("Owner").cast("double").alias("Owner"),
        (F.lit(REFERENCE_YEAR) - F.col("Year")).cast("double").alias("age"),
        *ind,
        (F.col("Selling_Price") * 1000).cast("double").alias(LABEL),
    )
    feats = [c for c in df.columns if c not in ("row_key", "part", LABEL)]
    return df, feats


def spark_penalty(alpha: float, l1_ratio: float, n: int, label_std: float) -> tuple[float, float]:
    """MLlib (regParam, elasticNetParam) for the penalty
    alpha*r*||w||_1 + alpha*(1-r)/2*||w||^2 on 1/(2n)-scaled squared error, and for
    ridge (r = 0) alpha*||w||^2 on the plain sum of squares.

    MLlib divides both label and penalty by the label's std. That leaves the L1 part as
    it is and weakens the L2 part by the std, which is put back here."""
    if alpha == 0:
        return 0.0, 0.0
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio) * label_std / (1 if l1_ratio else n)
    lam = l1 + l2
    return lam, (l1 / lam if lam > 0 else 0.0)


def fit_models(spark: SparkSession, data_dir: str):
    """Fit every model on standardised training rows; returns (scored rows, fitted)."""
    df, feats = car_design(spark, data_dir)
    train = df.where(F.col("part") == "train")
    stats = ScaleStats.fit(train, feats)
    std_df = assemble(standardized(df, stats, feats, ["row_key", "part", LABEL]), feats).cache()
    tr = std_df.where(F.col("part") == "train")
    n, label_std = tr.agg(F.count(F.lit(1)), F.stddev_samp(LABEL)).first()
    fitted, scored = {}, None
    for name, alpha, ratio in MODELS:
        reg, en = spark_penalty(alpha, ratio, n, label_std or 1.0)
        lr = LinearRegression(
            featuresCol="features", labelCol=LABEL, regParam=reg, elasticNetParam=en, standardization=False,
            solver="normal" if en == 0 else "auto", maxIter=500, tol=1e-9,
        )
        m = lr.fit(tr)
        fitted[name] = m
        s = m.transform(std_df).select(F.lit(name).alias("model"), "part", LABEL, "prediction")
        scored = s if scored is None else scored.unionByName(s)
    return scored, fitted, feats, stats


def car_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test R squared, MAE, MSE and RMSE of each linear model."""
    scored, _, _, _ = fit_models(spark, data_dir)
    return regression_metrics(scored, LABEL, "prediction", by=["model", "part"]).select(
        "model", "part", "n", "r2", "mae", "mse", "rmse"
    )


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients (standardised features) of each model, long form."""
    _, fitted, feats, _ = fit_models(spark, data_dir)
    rows = []
    for name, m in fitted.items():
        rows.append((name, "intercept", float(m.intercept)))
        rows += [(name, f, float(w)) for f, w in zip(feats, m.coefficients.toArray())]
    return spark.createDataFrame(rows, "model string, term string, value double")


def _fold_column(df: DataFrame, k: int, seed: int) -> DataFrame:
    return df.withColumn("fold", (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("row_key")), F.lit(k)) + 1).cast("int"))


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """K-fold R squared, MAE and RMSE of least squares, refitted without each fold.

    One scan gives per-fold sufficient statistics; each fold's model is solved
    from the other folds' sums (scaling does not change least-squares
    predictions), and one more scan scores every held-out row."""
    df, feats = car_design(spark, data_dir)
    df = _fold_column(df, k, seed)
    stats = gram_by_fold(df, feats, LABEL, "fold")
    models = {}
    for f in stats:
        models[f] = least_squares_from_stats(add_stats([s for g, s in stats.items() if g != f]))
    pred = None
    for f, (b, w) in models.items():
        e = F.lit(float(b))
        for c, wi in zip(feats, w):
            e = e + F.lit(float(wi)) * F.col(c)
        pred = F.when(F.col("fold") == f, e) if pred is None else pred.when(F.col("fold") == f, e)
    per = regression_metrics(df.withColumn("pred", pred), LABEL, "pred", by=["fold"]).select("fold", "n", "r2", "mae", "rmse")
    mean = per.agg(F.lit(0).alias("fold"), F.sum("n").cast("long").alias("n"), F.avg("r2").alias("r2"),
                   F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"))
    return per.unionByName(mean).select(F.col("fold").cast("int"), "n", "r2", "mae", "rmse")


def penalty_grid(n_alpha: int = 100, lo: float = 0.01, hi: float = 100.0) -> list[float]:
    return [float(a) for a in np.geomspace(lo, hi, n_alpha)]


# l1 ratios of the elastic-net search.
L1_RATIOS = [0.1, 0.5, 0.7, 0.9, 0.95, 1.0]


def penalty_search(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Choose the elastic-net penalty by k-fold validation RMSE over 100 alphas and
    6 l1 ratios on training rows, keeping the whole error path.

    All 3,000 fits come from one scan of per-fold Gram matrices; standardisation
    is re-derived inside each fold from the training folds' sums."""
    df, feats = car_design(spark, data_dir)
    train = _fold_column(df.where(F.col("part") == "train"), k, seed)
    stats = gram_by_fold(train, feats, LABEL, "fold")
    fit_stats = {f: add_stats([s for g, s in stats.items() if g != f]) for f in stats}
    errors = {}
    alphas = penalty_grid()
    # The whole alpha path of one (ratio, fold) is solved together, vectorised over alphas.
    for ratio in L1_RATIOS:
        for f, val in stats.items():
            bs, ws = elastic_net_path(fit_stats[f], alphas, ratio)
            for alpha, b, w in zip(alphas, bs, ws):
                errors.setdefault((alpha, ratio), []).append(math.sqrt(sse_from_stats(val, b, w) / val["n"]))
    rows = [(alpha, ratio, float(np.mean(errors[(alpha, ratio)])), float(np.std(errors[(alpha, ratio)])))
            for alpha in penalty_grid() for ratio in L1_RATIOS]
    best = min(rows, key=lambda r: (r[2], -r[0]))
    out = [(a, r, m, s, (a, r) == (best[0], best[1])) for a, r, m, s in rows]
    return spark.createDataFrame(out, "alpha double, l1_ratio double, mean_rmse double, std_rmse double, best boolean")


# Candidate penalties of the tuned models: (alphas, l1 ratios).
TUNING = {
    "ridge": ([i / 100 for i in range(1, 101)], [0.0]),
    "lasso": ([float(i) for i in range(1, 101)], [1.0]),
    "elastic_net": ([float(i) for i in range(1, 101)], L1_RATIOS),
}


def _fit_path(stats: dict, model: str, alphas: list[float], ratio: float):
    """Fits of one model for many alphas. A ridge penalty stands beside the plain sum of squared
    errors, the others beside its half mean."""
    return elastic_net_path(stats, [a / stats["n"] for a in alphas] if model == "ridge" else alphas, ratio)


def car_price_tuned_models(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Train and test error of ridge, lasso and elastic net, each refitted on all training rows with the
    penalty that has the lowest mean validation error over k folds of them (RMSE for ridge, else MSE).

    All fits come from one scan of per-fold Gram matrices; one more scan scores the rows."""
    df, feats = car_design(spark, data_dir)
    folds = gram_by_fold(_fold_column(df.where(F.col("part") == "train"), k, seed), feats, LABEL, "fold")
    rest = {f: add_stats([s for g, s in folds.items() if g != f]) for f in folds}
    scored = []
    for model, (alphas, ratios) in TUNING.items():
        tried = []
        for ratio in ratios:
            mse = np.array([[sse_from_stats(val, b, w) / val["n"] for b, w in zip(*_fit_path(rest[f], model, alphas, ratio))] for f, val in folds.items()])
            tried += [(e, a, ratio) for e, a in zip((np.sqrt(mse) if model == "ridge" else mse).mean(axis=0), alphas)]
        _, alpha, ratio = min(tried)
        (b,), (w,) = _fit_path(add_stats(list(folds.values())), model, [alpha], ratio)
        scored.append(F.struct(F.lit(model).alias("model"), F.lit(alpha).alias("alpha"), F.lit(ratio).alias("l1_ratio"), linear_prediction(b, w, feats).alias("pred")))
    rows = df.select("part", LABEL, F.inline(F.array(*scored)))
    return regression_metrics(rows, LABEL, "pred", by=["model", "part", "alpha", "l1_ratio"]).select(
        "model", "part", "alpha", "l1_ratio", "n", "r2", "mae", "mse", "rmse"
    )
