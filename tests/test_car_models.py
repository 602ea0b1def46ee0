import math

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from tessera.operators.models import (
    elastic_net_from_stats, elastic_net_path, gram_by_fold, least_squares_from_stats, sse_from_stats,
)
from tessera.plans import car_models
from tessera.plans.car_models import spark_penalty
from tessera.plans.cars import conditional_exceedance


def _stats(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(500, 3))
    x[:, 2] = x[:, 0] * 0.9 + rng.normal(scale=0.3, size=500)  # made-up correlated feature
    y = 2.0 + x @ np.array([1.5, -0.7, 0.4]) + rng.normal(scale=0.5, size=500)
    rows = [(float(a), float(b), float(c), float(t), 0) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double, g int")
    return gram_by_fold(df, ["a", "b", "c"], "y", "g")[0], x, y


def test_path_matches_single_solves(spark):
    s, _, _ = _stats(spark)
    alphas = [0.001, 0.05, 0.3, 2.0]
    for ratio in (0.1, 0.5, 1.0):
        bs, ws = elastic_net_path(s, alphas, ratio)
        for a, b, w in zip(alphas, bs, ws):
            b1, w1 = elastic_net_from_stats(s, a, ratio)
            assert math.isclose(b, b1, abs_tol=1e-8) and np.allclose(w, w1, atol=1e-8)


def test_small_penalty_approaches_least_squares(spark):
    s, x, y = _stats(spark)
    b, w = elastic_net_from_stats(s, 1e-9, 0.5)
    b0, w0 = least_squares_from_stats(s)
    ref = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    assert np.allclose([b0, *w0], ref, atol=1e-8)
    assert np.allclose([b, *w], ref, atol=1e-5)
    assert math.isclose(sse_from_stats(s, b0, w0), float(((y - ref[0] - x @ ref[1:]) ** 2).sum()), rel_tol=1e-8)


def test_large_l1_penalty_zeroes_all(spark):
    s, _, y = _stats(spark)
    b, w = elastic_net_from_stats(s, 100.0, 1.0)
    assert np.all(w == 0.0) and math.isclose(b, y.mean(), rel_tol=1e-12)


def test_coefficients_and_search(spark, sf001):
    coef = car_models.coefficient_table(spark, sf001).collect()
    models = {r.model for r in coef}
    assert models == {"linear", "ridge", "lasso", "elastic_net"}
    norm = {m: sum(r.value ** 2 for r in coef if r.model == m and r.term != "intercept") for m in models}
    zeros = {m: sum(abs(r.value) < 1e-12 for r in coef if r.model == m and r.term != "intercept") for m in models}
    assert norm["ridge"] < norm["linear"]
    assert zeros["lasso"] >= zeros["linear"]
    path = car_models.penalty_search(spark, sf001).collect()
    assert len(path) == 600 and sum(r.best for r in path) == 1
    best = next(r for r in path if r.best)
    assert all(best.mean_rmse <= r.mean_rmse for r in path)
    cv = car_models.cross_validate(spark, sf001).collect()
    assert len(cv) == 6


def test_penalties_match_coordinate_descent(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    y = x @ [900.0, -300.0, 0.4] + 2000 + rng.normal(0, 50, 400)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"])
    stats = {"n": 400, "sy": y.sum(), "syy": y @ y, "sx": x.sum(axis=0), "sxy": x.T @ y, "sxx": x.T @ x}
    for alpha, ratio in ((1.0, 0.0), (1.0, 1.0), (1.0, 0.5)):
        reg, mix = spark_penalty(alpha, ratio, 400, y.std(ddof=1))
        got = LinearRegression(regParam=reg, elasticNetParam=mix, standardization=False, tol=1e-10, maxIter=500).fit(rows)
        _, want = elastic_net_from_stats(stats, alpha if ratio else alpha / 400, ratio)
        assert np.allclose(got.coefficients.toArray(), want, rtol=2e-3, atol=0.05)


def test_exceedance_of_a_single_price(spark, tmp_path):
    one = [("a", 2015, 7.0, 8.0, 10, "CNG", "Dealer", "Manual", 0), ("b", 2015, 12.0, 13.0, 10, "Petrol", "Dealer", "Manual", 0)]
    names = "Car_Name string, Year long, Selling_Price double, Present_Price double, Kms_Driven long, Fuel_Type string, Seller_Type string, Transmission string, Owner long"
    spark.createDataFrame(one, names).write.parquet(str(tmp_path / "car_listings.parquet"))
    got = {r.Fuel_Type: r.uniform for r in conditional_exceedance(spark, str(tmp_path)).collect()}
    assert got == {"CNG": 0.0, "Petrol": 1.0}
