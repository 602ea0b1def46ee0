import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from tessera.operators.stats import z_from_summary


def test_z_golden(spark):
    summary = spark.createDataFrame([(40, 12.20)], "n long, mean double")
    r = z_from_summary(summary, 13.20, 2.5).first()
    assert math.isclose(r.z, -2.5298221281347035, rel_tol=1e-12)
    assert math.isclose(r.p_lower, 0.005706018193000826, rel_tol=1e-9)
    assert math.isclose(r.p_two, 2 * 0.005706018193000826, rel_tol=1e-9)


def _toy(spark):
    rng = np.random.default_rng(3)
    x1 = rng.normal(5, 2, 400)
    x2 = rng.normal(-1, 0.5, 400)
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.8 * (x1 - 5) - 1.5 * (x2 + 1))))).astype(int)
    fold = np.arange(400) % 4
    rows = [(float(a), float(b), int(c), int(d)) for a, b, c, d in zip(x1, x2, y, fold)]
    return spark.createDataFrame(rows, "x1 double, x2 double, y long, fold long").cache()


def _mllib_fit(spark, df, feats, mean, std, n, C, l1, weight=None):
    from pyspark.sql import functions as F

    z = df.select(*[((F.col(c) - float(m)) / float(s)).alias(c) for c, m, s in zip(feats, mean, std)], "y",
                  *([weight] if weight else []))
    lr = LogisticRegression(labelCol="y", regParam=1.0 / (C * n), elasticNetParam=1.0 if l1 else 0.0,
                            standardization=False, tol=1e-12, maxIter=1000)
    if weight:
        lr.setWeightCol(weight)
    m = lr.fit(VectorAssembler(inputCols=feats, outputCol="features").transform(z))
    return np.array([m.intercept, *m.coefficients.toArray()])


def test_t_golden():
    from tessera.functions.distributions import t_two_sided

    assert math.isclose(t_two_sided(5.1681473319343345, 63), 2.593228732352821e-06, rel_tol=1e-9)


def test_two_sample_t_rows(spark, sf001):
    from tessera.plans import bank

    rows = {r.column_name: r for r in bank.two_sample_t_test(spark, sf001).collect()}
    assert set(rows) == {"Balance", "Age", "CreditScore", "EstimatedSalary"}
    for r in rows.values():
        assert r.df == r.n1 + r.n0 - 2 and 0 <= r.p <= 1
