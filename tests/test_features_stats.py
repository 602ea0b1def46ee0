import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import bank, cars, forest, production
from tests.conftest import assert_same, duck

CASES = [
    (forest.describe_numeric, forest.DESCRIBE_NUMERIC_SQL),
    (forest.forest_outlier_trim, forest.FOREST_OUTLIER_TRIM_SQL),
    (forest.distance_features, forest.DISTANCE_FEATURES_SQL),
    (cars.car_code_mapping, cars.CAR_CODE_MAPPING_SQL),
    (cars.regression_metrics, cars.REGRESSION_METRICS_SQL),
    (cars.conditional_exceedance, cars.CONDITIONAL_EXCEEDANCE_SQL),
    (bank.one_hot, bank.ONE_HOT_SQL),
    (bank.class_weights, bank.CLASS_WEIGHTS_SQL),
    (bank.churn_segment_summary, bank.CHURN_SEGMENT_SUMMARY_SQL),
    (bank.feature_scaling, bank.FEATURE_SCALING_SQL),
    (production.production_lag_diff, production.PRODUCTION_LAG_DIFF_SQL),
    (production.production_chronological_split, production.PRODUCTION_CHRONOLOGICAL_SPLIT_SQL),
    (production.production_lag_windows, production.PRODUCTION_LAG_WINDOWS_SQL),
    (production.production_last_window, production.PRODUCTION_LAST_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_outlier_counts_brute_force(spark, odd):
    got = {(r.k, r.column_name): r for r in forest.forest_outlier_counts(spark, odd).collect()}
    pdf = spark.read.parquet(f"{odd}/forest_plots.parquet").toPandas()
    cols = [c for c in pdf.columns if c not in ("Id", "Cover_Type", "Wilderness_Area", "Soil_Type")]
    for k, inclusive in ((1.5, True), (3.0, False)):
        any_out = np.zeros(len(pdf), dtype=bool)
        for c in cols:
            x = pdf[c].astype(float).to_numpy()
            q1, q3 = np.quantile(x, [0.25, 0.75])
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            low = x <= lo if inclusive else x < lo
            high = x >= hi if inclusive else x > hi
            any_out |= low | high
            r = got[(k, c)]
            assert (r.n_low, r.n_high) == (low.sum(), high.sum())
            assert abs(r.lower - lo) < 1e-9
        assert got[(k, "*rows*")].n_outliers == any_out.sum()


def test_kfold_balanced(spark, odd):
    rows = forest.kfold_assign(spark, odd).collect()
    per = {}
    for r in rows:
        per.setdefault(r.Cover_Type, []).append(r.n)
    for ns in per.values():
        assert len(ns) <= 10 and max(ns) - min(ns) <= 1


def test_normal_band_golden(spark):
    from tessera.functions.distributions import normal_cdf, normal_quantile
    df = spark.createDataFrame([((958 - 950) / 10, (947 - 950) / 10)], "b double, a double")
    p = df.select(normal_cdf("b") - normal_cdf("a")).first()[0]
    assert abs(p - 0.406056) < 1e-6
    assert abs(950 + 10 * normal_quantile(0.8531) - 960.498219) < 1e-5


def test_normal_band_runs(spark, odd):
    rows = forest.normal_band(spark, odd).collect()
    assert rows and all(0 <= r.p_model <= 1 and 0 <= r.p_observed <= 1 for r in rows)


def test_zscore_flags(spark, odd):
    out = forest.zscore_outliers(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/forest_plots.parquet").count()
    assert out.where((F.col("n_flagged") > 0) != (F.col("max_abs_z") > 3)).count() == 0


def test_collinear_pairs_bounds(spark, odd):
    rows = cars.collinear_pairs(spark, odd).collect()
    assert all(0.90 < abs(r.r) < 0.99 and r.a < r.b for r in rows)


def test_two_sample_t(spark, odd):
    r = bank.two_sample_t_test(spark, odd).where(F.col("column_name") == "Balance").first()
    con = duck(odd)
    m1, v1, n1, m0, v0, n0 = con.sql(
        "SELECT avg(Balance) FILTER (WHERE Exited = 1), var_samp(Balance) FILTER (WHERE Exited = 1), "
        "count(*) FILTER (WHERE Exited = 1), avg(Balance) FILTER (WHERE Exited = 0), "
        "var_samp(Balance) FILTER (WHERE Exited = 0), count(*) FILTER (WHERE Exited = 0) FROM bank_customers"
    ).fetchall()[0]
    sp = ((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)
    t = (m1 - m0) / (sp * (1 / n1 + 1 / n0)) ** 0.5
    assert abs(r.t - t) < 1e-9 and r.df == n1 + n0 - 2 and 0 <= r.p <= 1
