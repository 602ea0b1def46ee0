import pytest
from pyspark.sql import functions as F

from tessera.plans import census
from tests.conftest import assert_same

CASES = [
    (census.census_value_counts, census.CENSUS_VALUE_COUNTS_SQL),
    (census.census_crosstab, census.CENSUS_CROSSTAB_SQL),
    (census.census_top_occupation_high_income, census.CENSUS_TOP_OCCUPATION_HIGH_INCOME_SQL),
    (census.census_conditional_shares, census.CENSUS_CONDITIONAL_SHARES_SQL),
    (census.census_group_means, census.CENSUS_GROUP_MEANS_SQL),
    (census.census_outlier_anti_join, census.CENSUS_OUTLIER_ANTI_JOIN_SQL),
    (census.census_age_histogram, census.CENSUS_AGE_HISTOGRAM_SQL),
    (census.census_high_income_country, census.CENSUS_HIGH_INCOME_COUNTRY_SQL),
    (census.census_sentinel_scan, census.CENSUS_SENTINEL_SCAN_SQL),
    (census.census_redundant_columns, census.CENSUS_REDUNDANT_COLUMNS_SQL),
    (census.mean_confidence_interval, census.MEAN_CONFIDENCE_INTERVAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_sample_rows_exact_and_stable(spark, odd):
    a = census.census_sample_rows(spark, odd, n=25, seed=3)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert len(rows_a) == 25
    df = spark.read.parquet(f"{odd}/census_adults.parquet").repartition(13)
    b = census.census_sample_rows.__wrapped__(df) if hasattr(census.census_sample_rows, "__wrapped__") else None
    assert b is None
    rows_again = sorted(map(tuple, census.census_sample_rows(spark, odd, n=25, seed=3).collect()), key=repr)
    assert rows_a == rows_again
    assert census.census_sample_rows(spark, odd, n=10**7, seed=3).count() == df.count()


def test_clean_ingest(spark, odd, tmp_path):
    out = census.census_clean_ingest(spark, odd, out_dir=str(tmp_path / "c"))
    assert "education" not in out.columns
    assert out.where(F.col("relationship").isNull()).count() == 0
    for c in ("workclass", "occupation", "native_country"):
        assert out.where(F.col(c) == "?").count() == 0
    expected = census.census_outlier_anti_join(spark, odd).count()
    assert out.count() == expected


def test_confidence_interval_golden():
    from tessera.functions.distributions import normal_quantile
    z = normal_quantile(0.95)
    half = z * 3 / 36 ** 0.5
    assert abs(68 - half - 67.177573) < 1e-6 and abs(68 + half - 68.822427) < 1e-6
