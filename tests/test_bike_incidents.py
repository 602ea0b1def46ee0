import pytest
from pyspark.sql import functions as F

from tessera.plans import bike, incidents
from tests.conftest import assert_same, duck

CASES = [
    (bike.bike_period_trend, bike.BIKE_PERIOD_TREND_SQL),
    (bike.bike_weekday_profile, bike.BIKE_WEEKDAY_PROFILE_SQL),
    (bike.bike_hourly_profile, bike.BIKE_HOURLY_PROFILE_SQL),
    (bike.shape_moments, bike.SHAPE_MOMENTS_SQL),
    (incidents.incident_age_box_stats, incidents.INCIDENT_AGE_BOX_STATS_SQL),
    (incidents.incident_count_charts, incidents.INCIDENT_COUNT_CHARTS_SQL),
    (incidents.incident_top_locations, incidents.INCIDENT_TOP_LOCATIONS_SQL),
    (incidents.null_counts, incidents.NULL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_paired_t_statistics(spark, odd):
    got = bike.paired_t_test(spark, odd)
    assert_same(got.drop("p"), bike.PAIRED_T_TEST_SQL_STATS, odd)
    assert got.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0


def test_t_tail_golden():
    from tessera.functions.distributions import t_two_sided
    assert abs(t_two_sided(5.1681473319343345, 63) - 2.593228732352821e-06) < 1e-12


def test_correlation_matrix(spark, odd):
    cm = bike.correlation_matrix(spark, odd)
    con = duck(odd)
    r = {(a.x, a.y): a.r for a in cm.collect()}
    exp = con.sql("SELECT corr(cnt, t1), corr(hum, wind_speed) FROM (SELECT DISTINCT * FROM bike_hourly)").fetchall()[0]
    assert abs(r[("cnt", "t1")] - exp[0]) < 1e-9 and abs(r[("wind_speed", "hum")] - exp[1]) < 1e-9
    assert abs(r[("cnt", "cnt")] - 1) < 1e-12


def test_spearman_golden(spark):
    ys = [2, 1, 4, 5, 8, 12, 18, 25, 96, 48]
    df = spark.createDataFrame([(float(10 + i), float(y)) for i, y in enumerate(ys)], "x double, y double")
    from tessera.operators.stats import spearman_against
    r = spearman_against(df, "y", ["x"]).first()
    assert abs(r.pearson - 0.758640) < 1e-6 and abs(r.spearman - 0.975758) < 1e-6


def test_spearman_computes_its_input_once(spark):
    from tessera.operators.stats import spearman_against
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    df = spark.range(100).selectExpr("id % 7 AS x", "id % 5 AS z", "id AS y").mapInArrow(count, "x long, z long, y long")
    assert spearman_against(df, "y", ["x", "z"]).count() == 2
    assert seen.value == 100


def test_spearman_leaves_out_nulls(spark):
    from tessera.operators.stats import spearman_against
    rows = [(1, 10, 5, None), (2, 30, 5, None), (2, 20, 5, None), (None, 40, 5, None), (4, None, 5, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "x int, y int, same int, nothing int")
    got = {r.x: (r.n, r.pearson, r.spearman) for r in spearman_against(df, "y", ["x", "same", "nothing"]).collect()}
    assert got["x"] == (3, pytest.approx(3**0.5 / 2), pytest.approx(3**0.5 / 2))
    assert got["same"] == (4, None, None) and got["nothing"] == (0, None, None)
    assert {tuple(r)[1:] for r in spearman_against(df.limit(0), "y", ["x", "same"]).collect()} == {(0, None, None)}


def test_spearman_ties_match_duckdb(spark, odd):
    got = {r.x: r.spearman for r in bike.spearman_correlation(spark, odd).collect()}
    con = duck(odd)
    for x in ("t1", "hum"):
        exp = con.sql(
            f"WITH d AS (SELECT DISTINCT * FROM bike_hourly) SELECT corr(rank_x, rank_y) FROM ("
            f"SELECT (rank() OVER (ORDER BY {x}) + rank() OVER (ORDER BY {x} DESC) * 0 "
            f"+ (count(*) OVER (PARTITION BY {x}) - 1) / 2.0) AS rank_x, "
            f"(rank() OVER (ORDER BY cnt) + (count(*) OVER (PARTITION BY cnt) - 1) / 2.0) AS rank_y FROM d)"
        ).fetchall()[0][0]
        assert abs(got[x] - exp) < 1e-9


def test_quantiles_rank_bound(spark, odd):
    q = bike.bike_quantiles_approx(spark, odd).collect()
    con = duck(odd)
    for r in q[:5]:
        vals = sorted(v[0] for v in con.sql(
            f"SELECT cnt FROM (SELECT DISTINCT * FROM bike_hourly) WHERE station_id = {r.station_id}").fetchall())
        n = len(vals)
        assert n == r.n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_duplicate_flags_law(spark, odd):
    out = bike.duplicate_flags(spark, odd)
    raw = spark.read.parquet(f"{odd}/bike_hourly.parquet")
    assert out.count() == raw.count()
    assert out.where("is_repeat").count() == raw.count() - raw.distinct().count()


def test_demand_ingest(spark, odd, tmp_path):
    out = bike.bike_demand_ingest(spark, odd, out_dir=str(tmp_path / "b"))
    raw = spark.read.parquet(f"{odd}/bike_hourly.parquet")
    assert out.count() == raw.distinct().count()
    assert out.groupBy("station_id", "ts").count().where("count > 1").count() == 0
    rep = spark.read.parquet(str(tmp_path / "b" / "report")).first()
    assert rep.n_removed == raw.count() - raw.distinct().count()
    s = out.where(F.col("weekday") == 0).select(F.dayofweek("ts")).distinct().collect()
    assert all(r[0] == 1 for r in s)
