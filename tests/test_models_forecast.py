from pyspark.sql import functions as F

from tessera.plans import  production


def test_forecast_horizon(spark, sf001):
    f = production.production_forecast(spark, sf001)
    split = production.split_series(production.monthly_series(spark, sf001))
    test_len = {r.series_id: r.n for r in split.where(F.col("part") == "test").groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    last = {r.series_id: r.m for r in split.where(F.col("part") == "train").groupBy("series_id").agg(
        F.max("month").alias("m")).collect()}
    rows = f.orderBy("series_id", "month").collect()
    by = {}
    for r in rows:
        by.setdefault(r.series_id, []).append(r)
    assert by
    for sid, rs in by.items():
        assert len(rs) == test_len[sid] + 12
        months = [r.month for r in rs]
        assert months[0] > last[sid]
        for a, b in zip(months, months[1:]):
            assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1


def test_forecast_beats_seasonal_repeat(spark, sf001):
    f = production.production_forecast(spark, sf001).where(F.col("actual").isNotNull())
    prior = production.monthly_series(spark, sf001).where(F.col("value").isNotNull()).select(
        "series_id", F.add_months("month", 12).alias("month"), F.col("value").alias("naive"))
    j = f.join(prior, ["series_id", "month"])
    r = j.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("model"),
              F.sqrt(F.avg((F.col("naive") - F.col("actual")) ** 2)).alias("naive")).first()
    assert r.model < r.naive
