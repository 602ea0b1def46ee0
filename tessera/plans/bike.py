"""Hourly bike-share demand: ingest, calendar profiles, trends, quantiles,
correlations and tests. Exact repeated rows are removed first where a job
counts rows once; ``dropDuplicates`` de-duplicates map-side before shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_columns, parse_ntz
from tessera.operators.profile import duplicate_flags as flag_duplicates
from tessera.operators.profile import numeric_columns
from tessera.operators.stats import correlation_matrix as corr_matrix
from tessera.operators.stats import moments, paired_t, spearman_against
from tessera.session import run_dir
from tessera.sources import read_table, write_table

TS_FORMAT = ("yyyy-MM-dd HH:mm:ss",)
# Two-sided 95% standard normal quantile used for mean intervals.
Z95 = 1.959963984540054


def _bike(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_hourly")


# Rows equal in these columns are copies of each other (a promise of the table),
# so removing repeats by this key equals removing exact repeated rows.
HOUR_KEY = ["station_id", "timestamp"]


def unique_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per (station, hour) holding only ``cols`` (all columns when None).
    Projecting before de-duplicating keeps the shuffle to the needed columns;
    duplicates are also dropped map-side before the exchange."""
    keep = HOUR_KEY + [c for c in (cols or df.columns) if c not in HOUR_KEY]
    return df.select(*keep).dropDuplicates(HOUR_KEY)


def distinct_hours(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Bike rows with repeats removed and the timestamp parsed (``ts``)."""
    return unique_rows(_bike(spark, data_dir), cols).withColumn("ts", parse_ntz("timestamp", TS_FORMAT))


def bike_period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly demand per month and per year with a 95% normal interval and median."""
    df = distinct_hours(spark, data_dir, ["cnt"])
    levels = F.array(
        F.struct(F.lit("year_month").alias("level"), F.date_format("ts", "yyyy-MM").alias("period")),
        F.struct(F.lit("year").alias("level"), F.date_format("ts", "yyyy").alias("period")),
    )
    x = F.col("cnt").cast("double")
    per = df.select(F.inline(levels), "cnt").groupBy("level", "period").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cnt").alias("sum_cnt"), F.avg(x).alias("mean_cnt"),
        F.percentile(x, F.lit(0.5)).alias("median_cnt"), F.stddev_samp(x).alias("_sd"),
    )
    half = F.lit(Z95) * F.col("_sd") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return per.select(
        "level", "period", F.col("n").cast("long"), F.col("sum_cnt").cast("long"), "mean_cnt", "median_cnt",
        F.when(ok, F.col("mean_cnt") - half).alias("ci_low"), F.when(ok, F.col("mean_cnt") + half).alias("ci_high"),
    )


def bike_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand by weekday, day of month, weekend flag and season x holiday, with shares."""
    df = distinct_hours(spark, data_dir, ["cnt", "is_weekend", "season", "is_holiday"])
    views = F.array(
        F.struct(F.lit("weekday").alias("view"), (F.dayofweek("ts") - 1).alias("value")),
        F.struct(F.lit("day_of_month").alias("view"), F.dayofmonth("ts").alias("value")),
        F.struct(F.lit("weekend").alias("view"), F.col("is_weekend").alias("value")),
        F.struct(F.lit("holiday_season").alias("view"), (F.col("season") * 10 + F.col("is_holiday")).alias("value")),
    )
    total = df.agg(F.sum("cnt")).scalar()
    per = df.select(F.inline(views), "cnt").where(F.col("value").isNotNull()).groupBy("view", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("cnt").cast("double")).alias("mean_cnt"), F.sum("cnt").alias("sum_cnt")
    )
    return per.select(
        "view", F.col("value").cast("int"), F.col("n").cast("long"), "mean_cnt", F.col("sum_cnt").cast("long"),
        F.try_divide(F.col("sum_cnt").cast("double"), total.cast("double")).alias("share"),
    )


def bike_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median demand by hour of day, split by holiday, weekend and season."""
    df = distinct_hours(spark, data_dir, ["cnt", "is_holiday", "is_weekend", "season"])
    splits = F.array(
        *[F.struct(F.lit(s).alias("split"), F.col(s).cast("int").alias("split_value")) for s in ("is_holiday", "is_weekend", "season")]
    )
    x = F.col("cnt").cast("double")
    return (
        df.select(F.inline(splits), F.hour("ts").cast("int").alias("hour"), "cnt")
        .where(F.col("split_value").isNotNull() & F.col("hour").isNotNull())
        .groupBy("split", "split_value", "hour")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg(x).alias("mean_cnt"),
             F.percentile(x, F.lit(0.5)).alias("median_cnt"))
    )


def bike_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of hourly counts per station.

    ``percentile_approx`` keeps a mergeable summary per group with rank error at
    most n/accuracy, so memory per group is bounded whatever the station size."""
    df = unique_rows(_bike(spark, data_dir), ["cnt"])
    q = F.percentile_approx("cnt", [0.25, 0.5, 0.75, 0.99], accuracy)
    per = df.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "station_id", F.col("n").cast("long"),
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def bike_demand_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report and remove exact repeats, parse timestamps, add calendar fields and
    write the table partitioned by year_month. A one-row report table
    (input rows, removed repeats, output rows) is written beside it."""
    out_dir = out_dir or run_dir(spark, "bike_demand")
    raw = _bike(spark, data_dir)
    dedup = raw.dropDuplicates()
    ts = parse_ntz("timestamp", TS_FORMAT)
    cal = calendar_columns(F.col("ts"))
    table = dedup.withColumn("ts", ts).select(
        "station_id", "ts", "cnt", "t1", "t2", "hum", "wind_speed", "weather_code", "is_holiday", "is_weekend",
        "season", *[cal[k].alias(k) for k in ("year_month", "year", "month", "day", "weekday", "hour")],
    )
    write_table(table, f"{out_dir}/table", partition_by=["year_month"])
    stored = spark.read.parquet(f"{out_dir}/table")
    report = raw.agg(F.count(F.lit(1)).alias("n_input")).select(
        "n_input", F.lit(stored.count()).cast("long").alias("n_output")
    ).withColumn("n_removed", F.col("n_input") - F.col("n_output"))
    write_table(report, f"{out_dir}/report")
    return stored.select(*table.columns)


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bike row with the size of its identical-row set and a repeat flag."""
    return flag_duplicates(_bike(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every numeric column pair (heat-map data)."""
    df = unique_rows(_bike(spark, data_dir))
    return corr_matrix(df, numeric_columns(df, exclude=("station_id",)))


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of the count with each weather measure."""
    df = unique_rows(_bike(spark, data_dir), ["cnt", "t1", "t2", "hum", "wind_speed"])
    return spearman_against(df, "cnt", ["t1", "t2", "hum", "wind_speed"])


def paired_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired t test of measured (t1) against felt (t2) temperature per station."""
    return paired_t(unique_rows(_bike(spark, data_dir), ["t1", "t2"]), "t1", "t2", ["station_id"])


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, quartiles, IQR, variances, skewness and excess kurtosis of counts per season."""
    df = unique_rows(_bike(spark, data_dir), ["season", "cnt"])
    per = df.groupBy("season").agg(*moments(F.col("cnt").cast("double")))
    return per.select(
        F.col("season").cast("int"), F.col("n").cast("long"), "mean", F.col("_q")[1].alias("median"),
        F.col("_q")[0].alias("q1"), F.col("_q")[2].alias("q3"), (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
        "var_pop", "var_samp", "std_pop", "std_samp", "skewness", "kurtosis",
    )


_D = "(SELECT DISTINCT * FROM bike_hourly)"
_TS = "strptime(timestamp, '%Y-%m-%d %H:%M:%S')"

BIKE_PERIOD_TREND_SQL = f"""
WITH d AS (SELECT *, {_TS} AS ts FROM {_D}),
l AS (SELECT 'year_month' AS level, strftime(ts, '%Y-%m') AS period, cnt FROM d
      UNION ALL SELECT 'year', strftime(ts, '%Y'), cnt FROM d)
SELECT level, period, CAST(count(*) AS BIGINT) AS n, CAST(sum(cnt) AS BIGINT) AS sum_cnt, avg(cnt) AS mean_cnt,
       quantile_cont(cnt, 0.5) AS median_cnt,
       CASE WHEN count(*) >= 2 THEN avg(cnt) - 1.959963984540054 * stddev_samp(cnt) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) >= 2 THEN avg(cnt) + 1.959963984540054 * stddev_samp(cnt) / sqrt(count(*)) END AS ci_high
FROM l GROUP BY 1, 2
"""

BIKE_WEEKDAY_PROFILE_SQL = f"""
WITH d AS (SELECT *, {_TS} AS ts FROM {_D}),
l AS (SELECT 'weekday' AS view, CAST(dayofweek(ts) AS INTEGER) AS value, cnt FROM d
      UNION ALL SELECT 'day_of_month', CAST(day(ts) AS INTEGER), cnt FROM d
      UNION ALL SELECT 'weekend', is_weekend, cnt FROM d
      UNION ALL SELECT 'holiday_season', season * 10 + is_holiday, cnt FROM d)
SELECT view, CAST(value AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS n, avg(cnt) AS mean_cnt,
       CAST(sum(cnt) AS BIGINT) AS sum_cnt, sum(cnt) / (SELECT sum(cnt) FROM d) AS share
FROM l GROUP BY 1, 2
"""

BIKE_HOURLY_PROFILE_SQL = f"""
WITH d AS (SELECT *, CAST(hour({_TS}) AS INTEGER) AS hour FROM {_D}),
l AS (SELECT 'is_holiday' AS split, is_holiday AS split_value, hour, cnt FROM d
      UNION ALL SELECT 'is_weekend', is_weekend, hour, cnt FROM d
      UNION ALL SELECT 'season', season, hour, cnt FROM d)
SELECT split, CAST(split_value AS INTEGER) AS split_value, hour, CAST(count(*) AS BIGINT) AS n_rows,
       avg(cnt) AS mean_cnt, quantile_cont(cnt, 0.5) AS median_cnt
FROM l GROUP BY 1, 2, 3
"""

SHAPE_MOMENTS_SQL = f"""
SELECT CAST(season AS INTEGER) AS season, CAST(count(cnt) AS BIGINT) AS n, avg(cnt) AS mean,
       quantile_cont(cnt, 0.5) AS median, quantile_cont(cnt, 0.25) AS q1, quantile_cont(cnt, 0.75) AS q3,
       quantile_cont(cnt, 0.75) - quantile_cont(cnt, 0.25) AS iqr, var_pop(cnt) AS var_pop, var_samp(cnt) AS var_samp,
       stddev_pop(cnt) AS std_pop, stddev_samp(cnt) AS std_samp,
       CASE WHEN var_pop(cnt) > 0 THEN avg(power(cnt - m, 3)) / power(var_pop(cnt), 1.5) END AS skewness,
       CASE WHEN var_pop(cnt) > 0 THEN avg(power(cnt - m, 4)) / power(var_pop(cnt), 2) - 3 END AS kurtosis
FROM (SELECT *, avg(cnt) OVER (PARTITION BY season) AS m FROM {_D}) GROUP BY season
"""

PAIRED_T_TEST_SQL_STATS = f"""
SELECT station_id, CAST(count(*) AS BIGINT) AS n, avg(t1 - t2) AS mean_d,
       CASE WHEN count(*) >= 2 THEN stddev_samp(t1 - t2) END AS sd_d,
       CASE WHEN count(*) >= 2 AND stddev_samp(t1 - t2) > 0
            THEN avg(t1 - t2) / (stddev_samp(t1 - t2) / sqrt(count(*))) END AS t,
       CAST(count(*) - 1 AS BIGINT) AS df
FROM {_D} WHERE t1 IS NOT NULL AND t2 IS NOT NULL GROUP BY station_id
"""
