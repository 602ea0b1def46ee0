"""Bank customers and churn: indicators, scaling, class weights, segment
summaries and a two-sample test. The churn network lives in ``churn_model``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import ScaleStats, balanced_weights, one_hot_columns, weight_column
from tessera.operators.stats import pooled_t_columns
from tessera.sources import read_table

NUMERIC = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember",
           "EstimatedSalary", "Exited"]
SCALED_FEATURES = ["CreditScore", "Age", "Tenure", "Balance", "EstimatedSalary"]


def _bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_customers")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns plus indicators of geography and gender, first level dropped."""
    df = _bank(spark, data_dir)
    return df.select("RowNumber", *NUMERIC, *one_hot_columns(df, ["Geography", "Gender"], drop_first=True))


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max and standard scaling with statistics from training rows (even
    CustomerId) applied to all rows, plus the min-max inverse, in long form."""
    df = _bank(spark, data_dir)
    stats = ScaleStats.fit(df.where(F.col("CustomerId") % 2 == 0), SCALED_FEATURES)
    rows = []
    for c in SCALED_FEATURES:
        mm = stats.minmax(c)
        rows.append(F.struct(
            F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), mm.alias("minmax"),
            stats.standard(c).alias("standard"), stats.inverse_minmax(c, mm).alias("restored"),
        ))
    return df.select("RowNumber", F.inline(F.array(*rows)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weight n / (classes * n_class) attached to every customer."""
    df = _bank(spark, data_dir)
    w = balanced_weights(df, "Exited")
    return df.select("RowNumber", "Exited", weight_column("Exited", w).alias("weight"))


def churn_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, mean balance and zero-balance share per geography and gender,
    with geography totals and the grand total from one rollup."""
    df = _bank(spark, data_dir)
    out = df.rollup("Geography", "Gender").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Exited") == 1).alias("n_exited"),
        F.avg("Balance").alias("mean_balance"), F.avg((F.col("Balance") == 0).cast("double")).alias("share_zero_balance"),
    )
    return out.select(
        "Geography", "Gender", F.col("n").cast("long"), F.col("n_exited").cast("long"),
        (F.col("n_exited") / F.col("n")).alias("churn_rate"), "mean_balance", "share_zero_balance",
    )


def two_sample_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t tests between churned (1) and retained (0) customers of
    balance, age, credit score and estimated salary, one row per column."""
    return pooled_t_columns(_bank(spark, data_dir), ["Balance", "Age", "CreditScore", "EstimatedSalary"], "Exited", 1, 0)


ONE_HOT_SQL = """
SELECT RowNumber, CreditScore, Age, Tenure, Balance, NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary, Exited,
  CAST(Geography = 'Germany' AS INTEGER) AS Geography_Germany, CAST(Geography = 'Spain' AS INTEGER) AS Geography_Spain,
  CAST(Gender = 'Male' AS INTEGER) AS Gender_Male
FROM bank_customers
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT Exited, count(*) AS m FROM bank_customers GROUP BY Exited)
SELECT b.RowNumber, b.Exited, (SELECT count(*) FROM bank_customers) / ((SELECT count(*) FROM c) * c.m) AS weight
FROM bank_customers b JOIN c ON b.Exited = c.Exited
"""

CHURN_SEGMENT_SUMMARY_SQL = """
SELECT Geography, Gender, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE Exited = 1) AS BIGINT) AS n_exited,
       count(*) FILTER (WHERE Exited = 1) / count(*) AS churn_rate, avg(Balance) AS mean_balance,
       avg(CASE WHEN Balance = 0 THEN 1.0 ELSE 0.0 END) AS share_zero_balance
FROM bank_customers GROUP BY ROLLUP (Geography, Gender)
"""

FEATURE_SCALING_SQL = """
WITH f AS (UNPIVOT (SELECT RowNumber, CustomerId, CreditScore::DOUBLE AS CreditScore, Age::DOUBLE AS Age,
                    Tenure::DOUBLE AS Tenure, Balance, EstimatedSalary FROM bank_customers)
           ON CreditScore, Age, Tenure, Balance, EstimatedSalary INTO NAME feature VALUE value),
s AS (SELECT feature, min(value) AS lo, max(value) AS hi, avg(value) AS m, stddev_pop(value) AS sd
      FROM f WHERE CustomerId % 2 = 0 GROUP BY feature)
SELECT RowNumber, f.feature, value,
       CASE WHEN hi = lo THEN 0 ELSE (value - lo) / (hi - lo) END AS minmax,
       CASE WHEN sd = 0 THEN 0 ELSE (value - m) / sd END AS standard,
       CASE WHEN hi = lo THEN 0 ELSE (value - lo) / (hi - lo) END * (hi - lo) + lo AS restored
FROM f JOIN s ON f.feature = s.feature
"""
