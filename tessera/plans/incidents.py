"""Incident records: box-plot numbers, chart counts, top places and null profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import threshold_bucket
from tessera.operators.profile import null_counts as count_nulls
from tessera.operators.relational import of_known_size
from tessera.session import run_dir
from tessera.sources import any_charset, read_csv, read_table, write_csv, write_table


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_records")


def box_stats(df: DataFrame, value: str, by: list[str], whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest observed values inside the fences) and outlier
    counts per group. Quartiles are one aggregation; the per-group fences (one row
    per group) are joined back for the whisker pass."""
    x = F.col(value).cast("double")
    rows = df.where(x.isNotNull())
    q = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q")
    ).select(
        *by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = of_known_size(q)
    lo = F.col("q1") - F.lit(whis) * F.col("iqr")
    hi = F.col("q3") + F.lit(whis) * F.col("iqr")
    fences = q.select(*by, lo.alias("_lo"), hi.alias("_hi"))
    joined = rows.select(*by, x.alias("_x")).join(fences, by)
    wh = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("upper_whisker"),
        F.count_if((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi"))).alias("n_outliers"),
    )
    return q.join(wh, by)


def incident_age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of age by gender and manner of death."""
    df = _incidents(spark, data_dir).where(
        F.col("age").isNotNull() & F.col("gender").isNotNull() & F.col("manner_of_death").isNotNull()
    )
    out = box_stats(df, "age", ["gender", "manner_of_death"])
    return out.select(
        "gender", "manner_of_death", F.col("n").cast("long"), "q1", "median", "q3", "iqr", "lower_whisker",
        "upper_whisker", F.col("n_outliers").cast("long"),
    )


def incident_count_charts(spark: SparkSession, data_dir: str, top_armed: int = 7) -> DataFrame:
    """Counts behind the incident charts, from one scan and one aggregation:
    gender, the most common weapons, age over or up to 25, race and race shares
    among complete records."""
    df = _incidents(spark, data_dir)
    complete = F.lit(True)
    for c in df.columns:
        complete = complete & F.col(c).isNotNull()
    items = F.array(
        F.struct(F.lit("gender").alias("chart"), F.col("gender").alias("category")),
        F.struct(F.lit("armed").alias("chart"), F.col("armed").alias("category")),
        F.struct(F.lit("age_group").alias("chart"), threshold_bucket("age", 25, "above25", "below25").alias("category")),
        F.struct(F.lit("race").alias("chart"), F.col("race").alias("category")),
        F.struct(F.lit("race_share").alias("chart"), F.when(complete, F.col("race")).alias("category")),
    )
    counts = df.select(F.inline(items)).where(F.col("category").isNotNull()).groupBy("chart", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = counts.select(
        "chart", "category", F.col("n").cast("long"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("chart"))).alias("share"),
        F.row_number().over(Window.partitionBy("chart").orderBy(F.desc("n"), F.asc("category"))).alias("_r"),
    )
    return ranked.where((F.col("chart") != "armed") | (F.col("_r") <= top_armed)).drop("_r")


def incident_csv_exchange(spark: SparkSession, data_dir: str, encoding: str = "windows-1252") -> DataFrame:
    """Export the incident records as headed CSV files and load these into a typed table.

    Only characters that the encoding lacks change, to '?'."""
    records = read_table(spark, data_dir, "incident_records")
    with any_charset(spark):
        files = write_csv(records, run_dir(spark, "incident_csv"), encoding)
        loaded = write_table(read_csv(spark, files, records.schema, encoding), run_dir(spark, "incident_loaded"))
    return spark.read.parquet(loaded)


def incident_top_locations(spark: SparkSession, data_dir: str, n_cities: int = 12, n_states: int = 20) -> DataFrame:
    """The most frequent cities and states with their counts and ranks."""
    df = _incidents(spark, data_dir)
    items = F.array(
        F.struct(F.lit("city").alias("level"), F.col("city").alias("place")),
        F.struct(F.lit("state").alias("level"), F.col("state").alias("place")),
    )
    counts = df.select(F.inline(items)).where(F.col("place").isNotNull()).groupBy("level", "place").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("level").orderBy(F.desc("n"), F.asc("place"))
    ranked = counts.select("level", "place", F.col("n").cast("long"), F.row_number().over(w).cast("int").alias("rank"))
    limit = F.when(F.col("level") == "city", F.lit(n_cities)).otherwise(F.lit(n_states))
    return ranked.where(F.col("rank") <= limit)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per incident column, rows with any null, and rows left after dropping them."""
    return count_nulls(_incidents(spark, data_dir))


INCIDENT_AGE_BOX_STATS_SQL = """
WITH r AS (SELECT gender, manner_of_death, age FROM incident_records
           WHERE age IS NOT NULL AND gender IS NOT NULL AND manner_of_death IS NOT NULL),
q AS (SELECT gender, manner_of_death, count(*) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM r GROUP BY 1, 2)
SELECT q.gender, q.manner_of_death, CAST(n AS BIGINT) AS n, q1, median, q3, q3 - q1 AS iqr,
       min(age) FILTER (WHERE age >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(age) FILTER (WHERE age <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM q JOIN r ON r.gender = q.gender AND r.manner_of_death = q.manner_of_death
GROUP BY q.gender, q.manner_of_death, n, q1, median, q3
"""

INCIDENT_COUNT_CHARTS_SQL = """
WITH l AS (
  SELECT 'gender' AS chart, gender AS category FROM incident_records UNION ALL
  SELECT 'armed', armed FROM incident_records UNION ALL
  SELECT 'age_group', CASE WHEN age > 25 THEN 'above25' WHEN age <= 25 THEN 'below25' END FROM incident_records UNION ALL
  SELECT 'race', race FROM incident_records UNION ALL
  SELECT 'race_share', race FROM incident_records WHERE COLUMNS(*) IS NOT NULL),
c AS (SELECT chart, category, count(*) AS n FROM l WHERE category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, n / sum(n) OVER (PARTITION BY chart) AS share,
             row_number() OVER (PARTITION BY chart ORDER BY n DESC, category) AS rk FROM c)
SELECT chart, category, CAST(n AS BIGINT) AS n, share FROM r WHERE chart <> 'armed' OR rk <= 7
"""

INCIDENT_TOP_LOCATIONS_SQL = """
WITH l AS (SELECT 'city' AS level, city AS place FROM incident_records
           UNION ALL SELECT 'state', state FROM incident_records),
c AS (SELECT level, place, count(*) AS n FROM l WHERE place IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY n DESC, place) AS rk FROM c)
SELECT level, place, CAST(n AS BIGINT) AS n, CAST(rk AS INTEGER) AS rank FROM r
WHERE (level = 'city' AND rk <= 12) OR (level = 'state' AND rk <= 20)
"""

NULL_COUNTS_SQL = """
SELECT column_name, CAST(n_null AS BIGINT) AS n_null FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE name IS NULL) AS name,
    count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE manner_of_death IS NULL) AS manner_of_death,
    count(*) FILTER (WHERE armed IS NULL) AS armed, count(*) FILTER (WHERE age IS NULL) AS age,
    count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE race IS NULL) AS race,
    count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE state IS NULL) AS state,
    count(*) FILTER (WHERE signs_of_mental_illness IS NULL) AS signs_of_mental_illness,
    count(*) FILTER (WHERE threat_level IS NULL) AS threat_level, count(*) FILTER (WHERE flee IS NULL) AS flee,
    count(*) FILTER (WHERE body_camera IS NULL) AS body_camera,
    count(*) - count(*) FILTER (WHERE COLUMNS(*) IS NOT NULL) AS "*any*",
    count(*) FILTER (WHERE COLUMNS(*) IS NOT NULL) AS "*complete*"
  FROM incident_records) ON COLUMNS(*) INTO NAME column_name VALUE n_null)
"""
