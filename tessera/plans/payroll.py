"""City payroll: filters against table statistics, ties, lookups and per-year summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import contains_ci, equals_ci
from tessera.operators.relational import of_known_size
from tessera.sources import read_table

PAY_COLUMNS = ["Id", "EmployeeName", "JobTitle", "TotalPay", "TotalPayBenefits", "Year"]
# A plain decimal number after thousands separators are removed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payroll")


def payroll_basepay_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """BasePay text to a number; 'Not Provided' and unparseable text become null, with the kind."""
    df = _payroll(spark, data_dir).select("Id", "BasePay")
    text = F.replace(F.trim(F.col("BasePay")), F.lit(","), F.lit(""))
    is_number = text.rlike(NUMBER_PATTERN)
    kind = (
        F.when(F.col("BasePay").isNull(), F.lit("missing"))
        .when(F.lower(F.trim(F.col("BasePay"))) == "not provided", F.lit("not_provided"))
        .when(is_number, F.lit("number"))
        .otherwise(F.lit("invalid"))
    )
    return df.select(
        "Id", "BasePay", F.when(is_number, text.try_cast("double")).alias("base_pay"), kind.alias("kind")
    )


def payroll_between_min_and_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records strictly above the table minimum and strictly below the table mean of
    pay with benefits. Both statistics come from one scalar subquery."""
    df = _payroll(spark, data_dir)
    stats = df.agg(F.min("TotalPayBenefits").alias("lo"), F.avg("TotalPayBenefits").alias("mean"))
    lo, mean = stats.select("lo").scalar(), stats.select("mean").scalar()
    return df.where((F.col("TotalPayBenefits") > lo) & (F.col("TotalPayBenefits") < mean)).select(*PAY_COLUMNS)


def payroll_lowest_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record tied at the lowest, and every record tied at the highest, pay with benefits."""
    df = _payroll(spark, data_dir)
    stats = df.agg(F.min("TotalPayBenefits").alias("lo"), F.max("TotalPayBenefits").alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    tagged = df.where((F.col("TotalPayBenefits") == lo) | (F.col("TotalPayBenefits") == hi)).select(
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("TotalPayBenefits") == lo, F.lit("min")),
                    F.when(F.col("TotalPayBenefits") == hi, F.lit("max")),
                )
            )
        ).alias("which"),
        *PAY_COLUMNS,
    )
    return tagged


def payroll_employee_lookup(spark: SparkSession, data_dir: str, name: str = "ALBERT PARDINI") -> DataFrame:
    """One employee's records, matching the name regardless of case and surrounding blanks."""
    df = _payroll(spark, data_dir)
    return df.where(equals_ci("EmployeeName", name)).select("Id", "EmployeeName", "Year", "TotalPayBenefits")


def payroll_title_keyword_count(spark: SparkSession, data_dir: str, keyword: str = "manager") -> DataFrame:
    """Records whose job title contains the keyword (any case), per year and overall
    (Year null), from one rollup aggregation."""
    df = _payroll(spark, data_dir)
    return (
        df.rollup("Year")
        .agg(
            F.count_if(contains_ci("JobTitle", keyword)).alias("n_match"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .select(F.col("Year").cast("long"), F.col("n_match").cast("long"), F.col("n_records").cast("long"))
    )


def payroll_title_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per normalised job title with most- and least-common ranks.

    Titles are numbered among those with the same count and first two letters; how many titles stand before
    such a group comes from the small table of group sizes. So no task sorts all titles.
    """
    df = _payroll(spark, data_dir)
    titles = df.groupBy(F.upper(F.trim("JobTitle")).alias("title")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("Year").alias("n_distinct_years")
    )
    titles = of_known_size(titles.withColumn("start", F.coalesce(F.substring("title", 1, 2), F.lit(""))), "titles")

    def before(order: Column) -> Column:
        earlier = Window.orderBy(order, "start").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("titles").over(earlier), F.lit(0))

    groups = titles.groupBy("n", "start").agg(F.count("*").alias("titles"))
    groups = groups.select("n", "start", before(F.desc("n")).alias("more"), before(F.asc("n")).alias("fewer"))
    place = F.row_number().over(Window.partitionBy("n", "start").orderBy("title"))
    return titles.withColumn("place", place).join(groups, ["n", "start"]).select(
        "title",
        "n",
        "n_distinct_years",
        (F.col("more") + F.col("place")).cast("int").alias("rank_desc"),
        (F.col("fewer") + F.col("place")).cast("int").alias("rank_asc"),
    )


def payroll_top_earners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-paid records (pay with benefits, then Id), with their position.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject)."""
    df = _payroll(spark, data_dir)
    top = df.orderBy(F.desc_nulls_last("TotalPayBenefits"), F.asc("Id")).limit(k).select(*PAY_COLUMNS)
    w = Window.orderBy(F.desc_nulls_last("TotalPayBenefits"), F.asc("Id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *PAY_COLUMNS)


def payroll_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: record count, max and mean total pay, mean pay with benefits and
    how many records exceed that year's mean.

    The per-year means (one row per year) are joined back to the records."""
    df = _payroll(spark, data_dir)
    per_year = df.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("TotalPay").alias("max_total_pay"),
        F.avg("TotalPay").alias("avg_total_pay"),
        F.avg("TotalPayBenefits").alias("avg_total_pay_benefits"),
    )
    per_year = of_known_size(per_year)
    above = (
        df.select("Year", "TotalPayBenefits")
        .join(per_year.select("Year", "avg_total_pay_benefits"), "Year")
        .groupBy("Year")
        .agg(F.count_if(F.col("TotalPayBenefits") > F.col("avg_total_pay_benefits")).alias("n_above_avg"))
    )
    return per_year.join(above, "Year", "left").select(
        F.col("Year").cast("long"),
        F.col("n_records").cast("long"),
        "max_total_pay",
        "avg_total_pay",
        "avg_total_pay_benefits",
        F.coalesce(F.col("n_above_avg"), F.lit(0)).cast("long").alias("n_above_avg"),
    )


PAYROLL_BETWEEN_MIN_AND_MEAN_SQL = """
SELECT Id, EmployeeName, JobTitle, TotalPay, TotalPayBenefits, Year FROM payroll
WHERE TotalPayBenefits > (SELECT min(TotalPayBenefits) FROM payroll)
  AND TotalPayBenefits < (SELECT avg(TotalPayBenefits) FROM payroll)
"""

PAYROLL_LOWEST_PAID_SQL = """
SELECT 'min' AS which, Id, EmployeeName, JobTitle, TotalPay, TotalPayBenefits, Year FROM payroll
WHERE TotalPayBenefits = (SELECT min(TotalPayBenefits) FROM payroll)
UNION ALL
SELECT 'max' AS which, Id, EmployeeName, JobTitle, TotalPay, TotalPayBenefits, Year FROM payroll
WHERE TotalPayBenefits = (SELECT max(TotalPayBenefits) FROM payroll)
"""

PAYROLL_TITLE_KEYWORD_COUNT_SQL = """
SELECT CAST(Year AS BIGINT) AS Year, CAST(count(*) FILTER (WHERE contains(lower(JobTitle), 'manager')) AS BIGINT) AS n_match,
       CAST(count(*) AS BIGINT) AS n_records
FROM payroll GROUP BY ROLLUP (Year)
"""

PAYROLL_TITLE_FREQUENCY_SQL = """
WITH t AS (SELECT upper(trim(JobTitle)) AS title, count(*) AS n, count(DISTINCT Year) AS y FROM payroll GROUP BY 1)
SELECT title, CAST(n AS BIGINT) AS n, CAST(y AS BIGINT) AS n_distinct_years,
       CAST(row_number() OVER (ORDER BY n DESC, title) AS INTEGER) AS rank_desc,
       CAST(row_number() OVER (ORDER BY n ASC, title) AS INTEGER) AS rank_asc
FROM t
"""

PAYROLL_TOP_EARNERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TotalPayBenefits DESC NULLS LAST, Id) AS INTEGER) AS position,
       Id, EmployeeName, JobTitle, TotalPay, TotalPayBenefits, Year
FROM payroll ORDER BY TotalPayBenefits DESC NULLS LAST, Id LIMIT 10
"""

PAYROLL_YEAR_SUMMARY_SQL = """
WITH y AS (SELECT Year, count(*) AS n, max(TotalPay) AS mx, avg(TotalPay) AS a, avg(TotalPayBenefits) AS ab
           FROM payroll GROUP BY Year)
SELECT CAST(y.Year AS BIGINT) AS Year, CAST(y.n AS BIGINT) AS n_records, y.mx AS max_total_pay,
       y.a AS avg_total_pay, y.ab AS avg_total_pay_benefits,
       CAST((SELECT count(*) FROM payroll p WHERE p.Year = y.Year AND p.TotalPayBenefits > y.ab) AS BIGINT) AS n_above_avg
FROM y
"""

PAYROLL_BASEPAY_PARSE_SQL = """
WITH t AS (SELECT Id, BasePay, replace(trim(BasePay), ',', '') AS x FROM payroll)
SELECT Id, BasePay,
       CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(x AS DOUBLE) END AS base_pay,
       CASE WHEN BasePay IS NULL THEN 'missing'
            WHEN lower(trim(BasePay)) = 'not provided' THEN 'not_provided'
            WHEN regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 'number'
            ELSE 'invalid' END AS kind
FROM t
"""
