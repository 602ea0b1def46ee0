"""Online-shop invoice lines: spend per country, customers, calendar parts,
stock codes, header/line joins and a quarantining ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tessera.functions.dates import calendar_columns, parse_ntz
from tessera.functions.text import strip_code_letters
from tessera.operators.profile import table_profile as profile_table
from tessera.operators.relational import of_known_size
from tessera.session import path_exists, run_dir
from tessera.sources import read_table

INVOICE_SCHEMA = StructType(
    [
        StructField("InvoiceNo", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", LongType()),
        StructField("InvoiceDate", StringType()),
        StructField("UnitPrice", DoubleType()),
        StructField("CustomerID", LongType()),
        StructField("Country", StringType()),
    ]
)
INVOICE_COLUMNS = [f.name for f in INVOICE_SCHEMA.fields]


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_invoices")


def line_total() -> F.Column:
    return (F.col("Quantity") * F.col("UnitPrice")).cast("double")


def minute_ts(ts: F.Column) -> F.Column:
    """Cut a zone-less timestamp to the minute, staying zone-less."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def retail_country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per trimmed country from line totals, every row as recorded, with a spend rank
    (1 = lowest total; ties share the rank)."""
    df = _invoices(spark, data_dir).select(F.trim("Country").alias("Country"), line_total().alias("t"))
    per = df.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("t").alias("_sum"),
        F.min("t").alias("min_line_total"),
        F.max("t").alias("max_line_total"),
        F.avg("t").alias("mean_line_total"),
    )
    per = per.withColumn("total_spend", F.bround("_sum", 3))
    return per.select(
        "Country",
        F.col("n_lines").cast("long"),
        "total_spend",
        "min_line_total",
        "max_line_total",
        "mean_line_total",
        F.rank().over(Window.orderBy("total_spend")).cast("int").alias("spend_rank"),
    )


def retail_above_country_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: lines whose total exceeds the country's mean line total and the
    distinct customers among them. Means (one row per country) are joined back."""
    df = _invoices(spark, data_dir).select(F.trim("Country").alias("Country"), "CustomerID", line_total().alias("t"))
    means = of_known_size(df.groupBy("Country").agg(F.avg("t").alias("mean_total"), F.count(F.lit(1)).alias("n_lines")))
    above = (
        df.join(means.select("Country", "mean_total"), "Country")
        .where(F.col("t") > F.col("mean_total"))
        .groupBy("Country")
        .agg(F.count(F.lit(1)).alias("n_above"), F.count_distinct("CustomerID").alias("n_customers_above"))
    )
    return means.join(above, "Country", "left").select(
        "Country",
        "mean_total",
        F.col("n_lines").cast("long"),
        F.coalesce("n_above", F.lit(0)).cast("long").alias("n_above"),
        F.coalesce("n_customers_above", F.lit(0)).cast("long").alias("n_customers_above"),
    )


def retail_max_spend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line tied at the table's highest line total (scalar subquery + filter)."""
    df = _invoices(spark, data_dir).withColumn("Total", line_total())
    top = df.agg(F.max("Total")).scalar()
    return df.where(F.col("Total") == top).select(*INVOICE_COLUMNS, "Total")


def retail_stock_code_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, code variants and invoices per stock code with letter suffixes removed."""
    df = _invoices(spark, data_dir)
    return (
        df.groupBy(strip_code_letters("StockCode").alias("base_code"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("StockCode").alias("n_variants"),
            F.count_distinct("InvoiceNo").alias("n_invoices"),
        )
        .select("base_code", *[F.col(c).cast("long") for c in ("n_lines", "n_variants", "n_invoices")])
    )


def retail_invoice_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each distinct (invoice, date text) pair; unparseable text gives nulls."""
    pairs = _invoices(spark, data_dir).select("InvoiceNo", "InvoiceDate").distinct()
    ts = minute_ts(parse_ntz("InvoiceDate"))
    with_ts = pairs.withColumn("ts", ts)
    cal = calendar_columns(F.col("ts"))
    return with_ts.select(
        "InvoiceNo", "InvoiceDate", "ts", F.to_date("ts").alias("date"),
        cal["year_month"].alias("year_month"), cal["year"].alias("year"), cal["month"].alias("month"),
        cal["day"].alias("day"), cal["weekday"].alias("weekday"), cal["hour"].alias("hour"),
    )


def retail_invoice_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines into an invoice header and a line table, then join them back.

    The header aggregation leaves its output hash-partitioned by InvoiceNo, so
    the join shuffles only the line side."""
    df = _invoices(spark, data_dir)
    header = df.groupBy("InvoiceNo").agg(
        F.min("InvoiceDate").alias("InvoiceDate"), F.min("CustomerID").alias("CustomerID"),
        F.min("Country").alias("Country"),
    )
    lines = df.select("InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice")
    return lines.join(header, "InvoiceNo", "inner").select(
        "InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "InvoiceDate", "CustomerID", "Country"
    )


def retail_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers and invoices per country and month."""
    df = _invoices(spark, data_dir).select(
        F.trim("Country").alias("Country"),
        F.date_format(parse_ntz("InvoiceDate"), "yyyy-MM").alias("year_month"),
        "CustomerID",
        "InvoiceNo",
    )
    return df.groupBy("Country", "year_month").agg(
        F.count_distinct("CustomerID").cast("long").alias("n_customers"),
        F.count_distinct("InvoiceNo").cast("long").alias("n_invoices"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
    )


def retail_customers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per country (HyperLogLog++, relative std error ``rsd``).

    Sketches merge map-side, so the shuffle carries one small sketch per country
    per task however many invoices there are."""
    df = _invoices(spark, data_dir)
    return df.groupBy(F.trim("Country").alias("Country")).agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.approx_count_distinct("CustomerID", rsd).cast("long").alias("approx_customers"),
    )


def retail_top_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top k customers by net spend per country with their share of the country's spend.

    Lines are reduced to (country, customer) totals before any ranking. As the ranking stands alone, each
    task passes on only its own top k per country."""
    df = _invoices(spark, data_dir).where(F.col("CustomerID").isNotNull())
    per = df.groupBy(F.trim("Country").alias("Country"), "CustomerID").agg(
        F.sum(line_total()).alias("spend"), F.count_distinct("InvoiceNo").alias("n_invoices")
    )
    w = Window.partitionBy("Country").orderBy(F.desc("spend"), F.asc("CustomerID"))
    per = of_known_size(per, "customers")
    totals = per.groupBy("Country").agg(F.sum("spend").alias("_country_total"))
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "Country").select(
        "Country",
        F.col("rank").cast("int"),
        "CustomerID",
        "spend",
        F.col("n_invoices").cast("long"),
        F.try_divide(F.col("spend"), F.when(F.col("_country_total") != 0, F.col("_country_total"))).alias("share"),
    )


def retail_monthly_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per country with the change from the previous present month."""
    df = _invoices(spark, data_dir).select(
        F.trim("Country").alias("Country"),
        F.date_format(parse_ntz("InvoiceDate"), "yyyy-MM").alias("year_month"),
        line_total().alias("t"),
    ).where(F.col("year_month").isNotNull())
    monthly = df.groupBy("Country", "year_month").agg(F.sum("t").alias("spend"), F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("Country").orderBy("year_month")
    prev = F.lag("spend").over(w)
    return monthly.select(
        "Country", "year_month", "spend", F.col("n_lines").cast("long"), prev.alias("prev_spend"),
        (F.col("spend") - prev).alias("change"),
    )


def retail_invoice_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw lines with a fixed schema: parse dates, add totals, quarantine bad
    lines with a reason, and write the clean and quarantine tables.

    One scan writes both tables in one job, as partitions of an ``outcome`` column;
    the clean partition is returned. Clean + quarantined rows = input rows."""
    out_dir = out_dir or run_dir(spark, "retail_invoice_ingest")
    raw = read_table(spark, data_dir, "retail_invoices", schema=INVOICE_SCHEMA)
    ts = parse_ntz("InvoiceDate")
    reason = F.when(ts.isNull(), F.lit("bad_date")).when(F.col("UnitPrice") < 0, F.lit("bad_price"))
    staged = raw.select(
        "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", ts.alias("InvoiceTs"), "UnitPrice",
        "CustomerID", F.trim("Country").alias("Country"), line_total().alias("Total"),
        F.col("InvoiceNo").startswith("C").alias("is_cancel"), reason.alias("reason"),
        F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    staged.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    for outcome in ("clean", "quarantine"):
        part = f"{out_dir}/outcome={outcome}"
        if not path_exists(spark, part):
            # An outcome with no rows still gets an (empty) table.
            staged.drop("outcome").limit(0).write.mode("overwrite").parquet(part)
    clean = spark.read.parquet(f"{out_dir}/outcome=clean")
    return clean.select(
        "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceTs", "UnitPrice", "CustomerID", "Country",
        "Total", "is_cancel",
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and per-column type, non-null and null counts of the invoice table."""
    return profile_table(_invoices(spark, data_dir))


# Calendar-parsing expression shared by the retail SQL answers below.
_TS_SQL = "coalesce(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'), try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'))"

RETAIL_COUNTRY_SPEND_SQL = """
WITH t AS (SELECT trim(Country) AS Country, Quantity * UnitPrice AS t FROM retail_invoices),
c AS (SELECT Country, count(*) AS n, round_even(sum(t), 3) AS total_spend, min(t) AS mn, max(t) AS mx, avg(t) AS av
      FROM t GROUP BY Country)
SELECT Country, CAST(n AS BIGINT) AS n_lines, total_spend, mn AS min_line_total, mx AS max_line_total,
       av AS mean_line_total, CAST(rank() OVER (ORDER BY total_spend) AS INTEGER) AS spend_rank
FROM c
"""

RETAIL_ABOVE_COUNTRY_MEAN_SQL = """
WITH t AS (SELECT trim(Country) AS Country, CustomerID, Quantity * UnitPrice AS t FROM retail_invoices),
m AS (SELECT Country, avg(t) AS mean_total, count(*) AS n FROM t GROUP BY Country)
SELECT m.Country, m.mean_total, CAST(m.n AS BIGINT) AS n_lines,
       CAST(count(t.t) AS BIGINT) AS n_above, CAST(count(DISTINCT t.CustomerID) AS BIGINT) AS n_customers_above
FROM m LEFT JOIN t ON t.Country = m.Country AND t.t > m.mean_total
GROUP BY m.Country, m.mean_total, m.n
"""

RETAIL_MAX_SPEND_LINES_SQL = """
SELECT *, Quantity * UnitPrice AS Total FROM retail_invoices
WHERE Quantity * UnitPrice = (SELECT max(Quantity * UnitPrice) FROM retail_invoices)
"""

RETAIL_STOCK_CODE_BASE_SQL = """
WITH t AS (SELECT rtrim(StockCode) AS s0, StockCode, InvoiceNo FROM retail_invoices),
b AS (SELECT CASE WHEN regexp_replace(s0, '[A-Za-z]+$', '') = '' THEN s0 ELSE regexp_replace(s0, '[A-Za-z]+$', '') END
             AS base_code, StockCode, InvoiceNo FROM t)
SELECT base_code, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT StockCode) AS BIGINT) AS n_variants,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS n_invoices
FROM b GROUP BY base_code
"""

RETAIL_INVOICE_JOIN_SQL = """
WITH h AS (SELECT InvoiceNo, min(InvoiceDate) AS InvoiceDate, min(CustomerID) AS CustomerID, min(Country) AS Country
           FROM retail_invoices GROUP BY InvoiceNo)
SELECT l.InvoiceNo, l.StockCode, l.Description, l.Quantity, l.UnitPrice, h.InvoiceDate, h.CustomerID, h.Country
FROM retail_invoices l JOIN h ON l.InvoiceNo = h.InvoiceNo
"""

RETAIL_DISTINCT_CUSTOMERS_SQL = f"""
SELECT trim(Country) AS Country, strftime({_TS_SQL}, '%Y-%m') AS year_month,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS n_customers,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS n_invoices, CAST(count(*) AS BIGINT) AS n_lines
FROM retail_invoices GROUP BY 1, 2
"""

RETAIL_TOP_CUSTOMERS_SQL = """
WITH p AS (SELECT trim(Country) AS Country, CustomerID, sum(Quantity * UnitPrice) AS spend,
                  count(DISTINCT InvoiceNo) AS n_invoices
           FROM retail_invoices WHERE CustomerID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY Country ORDER BY spend DESC, CustomerID) AS rk,
             sum(spend) OVER (PARTITION BY Country) AS tot FROM p)
SELECT Country, CAST(rk AS INTEGER) AS rank, CustomerID, spend, CAST(n_invoices AS BIGINT) AS n_invoices,
       CASE WHEN tot <> 0 THEN spend / tot END AS share
FROM r WHERE rk <= 5
"""

RETAIL_MONTHLY_COUNTRY_TREND_SQL = f"""
WITH t AS (SELECT trim(Country) AS Country, strftime({_TS_SQL}, '%Y-%m') AS ym, Quantity * UnitPrice AS t
           FROM retail_invoices),
m AS (SELECT Country, ym AS year_month, sum(t) AS spend, count(*) AS n FROM t WHERE ym IS NOT NULL GROUP BY 1, 2)
SELECT Country, year_month, spend, CAST(n AS BIGINT) AS n_lines,
       lag(spend) OVER (PARTITION BY Country ORDER BY year_month) AS prev_spend,
       spend - lag(spend) OVER (PARTITION BY Country ORDER BY year_month) AS change
FROM m
"""

TABLE_PROFILE_SQL = """
SELECT column_name, data_type, n_rows, n_non_null, n_rows - n_non_null AS n_null, n_rows > n_non_null AS any_null
FROM (
  SELECT 'InvoiceNo' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(InvoiceNo) AS n_non_null FROM retail_invoices
  UNION ALL SELECT 'StockCode', 'string', count(*), count(StockCode) FROM retail_invoices
  UNION ALL SELECT 'Description', 'string', count(*), count(Description) FROM retail_invoices
  UNION ALL SELECT 'Quantity', 'bigint', count(*), count(Quantity) FROM retail_invoices
  UNION ALL SELECT 'InvoiceDate', 'string', count(*), count(InvoiceDate) FROM retail_invoices
  UNION ALL SELECT 'UnitPrice', 'double', count(*), count(UnitPrice) FROM retail_invoices
  UNION ALL SELECT 'CustomerID', 'bigint', count(*), count(CustomerID) FROM retail_invoices
  UNION ALL SELECT 'Country', 'string', count(*), count(Country) FROM retail_invoices
)
"""
