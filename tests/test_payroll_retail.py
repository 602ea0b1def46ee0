import pytest
from pyspark.sql import functions as F

from tessera.plans import payroll, retail
from tests.conftest import assert_same

CASES = [
    (payroll.payroll_basepay_parse, payroll.PAYROLL_BASEPAY_PARSE_SQL),
    (payroll.payroll_between_min_and_mean, payroll.PAYROLL_BETWEEN_MIN_AND_MEAN_SQL),
    (payroll.payroll_lowest_paid, payroll.PAYROLL_LOWEST_PAID_SQL),
    (payroll.payroll_title_keyword_count, payroll.PAYROLL_TITLE_KEYWORD_COUNT_SQL),
    (payroll.payroll_title_frequency, payroll.PAYROLL_TITLE_FREQUENCY_SQL),
    (payroll.payroll_top_earners, payroll.PAYROLL_TOP_EARNERS_SQL),
    (payroll.payroll_year_summary, payroll.PAYROLL_YEAR_SUMMARY_SQL),
    (retail.retail_country_spend, retail.RETAIL_COUNTRY_SPEND_SQL),
    (retail.retail_above_country_mean, retail.RETAIL_ABOVE_COUNTRY_MEAN_SQL),
    (retail.retail_max_spend_lines, retail.RETAIL_MAX_SPEND_LINES_SQL),
    (retail.retail_stock_code_base, retail.RETAIL_STOCK_CODE_BASE_SQL),
    (retail.retail_invoice_join, retail.RETAIL_INVOICE_JOIN_SQL),
    (retail.retail_distinct_customers, retail.RETAIL_DISTINCT_CUSTOMERS_SQL),
    (retail.retail_top_customers, retail.RETAIL_TOP_CUSTOMERS_SQL),
    (retail.retail_monthly_country_trend, retail.RETAIL_MONTHLY_COUNTRY_TREND_SQL),
    (retail.table_profile, retail.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_employee_lookup_ignores_case_and_blanks(spark, sf001):
    name = spark.read.parquet(f"{sf001}/payroll.parquet").select("EmployeeName").first()[0]
    a = payroll.payroll_employee_lookup(spark, sf001, "  " + name.lower() + " ").collect()
    b = payroll.payroll_employee_lookup(spark, sf001, name.upper()).collect()
    assert len(a) >= 1 and sorted(a) == sorted(b)
    assert payroll.payroll_employee_lookup(spark, sf001, "no such person").count() == 0


def test_customers_approx_within_bounds(spark, sf001):
    approx = {r.Country: r.approx_customers for r in retail.retail_customers_approx(spark, sf001).collect()}
    exact = {
        r.c: r.n
        for r in spark.read.parquet(f"{sf001}/retail_invoices.parquet")
        .groupBy(F.trim("Country").alias("c"))
        .agg(F.count_distinct("CustomerID").alias("n"))
        .collect()
    }
    for c, n in exact.items():
        assert abs(approx[c] - n) <= max(2 if n < 50 else 0, 0.06 * n)


def test_calendar_parsing(spark, sf001):
    cal = retail.retail_invoice_calendar(spark, sf001)
    bad = cal.where(F.col("ts").isNull()).count()
    raw = spark.read.parquet(f"{sf001}/retail_invoices.parquet").select("InvoiceNo", "InvoiceDate").distinct()
    assert cal.count() == raw.count()
    iso = cal.where(F.col("InvoiceDate").contains("-")).where(F.col("ts").isNotNull()).first()
    assert iso is None or iso.ts.second == 0
    assert bad < cal.count() * 0.05


def test_ingest_law(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    clean = retail.retail_invoice_ingest(spark, odd, out_dir=out)
    q = spark.read.parquet(f"{out}/outcome=quarantine")
    n = spark.read.parquet(f"{odd}/retail_invoices.parquet").count()
    assert clean.count() + q.count() == n
    assert q.where(F.col("reason").isNull()).count() == 0
