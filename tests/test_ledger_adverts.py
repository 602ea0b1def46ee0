from decimal import Decimal

from pyspark.sql import functions as F

from tessera.plans import adverts, ledger
from tests.conftest import assert_same


def test_net_balance_golden(spark):
    rows = [
        (55, 22, 500), (11, 33, 350), (22, 11, 650), (22, 33, 900),
        (33, 11, 500), (33, 22, 750), (11, 44, 300),
    ]
    df = spark.createDataFrame(rows, "Sender_ID long, Receiver_ID long, Amount int").withColumn(
        "Amount", F.col("Amount").cast("decimal(12,2)")
    )
    got = {r.account_id: r.net_balance for r in ledger.net_balance(df).collect()}
    assert got == {11: Decimal("500.00"), 22: Decimal("-300.00"), 33: Decimal("0.00"),
                   44: Decimal("300.00"), 55: Decimal("-500.00")}


def test_net_balance_odd_rows(spark):
    # made-up rows: null receiver, null amount, self transfer, repeated row
    rows = [(1, None, "10.00"), (1, 2, None), (3, 3, "5.00"), (1, 2, "1.50"), (1, 2, "1.50")]
    df = spark.createDataFrame(rows, "Sender_ID long, Receiver_ID long, Amount string").withColumn(
        "Amount", F.col("Amount").cast("decimal(12,2)")
    )
    got = {r.account_id: (r.total_received, r.total_sent, r.n_received, r.n_sent)
           for r in ledger.net_balance(df).collect()}
    assert got[1] == (Decimal("0.00"), Decimal("13.00"), 0, 3)
    assert got[2] == (Decimal("3.00"), Decimal("0.00"), 2, 0)
    assert got[3] == (Decimal("5.00"), Decimal("5.00"), 1, 1)


def test_transfer_net_balance_matches_sql(spark, sf001):
    assert_same(ledger.transfer_net_balance(spark, sf001), ledger.NET_BALANCE_SQL, sf001)


def test_transfer_net_balance_law(spark, odd):
    out = ledger.transfer_net_balance(spark, odd)
    total = out.agg(F.sum("net_balance")).first()[0]
    raw = spark.read.parquet(f"{odd}/transfer_ledger.parquet")
    lost = raw.where(F.col("Receiver_ID").isNull()).agg(F.sum("Amount")).first()[0] or 0
    assert total == -lost


def test_conversion_golden(spark):
    # made-up padded and mixed-case actions; type C never orders
    rows = [(1, "A    ", "Left"), (6, "a", "Left  "), (2, "A", "Order"), (4, "A", "order"),
            (5, "A", "Review"), (10, "A", "Review"), (3, "B", "Left"), (7, "B", "Left"),
            (8, "B", "Order"), (9, "B", "Review"), (11, "C", "Left"), (12, None, "Order"), (13, "  ", "Order")]
    df = spark.createDataFrame(rows, "Visitor_ID long, Adv_Type string, Action string")
    got = {r.Adv_Type: r.conversion_rate for r in adverts.conversion_rate(df).collect()}
    assert got == {"A": 0.33, "B": 0.25}


def test_conversion_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(adverts.advert_conversion_rate(spark, d), adverts.CONVERSION_RATE_SQL, d)


def test_binomial_golden(spark):
    df = spark.createDataFrame([(0.3,), (0.5,)], "p double")
    from tessera.functions.distributions import binomial_cdf, binomial_pmf, binomial_sf_inclusive
    r = df.select(
        binomial_pmf(10, 1, F.col("p")).alias("eq1"), binomial_sf_inclusive(10, 1, F.col("p")).alias("ge1"),
        binomial_pmf(10, 7, F.col("p")).alias("eq7"), binomial_cdf(10, 7, F.col("p")).alias("le7"),
        binomial_sf_inclusive(10, 7, F.col("p")).alias("ge7"),
    ).collect()
    assert abs(r[0].eq1 - 0.121060821) < 1e-9 and abs(r[0].ge1 - 0.9717524751) < 1e-9
    assert abs(r[1].eq7 - 0.1171875) < 1e-12 and abs(r[1].le7 - 0.9453125) < 1e-12
    assert abs(r[1].ge7 - 0.171875) < 1e-12


def test_an_existing_table_survives(spark, sf0001, tmp_path):
    from tessera.plans.ledger import transfer_net_balance

    spark.sql("CREATE DATABASE IF NOT EXISTS kept_ledger")
    spark.sql(f"CREATE TABLE kept_ledger.transfers (x int) USING parquet LOCATION '{tmp_path}/transfers'")
    spark.sql("INSERT INTO kept_ledger.transfers VALUES (7)")
    assert transfer_net_balance(spark, sf0001, database="kept_ledger").count() > 0
    assert spark.table("kept_ledger.transfers").first().x == 7
