"""Money-transfer ledger: typed storage and net balance per account."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources import append_rows, create_catalog_table, read_table

LEDGER_DDL = "Sender_ID BIGINT, Receiver_ID BIGINT, Amount DECIMAL(12,2), Transaction_ID DATE"


def account_flows(ledger: DataFrame, *keep: Column) -> DataFrame:
    """One row per (account, side) movement: a transfer counts as sent by its
    sender and, when the receiver is known, as received by its receiver. ``keep`` columns stay beside them."""
    valid = ledger.where(F.col("Amount").isNotNull())
    return valid.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col("Sender_ID").alias("account_id"),
                    F.lit(0).alias("is_received"),
                    F.col("Amount").alias("amount"),
                ),
                F.struct(
                    F.col("Receiver_ID").alias("account_id"),
                    F.lit(1).alias("is_received"),
                    F.col("Amount").alias("amount"),
                ),
            )
        ),
    ).where(F.col("account_id").isNotNull())


def net_balance(ledger: DataFrame) -> DataFrame:
    """Received minus sent per account, exact decimals.

    Both sides are flattened into one movement stream and aggregated in a single
    shuffle (partial sums before the exchange), which equals the full outer join
    of the sent and received totals with a missing side counted as zero. A hot
    account such as a payroll sender is reduced map-side before it shuffles.
    """
    flows = account_flows(ledger)
    zero = F.lit(0).cast("decimal(12,2)")
    out = flows.groupBy("account_id").agg(
        F.sum(F.when(F.col("is_received") == 1, F.col("amount")).otherwise(zero)).alias("total_received"),
        F.sum(F.when(F.col("is_received") == 0, F.col("amount")).otherwise(zero)).alias("total_sent"),
        F.count_if(F.col("is_received") == 1).alias("n_received"),
        F.count_if(F.col("is_received") == 0).alias("n_sent"),
    )
    return out.select(
        "account_id",
        F.col("total_received").cast("decimal(22,2)").alias("total_received"),
        F.col("total_sent").cast("decimal(22,2)").alias("total_sent"),
        (F.col("total_received").cast("decimal(22,2)") - F.col("total_sent").cast("decimal(22,2)")).alias(
            "net_balance"
        ),
        F.col("n_received").cast("long").alias("n_received"),
        F.col("n_sent").cast("long").alias("n_sent"),
    )


def daily_balances(ledger: DataFrame) -> DataFrame:
    """What each account received and sent per day with transfers, and its balance at the end of that day.

    Movements are summed to one row per account and day before the running total, so an
    account's window holds its days, however many transfers it has."""
    is_in = F.col("is_received") == 1
    zero = F.lit(0).cast("decimal(12,2)")
    days = account_flows(ledger, F.col("Transaction_ID").alias("day")).groupBy("account_id", "day").agg(
        F.sum(F.when(is_in, F.col("amount")).otherwise(zero)).cast("decimal(22,2)").alias("received"),
        F.sum(F.when(is_in, zero).otherwise(F.col("amount"))).cast("decimal(22,2)").alias("sent"),
    )
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.col("received") - F.col("sent")).over(so_far).cast("decimal(23,2)")
    return days.select("account_id", "day", "received", "sent", balance.alias("balance"))


def ledger_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account statement: received, sent and end-of-day balance per account and day with transfers."""
    raw = read_table(spark, data_dir, "transfer_ledger")
    return daily_balances(raw.withColumns({"Transaction_ID": F.col("Transaction_ID").cast("date"), "Amount": F.col("Amount").cast("decimal(12,2)")}))


def transfer_net_balance(spark: SparkSession, data_dir: str, database: str = "ledger") -> DataFrame:
    """Create a database and a typed ledger table with a name of its own, append the
    raw transfers, and report each account's net balance from the stored table."""
    location = run_dir(spark, "transfer_ledger")
    table = create_catalog_table(spark, database, f"transfers_{uuid.uuid4().hex[:12]}", LEDGER_DDL, location)
    raw = read_table(spark, data_dir, "transfer_ledger").select(
        F.col("Sender_ID").cast("bigint"),
        F.col("Receiver_ID").cast("bigint"),
        F.col("Amount").cast("decimal(12,2)"),
        F.col("Transaction_ID").cast("date"),
    )
    append_rows(raw, table)
    return net_balance(spark.table(table))


# Daily statement from two stacked sides.
DAILY_BALANCES_SQL = """
WITH t AS (SELECT * FROM transfer_ledger WHERE Amount IS NOT NULL),
side AS (SELECT Sender_ID AS acc, CAST(Transaction_ID AS DATE) AS day, 0 AS i, Amount AS o FROM t
         UNION ALL SELECT Receiver_ID, CAST(Transaction_ID AS DATE), Amount, 0 FROM t WHERE Receiver_ID IS NOT NULL),
d AS (SELECT acc, day, SUM(i) AS i, SUM(o) AS o FROM side GROUP BY acc, day)
SELECT CAST(acc AS BIGINT) AS account_id, day, CAST(i AS DECIMAL(22,2)) AS received, CAST(o AS DECIMAL(22,2)) AS sent,
       CAST(SUM(i - o) OVER (PARTITION BY acc ORDER BY day) AS DECIMAL(23,2)) AS balance
FROM d
"""

# Net balance as the source's full outer join of sent and received totals.
NET_BALANCE_SQL = """
WITH t AS (SELECT * FROM transfer_ledger WHERE Amount IS NOT NULL),
sent AS (SELECT Sender_ID AS acc, SUM(Amount) AS s, COUNT(*) AS n FROM t GROUP BY Sender_ID),
recv AS (SELECT Receiver_ID AS acc, SUM(Amount) AS r, COUNT(*) AS n FROM t
         WHERE Receiver_ID IS NOT NULL GROUP BY Receiver_ID)
SELECT CAST(COALESCE(recv.acc, sent.acc) AS BIGINT) AS account_id,
       CAST(COALESCE(r, 0) AS DECIMAL(22,2)) AS total_received,
       CAST(COALESCE(s, 0) AS DECIMAL(22,2)) AS total_sent,
       CAST(COALESCE(r, 0) - COALESCE(s, 0) AS DECIMAL(23,2)) AS net_balance,
       CAST(COALESCE(recv.n, 0) AS BIGINT) AS n_received,
       CAST(COALESCE(sent.n, 0) AS BIGINT) AS n_sent
FROM sent FULL OUTER JOIN recv ON sent.acc = recv.acc
"""
