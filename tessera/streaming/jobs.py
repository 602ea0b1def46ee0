"""Streaming jobs: advert conversion rates, ledger balances and daily bike totals.

Each job reads its table as a file stream (files of about 1 GB per trigger, so
that many small files do not each cost a batch), keeps its aggregation state in
the checkpoint folder, and writes a result table through an idempotent per-batch
sink. Run with ``available_now=True`` it processes all
input present and stops; run again with the same folders it resumes from the
last committed offsets.

Late rows: the ledger and bike jobs accept rows of any age (no watermark), so
state holds one row per account, and per (station, day) plus the seen
(station, hour) keys; both grow with the key space, not with row count. That
state lives in the RocksDB state store unless the session names another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.adverts import action_counts
from tessera.plans.ledger import account_flows
from tessera.session import run_dir
from tessera.streaming.sinks import VersionedTable, _fs, read_latest

ACTIONS_SCHEMA = "Visitor_ID long, Adv_Type string, Action string"
LEDGER_SCHEMA = "Sender_ID long, Receiver_ID long, Amount decimal(12,2), Transaction_ID date"
BIKE_SCHEMA = ("station_id long, timestamp string, cnt long, t1 double, t2 double, hum double, wind_speed double, "
               "weather_code int, is_holiday int, is_weekend int, season int")


@dataclass
class StreamRun:
    """Folders of one streaming job: its checkpoint and its result table."""

    checkpoint: str
    table: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        base = run_dir(spark, name)
        return cls(f"{base}/checkpoint", f"{base}/table")


def file_stream(spark: SparkSession, path: str, schema: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A stream over a Parquet table: every file of a table folder, or a single
    Parquet file picked from its parent folder by name.

    Each batch opens the state of every partition and writes the result table anew, whatever its size, so files are
    taken together up to ``bytes_per_trigger`` (at least one file)."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    path = path.rstrip("/")
    fs, p, _ = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        parent, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, off the JVM heap) unless the
    session already names a state store. The choice is recorded in each query's
    checkpoint, so a restarted query keeps the store it began with."""
    if not spark.conf.get(STATE_STORE_SETTING, None):
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)


def _run(query_df: DataFrame, sink: VersionedTable, checkpoint: str, mode: str, available_now: bool = True):
    _prefer_rocksdb(query_df.sparkSession)
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---- advert conversion -----------------------------------------------------------------------

def conversion_stream(spark: SparkSession, source: str, run: StreamRun, available_now: bool = True):
    """Running actions and orders per advert type; each batch rewrites the whole
    (small, one row per type) result table."""
    counts = action_counts(file_stream(spark, source, ACTIONS_SCHEMA))
    return _run(counts, VersionedTable(run.table), run.checkpoint, "complete", available_now)


def conversion_result(spark: SparkSession, table: str) -> DataFrame:
    counts = read_latest(spark, table, "Adv_Type string, n_actions long, n_orders long")
    return counts.where(F.col("n_orders") > 0).select(
        "Adv_Type", F.col("n_actions").cast("long"), F.col("n_orders").cast("long"),
        F.round(F.col("n_orders").cast("decimal(20,0)") / F.col("n_actions").cast("decimal(20,0)"), 2)
        .cast("double").alias("conversion_rate"),
    )


def advert_conversion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the advert actions to completion and return the maintained rates."""
    run = StreamRun.fresh(spark, "advert_conversion_stream")
    conversion_stream(spark, f"{data_dir.rstrip('/')}/ad_actions.parquet", run)
    return conversion_result(spark, run.table)


# ---- ledger balances -------------------------------------------------------------------------

def _balances(flows: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(12,2)")
    return flows.groupBy("account_id").agg(
        F.sum(F.when(F.col("is_received") == 1, F.col("amount")).otherwise(zero)).alias("total_received"),
        F.sum(F.when(F.col("is_received") == 0, F.col("amount")).otherwise(zero)).alias("total_sent"),
        F.count_if(F.col("is_received") == 1).alias("n_received"),
        F.count_if(F.col("is_received") == 0).alias("n_sent"),
    )


def balance_stream(spark: SparkSession, source: str, run: StreamRun, available_now: bool = True):
    """Running totals per account; each batch upserts only the accounts it changed."""
    totals = _balances(account_flows(file_stream(spark, source, LEDGER_SCHEMA)))
    return _run(totals, VersionedTable(run.table, keys=["account_id"]), run.checkpoint, "update", available_now)


def balance_result(spark: SparkSession, table: str) -> DataFrame:
    t = read_latest(spark, table, "account_id long, total_received decimal(22,2), total_sent decimal(22,2), "
                                  "n_received long, n_sent long")
    return t.select(
        "account_id",
        F.col("total_received").cast("decimal(22,2)").alias("total_received"),
        F.col("total_sent").cast("decimal(22,2)").alias("total_sent"),
        (F.col("total_received").cast("decimal(22,2)") - F.col("total_sent").cast("decimal(22,2)")).alias("net_balance"),
        F.col("n_received").cast("long"), F.col("n_sent").cast("long"),
    )


def ledger_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transfers to completion and return the upserted balances."""
    run = StreamRun.fresh(spark, "ledger_balance_stream")
    balance_stream(spark, f"{data_dir.rstrip('/')}/transfer_ledger.parquet", run)
    return balance_result(spark, run.table)


# ---- daily bike totals -----------------------------------------------------------------------

def daily_stream(spark: SparkSession, source: str, run: StreamRun, available_now: bool = True):
    """Distinct hourly rows per station and day. Rows equal in (station_id,
    timestamp) are copies of each other, so those two columns are the
    de-duplication key; no watermark, so late rows of any age still count."""
    rows = file_stream(spark, source, BIKE_SCHEMA).dropDuplicates(["station_id", "timestamp"])
    daily = rows.groupBy("station_id", F.to_date(F.to_timestamp("timestamp", "yyyy-MM-dd HH:mm:ss")).alias("date")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("cnt").alias("total_cnt"), F.max("cnt").alias("max_cnt"),
        F.sum("t1").alias("sum_t1"), F.count("t1").alias("n_t1"),
    )
    return _run(daily, VersionedTable(run.table, keys=["station_id", "date"]), run.checkpoint, "update", available_now)


def daily_result(spark: SparkSession, table: str) -> DataFrame:
    t = read_latest(spark, table, "station_id long, date date, n_hours long, total_cnt long, max_cnt long, "
                                  "sum_t1 double, n_t1 long")
    return t.select("station_id", "date", F.col("n_hours").cast("long"), F.col("total_cnt").cast("long"),
                    F.col("max_cnt").cast("long"), (F.col("sum_t1") / F.col("n_t1")).alias("mean_t1"))


def bike_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hourly rows to completion and return the daily totals."""
    run = StreamRun.fresh(spark, "bike_daily_stream")
    daily_stream(spark, f"{data_dir.rstrip('/')}/bike_hourly.parquet", run)
    return daily_result(spark, run.table)


# Daily totals over distinct hourly rows, as the stream's final state.
BIKE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM bike_hourly)
SELECT station_id, CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS date, count(*) AS n_hours,
       sum(cnt) AS total_cnt, max(cnt) AS max_cnt, avg(t1) AS mean_t1
FROM d GROUP BY 1, 2
"""
