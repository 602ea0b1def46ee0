import datetime
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from tessera.plans import adverts, ledger
from tessera.streaming import jobs
from tessera.streaming.sinks import finished_versions


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files (one per folder write)."""
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(src_dir, dst_dir, tag):
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src_dir, name), os.path.join(dst_dir, f"{tag}-{name}"))


def test_ledger_stream_restart_counts_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="ledger-stream-")
    raw = spark.read.parquet(f"{sf0001}/transfer_ledger.parquet")
    staged = _split_into_files(spark, raw, os.path.join(work, "staged"), 3)
    source = os.path.join(work, "source")
    os.makedirs(source)
    run = jobs.StreamRun(os.path.join(work, "checkpoint"), os.path.join(work, "table"))
    _move_files(staged[0], source, "a")
    jobs.balance_stream(spark, source, run)
    _move_files(staged[1], source, "b")
    _move_files(staged[2], source, "c")
    # a second run with the same folders resumes after the committed files
    jobs.balance_stream(spark, source, run)
    got = sorted(tuple(r) for r in jobs.balance_result(spark, run.table).collect())
    want = sorted(tuple(r) for r in ledger.net_balance(raw).collect())
    assert got == want
    assert len(finished_versions(spark, run.table)) >= 2


def test_conversion_stream_equals_batch(spark, sf0001):
    got = sorted(tuple(r) for r in jobs.advert_conversion_stream(spark, sf0001).collect())
    want = sorted(tuple(r) for r in adverts.advert_conversion_rate(spark, sf0001).collect())
    assert got == want


def test_bike_stream_ignores_repeats(spark):
    work = tempfile.mkdtemp(prefix="bike-stream-")
    # made-up hourly rows: one exact repeat in a later file and one late row
    rows = [
        (1, "2016-05-01 10:00:00", 5, 10.0, 9.0, 50.0, 3.0, 1, 0, 1, 1),
        (1, "2016-05-01 11:00:00", 7, 12.0, 11.0, 50.0, 3.0, 1, 0, 1, 1),
        (2, "2016-05-02 09:00:00", 4, 8.0, 7.0, 60.0, 2.0, 2, 0, 0, 1),
    ]
    later = [rows[0], (1, "2016-05-01 03:00:00", 1, 6.0, 5.0, 70.0, 1.0, 1, 0, 1, 1)]
    source = os.path.join(work, "source")
    spark.createDataFrame(rows, jobs.BIKE_SCHEMA).coalesce(1).write.parquet(os.path.join(work, "s1"))
    spark.createDataFrame(later, jobs.BIKE_SCHEMA).coalesce(1).write.parquet(os.path.join(work, "s2"))
    os.makedirs(source)
    run = jobs.StreamRun(os.path.join(work, "checkpoint"), os.path.join(work, "table"))
    _move_files(os.path.join(work, "s1"), source, "a")
    jobs.daily_stream(spark, source, run)
    _move_files(os.path.join(work, "s2"), source, "b")
    jobs.daily_stream(spark, source, run)
    got = {(r.station_id, str(r.date)): (r.n_hours, r.total_cnt, r.max_cnt, round(r.mean_t1, 6))
           for r in jobs.daily_result(spark, run.table).collect()}
    assert got == {(1, "2016-05-01"): (3, 13, 7, round(28.0 / 3, 6)), (2, "2016-05-02"): (1, 4, 4, 8.0)}


def _one_file_per_row(spark, rows, schema):
    """A source folder with a file for each of the made-up rows, and fresh folders for a run."""
    work = tempfile.mkdtemp(prefix="small-files-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(os.path.join(work, f"s{i}"))
        _move_files(os.path.join(work, f"s{i}"), source, str(i))
    return source, jobs.StreamRun(os.path.join(work, "checkpoint"), os.path.join(work, "table"))


def test_small_ledger_files_share_a_batch(spark):
    day = datetime.date(2021, 5, 18)
    source, run = _one_file_per_row(spark, [(i, i + 1, decimal.Decimal(10), day) for i in range(3)], jobs.LEDGER_SCHEMA)
    jobs.balance_stream(spark, source, run)
    assert finished_versions(spark, run.table) == [0]
    assert {r.account_id: int(r.net_balance) for r in jobs.balance_result(spark, run.table).collect()} == {0: -10, 1: 0, 2: 0, 3: 10}


def test_small_bike_files_share_a_batch(spark):
    hours = [(1, f"2016-05-01 {h:02}:00:00", h, 10.0, 9.0, 50.0, 3.0, 1, 0, 1, 1) for h in (3, 4, 4)]
    source, run = _one_file_per_row(spark, hours, jobs.BIKE_SCHEMA)
    jobs.daily_stream(spark, source, run)
    assert finished_versions(spark, run.table) == [0]
    assert [(r.n_hours, r.total_cnt) for r in jobs.daily_result(spark, run.table).collect()] == [(2, 7)]


def test_small_advert_files_share_a_batch(spark):
    source, run = _one_file_per_row(spark, [(1, "A", "Order"), (2, "A", "Left"), (3, "B", "Left")], jobs.ACTIONS_SCHEMA)
    jobs.conversion_stream(spark, source, run)
    assert finished_versions(spark, run.table) == [0]
    assert [tuple(r) for r in jobs.conversion_result(spark, run.table).collect()] == [("A", 2, 1, 0.5)]
