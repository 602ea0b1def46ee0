"""Monthly industrial production series: changes, chronological splits, lag
windows and forecast seeds.

Every window here is partitioned by series and ordered by month; a series is
bounded by the calendar (at most 12 rows a year), so no window group grows
with the number of series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_month
from tessera.sources import read_table

LAGS = 12
TEST_FRACTION = 0.15


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series_id, month, value) with DATE parsed to the first of the month."""
    df = read_table(spark, data_dir, "production_monthly")
    return df.select("series_id", parse_month("DATE").alias("month"), F.col("IPX0417N").cast("double").alias("value"))


def by_series() -> Window:
    return Window.partitionBy("series_id").orderBy("month")


def production_lag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the previous present month of the same series, and the gap in months."""
    df = monthly_series(spark, data_dir)
    w = by_series()
    prev_month = F.lag("month").over(w)
    return df.select(
        "series_id", "month", "value", (F.col("value") - F.lag("value").over(w)).alias("diff"),
        F.months_between("month", prev_month).cast("int").alias("gap_months"),
    )


def split_series(df: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Non-null rows with 1-based position and part: the last round(f*n) (half to
    even) rows of each series are 'test'."""
    clean = df.where(F.col("value").isNotNull())
    w = by_series()
    n = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    pos = F.row_number().over(w)
    out = clean.select("series_id", "month", "value", pos.alias("position"), n.alias("_n"))
    n_test = F.bround(F.col("_n") * F.lit(test_fraction), 0)
    return out.select(
        "series_id", "month", "value", F.col("position").cast("int"),
        F.when(F.col("position") > F.col("_n") - n_test, F.lit("test")).otherwise(F.lit("train")).alias("part"),
        F.col("_n").alias("n_rows"),
    )


def production_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null row of each series marked train or test (last 15% of months)."""
    return split_series(monthly_series(spark, data_dir)).drop("n_rows")


def lag_windows(df: DataFrame, value: str = "value", lags: int = LAGS) -> DataFrame:
    """Rows with at least ``lags`` earlier rows: the previous values (oldest first)
    as ``inputs`` and the current value as ``target``. ``df`` must hold no nulls."""
    w = by_series()
    prev = F.collect_list(value).over(w.rowsBetween(-lags, -1))
    pos = F.row_number().over(w)
    out = df.select("series_id", "month", prev.alias("inputs"), F.col(value).alias("target"), pos.alias("_pos"))
    return out.where(F.col("_pos") > lags).drop("_pos")


def production_lag_windows(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Supervised samples: the 12 previous values as input, the current value as target."""
    df = monthly_series(spark, data_dir).where(F.col("value").isNotNull())
    return lag_windows(df, "value", lags)


def last_window(split: DataFrame, lags: int = LAGS) -> DataFrame:
    """The final ``lags`` training values (oldest first) and the last training month
    per series with at least ``lags`` training rows."""
    train = split.where(F.col("part") == "train")
    per = train.groupBy("series_id").agg(
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col("position"), F.col("month")).alias("_last_pos"),
    )
    tail = train.join(per, "series_id").where(F.col("position") > F.col("_last_pos") - lags)
    agg = tail.groupBy("series_id", "last_month", "_n").agg(
        F.sort_array(F.collect_list(F.struct("month", "value"))).alias("_w")
    )
    return agg.where(F.col("_n") >= lags).select(
        "series_id", "last_month", F.transform("_w", lambda s: s["value"]).alias("window")
    )


def production_last_window(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Seed of a recursive forecast: each series' last 12 training values."""
    return last_window(split_series(monthly_series(spark, data_dir)), lags)


_SERIES_SQL = """s AS (SELECT series_id, CAST(strptime(DATE, '%Y-%m-%d') AS DATE) AS month, IPX0417N AS value
                      FROM production_monthly)"""

PRODUCTION_LAG_DIFF_SQL = f"""
WITH {_SERIES_SQL}
SELECT series_id, month, value, value - lag(value) OVER w AS diff,
       CAST(datediff('month', lag(month) OVER w, month) AS INTEGER) AS gap_months
FROM s WINDOW w AS (PARTITION BY series_id ORDER BY month)
"""

PRODUCTION_CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_SERIES_SQL},
p AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month) AS position,
             count(*) OVER (PARTITION BY series_id) AS n FROM s WHERE value IS NOT NULL)
SELECT series_id, month, value, CAST(position AS INTEGER) AS position,
       CASE WHEN position > n - round_even(0.15 * n, 0) THEN 'test' ELSE 'train' END AS part
FROM p
"""

PRODUCTION_LAG_WINDOWS_SQL = f"""
WITH {_SERIES_SQL},
p AS (SELECT series_id, month, value,
             list(value) OVER (PARTITION BY series_id ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS inputs,
             row_number() OVER (PARTITION BY series_id ORDER BY month) AS pos
      FROM s WHERE value IS NOT NULL)
SELECT series_id, month, inputs, value AS target FROM p WHERE pos > 12
"""

PRODUCTION_LAST_WINDOW_SQL = f"""
WITH {_SERIES_SQL},
p AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month) AS position,
             count(*) OVER (PARTITION BY series_id) AS n FROM s WHERE value IS NOT NULL),
t AS (SELECT * FROM p WHERE position <= n - round_even(0.15 * n, 0)),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month DESC) AS back,
             count(*) OVER (PARTITION BY series_id) AS n_train FROM t)
SELECT series_id, max(month) AS last_month, list(value ORDER BY month) AS window
FROM r WHERE back <= 12 AND n_train >= 12 GROUP BY series_id
"""


# ---- recursive forecast ----------------------------------------------------------------------

HORIZON_BEYOND = 12


def scaled_split(split: DataFrame, lags: int = LAGS) -> DataFrame:
    """Split rows of series with more than ``lags`` training months, with each
    series' training min and max and its values min-max scaled by them."""
    train_stats = split.where(F.col("part") == "train").groupBy("series_id").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n_train"))
    eligible = train_stats.where(F.col("n_train") > lags)
    rng = F.col("hi") - F.col("lo")
    return split.join(eligible, "series_id").withColumn(
        "scaled", F.when(rng > 0, (F.col("value") - F.col("lo")) / rng).otherwise(F.lit(0.0)))


def fit_pooled_regressor(scaled: DataFrame, lags: int = LAGS):
    """Least-squares map from the previous ``lags`` scaled values to the next,
    pooled over all series' training months. No intercept: a constant would pull
    long recursive horizons towards the pooled mean instead of each series' level."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    samples = lag_windows(scaled.where(F.col("part") == "train").select("series_id", "month", "scaled"), "scaled", lags)
    data = samples.select(array_to_vector("inputs").alias("features"), F.col("target").alias("label"))
    return LinearRegression(regParam=0.0, solver="normal", fitIntercept=False).fit(data)


def recursive_forecast(seeds: DataFrame, intercept: float, coef: list[float]) -> DataFrame:
    """Roll each series forward: every prediction joins the window for the next
    step. ``seeds`` holds one row per series (window, horizon, lo, hi,
    last_month); the work is per row, so no shuffle is needed."""
    import numpy as np
    import pandas as pd

    w = np.asarray(coef, dtype=float)

    def run(batches):
        for b in batches:
            rows = []
            for sid, window, horizon, lo, hi, last in zip(b["series_id"], b["window"], b["horizon"], b["lo"], b["hi"],
                                                          b["last_month"]):
                buf = list(np.asarray(window, dtype=float))
                scale = hi - lo
                for step in range(1, int(horizon) + 1):
                    nxt = float(intercept + w @ np.asarray(buf[-len(w):]))
                    buf.append(nxt)
                    rows.append((sid, step, nxt * scale + lo if scale > 0 else lo))
            yield pd.DataFrame(rows, columns=["series_id", "step", "predicted"]).astype(
                {"series_id": "int64", "step": "int32", "predicted": "float64"})

    out = seeds.select("series_id", "window", "horizon", "lo", "hi", "last_month").mapInPandas(
        run, "series_id long, step int, predicted double")
    return out.join(seeds.select("series_id", "last_month"), "series_id").select(
        "series_id", F.add_months("last_month", F.col("step")).alias("month"), "predicted")


def production_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Forecast each eligible series over its test months and 12 months beyond,
    recursively from its last 12 scaled training values with a pooled linear
    autoregression; actual values where they exist."""
    split = split_series(monthly_series(spark, data_dir))
    scaled = scaled_split(split, lags).cache()
    model = fit_pooled_regressor(scaled, lags)
    tail = last_window(scaled.select("series_id", "month", F.col("scaled").alias("value"), "position", "part"), lags)
    per = scaled.groupBy("series_id").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        (F.count_if(F.col("part") == "test") + F.lit(HORIZON_BEYOND)).alias("horizon"))
    seeds = tail.join(per, "series_id")
    forecast = recursive_forecast(seeds, float(model.intercept), [float(c) for c in model.coefficients])
    actual = scaled.where(F.col("part") == "test").select("series_id", "month", F.col("value").alias("actual"))
    return forecast.join(actual, ["series_id", "month"], "left").select(
        F.col("series_id").cast("long"), "month", "predicted", "actual")
