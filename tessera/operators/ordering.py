"""Order-dependent work without a single-task global sort.

Ranks, seeded splits and running totals need a global order. Sending a whole
table, or a whole class, through one window task does not scale and breaks on
a hot key. These helpers instead

* pre-aggregate identical rows to (row, copies) before numbering them,
* cut the order key into value-range buckets, number rows inside each
  bucket (each bucket is a bounded window group), and
* add per-bucket offsets from a small (group x bucket) count table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OCC = "_occ"
KEY = "_key"


def expand_occurrences(df: DataFrame, cols: list[str] | None = None, copies_col: str | None = None) -> DataFrame:
    """Number identical rows 1..m (column ``_occ``) via a pre-aggregated count.

    Identical rows are first collapsed to one row with its copy count (partial
    aggregation keeps the shuffle small even when one row repeats very often),
    then re-expanded with an occurrence number. The row multiset is unchanged.
    """
    cols = cols or df.columns
    counted = df.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    out = counted.withColumn(OCC, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    if copies_col:
        return out.withColumnRenamed("_copies", copies_col)
    return out.drop("_copies")


def content_key(cols: list[str], seed: int, occurrence: str | None = OCC) -> Column:
    """A 64-bit key that depends only on the seed, the row's content and its
    occurrence number: the same on any cluster and any partitioning."""
    parts = [F.lit(int(seed))] + [F.col(c) for c in cols]
    if occurrence:
        parts.append(F.col(occurrence))
    return F.xxhash64(*parts)


def _hash_bucket_bits(n_rows_estimate: int | None, rows_per_bucket: int = 1_000_000) -> int:
    if not n_rows_estimate or n_rows_estimate <= rows_per_bucket:
        return 4
    return min(16, max(4, math.ceil(math.log2(n_rows_estimate / rows_per_bucket)) + 1))


def rank_by_hash(
    df: DataFrame,
    by: list[str],
    key: str = KEY,
    out: str = "_rn",
    bits: int = 6,
) -> DataFrame:
    """1-based row number within each ``by`` group, ordered by a uniform 64-bit key.

    The key's top ``bits`` bits give 2**bits value-range buckets of similar size,
    so even a group holding a third of all rows is numbered by many tasks.
    """
    bucket = F.shiftright(F.col(key), 64 - bits).alias("_bucket")
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(w_off), F.lit(0))).drop("_bn")
    w_local = Window.partitionBy(*by, "_bucket").orderBy(F.col(key))
    local = b.withColumn("_local", F.row_number().over(w_local))
    # The offset table has (groups x buckets) rows; AQE broadcasts it after checking its size.
    joined = local.join(offsets, on=[*by, "_bucket"], how="inner")
    return joined.withColumn(out, (F.col("_local") + F.col("_off")).cast("long")).drop("_bucket", "_local", "_off")


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: list[str],
    descending: bool = False,
    buckets: int = 32,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``order_col`` order.

    ``df`` should hold one row per distinct order value (aggregate first).
    Rows are cut into value-range buckets by approximate quantiles; each bucket
    is summed and numbered separately and the bucket offsets are added back.
    """
    sign = -1.0 if descending else 1.0
    ordered = df.withColumn("_ord", F.col(order_col).cast("double") * F.lit(sign))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(ordered.approxQuantile("_ord", probs, 0.001))) if buckets > 1 else []
    cut_arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucket = F.size(F.filter(cut_arr, lambda c: c < F.col("_ord")))
    b = ordered.withColumn("_bucket", bucket)
    tot = b.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: a tiny, size-bounded table.
    offsets = tot.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    w_local = Window.partitionBy("_bucket").orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", *[F.sum(c).over(w_local).alias(f"_l_{c}") for c in sum_cols])
    joined = local.join(F.broadcast(offsets), "_bucket")
    out = joined.select(
        *df.columns, *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in sum_cols]
    )
    return out


def average_ranks(df: DataFrame, value_col: str, out: str, buckets: int = 32) -> DataFrame:
    """Average ranks (ties share the mean of their positions) of non-null values.

    Returns one row per distinct value: ``value_col``, ``out``.
    """
    d = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    r = running_totals(d, value_col, ["_cnt"], buckets=buckets)
    # positions cum - cnt + 1 .. cum; their mean is cum - (cnt - 1) / 2
    return r.select(value_col, (F.col("cum__cnt") - (F.col("_cnt") - 1) / 2.0).cast("double").alias(out))


def split_by_rank(
    df: DataFrame,
    by: list[str],
    fraction: float,
    seed: int,
    content_cols: list[str] | None = None,
    test_label: str = "test",
    train_label: str = "train",
    part_col: str = "part",
) -> DataFrame:
    """Exact stratified split: in each ``by`` group of m rows, round(fraction*m)
    (half to even) rows are test. Which rows is a function of seed, row content
    and occurrence number only, so any partitioning gives the same split."""
    content_cols = content_cols or df.columns
    if sorted(content_cols) == sorted(df.columns):
        keyed = expand_occurrences(df, content_cols).withColumn(KEY, content_key(content_cols, seed))
    else:
        # The key columns identify a row (e.g. a unique id), so no occurrence number is needed.
        keyed = df.withColumn(KEY, content_key(content_cols, seed, occurrence=None))
    ranked = rank_by_hash(keyed, by)
    sizes = keyed.groupBy(*by).agg(F.count(F.lit(1)).alias("_m"))
    # One row per class; AQE broadcasts it after checking its size.
    joined = ranked.join(sizes, on=by)
    n_test = F.bround(F.col("_m") * F.lit(float(fraction)), 0)
    return joined.withColumn(
        part_col, F.when(F.col("_rn") <= n_test, F.lit(test_label)).otherwise(F.lit(train_label))
    ).drop("_m", "_rn", KEY, OCC)


def assign_folds(
    df: DataFrame, k: int, seed: int, by: list[str] | None = None, key_cols: list[str] | None = None, fold_col: str = "fold"
) -> DataFrame:
    """Fold 0..k-1 per row; within each ``by`` group every fold holds floor(m/k)
    or ceil(m/k) rows. Rows are dealt round-robin in seeded-key order."""
    by = by or []
    key_cols = key_cols or df.columns
    if key_cols == df.columns:
        base = expand_occurrences(df, key_cols)
        keyed = base.withColumn(KEY, content_key(key_cols, seed))
    else:
        keyed = df.withColumn(KEY, content_key(key_cols, seed, occurrence=None))
    if by:
        ranked = rank_by_hash(keyed, by)
    else:
        ranked = rank_by_hash(keyed.withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    out = ranked.withColumn(fold_col, ((F.col("_rn") - 1) % k).cast("int")).drop("_rn", KEY)
    return out.drop(OCC) if OCC in out.columns else out


def hash_fraction(cols: list[str], seed: int, occurrence: str | None = None) -> Column:
    """A uniform number in [0, 1) from seed and content (first 52 bits of a hash)."""
    h = content_key(cols, seed, occurrence)
    return F.shiftrightunsigned(h, 12).cast("double") / F.lit(float(2**52))
