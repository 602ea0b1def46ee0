"""Profiling and cleaning: one-pass column summaries, nulls, sentinels,
duplicates, dependencies, IQR fences and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.operators.ordering import expand_occurrences
from tessera.operators.quantiles import exact_quantiles


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def _long_rows(wide: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn one wide summary row into long rows (one struct per output row)."""
    return wide.select(F.inline(F.array(*rows)))


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, its type and non-null/null counts, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_n").alias("n_rows"),
                F.col(f"_nn_{i}").alias("n_non_null"),
                (F.col("_n") - F.col(f"_nn_{i}")).alias("n_null"),
                (F.col("_n") > F.col(f"_nn_{i}")).alias("any_null"),
            )
        )
    return _long_rows(wide, rows)


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, rows with any null ('*any*') and complete rows ('*complete*')."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_z_{i}") for i, c in enumerate(df.columns)]
    aggs += [F.count_if(any_null).alias("_any"), F.count(F.lit(1)).alias("_n")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_z_{i}").alias("n_null")) for i, c in enumerate(df.columns)
    ]
    rows.append(F.struct(F.lit("*any*").alias("column_name"), F.col("_any").alias("n_null")))
    rows.append(F.struct(F.lit("*complete*").alias("column_name"), (F.col("_n") - F.col("_any")).alias("n_null")))
    return _long_rows(wide, rows)


def sentinel_scan(df: DataFrame, sentinel: str = "?", cols: list[str] | None = None) -> DataFrame:
    """How often each text column holds a placeholder (compared after trimming)."""
    cols = cols or string_columns(df)
    wide = df.agg(*[F.count_if(F.trim(F.col(c)) == F.lit(sentinel)).alias(f"_s_{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_s_{i}").alias("n_sentinel"),
            (F.col(f"_s_{i}") > 0).alias("has_sentinel"),
        )
        for i, c in enumerate(cols)
    ]
    return _long_rows(wide, rows)


def describe(df: DataFrame, cols: list[str] | None = None, probs: tuple[float, float, float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    cols = cols or numeric_columns(df)
    quartiles = exact_quantiles(df, cols, probs)
    wide = df.agg(*[
        f(F.col(c).cast("double")).alias(f"_{name}{i}")
        for i, c in enumerate(cols) for name, f in (("n", F.count), ("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))
    ])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("count"),
            F.col(f"_mean{i}").alias("mean"),
            F.when(F.col(f"_n{i}") >= 2, F.col(f"_std{i}")).alias("std"),
            F.col(f"_min{i}").alias("min"),
            *[F.lit(q).cast("double").alias(name) for q, name in zip(quartiles[c], ("q25", "q50", "q75"))],
            F.col(f"_max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _long_rows(wide, rows)


def duplicate_flags(df: DataFrame) -> DataFrame:
    """Every input row with ``copies`` (size of its identical-row set) and
    ``is_repeat`` (true for all but one row of each set).

    Identical rows are pre-aggregated to (row, copies) and re-expanded, so a row
    repeated very often never becomes one huge window group.
    """
    out = expand_occurrences(df, df.columns, copies_col="copies")
    return out.select(*df.columns, "copies", (F.col("_occ") > 1).alias("is_repeat"))


def dependency_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (a, b) pairs with their count and how many b per a and a per b."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    per_a = pairs.groupBy(a).agg(F.count(F.lit(1)).alias(f"n_{b}_per_{a}"))
    per_b = pairs.groupBy(b).agg(F.count(F.lit(1)).alias(f"n_{a}_per_{b}"))
    return pairs.join(per_a, a).join(per_b, b)


def quartile_fences(df: DataFrame, cols: list[str], k: float) -> DataFrame:
    """One row with q1, q3, lower and upper fence (Q1 - k*IQR, Q3 + k*IQR) per column.

    Quartiles are exact with linear interpolation.
    """
    aggs = []
    for c in cols:
        aggs.append(F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"_q_{c}"))
    q = df.agg(*aggs)
    sel = []
    for c in cols:
        q1, q3 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        sel += [
            q1.alias(f"{c}__q1"),
            q3.alias(f"{c}__q3"),
            (q1 - F.lit(k) * (q3 - q1)).alias(f"{c}__lo"),
            (q3 + F.lit(k) * (q3 - q1)).alias(f"{c}__hi"),
        ]
    return q.select(*sel)
