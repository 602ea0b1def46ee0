"""Grouped counting: value counts and shares, crosstabs, modes and conditional shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequencies, shares and ranks of the non-null values of several columns.

    All columns are counted in one scan and one shuffle: each row is turned into
    (column_name, value) pairs before a single partial+final aggregation.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w_col = Window.partitionBy("column_name")
    w_rank = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.select(
        "column_name",
        "value",
        F.col("n").cast("long"),
        (F.col("n") / F.sum("n").over(w_col)).alias("share"),
        F.row_number().over(w_rank).cast("int").alias("rank"),
    )


def crosstab_long(df: DataFrame, pairs: list[tuple[str, str]], pair_names: list[str] | None = None) -> DataFrame:
    """Zero-filled two-way counts in long form (pair, row_value, col_value, n).

    The grid of levels is built by spreading each row level over the set of
    column levels, a subquery of its own; no cross join.
    """
    pair_names = pair_names or [f"{a},{b}" for a, b in pairs]
    col_name = pairs[0][1]
    if any(b != col_name for _, b in pairs):
        raise ValueError("all pairs must share the column variable")
    levels = df.agg(F.collect_set(F.col(col_name).cast("string"))).scalar()
    items = F.array(
        *[F.struct(F.lit(name).alias("pair"), F.col(a).cast("string").alias("row_value")) for name, (a, _) in zip(pair_names, pairs)]
    )
    long = df.select(F.inline(items), F.col(col_name).cast("string").alias(col_name)).where(
        F.col("row_value").isNotNull()
    )
    counts = long.where(F.col(col_name).isNotNull()).groupBy("pair", "row_value", col_name).agg(
        F.count(F.lit(1)).alias("n")
    )
    row_levels = long.select("pair", "row_value").distinct()
    grid = row_levels.withColumn(col_name, F.explode(levels))
    return grid.join(counts, ["pair", "row_value", col_name], "left").select(
        "pair", "row_value", col_name, F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def top_value_per_group(df: DataFrame, by: str, col: str, count_name: str = "n") -> DataFrame:
    """Most frequent value of ``col`` per group (ties: smallest value) with its count
    and the group's row count. Ranking runs over the aggregated (group, value) table."""
    counts = df.groupBy(by, col).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(by).orderBy(F.desc(count_name), F.asc(col))
    ranked = counts.select("*", F.row_number().over(w).alias("_r"), F.sum(count_name).over(Window.partitionBy(by)).alias("_total"))
    return ranked.where(F.col("_r") == 1).drop("_r")


def share_row(name: str, cohort: Column, hit: Column) -> list[Column]:
    """count_if aggregates for one cohort share (cohort size and hits)."""
    return [F.count_if(cohort).alias(f"{name}__n"), F.count_if(cohort & hit).alias(f"{name}__h")]


def group_means_long(df: DataFrame, by_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Mean and non-null count of each value column per group of each ``by`` column,
    in long form (by, group_value, column_name, mean, n), from one aggregation."""
    keys = F.array(*[F.struct(F.lit(b).alias("by"), F.col(b).cast("string").alias("group_value")) for b in by_cols])
    exploded = df.select(F.inline(keys), *value_cols).where(F.col("group_value").isNotNull())
    aggs = []
    for i, c in enumerate(value_cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_m{i}"), F.count(c).alias(f"_n{i}")]
    wide = exploded.groupBy("by", "group_value").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("mean"), F.col(f"_n{i}").cast("long").alias("n"))
            for i, c in enumerate(value_cols)
        ]
    )
    return wide.select("by", "group_value", F.inline(rows))
