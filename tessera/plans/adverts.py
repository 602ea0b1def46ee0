"""Advert actions: conversion rates and binomial order probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.distributions import binomial_cdf, binomial_pmf, binomial_sf_inclusive
from tessera.functions.text import blank_to_null
from tessera.sources import read_table


def clean_actions(actions: DataFrame) -> DataFrame:
    """Trim fixed-width padding, compare case-insensitively, drop blank or null values."""
    return actions.select(
        F.upper(blank_to_null(F.col("Adv_Type"))).alias("Adv_Type"),
        F.lower(blank_to_null(F.col("Action"))).alias("Action"),
    ).where(F.col("Adv_Type").isNotNull() & F.col("Action").isNotNull())


def action_counts(actions: DataFrame) -> DataFrame:
    """Actions and orders per advert type in one aggregation."""
    return clean_actions(actions).groupBy("Adv_Type").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.count_if(F.col("Action") == "order").alias("n_orders"),
    )


def conversion_rate(actions: DataFrame) -> DataFrame:
    """Share of orders among each advert type's actions, 2 decimals (half away
    from zero); types without an order are omitted."""
    counts = action_counts(actions).where(F.col("n_orders") > 0)
    return counts.select(
        "Adv_Type",
        F.col("n_actions").cast("long"),
        F.col("n_orders").cast("long"),
        F.round(F.col("n_orders").cast("decimal(20,0)") / F.col("n_actions").cast("decimal(20,0)"), 2)
        .cast("double")
        .alias("conversion_rate"),
    )


def advert_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders among each advert type's cleaned actions, for types with an order."""
    return conversion_rate(read_table(spark, data_dir, "ad_actions"))


def binomial_tails(spark: SparkSession, data_dir: str, trials: int = 10, ks: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Per advert type: estimated order probability p and, for X ~ Binomial(trials, p),
    P(X = k), P(X <= k) and P(X >= k) for each k."""
    counts = action_counts(read_table(spark, data_dir, "ad_actions"))
    p = (F.col("n_orders") / F.col("n_actions")).cast("double")
    base = counts.select("Adv_Type", p.alias("p"))
    rows = [
        F.struct(
            F.lit(k).cast("int").alias("k"),
            binomial_pmf(trials, k, F.col("p")).alias("p_eq"),
            binomial_cdf(trials, k, F.col("p")).alias("p_le"),
            binomial_sf_inclusive(trials, k, F.col("p")).alias("p_ge"),
        )
        for k in ks
    ]
    return base.select("Adv_Type", "p", F.inline(F.array(*rows))).select(
        "Adv_Type", "k", "p", "p_eq", "p_le", "p_ge"
    )


# Conversion rate: the source's two counts joined per type; types without orders drop out.
CONVERSION_RATE_SQL = """
WITH c AS (
  SELECT upper(trim(Adv_Type)) AS t, lower(trim(Action)) AS a FROM ad_actions
  WHERE Adv_Type IS NOT NULL AND Action IS NOT NULL AND trim(Adv_Type) <> '' AND trim(Action) <> ''),
alls AS (SELECT t, COUNT(*) AS n FROM c GROUP BY t),
hits AS (SELECT t, COUNT(*) AS h FROM c WHERE a = 'order' GROUP BY t)
SELECT alls.t AS Adv_Type, CAST(alls.n AS BIGINT) AS n_actions, CAST(hits.h AS BIGINT) AS n_orders,
       CAST(round(CAST(hits.h AS DECIMAL(38,10)) / alls.n, 2) AS DOUBLE) AS conversion_rate
FROM alls JOIN hits ON alls.t = hits.t
"""
