"""Used-car listings: recoding, price-rule errors, exceedance probabilities and
collinearity. Regression models live in ``car_models``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import clip, truncate_scaled
from tessera.functions.text import recode
from tessera.operators.features import one_hot_columns
from tessera.operators.metrics import regression_metrics as reg_metrics
from tessera.operators.stats import correlation_matrix
from tessera.sources import read_table

# Fixed 0/1 dictionaries of the category recoding.
FUEL_PETROL = {"Petrol": 1, "Diesel": 0, "CNG": 0}
FUEL_DIESEL = {"Diesel": 1, "Petrol": 0, "CNG": 0}
SELLER_INDIVIDUAL = {"Individual": 1, "Dealer": 0}
TRANSMISSION_MANUAL = {"Manual": 1, "Automatic": 0}
# Reference year of the listings, used to turn model year into age.
REFERENCE_YEAR = 2019
NUMERIC_FEATURES = ["Year", "Present_Price", "Kms_Driven", "Owner", "Selling_Price"]
CATEGORIES = ["Fuel_Type", "Seller_Type", "Transmission"]


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def car_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category flags by fixed dictionaries (unknown values become null) and the
    selling price in thousands truncated to an integer."""
    df = _cars(spark, data_dir)
    return df.select(
        "Car_Name", "Year", truncate_scaled(F.col("Selling_Price"), 1000).alias("Selling_Price_int"),
        "Present_Price", "Kms_Driven", "Owner",
        recode("Fuel_Type", FUEL_PETROL).alias("Fuel_Type_Petrol"),
        recode("Fuel_Type", FUEL_DIESEL).alias("Fuel_Type_Diesel"),
        recode("Seller_Type", SELLER_INDIVIDUAL).alias("Seller_Individual"),
        recode("Transmission", TRANSMISSION_MANUAL).alias("Transmission_Manual"),
    )


def price_rule() -> F.Column:
    """A fixed depreciation rule standing in for a fitted model."""
    return F.col("Present_Price") * F.pow(F.lit(0.88), F.lit(REFERENCE_YEAR) - F.col("Year"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, MAE, MSE and RMSE of the price rule per seller type and overall."""
    df = _cars(spark, data_dir).select("Seller_Type", "Selling_Price", price_rule().alias("pred"))
    groups = F.array(F.col("Seller_Type"), F.lit("all"))
    long = df.select(F.explode(groups).alias("group"), "Selling_Price", "pred").where(F.col("group").isNotNull())
    return reg_metrics(long, "Selling_Price", "pred", by=["group"])


def conditional_exceedance(spark: SparkSession, data_dir: str, a: float = 5, b: float = 10) -> DataFrame:
    """P(price > b | price > a) per fuel type: observed, and under a uniform fit on [min, max]."""
    df = _cars(spark, data_dir)
    x = F.col("Selling_Price").cast("double")
    s = df.groupBy("Fuel_Type").agg(
        F.count(x).alias("n"), F.count_if(x > a).alias("_a"), F.count_if(x > b).alias("_b"),
        F.min(x).alias("_lo"), F.max(x).alias("_hi"),
    )
    uni = F.try_divide(F.col("_hi") - F.greatest(F.lit(float(b)), F.col("_lo")), F.col("_hi") - F.greatest(F.lit(float(a)), F.col("_lo")))
    uni = F.coalesce(uni, (F.col("_hi") > b).cast("double"))  # all prices of the group are equal
    return s.select(
        "Fuel_Type", F.col("n").cast("long"),
        F.try_divide(F.col("_b").cast("double"), F.when(F.col("_a") > 0, F.col("_a").cast("double"))).alias("observed"),
        F.when(F.col("_hi") > a, clip(uni, 0.0, 1.0)).alias("uniform"),
    )


def encoded_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric features plus a 0/1 indicator for every level of each category."""
    ind = one_hot_columns(df, CATEGORIES, drop_first=False)
    out = df.select(*[F.col(c).cast("double") for c in NUMERIC_FEATURES], *ind)
    return out, out.columns


def collinear_pairs(spark: SparkSession, data_dir: str, low: float = 0.90, high: float = 0.99) -> DataFrame:
    """Feature pairs (a < b) whose |r| lies strictly between ``low`` and ``high``."""
    enc, cols = encoded_features(_cars(spark, data_dir))
    cm = correlation_matrix(enc, cols)
    return cm.where((F.col("x") < F.col("y")) & (F.abs("r") > low) & (F.abs("r") < high)).select(
        F.col("x").alias("a"), F.col("y").alias("b"), "r"
    )


CAR_CODE_MAPPING_SQL = """
SELECT Car_Name, Year, CAST(trunc(Selling_Price * 1000) AS BIGINT) AS Selling_Price_int, Present_Price, Kms_Driven, Owner,
  CAST(CASE Fuel_Type WHEN 'Petrol' THEN 1 WHEN 'Diesel' THEN 0 WHEN 'CNG' THEN 0 END AS INTEGER) AS Fuel_Type_Petrol,
  CAST(CASE Fuel_Type WHEN 'Diesel' THEN 1 WHEN 'Petrol' THEN 0 WHEN 'CNG' THEN 0 END AS INTEGER) AS Fuel_Type_Diesel,
  CAST(CASE Seller_Type WHEN 'Individual' THEN 1 WHEN 'Dealer' THEN 0 END AS INTEGER) AS Seller_Individual,
  CAST(CASE Transmission WHEN 'Manual' THEN 1 WHEN 'Automatic' THEN 0 END AS INTEGER) AS Transmission_Manual
FROM car_listings
"""

REGRESSION_METRICS_SQL = """
WITH p AS (SELECT Seller_Type, Selling_Price AS y, Present_Price * power(0.88, 2019 - Year) AS f FROM car_listings),
l AS (SELECT Seller_Type AS "group", y, f FROM p WHERE Seller_Type IS NOT NULL UNION ALL SELECT 'all', y, f FROM p)
SELECT "group", CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - f) ^ 2) / (var_pop(y) * count(*)) END AS r2,
       avg(abs(y - f)) AS mae, avg((y - f) ^ 2) AS mse, sqrt(avg((y - f) ^ 2)) AS rmse
FROM l GROUP BY "group"
"""

CONDITIONAL_EXCEEDANCE_SQL = """
SELECT Fuel_Type, CAST(count(Selling_Price) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE Selling_Price > 5) > 0
       THEN count(*) FILTER (WHERE Selling_Price > 10) / count(*) FILTER (WHERE Selling_Price > 5) END AS observed,
  CASE WHEN max(Selling_Price) > 5 THEN least(greatest(
       (max(Selling_Price) - greatest(10, min(Selling_Price))) / (max(Selling_Price) - greatest(5, min(Selling_Price))),
       0), 1) END AS uniform
FROM car_listings GROUP BY Fuel_Type
"""
