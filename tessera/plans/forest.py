"""Forest cover plots: descriptions, IQR and z-score outliers, derived distances,
folds and per-cover normal fits. Models and clustering live in
``forest_models`` and ``forest_clusters``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_cdf, normal_quantile
from tessera.functions.numeric import hypotenuse, row_mean
from tessera.operators.ordering import assign_folds
from tessera.operators.profile import describe, numeric_columns
from tessera.operators.relational import of_known_size
from tessera.sources import read_table

LABEL = "Cover_Type"
SEED = 42


def _forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forest_plots")


def terrain_columns(df: DataFrame) -> list[str]:
    """The ten terrain measures: every numeric column except Id and Cover_Type."""
    return numeric_columns(df, exclude=("Id", LABEL))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column."""
    df = _forest(spark, data_dir)
    return describe(df, numeric_columns(df))


def _quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.agg(*[F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(c) for c in cols])


def forest_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond the IQR fences per terrain measure for k = 1.5 (inclusive) and
    k = 3 (strict), and rows with any outlier. One quartile aggregate gives the
    fences as literals; one counting scan gives every count."""
    df = _forest(spark, data_dir)
    cols = terrain_columns(df)
    quart = _quartiles(df, cols).first()
    settings = [(1.5, True), (3.0, False)]
    aggs, meta = [], []
    for ki, (k, inclusive) in enumerate(settings):
        any_out = F.lit(False)
        for c in cols:
            q1, q3 = (float(v) for v in quart[c])
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            x = F.col(c)
            low = x <= F.lit(lo) if inclusive else x < F.lit(lo)
            high = x >= F.lit(hi) if inclusive else x > F.lit(hi)
            any_out = any_out | low | high
            aggs += [F.count_if(low).alias(f"_l{ki}_{c}"), F.count_if(high).alias(f"_h{ki}_{c}")]
            meta.append((k, c, q1, q3, lo, hi, f"_l{ki}_{c}", f"_h{ki}_{c}"))
        aggs.append(F.count_if(any_out).alias(f"_any{ki}"))
    wide = df.agg(*aggs)
    rows = []
    for k, c, q1, q3, lo, hi, lcol, hcol in meta:
        rows.append(F.struct(
            F.lit(k).alias("k"), F.lit(c).alias("column_name"), F.lit(q1).alias("q1"), F.lit(q3).alias("q3"),
            F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), F.col(lcol).cast("long").alias("n_low"),
            F.col(hcol).cast("long").alias("n_high"), (F.col(lcol) + F.col(hcol)).cast("long").alias("n_outliers"),
        ))
    null_d = F.lit(None).cast("double")
    for ki, (k, _) in enumerate(settings):
        rows.append(F.struct(
            F.lit(k).alias("k"), F.lit("*rows*").alias("column_name"), null_d.alias("q1"), null_d.alias("q3"),
            null_d.alias("lower"), null_d.alias("upper"), F.lit(None).cast("long").alias("n_low"),
            F.lit(None).cast("long").alias("n_high"), F.col(f"_any{ki}").cast("long").alias("n_outliers"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def fence_values(df: DataFrame, cols: list[str], k: float) -> dict[str, tuple[float, float]]:
    """(lower, upper) k-IQR fences per column from one quartile aggregate, as
    plain numbers (two per column) for use as literals downstream."""
    row = _quartiles(df, cols).first()
    out = {}
    for c in cols:
        q1, q3 = (float(v) for v in row[c])
        out[c] = (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def trim_outliers(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """Rows strictly inside the k-IQR fences of every column (fences from all rows).
    The fences are computed once, so later joins and splits reuse literals."""
    fences = fence_values(df, cols, k)
    cond = F.lit(True)
    for c in cols:
        lo, hi = fences[c]
        cond = cond & (F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi))
    return df.where(cond)


def forest_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest rows strictly inside the k = 3 fences of every terrain measure."""
    df = _forest(spark, data_dir)
    return trim_outliers(df, terrain_columns(df), 3.0)


def zscore_outliers(spark: SparkSession, data_dir: str, z: float = 3.0) -> DataFrame:
    """Per row: how many terrain measures have an absolute z-score (population
    std within its cover type) above ``z``, and the largest absolute z-score.
    Per-type statistics (one row per type) are joined back to the rows."""
    df = _forest(spark, data_dir)
    cols = terrain_columns(df)
    stats = df.groupBy(LABEL).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols],
    )
    j = df.join(of_known_size(stats), LABEL)
    zs = [F.try_divide(F.abs(F.col(c) - F.col(f"_m_{c}")), F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}"))) for c in cols]
    max_z = F.greatest(*[F.coalesce(x, F.lit(0.0)) for x in zs])
    n_beyond = sum((F.coalesce(x, F.lit(0.0)) > z).cast("int") for x in zs)
    return j.select("Id", LABEL, n_beyond.cast("int").alias("n_flagged"), max_z.alias("max_abs_z"))


def distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line distance to water and two row-wise averages per plot."""
    df = _forest(spark, data_dir)
    return df.select(
        "Id",
        hypotenuse(F.col("Horizontal_Distance_To_Hydrology").cast("double"),
                   F.col("Vertical_Distance_To_Hydrology").cast("double")).alias("hydro_distance"),
        row_mean("Horizontal_Distance_To_Hydrology", "Horizontal_Distance_To_Roadways").cast("double").alias(
            "Horizontal_Distance_Avg"),
        row_mean("Elevation", "Vertical_Distance_To_Hydrology").cast("double").alias("Elevation_Vertical_Avg"),
    )


def forest_folds(df: DataFrame, k: int = 10, seed: int = SEED) -> DataFrame:
    """Each plot with a fold 0..k-1, stratified by cover type and seeded on Id."""
    return assign_folds(df, k, seed, by=[LABEL], key_cols=["Id"])


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 10, seed: int = SEED) -> DataFrame:
    """Rows per (cover type, fold) of the stratified 10-fold assignment."""
    folds = forest_folds(_forest(spark, data_dir).select("Id", LABEL), k, seed)
    return folds.groupBy(LABEL, "fold").agg(F.count(F.lit(1)).cast("long").alias("n"))


def normal_band(spark: SparkSession, data_dir: str, a: float = 2800, b: float = 3100, q: float = 0.8531) -> DataFrame:
    """Normal fit of elevation per cover type: modelled and observed probability of
    the band (a, b) and the elevation at quantile q."""
    df = _forest(spark, data_dir)
    x = F.col("Elevation").cast("double")
    s = df.groupBy(LABEL).agg(
        F.count(x).alias("n"), F.avg(x).alias("mu"), F.stddev_samp(x).alias("sigma"),
        F.count_if((x > a) & (x < b)).alias("_in"),
    )
    ok = F.col("sigma") > 0
    za = F.when(ok, (F.lit(a) - F.col("mu")) / F.col("sigma"))
    zb = F.when(ok, (F.lit(b) - F.col("mu")) / F.col("sigma"))
    return s.select(
        LABEL, F.col("n").cast("long"), "mu", "sigma",
        (normal_cdf(zb) - normal_cdf(za)).alias("p_model"),
        (F.col("_in") / F.col("n")).alias("p_observed"),
        (F.col("mu") + F.col("sigma") * F.lit(normal_quantile(q))).alias("cutoff"),
    )


_TERRAIN = ["Elevation", "Aspect", "Slope", "Horizontal_Distance_To_Hydrology", "Vertical_Distance_To_Hydrology",
            "Horizontal_Distance_To_Roadways", "Hillshade_9am", "Hillshade_Noon", "Hillshade_3pm",
            "Horizontal_Distance_To_Fire_Points"]


def _describe_sql() -> str:
    parts = []
    for c in ["Id"] + _TERRAIN + ["Cover_Type"]:
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
            f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min, "
            f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
            f"max({c})::DOUBLE AS max FROM forest_plots"
        )
    return "\nUNION ALL\n".join(parts)


def _trim_sql() -> str:
    q = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.75) AS {c}_3" for c in _TERRAIN)
    cond = " AND ".join(
        f"p.{c} > f.{c}_1 - 3 * (f.{c}_3 - f.{c}_1) AND p.{c} < f.{c}_3 + 3 * (f.{c}_3 - f.{c}_1)" for c in _TERRAIN
    )
    return f"WITH f AS (SELECT {q} FROM forest_plots) SELECT p.* FROM forest_plots p, f WHERE {cond}"


# Exact descriptions of every numeric forest column.
DESCRIBE_NUMERIC_SQL = _describe_sql()
# Rows strictly inside the k = 3 IQR fences of all ten terrain measures.
FOREST_OUTLIER_TRIM_SQL = _trim_sql()

DISTANCE_FEATURES_SQL = """
SELECT Id, sqrt(Horizontal_Distance_To_Hydrology ^ 2 + Vertical_Distance_To_Hydrology ^ 2) AS hydro_distance,
       (Horizontal_Distance_To_Hydrology + Horizontal_Distance_To_Roadways) / 2 AS Horizontal_Distance_Avg,
       (Elevation + Vertical_Distance_To_Hydrology) / 2 AS Elevation_Vertical_Avg
FROM forest_plots
"""


def _zscore_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _TERRAIN)
    z = {c: f"(CASE WHEN s.s_{c} > 0 THEN abs(p.{c} - s.m_{c}) / s.s_{c} END)" for c in _TERRAIN}
    n_flagged = " + ".join(f"(CASE WHEN {z[c]} > 3 THEN 1 ELSE 0 END)" for c in _TERRAIN)
    max_z = ", ".join(f"coalesce({z[c]}, 0)" for c in _TERRAIN)
    return (f"WITH s AS (SELECT Cover_Type, {stats} FROM forest_plots GROUP BY Cover_Type) "
            f"SELECT p.Id, p.Cover_Type, CAST({n_flagged} AS INTEGER) AS n_flagged, greatest({max_z}) AS max_abs_z "
            f"FROM forest_plots p JOIN s ON p.Cover_Type = s.Cover_Type")


# Per plot: measures beyond |z| = 3 within its cover type, and the largest |z|.
ZSCORE_OUTLIERS_SQL = _zscore_sql()


def _outlier_counts_sql() -> str:
    q = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.75) AS {c}_3" for c in _TERRAIN)
    parts, any_rows = [], []
    for k, inclusive in ((1.5, True), (3.0, False)):
        le, ge = ("<=", ">=") if inclusive else ("<", ">")
        conds = []
        for c in _TERRAIN:
            lo, hi = f"(f.{c}_1 - {k} * (f.{c}_3 - f.{c}_1))", f"(f.{c}_3 + {k} * (f.{c}_3 - f.{c}_1))"
            low, high = f"p.{c} {le} {lo}", f"p.{c} {ge} {hi}"
            conds += [low, high]
            parts.append(
                f"SELECT {k}::DOUBLE AS k, '{c}' AS column_name, any_value(f.{c}_1) AS q1, any_value(f.{c}_3) AS q3, "
                f"any_value({lo}) AS lower, any_value({hi}) AS upper, count(*) FILTER (WHERE {low}) AS n_low, "
                f"count(*) FILTER (WHERE {high}) AS n_high, "
                f"count(*) FILTER (WHERE {low}) + count(*) FILTER (WHERE {high}) AS n_outliers "
                f"FROM forest_plots p, f"
            )
        any_rows.append(
            f"SELECT {k}::DOUBLE AS k, '*rows*' AS column_name, NULL::DOUBLE AS q1, NULL::DOUBLE AS q3, "
            f"NULL::DOUBLE AS lower, NULL::DOUBLE AS upper, NULL::BIGINT AS n_low, NULL::BIGINT AS n_high, "
            f"count(*) FILTER (WHERE {' OR '.join(conds)}) AS n_outliers FROM forest_plots p, f"
        )
    return f"WITH f AS (SELECT {q} FROM forest_plots)\n" + "\nUNION ALL\n".join(parts + any_rows)


# Values beyond the 1.5 (inclusive) and 3 (strict) IQR fences per terrain measure.
FOREST_OUTLIER_COUNTS_SQL = _outlier_counts_sql()
