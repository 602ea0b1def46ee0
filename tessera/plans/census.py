"""Adult census records: value counts, crosstabs, cohort shares, outliers,
cleaning and the ranking of countries by high-income share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_quantile
from tessera.operators.aggregate import crosstab_long, group_means_long, top_value_per_group, value_counts
from tessera.operators.ordering import KEY, OCC, content_key, expand_occurrences
from tessera.operators.profile import dependency_pairs, numeric_columns, sentinel_scan as scan_sentinels
from tessera.operators.profile import string_columns
from tessera.operators.relational import anti_join_rows, replace_in_text_columns, upper_fence_values
from tessera.session import run_dir
from tessera.sources import read_table, write_table

HIGH = ">50K"
# Education levels counted as advanced in the cohort shares.
ADVANCED_EDUCATION = ["Bachelors", "Masters", "Doctorate"]
# Relationship values merged into 'Unmarried' when cleaning (null is merged too).
MERGED_RELATIONSHIPS = ["Not-in-family", "Other-relative"]


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_adults")


def combined_outlier_flag(df: DataFrame, k: float = 1.5) -> F.Column:
    """True for rows at or beyond both the age and the hours upper fences."""
    hi = upper_fence_values(df, ["age", "hours_per_week"], k)
    return (F.col("age") >= hi["age"]) & (F.col("hours_per_week") >= hi["hours_per_week"])


def census_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies, shares and ranks of every text column's values."""
    df = _census(spark, data_dir)
    return value_counts(df, string_columns(df))


def census_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of sex by salary class and race by salary class."""
    df = _census(spark, data_dir)
    out = crosstab_long(df, [("sex", "salary"), ("race", "salary")], ["sex", "race"])
    return out.select("pair", "row_value", "salary", "n")


def census_top_occupation_high_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent occupation among people earning over 50K, per native country."""
    df = _census(spark, data_dir).where(F.col("salary") == HIGH)
    top = top_value_per_group(df, "native_country", "occupation")
    return top.select("native_country", "occupation", F.col("n").cast("long"), F.col("_total").cast("long").alias("n_high"))


def census_conditional_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares earning over 50K within cohorts, each dividing by its own cohort size."""
    df = _census(spark, data_dir)
    min_hours = df.agg(F.min("hours_per_week")).scalar()
    advanced = F.col("education").isin(*ADVANCED_EDUCATION)
    high = F.col("salary") == HIGH
    cohorts = {
        "advanced": (F.coalesce(advanced, F.lit(False)), high),
        "not_advanced": (~F.coalesce(advanced, F.lit(False)), high),
        "min_hours": (F.coalesce(F.col("hours_per_week") == min_hours, F.lit(False)), high),
        "bachelors_all": (F.lit(True), F.col("education") == "Bachelors"),
    }
    aggs = []
    for name, (cohort, hit) in cohorts.items():
        aggs += [F.count_if(cohort).alias(f"{name}__n"), F.count_if(cohort & F.coalesce(hit, F.lit(False))).alias(f"{name}__h")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("cohort"),
                F.col(f"{name}__n").cast("long").alias("n_cohort"),
                F.col(f"{name}__h").cast("long").alias("n_hit"),
                F.try_divide(F.col(f"{name}__h") * 100.0, F.col(f"{name}__n").cast("double")).alias("pct"),
            )
            for name in cohorts
        ]
    )
    return wide.select(F.inline(rows))


def census_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric column per sex and per salary class, in long form."""
    df = _census(spark, data_dir)
    return group_means_long(df, ["sex", "salary"], numeric_columns(df))


SAMPLE_COLUMNS = ["age", "workclass", "education", "occupation", "sex", "hours_per_week", "native_country", "salary"]


def census_sample_rows(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 7) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by the smallest seeded
    content keys (a distributed top-n), so any partitioning gives the same rows."""
    df = _census(spark, data_dir)
    cols = df.columns
    keyed = expand_occurrences(df, cols).withColumn(KEY, content_key(cols, seed))
    return keyed.orderBy(KEY, OCC).limit(n).select(*SAMPLE_COLUMNS)


def census_outlier_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rows equal to any row flagged beyond both the age and hours fences."""
    df = _census(spark, data_dir)
    flagged = df.where(combined_outlier_flag(df))
    return anti_join_rows(df, flagged)


def census_age_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width age histogram between min and max, last bin closed, empty bins kept."""
    df = _census(spark, data_dir).where(F.col("age").isNotNull())
    stats = df.agg(F.min("age").cast("double").alias("lo"), F.max("age").cast("double").alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    n_bins = F.when(hi == lo, F.lit(1)).otherwise(F.lit(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("age") - lo) / width).cast("int") + 1, F.lit(bins))
    )
    counts = df.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = stats.select(F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"), "lo", "hi")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return all_bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def clean_markers(df: DataFrame) -> DataFrame:
    """Replace the '?' placeholder with 'Unknown' in every text column."""
    return replace_in_text_columns(df, "?", "Unknown")


def census_high_income_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank native countries by their share of people earning over 50K, after
    replacing '?' markers and dropping rows beyond both age and hours fences."""
    raw = _census(spark, data_dir)
    df = clean_markers(raw).where(~combined_outlier_flag(raw))
    per = df.groupBy("native_country").agg(
        F.count(F.lit(1)).alias("n_people"), F.count_if(F.col("salary") == HIGH).alias("n_high")
    )
    share = F.when(F.col("n_high") > 0, F.col("n_high") / F.col("n_people"))
    per = per.withColumn("share_high", share)
    w = Window.orderBy(F.desc_nulls_last("share_high"))
    return per.select(
        "native_country",
        F.col("n_people").cast("long"),
        F.col("n_high").cast("long"),
        "share_high",
        F.when(F.col("share_high").isNotNull(), F.dense_rank().over(w)).cast("int").alias("rank_high"),
    )


def clean_census(df: DataFrame) -> DataFrame:
    """Markers replaced, relationship merged, education text dropped, combined outliers removed."""
    flag = combined_outlier_flag(df)
    cleaned = clean_markers(df.where(~flag))
    rel = F.col("relationship")
    cleaned = cleaned.withColumn(
        "relationship",
        F.when(rel.isNull() | rel.isin(*MERGED_RELATIONSHIPS), F.lit("Unmarried")).otherwise(rel),
    )
    return cleaned.drop("education")


def census_clean_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned census table and return it, read back from storage."""
    out_dir = out_dir or run_dir(spark, "census_clean")
    write_table(clean_census(_census(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir)


def census_sentinel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which text columns hold the '?' placeholder, and how often."""
    return scan_sentinels(_census(spark, data_dir), "?")


def census_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do education and education_num determine each other? One row per value pair."""
    pairs = dependency_pairs(_census(spark, data_dir), "education", "education_num")
    return pairs.select(
        "education",
        "education_num",
        F.col("n").cast("long"),
        F.col("n_education_num_per_education").cast("long").alias("n_num_per_education"),
        F.col("n_education_per_education_num").cast("long").alias("n_education_per_num"),
    )


def mean_confidence_interval(spark: SparkSession, data_dir: str, levels: tuple[float, ...] = (0.90, 0.99)) -> DataFrame:
    """Normal-approximation intervals for mean weekly hours per sex at each level."""
    df = _census(spark, data_dir).where(F.col("sex").isNotNull())
    s = df.groupBy("sex").agg(
        F.count("hours_per_week").alias("n"),
        F.avg(F.col("hours_per_week").cast("double")).alias("mean"),
        F.stddev_samp(F.col("hours_per_week").cast("double")).alias("std"),
    )
    rows = F.array(
        *[F.struct(F.lit(lv).alias("level"), F.lit(normal_quantile((1 + lv) / 2)).alias("z")) for lv in levels]
    )
    half = F.col("z") * F.col("std") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return s.select("sex", "n", "mean", F.when(ok, F.col("std")).alias("std"), F.inline(rows)).select(
        "sex", "level", F.col("n").cast("long"), "mean", "std",
        F.when(ok, F.col("mean") - half).alias("low"), F.when(ok, F.col("mean") + half).alias("high"),
    )


_FENCES_SQL = """
f AS (SELECT quantile_cont(age, 0.75) + 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS fa,
             quantile_cont(hours_per_week, 0.75) + 1.5 * (quantile_cont(hours_per_week, 0.75)
               - quantile_cont(hours_per_week, 0.25)) AS fh FROM census_adults)"""

CENSUS_VALUE_COUNTS_SQL = """
WITH l AS (
  SELECT 'workclass' AS column_name, workclass AS value FROM census_adults UNION ALL
  SELECT 'education', education FROM census_adults UNION ALL
  SELECT 'marital_status', marital_status FROM census_adults UNION ALL
  SELECT 'occupation', occupation FROM census_adults UNION ALL
  SELECT 'relationship', relationship FROM census_adults UNION ALL
  SELECT 'race', race FROM census_adults UNION ALL
  SELECT 'sex', sex FROM census_adults UNION ALL
  SELECT 'native_country', native_country FROM census_adults UNION ALL
  SELECT 'salary', salary FROM census_adults),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
"""

CENSUS_CROSSTAB_SQL = """
WITH l AS (SELECT 'sex' AS pair, sex AS row_value, salary FROM census_adults
           UNION ALL SELECT 'race', race, salary FROM census_adults),
lv AS (SELECT DISTINCT salary FROM census_adults WHERE salary IS NOT NULL),
rv AS (SELECT DISTINCT pair, row_value FROM l WHERE row_value IS NOT NULL),
c AS (SELECT pair, row_value, salary, count(*) AS n FROM l WHERE row_value IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2, 3)
SELECT rv.pair, rv.row_value, lv.salary, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM rv CROSS JOIN lv LEFT JOIN c ON c.pair = rv.pair AND c.row_value = rv.row_value AND c.salary = lv.salary
"""

CENSUS_TOP_OCCUPATION_HIGH_INCOME_SQL = """
WITH c AS (SELECT native_country, occupation, count(*) AS n FROM census_adults WHERE salary = '>50K' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY native_country ORDER BY n DESC, occupation) AS rk,
             sum(n) OVER (PARTITION BY native_country) AS tot FROM c)
SELECT native_country, occupation, CAST(n AS BIGINT) AS n, CAST(tot AS BIGINT) AS n_high FROM r WHERE rk = 1
"""

CENSUS_CONDITIONAL_SHARES_SQL = """
WITH b AS (SELECT *, coalesce(education IN ('Bachelors', 'Masters', 'Doctorate'), false) AS adv,
                  coalesce(hours_per_week = (SELECT min(hours_per_week) FROM census_adults), false) AS mh,
                  coalesce(salary = '>50K', false) AS hi, coalesce(education = 'Bachelors', false) AS ba
           FROM census_adults),
s AS (
  SELECT 'advanced' AS cohort, count(*) FILTER (WHERE adv) AS n, count(*) FILTER (WHERE adv AND hi) AS h FROM b UNION ALL
  SELECT 'not_advanced', count(*) FILTER (WHERE NOT adv), count(*) FILTER (WHERE NOT adv AND hi) FROM b UNION ALL
  SELECT 'min_hours', count(*) FILTER (WHERE mh), count(*) FILTER (WHERE mh AND hi) FROM b UNION ALL
  SELECT 'bachelors_all', count(*), count(*) FILTER (WHERE ba) FROM b)
SELECT cohort, CAST(n AS BIGINT) AS n_cohort, CAST(h AS BIGINT) AS n_hit,
       CASE WHEN n > 0 THEN 100.0 * h / n END AS pct FROM s
"""

CENSUS_GROUP_MEANS_SQL = """
WITH g AS (SELECT 'sex' AS "by", sex AS group_value, * FROM census_adults WHERE sex IS NOT NULL
           UNION ALL SELECT 'salary', salary, * FROM census_adults WHERE salary IS NOT NULL)
SELECT "by", group_value, column_name, mean, CAST(n AS BIGINT) AS n FROM (
  SELECT "by", group_value, 'age' AS column_name, avg(age) AS mean, count(age) AS n FROM g GROUP BY 1, 2 UNION ALL
  SELECT "by", group_value, 'fnlwgt', avg(fnlwgt), count(fnlwgt) FROM g GROUP BY 1, 2 UNION ALL
  SELECT "by", group_value, 'education_num', avg(education_num), count(education_num) FROM g GROUP BY 1, 2 UNION ALL
  SELECT "by", group_value, 'capital_gain', avg(capital_gain), count(capital_gain) FROM g GROUP BY 1, 2 UNION ALL
  SELECT "by", group_value, 'capital_loss', avg(capital_loss), count(capital_loss) FROM g GROUP BY 1, 2 UNION ALL
  SELECT "by", group_value, 'hours_per_week', avg(hours_per_week), count(hours_per_week) FROM g GROUP BY 1, 2)
"""

CENSUS_OUTLIER_ANTI_JOIN_SQL = f"""
WITH {_FENCES_SQL}
SELECT c.* FROM census_adults c, f WHERE NOT (c.age >= f.fa AND c.hours_per_week >= f.fh)
"""

CENSUS_AGE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM census_adults),
b AS (SELECT least(CAST(floor((age - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS bin FROM census_adults, s
      WHERE age IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 10 AS lower, lo + g.bin * (hi - lo) / 10 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM s, range(1, 11) g(bin) LEFT JOIN c ON c.bin = g.bin
"""

CENSUS_HIGH_INCOME_COUNTRY_SQL = f"""
WITH {_FENCES_SQL},
k AS (SELECT CASE WHEN trim(native_country) = '?' THEN 'Unknown' ELSE native_country END AS native_country, salary
      FROM census_adults, f WHERE NOT (age >= f.fa AND hours_per_week >= f.fh)),
p AS (SELECT native_country, count(*) AS n, count(*) FILTER (WHERE salary = '>50K') AS h FROM k GROUP BY 1),
s AS (SELECT *, CASE WHEN h > 0 THEN h / n END AS share FROM p)
SELECT native_country, CAST(n AS BIGINT) AS n_people, CAST(h AS BIGINT) AS n_high, share AS share_high,
       CAST(CASE WHEN share IS NOT NULL THEN dense_rank() OVER (ORDER BY share DESC NULLS LAST) END AS INTEGER) AS rank_high
FROM s
"""

CENSUS_SENTINEL_SCAN_SQL = """
SELECT column_name, CAST(n AS BIGINT) AS n_sentinel, n > 0 AS has_sentinel FROM (
  SELECT 'workclass' AS column_name, count(*) FILTER (WHERE trim(workclass) = '?') AS n FROM census_adults UNION ALL
  SELECT 'education', count(*) FILTER (WHERE trim(education) = '?') FROM census_adults UNION ALL
  SELECT 'marital_status', count(*) FILTER (WHERE trim(marital_status) = '?') FROM census_adults UNION ALL
  SELECT 'occupation', count(*) FILTER (WHERE trim(occupation) = '?') FROM census_adults UNION ALL
  SELECT 'relationship', count(*) FILTER (WHERE trim(relationship) = '?') FROM census_adults UNION ALL
  SELECT 'race', count(*) FILTER (WHERE trim(race) = '?') FROM census_adults UNION ALL
  SELECT 'sex', count(*) FILTER (WHERE trim(sex) = '?') FROM census_adults UNION ALL
  SELECT 'native_country', count(*) FILTER (WHERE trim(native_country) = '?') FROM census_adults UNION ALL
  SELECT 'salary', count(*) FILTER (WHERE trim(salary) = '?') FROM census_adults)
"""

CENSUS_REDUNDANT_COLUMNS_SQL = """
WITH p AS (SELECT education, education_num, count(*) AS n FROM census_adults
           WHERE education IS NOT NULL AND education_num IS NOT NULL GROUP BY 1, 2)
SELECT education, education_num, CAST(n AS BIGINT) AS n,
       CAST(count(*) OVER (PARTITION BY education) AS BIGINT) AS n_num_per_education,
       CAST(count(*) OVER (PARTITION BY education_num) AS BIGINT) AS n_education_per_num
FROM p
"""

MEAN_CONFIDENCE_INTERVAL_SQL = """
WITH s AS (SELECT sex, count(hours_per_week) AS n, avg(hours_per_week) AS m, stddev_samp(hours_per_week) AS sd
           FROM census_adults WHERE sex IS NOT NULL GROUP BY sex),
z AS (SELECT 0.9 AS level, 1.6448536269514722 AS z UNION ALL SELECT 0.99, 2.5758293035489004)
SELECT sex, level::DOUBLE AS level, CAST(n AS BIGINT) AS n, m AS mean, CASE WHEN n >= 2 THEN sd END AS std,
       CASE WHEN n >= 2 THEN m - z * sd / sqrt(n) END AS low, CASE WHEN n >= 2 THEN m + z * sd / sqrt(n) END AS high
FROM s, z
"""
