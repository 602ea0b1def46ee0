"""Row-level relational helpers: null-safe anti joins, text-column rewrites and fences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.session import run_dir


def of_known_size(df: DataFrame, name: str = "groups") -> DataFrame:
    """An aggregated table, written to the shared folder and read back.

    Spark then knows its size when it plans a join: if small, it is broadcast and the other side stays where it is, even
    if a key holds a third of its rows; if not, both sides are shuffled."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def anti_join_rows(df: DataFrame, flagged: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Remove every row equal (null-safe, in ``cols``) to some row of ``flagged``.

    All copies of a flagged row go; other rows keep their repeats. The flagged
    side is de-duplicated first so the anti join probes distinct keys only."""
    cols = cols or df.columns
    right = flagged.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(right[f"_r_{c}"]) for c in cols])
    return df.join(right, cond, "left_anti")


def replace_in_text_columns(df: DataFrame, old: str, new: str, trim_match: bool = True) -> DataFrame:
    """Whole-cell replacement of ``old`` by ``new`` in every text column."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            test = F.trim(c) if trim_match else c
            out.append(F.when(test == F.lit(old), F.lit(new)).otherwise(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def upper_fence_values(df: DataFrame, cols: list[str], k: float = 1.5) -> dict[str, F.Column]:
    """Scalar-subquery columns holding Q3 + k*IQR for each column (exact quartiles)."""
    q = df.agg(*[F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(c) for c in cols])
    fences = q.select(*[(F.col(c)[1] + F.lit(k) * (F.col(c)[1] - F.col(c)[0])).alias(c) for c in cols])
    return {c: fences.select(c).scalar() for c in cols}
