"""Feature preparation: indicators, scalers fitted on training rows, class weights.

Fitted state (level lists, means, ranges) is small and bounded by the number of
features or levels; it is collected once and applied as literal expressions, so
scoring stays a narrow projection inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def levels_of(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of a column that is to become indicator columns."""
    return sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())


def one_hot_columns(df: DataFrame, cols: list[str], drop_first: bool = True, levels: dict | None = None) -> list[Column]:
    """0/1 indicator columns named ``Column_Level`` per sorted level; the first
    level is dropped when asked. Unseen levels and nulls give all zeros."""
    out = []
    for c in cols:
        lv = (levels or {}).get(c) or levels_of(df, c)
        keep = lv[1:] if drop_first else lv
        for v in keep:
            out.append(F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast("int").alias(f"{c}_{v}"))
    return out


@dataclass
class ScaleStats:
    """Per-feature min, max, mean and population std fitted on training rows."""

    stats: dict[str, tuple[float, float, float, float]]

    @classmethod
    def fit(cls, train: DataFrame, cols: list[str]) -> "ScaleStats":
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            aggs += [F.min(x), F.max(x), F.avg(x), F.stddev_pop(x)]
        row = train.agg(*aggs).first()
        vals = list(row)
        return cls({c: tuple(float(v) if v is not None else 0.0 for v in vals[4 * i: 4 * i + 4]) for i, c in enumerate(cols)})

    def minmax(self, c: str, x: Column | None = None) -> Column:
        lo, hi, _, _ = self.stats[c]
        x = F.col(c).cast("double") if x is None else x
        return F.lit(0.0) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)

    def inverse_minmax(self, c: str, scaled: Column) -> Column:
        lo, hi, _, _ = self.stats[c]
        return scaled * F.lit(hi - lo) + F.lit(lo)

    def standard(self, c: str, x: Column | None = None) -> Column:
        _, _, mean, std = self.stats[c]
        x = F.col(c).cast("double") if x is None else x
        return F.lit(0.0) if std == 0 else (x - F.lit(mean)) / F.lit(std)

    def inverse_standard(self, c: str, scaled: Column) -> Column:
        _, _, mean, std = self.stats[c]
        return scaled * F.lit(std) + F.lit(mean)


def balanced_weights(df: DataFrame, label: str) -> dict:
    """n / (classes * n_class) per class, from one small grouped count."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * m) for c, m in counts.items()}


def weight_column(label: str, weights: dict) -> Column:
    expr = None
    for c, w in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(float(w))) if expr is None else expr.when(F.col(label) == F.lit(c), F.lit(float(w)))
    return expr
