"""Clustering forest plots on their ten terrain measures: seeded k-means and its
elbow curve, the silhouette of cover-type labels, the Hopkins cluster-tendency
statistic, and a Ward merge tree over k-means micro-clusters.

Distances that would need all pairs of rows are computed against bounded,
seeded reference sets that are broadcast to the row partitions: each task
compares its rows with the reference points in NumPy blocks and emits one small
summary per row or per query point. Reference sizes are fixed parameters, so
the broadcast does not grow with the table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tessera.operators.features import ScaleStats
from tessera.operators.kmeans import Clusters, kmeans
from tessera.operators.ordering import KEY, content_key, rank_by_hash
from tessera.plans.forest import LABEL, SEED, _forest, terrain_columns

# Rows per block when a task compares its rows with a reference set.
BLOCK = 512
# Distances held at a time for a silhouette, few enough for a core's cache.
HELD = 250_000


def scaled_terrain(spark: SparkSession, data_dir: str, how: str = "standard") -> tuple[DataFrame, list[str], ScaleStats]:
    """Id, Cover_Type and the terrain measures, standardised (population std) or
    min-max scaled with statistics of all rows."""
    df = _forest(spark, data_dir)
    cols = terrain_columns(df)
    stats = ScaleStats.fit(df, cols)
    scale = stats.standard if how == "standard" else stats.minmax
    out = df.select("Id", LABEL, *[scale(c).alias(c) for c in cols])
    return out, cols, stats


def _vectors(df: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


def fit_kmeans(points: DataFrame, k: int, seed: int = SEED) -> Clusters:
    return kmeans(points, [(k, seed)])[0]


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 7, seed: int = SEED) -> DataFrame:
    """Cluster sizes, centroid Elevation and Slope in original units and
    within-cluster sum of squares; clusters numbered by ascending Elevation."""
    scaled, cols, stats = scaled_terrain(spark, data_dir)
    clusters = fit_kmeans(_vectors(scaled, cols).select("features"), k, seed)
    labelled = scaled.select(clusters.nearest(cols).alias("prediction"), *cols)
    # wcss per cluster = n * sum of population variances of the standardised measures.
    per = labelled.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        sum(F.var_pop(c) for c in cols).alias("_v"),
    )
    _, _, e_mean, e_std = stats.stats["Elevation"]
    _, _, s_mean, s_std = stats.stats["Slope"]
    out = per.select(
        "prediction", "n",
        (F.col("m_Elevation") * e_std + e_mean).alias("elevation"),
        (F.col("m_Slope") * s_std + s_mean).alias("slope"),
        (F.col("_v") * F.col("n")).alias("wcss"),
    )
    # k rows: a single ordered window is fine here.
    order = F.row_number().over(Window.orderBy("elevation", "prediction"))
    return out.withColumn("cluster", (order - 1).cast("int")).select("cluster", "n", "elevation", "slope", "wcss")


def elbow_curve(spark: SparkSession, data_dir: str, ks: range = range(2, 10), seed: int = SEED) -> DataFrame:
    """Total within-cluster sum of squares per k and the drop from k - 1 to k;
    all k are fitted in the same passes over the points."""
    scaled, cols, _ = scaled_terrain(spark, data_dir)
    found = kmeans(_vectors(scaled, cols).select("features"), [(k, seed) for k in ks])
    costs = {k: clusters.cost for k, clusters in zip(ks, found)}
    rows = []
    for k in ks:
        prev = costs.get(k - 1)
        rows.append((k, costs[k], None if prev is None else prev - costs[k]))
    return spark.createDataFrame(rows, "k int, wcss double, drop double")


def _reference(ranked: DataFrame, label: str, cols: list[str], per_label: int) -> tuple[np.ndarray, np.ndarray, dict]:
    ref = ranked.where(F.col("_rn") <= per_label).select(label, *cols).toPandas()
    labels = ref[label].to_numpy()
    pts = ref[cols].to_numpy(dtype=float)
    return labels, pts, {int(v): int((labels == v).sum()) for v in np.unique(labels)}


def _summed_dist(x: np.ndarray, refs: list[np.ndarray]) -> np.ndarray:
    """Summed Euclidean distance of each row of x to the reference points of each label."""
    out = np.empty((len(x), len(refs)))
    own = (x * x).sum(1)[:, None]
    for j, ref in enumerate(refs):
        squares, step = (ref * ref).sum(1), max(1, HELD // len(ref))
        for i in range(0, len(x), step):
            d = (-2.0 * x[i:i + step]) @ ref.T
            d += own[i:i + step]
            d += squares
            out[i:i + step, j] = np.sqrt(np.maximum(d, 0.0, out=d), out=d).sum(1)
    return out


def silhouettes(points: DataFrame, key: str, label: str, cols: list[str], seed: int = SEED, error: float = 0.01) -> DataFrame:
    """The silhouette ``s`` of every point among labelled points, with Euclidean distance.

    Mean distances to a label are taken over 1 / (4 error^2) of its rows, drawn by seed (all, if it has fewer):
    a mean of values between 0 and 1 then has a standard error of at most ``error``. A point drawn for its own
    label leaves itself out."""
    per_label = math.ceil(1 / (4 * error * error))
    ranked = rank_by_hash(points.withColumn(KEY, content_key([key], seed, occurrence=None)), [label]).cache()
    ref_labels, ref, sizes = _reference(ranked, label, cols, per_label)
    uniq = np.array(sorted(sizes))
    counts = {int(r[0]): int(r[1]) for r in ranked.groupBy(label).count().collect()}
    refs = [ref[ref_labels == u] for u in uniq]
    ref_n = np.array([sizes[u] for u in uniq], dtype=float)
    label_n = {u: counts[u] for u in uniq}

    def run(batches):
        for b in batches:
            x = b[cols].to_numpy(dtype=float)
            lab = b[label].to_numpy()
            in_ref = (b["_rn"].to_numpy() <= per_label)
            out = np.empty(len(b))
            for i in range(0, len(b), BLOCK):
                sums = _summed_dist(x[i:i + BLOCK], refs)
                own = np.searchsorted(uniq, lab[i:i + BLOCK])
                denom = np.tile(ref_n, (len(sums), 1))
                rows = np.arange(len(sums))
                denom[rows, own] -= in_ref[i:i + BLOCK].astype(float)
                means = np.where(denom > 0, sums / np.where(denom > 0, denom, 1.0), np.nan)
                a = means[rows, own]
                other = np.where(np.isnan(means), np.inf, means)
                other[rows, own] = np.inf
                b_ = other.min(1)
                mx = np.maximum(a, b_)
                s = np.where((mx > 0) & np.isfinite(a) & np.isfinite(b_), (b_ - a) / np.where(mx > 0, mx, 1.0), 0.0)
                single = np.array([label_n[int(v)] <= 1 for v in lab[i:i + BLOCK]])
                out[i:i + BLOCK] = np.where(single, 0.0, s)
            yield pd.DataFrame({"label": lab.astype("int64"), "s": out})

    schema = StructType([StructField("label", LongType()), StructField("s", DoubleType())])
    return ranked.select(label, "_rn", *cols).mapInPandas(run, schema)


def silhouette_score(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Mean silhouette per cover type and overall (label 0) on standardised
    terrain measures with Euclidean distance."""
    scaled, cols, _ = scaled_terrain(spark, data_dir)
    per_point = silhouettes(scaled, "Id", LABEL, cols, seed)
    label = F.when(F.grouping("label") == 1, 0).otherwise(F.col("label")).cast("long")
    means = per_point.rollup("label").agg(label.alias("_label"), F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_s"))
    return means.select(F.col("_label").alias("label"), "n", "mean_s")


def hopkins_statistic(spark: SparkSession, data_dir: str, seed: int = SEED, max_sample: int = 1000) -> DataFrame:
    """Hopkins statistic on min-max scaled terrain measures: m seeded rows and m
    uniform probes, each with its nearest-row distance searched over the whole
    table (a sampled row excludes itself). H = sum w / (sum w + sum u)."""
    scaled, cols, _ = scaled_terrain(spark, data_dir, how="minmax")
    n = scaled.count()
    m = int(min(max_sample, n // 10))
    if m == 0:
        return spark.createDataFrame([(0, None)], "m long, h double")
    ranked = rank_by_hash(scaled.withColumn(KEY, content_key(["Id"], seed, occurrence=None)).withColumn("_g", F.lit(0)),
                          ["_g"])
    sample = ranked.where(F.col("_rn") <= m).select("Id", *cols).toPandas()
    probes = np.random.default_rng(seed).random((m, len(cols)))
    queries = np.vstack([sample[cols].to_numpy(dtype=float), probes])
    query_ids = np.concatenate([sample["Id"].to_numpy(dtype="int64"), np.full(m, -1, dtype="int64")])
    is_row = np.concatenate([np.ones(m, dtype=bool), np.zeros(m, dtype=bool)])

    def run(batches):
        best = np.full(len(queries), np.inf)
        for b in batches:
            x = b[cols].to_numpy(dtype=float)
            ids = b["Id"].to_numpy(dtype="int64")
            for i in range(0, len(b), BLOCK * 8):
                xb, ib = x[i:i + BLOCK * 8], ids[i:i + BLOCK * 8]
                sq = (queries * queries).sum(1)[:, None] + (xb * xb).sum(1)[None, :] - 2.0 * queries @ xb.T
                sq = np.where(query_ids[:, None] == ib[None, :], np.inf, np.maximum(sq, 0.0))
                best = np.minimum(best, sq.min(1))
        yield pd.DataFrame({"q": np.arange(len(queries), dtype="int64"), "d2": best})

    schema = StructType([StructField("q", LongType()), StructField("d2", DoubleType())])
    nearest = scaled.select("Id", *cols).mapInPandas(run, schema).groupBy("q").agg(F.min("d2").alias("d2"))
    d = nearest.select("q", F.sqrt("d2").alias("d"))
    kind = spark.createDataFrame([(i, bool(r)) for i, r in enumerate(is_row)], "q long, is_row boolean")
    joined = d.join(F.broadcast(kind), "q")
    return joined.agg(
        F.lit(m).cast("long").alias("m"),
        (F.sum(F.when(F.col("is_row"), F.col("d"))) / F.sum("d")).alias("h"),
    )


# ---- Ward merge tree over k-means micro-clusters -------------------------------------------

MICRO_CLUSTERS = 200


def _ward(centroids: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, int, float, float]]:
    """Ward agglomeration of weighted points: (step, left, right, distance, size)
    with scipy-style node ids (leaves 0..n-1, merged nodes n, n+1, ...)."""
    n = len(centroids)
    cent = {i: centroids[i].astype(float) for i in range(n)}
    size = {i: float(weights[i]) for i in range(n)}
    active = list(range(n))
    merges = []
    nxt = n
    while len(active) > 1:
        a = np.array([cent[i] for i in active])
        w = np.array([size[i] for i in active])
        d2 = ((a[:, None, :] - a[None, :, :]) ** 2).sum(-1)
        cost = 2.0 * (w[:, None] * w[None, :]) / (w[:, None] + w[None, :]) * d2
        np.fill_diagonal(cost, np.inf)
        i, j = np.unravel_index(np.argmin(cost), cost.shape)
        li, lj = active[i], active[j]
        left, right = min(li, lj), max(li, lj)
        tot = size[left] + size[right]
        cent[nxt] = (cent[left] * size[left] + cent[right] * size[right]) / tot
        size[nxt] = tot
        merges.append((len(merges) + 1, left, right, float(np.sqrt(cost[i, j])), tot))
        active = [x for x in active if x not in (left, right)] + [nxt]
        nxt += 1
    return merges


def _cut(merges, n_leaves: int, k: int) -> np.ndarray:
    """Cluster 0..k-1 per leaf after undoing the last k - 1 merges; clusters are
    numbered by their smallest leaf."""
    parent = list(range(n_leaves + len(merges)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for step, left, right, _, _ in merges[: max(len(merges) - (k - 1), 0)]:
        node = n_leaves + step - 1
        parent[find(left)] = node
        parent[find(right)] = node
    roots = [find(i) for i in range(n_leaves)]
    order = {}
    for r in roots:
        order.setdefault(r, len(order))
    return np.array([order[r] for r in roots])


def merge_tree(scaled: DataFrame, key: str, cols: list[str], micro: int = MICRO_CLUSTERS, seed: int = SEED):
    """Micro-clusters by k-means on standardised measures (one distributed
    fit), then Ward merges of their weighted centroids. Returns the assigned
    rows (key, micro), the merges, the leaf of each micro-cluster and the number of leaves."""
    clusters = fit_kmeans(_vectors(scaled, cols).select("features"), micro, seed)
    assigned = scaled.select(key, clusters.nearest(cols).alias("micro"))
    weights = {int(r.micro): int(r["count"]) for r in assigned.groupBy("micro").count().collect()}
    centers = clusters.centers
    used = sorted(weights)
    merges = _ward(centers[used], np.array([weights[i] for i in used]))
    leaf_of = {m: i for i, m in enumerate(used)}
    return assigned, merges, leaf_of, len(used)


def hierarchical_linkage(spark: SparkSession, data_dir: str, k: int = 7, last: int = 30) -> DataFrame:
    """The last ``last`` Ward merges (dendrogram data: step, left, right node ids,
    merge distance, merged size in rows) and the cluster count after each; the
    cut at k is where clusters_after equals k."""
    scaled, cols, _ = scaled_terrain(spark, data_dir)
    _, merges, _, n_leaves = merge_tree(scaled, "Id", cols)
    tail = merges[-last:]
    rows = [(s, l, r, d, int(z), n_leaves - s) for s, l, r, d, z in tail]
    return spark.createDataFrame(
        rows, "step int, left int, right int, distance double, size long, clusters_after int")


def cut_tree(scaled: DataFrame, key: str, cols: list[str], k: int) -> DataFrame:
    """The cluster of every row when the Ward tree is cut at k: ``key, cluster``."""
    assigned, merges, leaf_of, n_leaves = merge_tree(scaled, key, cols)
    cut = _cut(merges, n_leaves, k)
    mapping = scaled.sparkSession.createDataFrame([(int(m), int(cut[i])) for m, i in leaf_of.items()], "micro int, cluster int")
    # One row per micro-cluster: a bounded table.
    return assigned.join(F.broadcast(mapping), "micro").select(key, "cluster")


def hierarchical_assign(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Every plot labelled with its cluster when the Ward tree is cut at k."""
    scaled, cols, _ = scaled_terrain(spark, data_dir)
    return cut_tree(scaled, "Id", cols, k)
