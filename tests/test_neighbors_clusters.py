import math
import tracemalloc

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tessera.operators.kmeans import kmeans
from tessera.plans import forest_clusters as fc


def vote_share(dist, labels, k, weights):
    """Share of class 1 among the k nearest of one query, from all its distances."""
    order = np.argsort(dist, kind="stable")
    d, y = dist[order], labels[order].astype(float)
    last = d[min(k, len(d)) - 1]
    places = np.where(d < last, 1.0, np.where(d == last, (min(k, len(d)) - (d < last).sum()) / (d == last).sum(), 0.0))
    if weights == "distance":
        exact = (d == 0) & (places > 0)
        places = np.where(exact, places, 0.0) if exact.any() else places / np.where(d > 0, d, 1.0)
    return (places * y).sum() / places.sum()


def test_silhouette_exact_on_small_table(spark, sf0001):
    got = {r.label: (r.n, r.mean_s) for r in fc.silhouette_score(spark, sf0001).collect()}
    df = duckdb.sql(f"SELECT * FROM read_parquet('{sf0001}/forest_plots.parquet')").df()
    cols = ["Elevation", "Aspect", "Slope", "Horizontal_Distance_To_Hydrology", "Vertical_Distance_To_Hydrology",
            "Horizontal_Distance_To_Roadways", "Hillshade_9am", "Hillshade_Noon", "Hillshade_3pm",
            "Horizontal_Distance_To_Fire_Points"]
    x = df[cols].to_numpy(float)
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    lab = df["Cover_Type"].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(len(x))
    for i in range(len(x)):
        means = {}
        for v in np.unique(lab):
            sel = lab == v
            cnt = sel.sum() - (1 if v == lab[i] else 0)
            means[v] = d[i, sel].sum() / cnt if cnt > 0 else np.nan
        a = means[lab[i]]
        b = min(m for v, m in means.items() if v != lab[i])
        s[i] = 0.0 if (lab == lab[i]).sum() == 1 or max(a, b) == 0 else (b - a) / max(a, b)
    for v in np.unique(lab):
        assert got[v][0] == (lab == v).sum()
        assert math.isclose(got[v][1], s[lab == v].mean(), abs_tol=1e-9)
    assert math.isclose(got[0][1], s.mean(), abs_tol=1e-9)


def test_hopkins_is_stable_across_seeds(spark, sf001):
    h1 = fc.hopkins_statistic(spark, sf001, seed=1).first()
    h2 = fc.hopkins_statistic(spark, sf001, seed=2).first()
    assert h1.m == 900 and 0 <= h1.h <= 1
    assert abs(h1.h - h2.h) <= 0.05


def test_silhouettes_are_computed_once_for_labels_and_total(spark, sf0001):
    plan = fc.silhouette_score(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("+- == Initial Plan ==")[0].count("MapInPandas") == 1


def test_kmeans_steps_read_only_vectors(spark, sf0001, monkeypatch):
    read, fit = [], fc.fit_kmeans
    monkeypatch.setattr(fc, "fit_kmeans", lambda points, *more: read.append(points.columns) or fit(points, *more))
    fc.kmeans_segments(spark, sf0001)
    assert read == [["features"]]


def test_kmeans_and_elbow(spark, sf0001):
    seg = fc.kmeans_segments(spark, sf0001).collect()
    assert sum(r.n for r in seg) == 900
    assert [r.cluster for r in seg] == list(range(7))
    assert [r.elevation for r in seg] == sorted(r.elevation for r in seg)
    curve = fc.elbow_curve(spark, sf0001).orderBy("k").collect()
    assert [r.k for r in curve] == list(range(2, 10))
    assert curve[0].drop is None and all(r.wcss > 0 for r in curve)


def test_shared_passes_find_the_clusters_of_single_fits(spark):
    at = np.random.default_rng(3).normal(size=(600, 3)).tolist()
    points = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(spark.createDataFrame(at, "a double, b double, c double"))
    starts = [(2, 1), (5, 1), (5, 2)]
    for (k, seed), found in zip(starts, kmeans(points, starts)):
        alone = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(points)
        assert np.allclose(found.centers, alone.clusterCenters())
        assert math.isclose(found.cost, alone.summary.trainingCost, rel_tol=1e-9)
        numbers = points.select(found.nearest(["a", "b", "c"]).alias("n")).toPandas()["n"]
        assert list(numbers) == list(alone.transform(points).toPandas()["prediction"])


def test_as_many_clusters_as_distinct_points(spark):
    rows = spark.createDataFrame([(0.0,), (0.0,), (4.0,)], "a double")
    (found,) = kmeans(VectorAssembler(inputCols=["a"], outputCol="features").transform(rows), [(5, 1)])
    assert sorted(found.centers.ravel()) == [0.0, 4.0] and found.cost == 0.0


def test_micro_clusters_are_fitted_on_points_that_are_not_cached(spark, sf0001, monkeypatch):
    cached, fit = [], fc.fit_kmeans
    monkeypatch.setattr(fc, "fit_kmeans", lambda points, *more: cached.append(points.is_cached) or fit(points, *more))
    fc.hierarchical_linkage(spark, sf0001)
    assert cached == [False]


def test_ward_tree_on_two_groups():
    # made-up weighted points in two far-apart groups
    pts = np.array([[0.0, 0.0], [0.1, 0.0], [0.0, 0.2], [10.0, 10.0], [10.2, 10.1]])
    merges = fc._ward(pts, np.array([1, 2, 1, 3, 1]))
    assert len(merges) == 4
    assert merges[-1][4] == 8
    assert [m[3] for m in merges] == sorted(m[3] for m in merges)
    cut = fc._cut(merges, 5, 2)
    assert list(cut) == [0, 0, 0, 1, 1]


def test_hierarchical_assign_labels_every_plot(spark, sf0001):
    rows = fc.hierarchical_assign(spark, sf0001).collect()
    assert len(rows) == 900 and len({r.Id for r in rows}) == 900
    assert {r.cluster for r in rows} == set(range(7))
    merges = fc.hierarchical_linkage(spark, sf0001).collect()
    assert [m.clusters_after for m in merges] == sorted((m.clusters_after for m in merges), reverse=True)
