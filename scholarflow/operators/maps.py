"""Maps and clusters of paper vectors, with Spark MLlib.

The 2-D map projects unit vectors onto the two leading principal axes of
their covariance. MLlib computes the covariance with one distributed
aggregation (a d x d matrix, d = 32 here) and decomposes it on the driver;
only the two axes and the mean (2d + d numbers) come back, and the
projection is a column expression evaluated where the data lives.
Clustering is MLlib's k-means on unit vectors (Euclidean distance).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.functions.vectors import dot, squared_norm, unit_vector
from scholarflow.sinks.storage import materialize


def principal_axes(unit: DataFrame, vec_col: str = "v", k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The k leading covariance eigenvectors (d x k) and the mean (d,).

    Each axis's sign is chosen so that its largest-magnitude component is
    positive, which makes the map reproducible.
    """
    model = PCA(k=k, inputCol=vec_col, outputCol="_pca").fit(unit)
    axes = model.pc.toArray().copy()
    for j in range(axes.shape[1]):
        i = int(np.argmax(np.abs(axes[:, j])))
        if axes[i, j] < 0:
            axes[:, j] = -axes[:, j]
    mean = unit.select(Summarizer.mean(F.col(vec_col)).alias("m")).first().m.toArray()
    return axes, mean


def project_2d(points: DataFrame, id_col="id", vec_col: str = "embeddings") -> DataFrame:
    """`(id, x, y)`: each unit vector minus the mean, projected on the two leading axes.

    `id_col` may be one column name or a list of key columns. x and y each
    sum to zero over the points, and x varies at least as much as y. Fewer
    than two points lie at the origin.
    """
    keys = [id_col] if isinstance(id_col, str) else list(id_col)
    # Read three times (count, fit, projection): written once to shared storage.
    unit = materialize(
        points.select(*keys, unit_vector(vec_col).alias("u")).filter(F.col("u").isNotNull()), "map_points"
    )
    n = unit.count()
    if n < 2:
        return unit.select(*keys, F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    vectors = unit.select(*keys, "u", array_to_vector("u").alias("v"))
    axes, mean = principal_axes(vectors)
    coords = []
    for j, name in enumerate(("x", "y")):
        axis = [float(a) for a in axes[:, j]]
        offset = float(mean @ axes[:, j])
        coords.append((dot("u", axis) - F.lit(offset)).alias(name))
    return vectors.select(*keys, *coords)


def kmeans_clusters(
    points: DataFrame,
    k: int = 8,
    id_col: str = "id",
    vec_col: str = "embeddings",
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-12,
) -> DataFrame:
    """`(id, cluster)` from k-means on unit vectors, run until assignments settle.

    Lloyd iterations stop only when no centre moves by more than `tol`; a
    single point changing cluster moves a centre far more than that, so the
    result is a fixed point: each point is in the cluster of its nearest
    centre, and each centre is the mean of its members. The points are
    written once to shared storage, since k-means reads them many times.
    """
    unit = materialize(
        points.select(id_col, unit_vector(vec_col).alias("u")).filter(F.col("u").isNotNull()), "kmeans_points"
    )
    # k-means needs at least k distinct points; with fewer, each distinct
    # vector is its own cluster, which is trivially a fixed point.
    distinct = unit.select("u").distinct().limit(k + 1).count()
    if distinct <= k:
        # At most k rows: ranked in one task and broadcast back.
        codes = unit.select("u").distinct()
        codes = codes.select("u", (F.row_number().over(Window.orderBy("u")) - 1).cast("int").alias("cluster"))
        return unit.join(F.broadcast(codes), "u").select(id_col, "cluster")
    features = unit.select(id_col, array_to_vector("u").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(features)
    while model.summary.numIter >= max_iter:  # not settled: the same start, with more time
        max_iter *= 4
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(features)
    return model.transform(features).select(id_col, F.col("prediction").cast("int").alias("cluster"))


def central_members(members: DataFrame, dim: int, vec_col: str = "embeddings") -> DataFrame:
    """`(cluster, papers, central)` from `(id, cluster, vector)` rows: how many members
    a cluster has, and the one whose unit vector is nearest to their mean.

    Means and nearest members are combined in the tasks, so no cluster is gathered.
    """
    unit = members.select("id", "cluster", unit_vector(vec_col).alias("u"))
    means = unit.groupBy("cluster").agg(
        F.count("*").alias("papers"), F.array(*(F.avg(F.get("u", i)) for i in range(dim))).alias("mean")
    )
    gap = squared_norm(F.zip_with("u", "mean", lambda x, y: x - y))
    return (
        unit.join(means, "cluster")
        .groupBy("cluster", "papers")
        .agg(F.min(F.struct(gap.alias("gap"), "id")).getField("id").alias("central"))
    )
