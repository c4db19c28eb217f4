"""How well separated clusters are (silhouettes), in two scans of the points.

With squared Euclidean distances, the mean distance from a point x to the points
of a cluster is |x - m|^2 + v, where m is the cluster's mean and v the mean
squared distance of its points to m. So no pair of points is ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterprep.functions.vectors import py_squared_distance
from clusterprep.operators import kmeans as km

_CLUSTERS = "run int, clusters array<struct<cluster: int, size: bigint, mean: array<double>, spread: double>>"


def silhouettes(points: DataFrame, runs: dict, features: str = "features") -> DataFrame:
    """``run, cluster, points, total``: the points of each cluster and the sum of their silhouettes.

    ``runs`` maps run numbers to centres ``{cluster: vector}``; a point belongs
    to its nearest centre, ties to the lower cluster. A point's silhouette is
    ``(b - a) / max(a, b)``, with a the mean distance to the other points of its
    cluster and b the least mean distance to those of another cluster. It is 0
    for a point alone in its cluster and where there is no other cluster.
    """
    d = len(next(iter(next(iter(runs.values())).values())))
    found = km.costs_and_sizes(points, runs, features)
    rows = []
    for run, stats in found.items():
        clusters = []
        for c, s in sorted(stats.items()):
            mean = [x / s.size for x in s.sums]
            spread = max(s.cost / s.size - py_squared_distance(mean, runs[run][c]), 0.0)
            clusters.append((c, s.size, mean, spread))
        rows.append((run, clusters))
    spark = points.sparkSession

    xs = [f"_x{j}" for j in range(d)]
    labelled = km.label_runs(km.with_coordinates(points, d, features), runs, d, keep=xs)
    labels = F.array(*[F.struct(F.lit(r).alias("run"), F.col(f"_c{r}").alias("cluster")) for r in runs])
    away = labelled.select(F.inline(labels), F.array(*xs).alias("point")) \
        .join(F.broadcast(spark.createDataFrame(rows, _CLUSTERS)), "run") \
        .select("run", "cluster", F.expr(
            "transform(clusters, c -> named_struct('cluster', c.cluster, 'size', c.size, 'd', c.spread + "
            "aggregate(zip_with(point, c.mean, (x, m) -> (x - m) * (x - m)), 0D, (sum, x) -> sum + x)))").alias("away"))
    # The mean over a cluster counts the point itself, at distance 0.
    ab = away.select(
        "run", "cluster",
        F.expr("get(transform(filter(away, c -> c.cluster = cluster and c.size > 1), "
               "c -> c.d * c.size / (c.size - 1)), 0)").alias("a"),
        F.expr("array_min(transform(filter(away, c -> c.cluster != cluster), c -> c.d))").alias("b"))
    # Null where a or b does not exist, or both are 0.
    value = F.coalesce((F.col("b") - F.col("a")) / F.nullif(F.greatest("a", "b"), F.lit(0.0)), F.lit(0.0))
    return ab.groupBy("run", "cluster").agg(F.count(F.lit(1)).alias("points"), F.sum(value).alias("total"))
