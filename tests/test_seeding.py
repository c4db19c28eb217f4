"""Spread starting centres: repeatable, apart from each other, and no worse than others in the end."""

import math

import numpy as np

from clusterprep.operators.seeding import spread_seeds
from clusterprep.plans import clustering
from clusterprep.plans.vectors import points


def _points(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, features array<double>")


def test_one_centre_for_each_far_group(spark):
    rng = np.random.default_rng(4)
    groups = np.array([[0, 0], [100, 0], [0, 100], [100, 100], [500, 500]])
    # The last group has three points only; a plain draw would nearly always miss it.
    rows = np.concatenate([g + rng.normal(size=(n, 2)) for g, n in zip(groups, (900, 500, 300, 100, 3))])
    got = spread_seeds(_points(spark, rows), 5)
    nearest = {int(np.argmin(((groups - v) ** 2).sum(axis=1))) for v in got.values()}
    assert nearest == {0, 1, 2, 3, 4}
    assert got == spread_seeds(_points(spark, rows).repartition(3), 5)


def test_fewer_distinct_points_than_centres(spark):
    got = spread_seeds(_points(spark, [[1, 2]] * 50 + [[3, 4]] * 2), 3)
    assert sorted(got.values()) == [[1, 2], [3, 4]]


def test_costs_of_three_seedings(spark, sf0001, tmp_path):
    rows = {r["seeding"]: r for r in clustering.kmeans_plus_plus_init(spark, sf0001).collect()}
    assert set(rows) == {"plus_plus", "random", "md5"}
    x = np.array([r["features"] for r in points(spark, sf0001).collect()])
    one = ((x - x.mean(axis=0)) ** 2).sum()
    for r in rows.values():
        away = ((x[:, None] - np.array(r["centers"])[None]) ** 2).sum(axis=2)
        assert math.isclose(r["cost"], away.min(axis=1).sum()) and r["cost"] <= one
    clustering.kmeans_classify_job(spark, sf0001, out_dir=str(tmp_path / "c"))
    want = [r["center"] for r in spark.read.parquet(str(tmp_path / "c/centres")).orderBy("cluster").collect()]
    assert np.allclose(rows["md5"]["centers"], want)
