"""Silhouettes against the definition, with every pair of points compared."""

import math
import random

from clusterprep.operators.silhouette import silhouettes
from clusterprep.plans.clustering import choose_cluster_count


def _sq(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _silhouettes(points, centres):
    groups = {}
    for p in points:
        groups.setdefault(min(sorted(centres), key=lambda c: _sq(p, centres[c])), []).append(p)
    out = {}
    for c, own in groups.items():
        out[c] = (len(own), 0.0)
        others = [g for o, g in groups.items() if o != c]
        if len(own) > 1 and others:
            a = [sum(_sq(p, q) for q in own) / (len(own) - 1) for p in own]
            b = [min(sum(_sq(p, q) for q in g) / len(g) for g in others) for p in own]
            out[c] = (len(own), sum((y - x) / max(x, y) for x, y in zip(a, b)))
    return out


def test_silhouettes_equal_all_pairs(spark):
    rng = random.Random(3)
    points = [[rng.gauss(c, 1), rng.gauss(-c, 1)] for c in (0, 4, 9) for _ in range(40)] + [[100.0, 100.0]] + [[0.0, 0.0]] * 5
    runs = {2: {0: [0.0, 0.0], 1: [9.0, -9.0]}, 4: {0: [0.0, 0.0], 1: [5.0, -5.0], 2: [90.0, 90.0], 3: [-500.0, 0.0]},
            1: {0: [1.0, 1.0]}}
    df = spark.createDataFrame([(p,) for p in points], "features array<double>")
    got = {}
    for r in silhouettes(df, runs).collect():
        got.setdefault(r["run"], {})[r["cluster"]] = (r["points"], r["total"])
    for run, centres in runs.items():
        want = _silhouettes(points, centres)
        assert got[run].keys() == want.keys()
        for c, (n, total) in want.items():
            assert got[run][c][0] == n and math.isclose(got[run][c][1], total, abs_tol=1e-9)


def test_one_number_of_clusters_is_chosen(spark, sf0001):
    rows = choose_cluster_count(spark, sf0001).collect()
    chosen = {r["k"] for r in rows if r["chosen"]}
    assert len(chosen) == 1 and {r["k"] for r in rows} == {2, 3, 4, 5, 6}
    assert max(rows, key=lambda r: r["k_silhouette"])["k"] in chosen
    assert all(-1 <= r["silhouette"] <= 1 for r in rows)
