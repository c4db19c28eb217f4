import math

import numpy as np
import pytest

from clusterprep.operators import kmeans as km

FOUR = [(0, [0.0, 0.0]), (1, [0.0, 2.0]), (2, [10.0, 10.0]), (3, [10.0, 12.0])]


def _points(spark, rows):
    return spark.createDataFrame(rows, "id bigint, features array<double>")


def test_four_point_trace(spark):
    pts = _points(spark, FOUR)
    for stop in ("sum_sq", "max_l2", "l1"):
        res = km.lloyd(pts, {0: [0.0, 0.0], 1: [0.0, 2.0]}, stop=stop, tol=1e-3 if stop != "l1" else 1e-6)
        assert res.iterations == 3 and res.converged
        assert [it.sizes for it in res.history] == [{0: 1, 1: 3}, {0: 2, 1: 2}, {0: 2, 1: 2}]
        assert res.history[0].centres[1] == pytest.approx([20 / 3, 8.0])
        assert res.history[0].shift == pytest.approx(724 / 9)
        assert res.history[1].shift == pytest.approx(190 / 9)
        assert res.centres == {0: [0.0, 1.0], 1: [10.0, 11.0]}
    costs = km.costs_and_sizes(pts, {"r": res.centres})["r"]
    assert math.fsum(s.cost for s in costs.values()) == 4.0


def test_tie_goes_to_lower_cluster(spark):
    pts = _points(spark, [(9, [0.0, 1.0])])
    (row,) = km.assign(pts, {0: [0.0, 0.0], 1: [0.0, 2.0]}).collect()
    assert (row["cluster"], row["sq_distance"]) == (0, 1.0)


def test_max_iter_is_exact(spark):
    res = km.lloyd(_points(spark, FOUR), {0: [0.0, 0.0], 1: [0.0, 2.0]}, max_iter=1)
    assert res.iterations == 1 and not res.converged
    assert res.sizes == {0: 1, 1: 3}


def test_empty_cluster_keep_and_drop(spark):
    init = {0: [0.0, 0.0], 1: [0.0, 2.0], 2: [99.0, 99.0]}
    keep = km.lloyd(_points(spark, FOUR), init, on_empty="keep")
    assert keep.centres[2] == [99.0, 99.0] and keep.sizes[2] == 0
    drop = km.lloyd(_points(spark, FOUR), init, on_empty="drop", stop="l1", tol=1e-6)
    assert sorted(drop.centres) == [0, 1]


def test_validation(spark):
    pts = spark.createDataFrame([(1, None), (2, [1.0] * 6), (3, [1.0, float("nan")] + [0.0] * 5),
                                 (4, [1.0, None] + [0.0] * 5), (5, [0.5] * 7),
                                 (6, [float("inf")] + [0.0] * 6)], "id bigint, features array<double>")
    got = sorted(tuple(r) for r in km.invalid_points(pts).collect())
    assert got == [(1, None, "null"), (2, 6, "width"), (3, 7, "element"), (4, 7, "element"),
                   (6, 7, "element")]
    assert [r["id"] for r in km.valid_points(pts).collect()] == [5]
    with pytest.raises(ValueError):
        km.sample_seeds(km.valid_points(pts), 5)


def _numpy_lloyd(x, centres, tol=1e-3, max_iter=10_000):
    c = np.array(centres, dtype=float)
    for it in range(1, max_iter + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = c.copy()
        for k in range(len(c)):
            if (lab == k).any():
                new[k] = x[lab == k].mean(axis=0)
        shift = ((new - c) ** 2).sum()
        c = new
        if shift <= tol:
            return c, it, np.bincount(lab, minlength=len(c))
    return c, max_iter, np.bincount(lab, minlength=len(c))


def test_lloyd_matches_brute_force(spark, sf001):
    from clusterprep.plans.vectors import points
    pts = points(spark, sf001)
    x = np.array([r["features"] for r in pts.collect()])
    seeds = km.sample_seeds(pts, 3, 42)
    init = {c: v for c, _, v in seeds}
    res = km.lloyd(pts, init)
    c, iters, sizes = _numpy_lloyd(x, [init[k] for k in range(3)])
    assert res.iterations == iters
    assert [res.sizes[k] for k in range(3)] == list(sizes)
    for k in range(3):
        assert res.centres[k] == pytest.approx(list(c[k]), abs=1e-9)
    uncached = km.lloyd(pts, init, cache=False)
    assert uncached.sizes == res.sizes and uncached.iterations == res.iterations


def test_many_runs_equal_single_runs_and_cost_never_rises(spark, sf001):
    from clusterprep.plans.vectors import points
    pts = points(spark, sf001)
    inits = {s: {c: v for c, _, v in km.sample_seeds(pts, 3, s)} for s in (1, 2)}
    many = km.lloyd_many(pts, inits)
    for s, init in inits.items():
        one = km.lloyd(pts, init)
        assert one.iterations == many[s].iterations and one.sizes == many[s].sizes
        costs = [it.cost for it in one.history]
        assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_array_path_equals_unrolled(spark, sf001, monkeypatch):
    from clusterprep.plans.vectors import points
    pts = points(spark, sf001)
    init = {c: v for c, _, v in km.sample_seeds(pts, 4, 7)}
    a = sorted(tuple(r) for r in km.assign(pts, init).collect())
    monkeypatch.setattr(km, "UNROLL_LIMIT", 1)
    b = sorted(tuple(r) for r in km.assign(pts, init).collect())
    assert [r[:2] for r in a] == [r[:2] for r in b]
    assert all(math.isclose(x[2], y[2], rel_tol=1e-12, abs_tol=1e-15) for x, y in zip(a, b))


def test_costs_of_saved_sets_match_brute_force(spark, monkeypatch):
    from clusterprep.plans.clustering import saved_set_costs
    monkeypatch.setattr(km, "SETS_PER_SCAN", 3)  # several scans
    rng = np.random.default_rng(5)
    x = rng.random((50, 7))
    sets = {("a", i): rng.random((i + 1, 7)) for i in range(7)}
    saved = [(s, i, c, v.tolist()) for (s, i), centres in sets.items() for c, v in enumerate(centres)]
    saved += saved[:1] + [("short", 0, 0, [0.5] * 7), ("short", 0, 1, [0.5] * 6), ("infinite", 0, 0, [math.inf] * 7)]
    got = saved_set_costs(_points(spark, [(i, v.tolist()) for i, v in enumerate(x)]), spark.createDataFrame(
        saved, "seed_set string, iteration int, cluster int, center array<double>"))
    got = {(r["seed_set"], r["iteration"]): (r["k"], r["cost"]) for r in got.collect()}
    assert got.keys() == sets.keys()
    for key, centres in sets.items():
        cost = ((x[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()
        assert got[key] == (len(centres), pytest.approx(cost))


def test_more_centres_than_any_plan_could_list(spark):
    centres = {c: [float(c), 0.0] for c in range(60_000)}
    (row,) = km.assign(_points(spark, [(1, [41_234.2, 1.0])]), centres).collect()
    assert row["cluster"] == 41_234


def test_uniform_seeds_in_unit_cube():
    s = km.uniform_seeds(3, 7, 42)
    assert len(s) == 3 and all(len(v) == 7 and all(0 <= x < 1 for x in v) for v in s.values())
    assert s == km.uniform_seeds(3, 7, 42)


def test_mllib_fit_and_cost(spark, sf001):
    from clusterprep.plans.clustering import kmeans_random_init_job
    rows = kmeans_random_init_job(spark, sf001).collect()
    from clusterprep.plans.vectors import points
    n = points(spark, sf001).count()
    assert sum(r["size"] for r in rows) == n
    x = np.array([r["features"] for r in points(spark, sf001).collect()])
    one_centre = ((x - x.mean(axis=0)) ** 2).sum()
    assert rows[0]["cost"] <= one_centre
