"""The k-means jobs over the tables keep their stated rules."""

import math
import os

import numpy as np

from clusterprep.plans import clustering
from clusterprep.plans.vectors import points, seed_centres
from clusterprep.sources.centres import read_centres


def test_drop_empty_removes_twin(spark, sf001):
    rows = clustering.kmeans_drop_empty(spark, sf001).collect()
    assert 1 not in [r["cluster"] for r in rows]
    assert sum(r["size"] for r in rows) == points(spark, sf001).count()


def test_keep_empty_keeps_far_centre(spark, sf001):
    rows = {r["cluster"]: r for r in clustering.kmeans_keep_empty(spark, sf001).collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    assert rows[3]["size"] == 0 and rows[3]["center"] == [99.0] * 7


def test_iteration_log_laws(spark, sf001):
    log = sorted(clustering.kmeans_iteration_log(spark, sf001).collect(), key=lambda r: r["iteration"])
    assert [r["iteration"] for r in log] == list(range(1, len(log) + 1))
    assert all(b["cost"] <= a["cost"] + 1e-9 for a, b in zip(log, log[1:]))
    assert all(r["shift"] > 1e-3 for r in log[:-1]) and log[-1]["shift"] <= 1e-3


def test_resume_numbers_on_from_saved(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    rows = clustering.kmeans_resume_job(spark, sf001, store=store).collect()
    saved = sorted({r["iteration"] for r in read_centres(spark, store).collect()})
    assert saved[0] == 3 and saved == list(range(3, rows[0]["iterations"] + 1))
    assert all(r["converged"] for r in rows)


def test_centroid_store_history(spark, sf001, tmp_path):
    rows = clustering.centroid_store(spark, sf001, store=str(tmp_path / "s")).collect()
    its = sorted({r["iteration"] for r in rows})
    assert its[0] == 0 and its == list(range(len(its))) and len(its) <= 6
    _, init = seed_centres(spark, sf001, "k3_start", 0)
    assert {r["cluster"]: r["center"] for r in rows if r["iteration"] == 0} == init


def test_uniform_snapshots_write_each_iteration(spark, sf001, tmp_path):
    out = str(tmp_path / "snap")
    rows = clustering.kmeans_uniform_snapshots_job(spark, sf001, out_dir=out).collect()
    its = sorted({r["iteration"] for r in rows})
    assert sorted(os.listdir(os.path.join(out, "assignments"))) == sorted(f"iteration={i}" for i in its)
    last = [r for r in rows if r["iteration"] == its[-1]]
    assert all(r["l1_shift"] <= 1e-6 for r in last)
    line = spark.read.text(os.path.join(out, "assignments", f"iteration={its[0]}")).first()[0]
    centre, point = line.split("\t")
    assert centre.startswith("[") and point.startswith("[")


def test_infinite_feature_is_left_out(spark, tmp_path):
    # Made-up lines; 1e999 is valid JSON but too large for a double.
    lines = [("f", i, i, '{"a": %d, "b": %d}' % (i % 5, i)) for i in range(20)] + [("f", 20, 20, '{"a": 1e999}')]
    spark.createDataFrame(lines, "file_name string, byte_offset long, line_id long, line string") \
        .write.parquet(str(tmp_path / "feature_lines.parquet"))
    rows = clustering.feature_json_clusters(spark, str(tmp_path), out_dir=str(tmp_path / "a")).collect()
    assert sorted(r["byte_offset"] for r in rows) == list(range(20))
    rows = clustering.kmeans_uniform_snapshots_job(spark, str(tmp_path), out_dir=str(tmp_path / "b")).collect()
    assert sum(r["size"] for r in rows if r["iteration"] == 1) == 20


def test_classified_points_have_their_nearest_centre(spark, sf001, tmp_path):
    out = str(tmp_path / "classified")
    got = {r["id"]: r for r in clustering.kmeans_classify_job(spark, sf001, out_dir=out).collect()}
    centres = {r["cluster"]: np.array(r["center"]) for r in spark.read.parquet(f"{out}/centres").collect()}
    rows = points(spark, sf001).collect()
    assert len(rows) == len(got)
    for r in rows:
        away = {c: math.dist(r["features"], v) for c, v in centres.items()}
        assert math.isclose(got[r["id"]]["distance"], min(away.values()), abs_tol=1e-12)
        assert math.isclose(away[got[r["id"]]["cluster"]], min(away.values()), abs_tol=1e-12)


def test_one_update_and_its_assignments(spark, sf001, tmp_path):
    _, init = seed_centres(spark, sf001, "k3_start", 0)
    x = {r["id"]: np.array(r["features"]) for r in points(spark, sf001).collect()}
    label = {i: min(init, key=lambda c: ((v - init[c]) ** 2).sum()) for i, v in x.items()}
    mean = {c: np.mean([x[i] for i in x if label[i] == c], axis=0) for c in set(label.values())}
    for r in clustering.centroid_update(spark, sf001).collect():
        assert r["size"] == sum(c == r["cluster"] for c in label.values())
        assert np.allclose(r["center"], mean.get(r["cluster"], init[r["cluster"]]))
    for r in clustering.write_assignments(spark, sf001, out_dir=str(tmp_path / "w")).collect():
        assert r["cluster"] == label[r["id"]] and np.allclose(r["center"], mean[r["cluster"]])
        assert r["point"] == x[r["id"]].tolist()


def test_validate_seed_centers(spark, sf001):
    got = {(r["seed_set"], r["iteration"]): (r["k"], r["valid"], r["reason"]) for r in
           clustering.validate_seed_centers(spark, sf001).collect()}
    assert got[("k3_start", 0)] == (3, True, None)
    assert got[("k3_twin", 0)][1] is True
    k, valid, reason = got[("k2_bad_width", 0)]
    assert (k, valid) == (2, False) and "coordinates" in reason


def test_cost_by_k_and_best_of_seeds(spark, sf001):
    by_k = {r["k"]: r for r in clustering.kmeans_cost_by_k(spark, sf001).collect()}
    assert sorted(by_k) == [2, 3, 4, 5, 6] and all(r["converged"] for r in by_k.values())
    best = clustering.kmeans_best_of_seeds(spark, sf001).collect()
    assert len({r["seed"] for r in best}) == 1 and len(best) == 3
    assert sum(r["size"] for r in best) == points(spark, sf001).count()
    assert all(math.isclose(r["cost"], best[0]["cost"]) for r in best)


def test_cluster_review_profile_counts_all_kept_reviews(spark, sf001):
    from clusterprep.plans.reviews import review_feature_bounds
    rows = clustering.cluster_review_profile(spark, sf001).collect()
    kept = review_feature_bounds(spark, sf001).first()["kept_rows"]
    assert sum(r["reviews"] for r in rows) == kept
