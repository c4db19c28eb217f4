"""K-means jobs over stored points, review features and feature JSON lines.

All of them use :func:`clusterprep.operators.kmeans.lloyd_many`: one Spark
job per iteration, centres as a broadcast row, only k rows collected per run.
Results are k-sized, so they are returned as small DataFrames built from the
collected centres.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterprep.functions.vectors import is_valid_vector, literal_vector
from clusterprep.operators import kmeans as km
from clusterprep.operators.reviews import feature_vectors, review_features, scale_features
from clusterprep.operators.seeding import spread_seeds
from clusterprep.operators.silhouette import silhouettes
from clusterprep.operators.vectors import feature_line_vectors
from clusterprep.plans.reviews import scaled_review_vectors
from clusterprep.plans.tables import table
from clusterprep.plans.vectors import WIDTH, points, seed_centres
from clusterprep.sources.centres import read_centres, save_centres
from clusterprep.sources.vectors import read_vectors, write_vectors
from clusterprep.storage import checkpointed, new_run_dir

log = logging.getLogger(__name__)

TOL = 1e-3
MAX_ITER = 10_000
SEED = 42
_VEC = T.ArrayType(T.DoubleType())


def _frame(spark: SparkSession, rows: list, fields: list) -> DataFrame:
    return spark.createDataFrame(rows, T.StructType([T.StructField(n, t) for n, t in fields]))


def _log_history(name: str, res: km.KMeansResult) -> None:
    for it in res.history:
        log.info("%s iteration %d: shift %.6g, moved %d, cost %.6g", name, it.iteration,
                 it.shift, it.moved(TOL), it.cost)


def _write_run(spark: SparkSession, out_dir: str, res: km.KMeansResult) -> None:
    """Write a run's final centres and its per-iteration movement log."""
    res.centres_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/centres")
    rows = [(it.iteration, float(it.shift), it.moved(TOL), float(it.cost)) for it in res.history]
    _frame(spark, rows, [("iteration", T.IntegerType()), ("shift", T.DoubleType()),
                         ("moved", T.IntegerType()), ("cost", T.DoubleType())]) \
        .coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/iterations")


def _final_rows(res: km.KMeansResult) -> list:
    return [(c, res.centres[c], int(res.sizes.get(c, 0)), res.iterations, res.converged)
            for c in sorted(res.centres)]


_FINAL = [("cluster", T.IntegerType()), ("center", _VEC), ("size", T.LongType()),
          ("iterations", T.IntegerType()), ("converged", T.BooleanType())]


def _usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those that have an infinite coordinate; their number is logged."""
    left_out = vectors.where(~is_valid_vector("features", WIDTH)).count()
    if left_out:
        log.warning("%d vectors without %d finite coordinates are left out of the clustering", left_out, WIDTH)
    return km.valid_points(vectors, width=WIDTH)


def _sample_init(pts: DataFrame, k: int, seed: int = SEED) -> dict:
    return {c: v for c, _, v in km.sample_seeds(pts, k, seed)}


def _naive(spark: SparkSession, data_dir: str, cache: bool, name: str,
           out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, name)
    pts = points(spark, data_dir)
    res = km.lloyd(pts, _sample_init(pts, 3), stop="sum_sq", tol=TOL, max_iter=MAX_ITER,
                   on_empty="keep", cache=cache)
    _log_history(name, res)
    _write_run(spark, out_dir, res)
    return _frame(spark, _final_rows(res), _FINAL)


def naive_kmeans_cached_job(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """k = 3 from MD5-sampled seeds, summed squared shift <= 0.001, points kept in memory."""
    return _naive(spark, data_dir, True, "kmeans-cached", out_dir)


def naive_kmeans_uncached_job(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """The same k-means, re-reading the points from storage in every iteration."""
    return _naive(spark, data_dir, False, "kmeans-uncached", out_dir)


def _assignment_writer(spark: SparkSession, out_dir: str, d: int, keys=()):
    """Callback writing each iteration's points beside their updated centre, and
    the updated centres, each iteration to a new folder."""

    def write(_run, it: km.Iteration, base: DataFrame) -> None:
        xs = [f"_x{j}" for j in range(d)]
        lab = km.label_runs(base, {0: it.old_centres}, d, keep=xs)
        centre_of = F.create_map(*[x for c, v in sorted(it.centres.items())
                                   for x in (F.lit(c), literal_vector(v))])
        point = F.array(*[F.col(x) for x in xs])
        line = F.concat_ws("\t", F.element_at(centre_of, F.col("_c0")).cast("string"),
                           point.cast("string"))
        lab.select(line.alias("value")).write.mode("errorifexists") \
            .text(f"{out_dir}/assignments/iteration={it.iteration}")
        save_centres(spark, f"{out_dir}/centres", it.iteration, it.centres)
    return write


def kmeans_uniform_snapshots_job(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Feature JSON lines -> vectors -> k = 3 from uniform MD5 seeds.

    Empty clusters vanish; stops when every remaining centre moved at most
    1e-6 in L1. Every iteration's assignments and centres are written to new
    folders. Returns ``iteration, cluster, center, size, l1_shift``.
    """
    out_dir = out_dir or new_run_dir(spark, "kmeans-snapshots")
    lines = table(spark, data_dir, "feature_lines", "file_name", "byte_offset", "line")
    vecs = _usable(checkpointed(feature_line_vectors(lines).where(F.col("reason").isNull()).drop("reason")))
    res = km.lloyd(vecs, km.uniform_seeds(3, WIDTH, SEED), stop="l1", tol=1e-6,
                   max_iter=MAX_ITER, on_empty="drop", cache=True,
                   on_iteration=_assignment_writer(spark, out_dir, WIDTH))
    rows = [(it.iteration, c, it.centres[c], int(it.sizes[c]), float(it.l1_shift[c]))
            for it in res.history for c in sorted(it.centres)]
    return _frame(spark, rows, [("iteration", T.IntegerType()), ("cluster", T.IntegerType()),
                                ("center", _VEC), ("size", T.LongType()),
                                ("l1_shift", T.DoubleType())])


def kmeans_random_init_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark ML k-means, k = 3, random init, tol 0.001, 10,000 iterations, then cost."""
    pts = points(spark, data_dir)
    centres = km.fit_mllib(pts, 3, seed=SEED, tol=TOL, max_iter=MAX_ITER)
    stats = km.costs_and_sizes(pts, {"m": centres})["m"]
    cost = math.fsum(s.cost for s in stats.values())
    rows = [(c, v, int(stats[c].size) if c in stats else 0, cost)
            for c, v in sorted(centres.items())]
    return _frame(spark, rows, [("cluster", T.IntegerType()), ("center", _VEC),
                                ("size", T.LongType()), ("cost", T.DoubleType())])


def _label(pts: DataFrame, centres: dict, keep) -> DataFrame:
    return km.assign(pts, centres, keep=keep, distance="euclidean")


def kmeans_classify_job(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """k = 3 until every centre moves at most 0.001, then label every valid point.

    Writes ``<out>/centres`` and ``<out>/labels`` and returns the labels read back.
    """
    out_dir = out_dir or new_run_dir(spark, "kmeans-classify")
    pts = points(spark, data_dir)
    res = km.lloyd(pts, _sample_init(pts, 3), stop="max_l2", tol=TOL, max_iter=MAX_ITER)
    _write_run(spark, out_dir, res)
    _label(pts, res.centres, ("id",)).write.mode("errorifexists").parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")


def kmeans_resume_job(spark: SparkSession, data_dir: str,
                      store: str | None = None) -> DataFrame:
    """Continue the stopped ``k3_resume`` run from its highest saved iteration.

    New iterations are saved to ``store``, numbered on from the saved ones.
    """
    store = store or new_run_dir(spark, "kmeans-resume")
    last, centres = seed_centres(spark, data_dir, "k3_resume", None)
    res = km.lloyd(points(spark, data_dir), centres, stop="sum_sq", tol=TOL, max_iter=MAX_ITER,
                   start_iteration=last + 1,
                   on_iteration=lambda _r, it, _b: save_centres(spark, store, it.iteration,
                                                                it.centres))
    return _frame(spark, _final_rows(res), _FINAL)


def fit_review_clusters(spark: SparkSession, data_dir: str) -> km.KMeansResult:
    """Reviews -> scaled features -> k = 3 from saved set ``k3_start``."""
    _, init = seed_centres(spark, data_dir, "k3_start", 0)
    return km.lloyd(scaled_review_vectors(spark, data_dir), init, stop="sum_sq", tol=TOL,
                    max_iter=MAX_ITER)


def review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and centres of the three clusters of the reviews."""
    res = fit_review_clusters(spark, data_dir)
    rows = [(c, int(res.sizes.get(c, 0)), res.centres[c]) for c in sorted(res.centres)]
    return _frame(spark, rows, [("cluster", T.IntegerType()), ("size", T.LongType()),
                                ("center", _VEC)])


def centroid_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Up to 5 iterations from ``k3_start``, saving every iteration's centres
    (the start as iteration 0), then the whole history read back from storage."""
    store = store or new_run_dir(spark, "centroid-store")
    _, init = seed_centres(spark, data_dir, "k3_start", 0)
    save_centres(spark, store, 0, init)
    km.lloyd(points(spark, data_dir), init, stop="sum_sq", tol=TOL, max_iter=5,
             on_iteration=lambda _r, it, _b: save_centres(spark, store, it.iteration,
                                                          it.centres))
    return read_centres(spark, store)


def _one_step(spark: SparkSession, data_dir: str):
    _, init = seed_centres(spark, data_dir, "k3_start", 0)
    pts = points(spark, data_dir)
    base = km.with_coordinates(pts, WIDTH, keep=("id",))
    stats = km.cluster_stats(base, {0: init}, WIDTH)[0]
    return pts, init, km.update_centres(init, stats, "keep", 1)


def write_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One k-means step from ``k3_start``; every point beside its cluster's updated
    centre, also written as ``centre<TAB>point`` text lines."""
    out_dir = out_dir or new_run_dir(spark, "assignments")
    pts, init, it = _one_step(spark, data_dir)
    labelled = km.assign(pts, init, keep=("id", "features"))
    centre_of = F.create_map(*[x for c, v in sorted(it.centres.items())
                               for x in (F.lit(c), literal_vector(v))])
    out = labelled.select("id", "cluster", F.element_at(centre_of, F.col("cluster")).alias("center"),
                          F.col("features").alias("point"))
    out.select(F.concat_ws("\t", F.col("center").cast("string"), F.col("point").cast("string"))
               .alias("value")).write.mode("errorifexists").text(out_dir)
    return out


def centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update from ``k3_start``: per cluster the size, new centre and squared shift."""
    _, _, it = _one_step(spark, data_dir)
    rows = [(c, int(it.sizes[c]), it.centres[c], float(it.sq_shift[c])) for c in sorted(it.centres)]
    return _frame(spark, rows, [("cluster", T.IntegerType()), ("size", T.LongType()),
                                ("center", _VEC), ("shift", T.DoubleType())])


def saved_set_costs(pts: DataFrame, saved: DataFrame) -> DataFrame:
    """``seed_set, iteration, k, cost`` of each saved centre set over ``pts``.

    ``saved`` has ``seed_set, iteration, cluster, center``. A set with a centre
    that has not WIDTH finite coordinates is left out. Sets are read one
    partition at a time and scored in blocks, so there may be any number.
    """
    sets = checkpointed(saved.groupBy("seed_set", "iteration").agg(
        F.bool_and(is_valid_vector("center", WIDTH)).alias("valid"),
        F.collect_set(F.struct("cluster", "center")).alias("centres")).where("valid"))
    keys = []

    def read():
        for r in sets.toLocalIterator():
            centres = {int(c["cluster"]): c["center"] for c in r["centres"]}
            keys.append((r["seed_set"], int(r["iteration"]), len(centres)))
            yield centres

    costs = list(km.set_costs(pts, read(), WIDTH))
    return _frame(pts.sparkSession, [(*key, cost) for key, cost in zip(keys, costs)],
                  [("seed_set", T.StringType()), ("iteration", T.IntegerType()),
                   ("k", T.IntegerType()), ("cost", T.DoubleType())])


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of the valid points against every usable saved centre set."""
    return saved_set_costs(points(spark, data_dir), table(spark, data_dir, "seed_centers"))


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point's nearest ``k3_start`` centre and squared distance."""
    _, init = seed_centres(spark, data_dir, "k3_start", 0)
    return km.assign(points(spark, data_dir), init, keep=("id",), distance="squared")


def init_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 valid points first in MD5('42:<id>') order, as starting centres."""
    rows = km.sample_seeds(points(spark, data_dir), 3, SEED)
    return _frame(spark, [(c, int(i), v) for c, i, v in rows],
                  [("cluster", T.IntegerType()), ("id", T.LongType()), ("center", _VEC)])


def kmeans_drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means from ``k3_twin``; an empty cluster is removed for good (L1 stop rule)."""
    _, init = seed_centres(spark, data_dir, "k3_twin", 0)
    res = km.lloyd(points(spark, data_dir), init, stop="l1", tol=1e-6, max_iter=MAX_ITER,
                   on_empty="drop")
    rows = [(c, res.centres[c], int(res.sizes[c]), res.iterations) for c in sorted(res.centres)]
    return _frame(spark, rows, [("cluster", T.IntegerType()), ("center", _VEC),
                                ("size", T.LongType()), ("iterations", T.IntegerType())])


def kmeans_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means from ``k4_far``; a centre without points keeps its place."""
    _, init = seed_centres(spark, data_dir, "k4_far", 0)
    res = km.lloyd(points(spark, data_dir), init, stop="sum_sq", tol=TOL, max_iter=MAX_ITER,
                   on_empty="keep")
    rows = [(c, res.centres[c], int(res.sizes.get(c, 0)), res.iterations)
            for c in sorted(res.centres)]
    return _frame(spark, rows, [("cluster", T.IntegerType()), ("center", _VEC),
                                ("size", T.LongType()), ("iterations", T.IntegerType())])


def kmeans_iteration_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iteration from ``k3_start``: summed squared shift, centres moved, cost."""
    _, init = seed_centres(spark, data_dir, "k3_start", 0)
    res = km.lloyd(points(spark, data_dir), init, stop="sum_sq", tol=TOL, max_iter=MAX_ITER)
    rows = [(it.iteration, float(it.shift), it.moved(TOL), float(it.cost)) for it in res.history]
    return _frame(spark, rows, [("iteration", T.IntegerType()), ("shift", T.DoubleType()),
                                ("moved", T.IntegerType()), ("cost", T.DoubleType())])


def validate_seed_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved centre set and iteration: size, validity and the problem found."""
    sc = table(spark, data_dir, "seed_centers")
    g = sc.groupBy("seed_set", "iteration").agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.count_distinct("cluster").alias("distinct"),
        F.min("cluster").alias("lo"), F.max("cluster").alias("hi"),
        F.count_if(~is_valid_vector("center", WIDTH)).alias("bad"))
    problems = F.concat_ws("; ",
                           F.when(F.col("distinct") != F.col("k"), F.lit("repeated cluster")),
                           F.when((F.col("lo") != 0) | (F.col("hi") != F.col("k") - 1),
                                  F.lit("clusters are not numbered 0 to k-1")),
                           F.when(F.col("bad") > 0,
                                  F.concat(F.col("bad").cast("string"),
                                           F.lit(" centre(s) without 7 finite coordinates"))))
    valid = (F.col("distinct") == F.col("k")) & (F.col("lo") == 0) & \
        (F.col("hi") == F.col("k") - 1) & (F.col("bad") == 0)
    return g.select("seed_set", F.col("iteration").cast("int"), "k", valid.alias("valid"),
                    F.when(~valid, problems).alias("reason"))


def cluster_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews assigned to ``k3_start``: count, mean rating, length and ratio."""
    _, init = seed_centres(spark, data_dir, "k3_start", 0)
    reviews = table(spark, data_dir, "reviews")
    keep = ("score", "reviewLength", "pctHelpful")
    vecs = feature_vectors(scale_features(review_features(reviews), keep=keep), keep=keep)
    labelled = km.assign(vecs, init, keep=keep)
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_overall"),
        F.avg("reviewLength").alias("avg_review_length"),
        F.avg("pctHelpful").alias("avg_pct_helpful"))


def _runs_by_k(pts: DataFrame, ks) -> dict:
    """k-means for each k from the first k MD5-sampled seeds, all runs sharing each scan."""
    seeds = km.sample_seeds(pts, max(ks), SEED)
    inits = {k: {c: v for c, _, v in seeds[:k]} for k in ks}
    return km.lloyd_many(pts, inits, stop="sum_sq", tol=TOL, max_iter=MAX_ITER)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks=range(2, 7)) -> DataFrame:
    """k-means for each k (MD5-sampled seeds), all runs sharing each scan; final costs."""
    pts = points(spark, data_dir)
    res = _runs_by_k(pts, ks)
    stats = km.costs_and_sizes(pts, {k: res[k].centres for k in ks})
    rows = [(k, res[k].iterations, res[k].converged,
             math.fsum(s.cost for s in stats[k].values())) for k in ks]
    return _frame(spark, rows, [("k", T.IntegerType()), ("iterations", T.IntegerType()),
                                ("converged", T.BooleanType()), ("cost", T.DoubleType())])


def choose_cluster_count(spark: SparkSession, data_dir: str, ks=range(2, 7)) -> DataFrame:
    """The k whose clusters are best separated, with the mean silhouette of every cluster.

    Returns ``k, cluster, points, silhouette, k_silhouette, chosen``; the highest
    mean over all points is chosen, ties to the lower k.
    """
    pts = points(spark, data_dir)
    found = silhouettes(pts, {k: r.centres for k, r in _runs_by_k(pts, ks).items()}).collect()
    means = {k: math.fsum(r["total"] for r in found if r["run"] == k) / sum(r["points"] for r in found if r["run"] == k)
             for k in ks}
    best = max(ks, key=lambda k: (means[k], -k))
    rows = [(r["run"], r["cluster"], r["points"], r["total"] / r["points"], means[r["run"]], r["run"] == best)
            for r in sorted(found, key=lambda r: (r["run"], r["cluster"]))]
    return _frame(spark, rows, [("k", T.IntegerType()), ("cluster", T.IntegerType()), ("points", T.LongType()),
                                ("silhouette", T.DoubleType()), ("k_silhouette", T.DoubleType()),
                                ("chosen", T.BooleanType())])


def kmeans_best_of_seeds(spark: SparkSession, data_dir: str, seeds=range(1, 6)) -> DataFrame:
    """k = 3 from each seed, sharing scans; the lowest-cost run (ties to the lower seed)."""
    pts = points(spark, data_dir)
    seeds = list(seeds)
    inits = {s: _sample_init(pts, 3, s) for s in seeds}
    res = km.lloyd_many(pts, inits, stop="sum_sq", tol=TOL, max_iter=MAX_ITER)
    stats = km.costs_and_sizes(pts, {s: res[s].centres for s in seeds})
    costs = {s: math.fsum(x.cost for x in stats[s].values()) for s in seeds}
    best = min(seeds, key=lambda s: (costs[s], s))
    r = res[best]
    rows = [(best, c, r.centres[c], int(r.sizes.get(c, 0)), costs[best]) for c in sorted(r.centres)]
    return _frame(spark, rows, [("seed", T.IntegerType()), ("cluster", T.IntegerType()),
                                ("center", _VEC), ("size", T.LongType()),
                                ("cost", T.DoubleType())])


def kmeans_plus_plus_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3 from three kinds of starting centres, sharing scans: ``seeding, centers, cost``.

    ``plus_plus`` starts from centres drawn apart from each other, ``random``
    from three points, and ``md5`` from those of :func:`kmeans_classify_job`.
    """
    pts = points(spark, data_dir)
    inits = {"plus_plus": spread_seeds(pts, 3, SEED), "random": _sample_init(pts, 3, SEED + 1),
             "md5": _sample_init(pts, 3)}
    res = km.lloyd_many(pts, inits, stop="max_l2", tol=TOL, max_iter=MAX_ITER)
    stats = km.costs_and_sizes(pts, {n: r.centres for n, r in res.items()})
    rows = [(n, [r.centres[c] for c in sorted(r.centres)], math.fsum(s.cost for s in stats[n].values()))
            for n, r in res.items()]
    return _frame(spark, rows, [("seeding", T.StringType()), ("centers", T.ArrayType(_VEC)),
                                ("cost", T.DoubleType())])


def feature_json_clusters(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Feature JSON lines -> stored keyed vectors -> k = 3 -> every vector labelled.

    Seeds: the 3 vectors first by MD5('42:<file_name>:<byte_offset>'). Stops
    when every centre moves at most 0.001. Writes vectors, final centres and
    labels; returns ``file_name, byte_offset, cluster, distance``.
    """
    out_dir = out_dir or new_run_dir(spark, "feature-json-clusters")
    lines = table(spark, data_dir, "feature_lines", "file_name", "byte_offset", "line")
    write_vectors(feature_line_vectors(lines).where(F.col("reason").isNull()).drop("reason"),
                  f"{out_dir}/vectors")
    vecs = _usable(read_vectors(spark, f"{out_dir}/vectors"))
    rank = km.md5_rank_key(SEED, F.concat_ws(":", "file_name", F.col("byte_offset").cast("string")))
    seeds = km.sample_seeds(vecs, 3, rank=rank, tie_keys=("file_name", "byte_offset"))
    res = km.lloyd(vecs, {c: v for c, _, v in seeds}, stop="max_l2", tol=TOL, max_iter=MAX_ITER)
    _write_run(spark, out_dir, res)
    _label(vecs, res.centres, ("file_name", "byte_offset")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")


# Share of points in the repeatable sample: first 8 hex digits of MD5 below this.
SAMPLE_BELOW = 429496730


def kmeans_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3 fitted on the repeatable ~10% MD5 sample of the valid points."""
    pts = points(spark, data_dir)
    h = km.md5_rank_key(SEED, "id")
    sample = pts.where(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") < SAMPLE_BELOW)
    sample = checkpointed(sample)
    n = sample.count()
    res = km.lloyd(sample, _sample_init(sample, 3), stop="sum_sq", tol=TOL, max_iter=MAX_ITER)
    rows = [(c, res.centres[c], int(res.sizes.get(c, 0)), n) for c in sorted(res.centres)]
    return _frame(spark, rows, [("cluster", T.IntegerType()), ("center", _VEC),
                                ("size", T.LongType()), ("sample_rows", T.LongType())])


def kmeans_predict_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points labelled with the latest ``k3_resume`` centres: count and cost per cluster."""
    _, centres = seed_centres(spark, data_dir, "k3_resume", None)
    stats = km.costs_and_sizes(points(spark, data_dir), {"m": centres})["m"]
    rows = [(c, int(stats[c].size) if c in stats else 0, float(stats[c].cost) if c in stats else 0.0)
            for c in sorted(centres)]
    return _frame(spark, rows, [("cluster", T.IntegerType()), ("points", T.LongType()),
                                ("cost", T.DoubleType())])


# --- reference SQL (DuckDB, over views named like the tables) ---------------

_VALID_POINTS = ("SELECT id, features FROM points WHERE features IS NOT NULL AND len(features) = 7 "
                 "AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))")
_SQ = " + ".join(f"(p.features[{i}] - c.center[{i}]) * (p.features[{i}] - c.center[{i}])"
                 for i in range(1, WIDTH + 1))

NEAREST_CENTROID_SQL = (
    f"SELECT id, cluster, d AS sq_distance FROM (SELECT p.id, c.cluster, {_SQ} AS d, "
    f"row_number() OVER (PARTITION BY p.id ORDER BY {_SQ}, c.cluster) AS rn "
    f"FROM ({_VALID_POINTS}) p CROSS JOIN (SELECT cluster, center FROM seed_centers "
    "WHERE seed_set = 'k3_start' AND iteration = 0) c) WHERE rn = 1")

CLUSTER_COUNTS_SQL = ("SELECT cluster, count(*)::BIGINT AS points FROM ("
                      + NEAREST_CENTROID_SQL + ") GROUP BY cluster")

INIT_SAMPLE_SQL = ("SELECT (row_number() OVER (ORDER BY h, id) - 1)::INTEGER AS cluster, id, "
                   "features AS center FROM (SELECT id, features, md5('42:' || id::VARCHAR) AS h "
                   f"FROM ({_VALID_POINTS})) ORDER BY h, id LIMIT 3")
