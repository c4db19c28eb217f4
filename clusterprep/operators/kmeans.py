"""K-means clustering as Spark jobs (Lloyd's algorithm and its variants).

One iteration is one Spark job over the points. Centres reach the tasks as one
broadcast row of k x d numbers, so assigning a point is plain arithmetic inside
whole-stage code generation, without a shuffle of points. The update is a
``groupBy(cluster)`` aggregate of counts and coordinate sums: each task
pre-aggregates to at most k rows, so only ``tasks x k`` small rows are
shuffled however skewed the clusters are, and the driver collects k rows.
Every iteration's plan starts from the same base DataFrame with a new centre
row, so the lineage does not grow with the iteration count.

Several independent runs (other seeds, other k) can share one scan per
iteration: each row is labelled once per run, and the labels are exploded
into ``(run, cluster)`` groups before the partial aggregate.

Variants:

* ``stop="sum_sq"``: stop when the summed squared centre movement is <= tol.
* ``stop="max_l2"``: stop when every centre moved a Euclidean distance <= tol.
* ``stop="l1"``:     stop when every remaining centre moved an L1 distance <= tol.
* ``on_empty="keep"`` keeps a centre that got no points; ``"drop"`` removes it
  for good.
* ``cache=True`` persists the points across iterations; ``False`` re-reads the
  source in every iteration.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterprep.functions.vectors import (
    invalid_reason, is_valid_vector, py_l1_distance, py_squared_distance)

# Saved centre sets whose costs are computed in one scan of the points.
SETS_PER_SCAN = 100
# Up to this many centre coordinates, distances are written out as scalar
# arithmetic; beyond it, array functions keep the generated code small.
UNROLL_LIMIT = 512
STOP_RULES = ("sum_sq", "max_l2", "l1")
EMPTY_POLICIES = ("keep", "drop")

CENTRES_SCHEMA = T.StructType([T.StructField("cluster", T.IntegerType()),
                               T.StructField("center", T.ArrayType(T.DoubleType()))])


def valid_points(df: DataFrame, features: str = "features", width: int = 7) -> DataFrame:
    """Rows whose vector is non-null, ``width`` long, with every element finite."""
    return df.where(is_valid_vector(features, width))


def invalid_points(df: DataFrame, key: str = "id", features: str = "features",
                   width: int = 7) -> DataFrame:
    """``key, width, reason`` for every vector that clustering must not use."""
    c = F.col(features)
    return (df.select(key, F.when(c.isNull(), F.lit(None)).otherwise(F.size(c)).cast("int")
                      .alias("width"), invalid_reason(c, width).alias("reason"))
            .where(F.col("reason").isNotNull()))


def _coords(d: int) -> list[Column]:
    return [F.col(f"_x{j}") for j in range(d)]


def with_coordinates(points: DataFrame, d: int, features: str = "features",
                     keep=()) -> DataFrame:
    """``keep`` columns plus the vector split into scalar columns ``_x0 .. _x{d-1}``."""
    return points.select(*keep, *[F.get(F.col(features), j).alias(f"_x{j}") for j in range(d)])


def _check_centres(centres: dict, d: int) -> None:
    if not centres:
        raise ValueError("no centres")
    for c, v in centres.items():
        if len(v) != d:
            raise ValueError(f"centre {c} has {len(v)} coordinates, expected {d}")
        if not all(math.isfinite(x) for x in v):
            raise ValueError(f"centre {c} has a non-finite coordinate")


def _nearest_sql(ids: list, ds: list, least: str) -> str:
    """SQL for the first of ``ids`` whose distance equals ``least``."""
    cases = " ".join(f"WHEN {dc} = {least} THEN {c}" for c, dc in zip(ids[:-1], ds[:-1]))
    return f"CASE {cases} ELSE {ids[-1]} END" if cases else str(ids[-1])


def _centre_row(spark: SparkSession, runs: dict) -> DataFrame:
    """One row: all coordinates (``_k``) and cluster numbers (``_ids``), run after run."""
    ids = [int(c) for r in sorted(runs) for c in sorted(runs[r])]
    values = [float(x) for r in sorted(runs) for c in sorted(runs[r]) for x in runs[r][c]]
    return spark.createDataFrame(pa.table({"_k": pa.array([values], pa.list_(pa.float64())),
                                           "_ids": pa.array([ids], pa.list_(pa.int32()))}))


def label_runs(base: DataFrame, runs: dict, d: int, keep=()) -> DataFrame:
    """Label each row of ``base`` (with ``_x*`` columns) for every run.

    Returns ``keep`` plus, per run ``r``, columns ``_c{r}`` (nearest cluster,
    ties to the lower number) and ``_d{r}`` (its squared distance).

    The centres reach the tasks as one broadcast row, not as literals. The
    generated code is therefore the same in every iteration and is compiled
    once. Distances, the smallest of them and its cluster are computed in
    three projections; Spark keeps them apart because each value is used more
    than once, so every value is computed once. Beyond ``UNROLL_LIMIT``
    coordinates, array functions replace the written-out arithmetic, so the
    plan has the same size for any number of centres.
    """
    for centres in runs.values():
        _check_centres(centres, d)
    keep, order = list(keep), sorted(runs)
    joined = base.crossJoin(F.broadcast(_centre_row(base.sparkSession, runs)))
    first, at = {}, 0  # position of each run's first centre
    for r in order:
        first[r], at = at, at + len(runs[r])
    if at * d > UNROLL_LIMIT:
        vec = f"array({', '.join(f'_x{j}' for j in range(d))})"
        nearest = [F.expr(
            f"array_min(transform(sequence({first[r]}, {first[r] + len(runs[r]) - 1}), n -> named_struct("
            f"'d', aggregate(zip_with({vec}, slice(_k, n * {d} + 1, {d}), "
            f"(a, b) -> (a - b) * (a - b)), 0D, (acc, x) -> acc + x), "
            f"'cluster', _ids[n])))").alias(f"_n{r}") for r in order]
        return joined.select(*keep, *nearest).select(*keep, *[
            F.col(f"_n{r}.{field}").alias(f"_{name}{r}") for r in order
            for field, name in (("cluster", "c"), ("d", "d"))])
    dists = {r: [f"_e{r}_{i}" for i in range(len(runs[r]))] for r in order}
    terms = [F.expr(" + ".join(f"(_x{j} - _k[{o + j}]) * (_x{j} - _k[{o + j}])" for j in range(d))).alias(name)
             for r in order for i, name in enumerate(dists[r]) for o in [(first[r] + i) * d]]
    least = [F.expr(f"least({', '.join(dists[r])})" if len(dists[r]) > 1 else dists[r][0]).alias(f"_d{r}")
             for r in order]
    scored = joined.select(*keep, *terms).select("*", *least)
    return scored.select(*keep, *[c for r in order for c in (
        F.expr(_nearest_sql(sorted(runs[r]), dists[r], f"_d{r}")).alias(f"_c{r}"), F.col(f"_d{r}"))])


def assign(points: DataFrame, centres: dict, keep=("id",), features: str = "features",
           distance: str = "squared") -> DataFrame:
    """Label each point with its nearest centre: ``keep, cluster, <distance>``.

    Ties go to the lower cluster number. ``distance="squared"`` adds
    ``sq_distance``; ``"euclidean"`` adds ``distance``. A projection only: no
    join, no shuffle.
    """
    d = len(next(iter(centres.values())))
    base = with_coordinates(points, d, features, keep)
    lab = label_runs(base, {0: centres}, d, keep)
    if distance == "squared":
        dcol = F.col("_d0").alias("sq_distance")
    elif distance == "euclidean":
        dcol = F.sqrt("_d0").alias("distance")
    else:
        raise ValueError("distance must be 'squared' or 'euclidean'")
    return lab.select(*keep, F.col("_c0").cast("int").alias("cluster"), dcol)


@dataclass
class ClusterStats:
    """What one pass over the points says about one cluster."""

    size: int
    sums: list[float]
    cost: float


def cluster_stats(base: DataFrame, runs: dict, d: int) -> dict:
    """One job: per run and cluster, the point count, coordinate sums and cost.

    ``base`` has ``_x0 .. _x{d-1}``; ``runs`` maps a run number to its centres.
    Returns ``{run: {cluster: ClusterStats}}`` (clusters without points absent).
    """
    xs = [f"_x{j}" for j in range(d)]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("dist").alias("cost"),
            *[F.sum(x).alias(f"s{j}") for j, x in enumerate(xs)]]
    keys = sorted(runs)
    lab = label_runs(base, {r: runs[r] for r in keys}, d, keep=xs)
    if len(keys) == 1:
        r = keys[0]
        grouped = lab.select(F.lit(r).alias("run"), F.col(f"_c{r}").alias("cluster"),
                             F.col(f"_d{r}").alias("dist"), *xs)
    else:
        labels = F.array(*[F.struct(F.lit(r).alias("run"), F.col(f"_c{r}").alias("cluster"),
                                    F.col(f"_d{r}").alias("dist")) for r in keys])
        grouped = lab.select(F.inline(labels), *xs)
    rows = grouped.groupBy("run", "cluster").agg(*aggs).collect()
    out: dict = {r: {} for r in keys}
    for row in rows:
        out[row["run"]][row["cluster"]] = ClusterStats(
            int(row["n"]), [float(row[f"s{j}"]) for j in range(d)], float(row["cost"]))
    return out


@dataclass
class Iteration:
    """One Lloyd iteration of one run."""

    iteration: int
    old_centres: dict
    centres: dict                    # after the update; removed clusters absent
    sizes: dict                      # points assigned in this iteration
    sq_shift: dict                   # squared Euclidean movement per surviving cluster
    l1_shift: dict                   # L1 movement per surviving cluster
    cost: float                      # squared distances to the assigned centres
    removed: list = field(default_factory=list)

    @property
    def shift(self) -> float:
        """Summed squared movement of the centres."""
        return math.fsum(self.sq_shift.values())

    def moved(self, tol: float = 1e-3) -> int:
        """Centres that moved more than ``tol`` (Euclidean)."""
        return sum(1 for s in self.sq_shift.values() if math.sqrt(s) > tol)


@dataclass
class KMeansResult:
    centres: dict
    sizes: dict
    iterations: int
    converged: bool
    history: list

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(int(c), [float(x) for x in v]) for c, v in sorted(self.centres.items())]
        return spark.createDataFrame(rows, CENTRES_SCHEMA)


def _stopped(it: Iteration, stop: str, tol: float) -> bool:
    if stop == "sum_sq":
        return it.shift <= tol
    if stop == "max_l2":
        return all(math.sqrt(s) <= tol for s in it.sq_shift.values())
    return all(s <= tol for s in it.l1_shift.values())


def update_centres(old: dict, stats: dict, on_empty: str = "keep", iteration: int = 1) -> Iteration:
    """One Lloyd update from the per-cluster :class:`ClusterStats` of a pass.

    Each centre moves to the mean of its points. A centre without points
    stays (``on_empty="keep"``) or is removed (``"drop"``).
    """
    new, sizes, sq, l1, removed = {}, {}, {}, {}, []
    cost = math.fsum(s.cost for s in stats.values())
    for c in sorted(old):
        s = stats.get(c)
        if s is None or s.size == 0:
            if on_empty == "drop":
                removed.append(c)
                continue
            new[c], sizes[c] = list(old[c]), 0
        else:
            new[c], sizes[c] = [x / s.size for x in s.sums], s.size
        sq[c] = py_squared_distance(new[c], old[c])
        l1[c] = py_l1_distance(new[c], old[c])
    return Iteration(iteration, {c: list(v) for c, v in old.items()}, new, sizes, sq, l1,
                     cost, removed)


def lloyd_many(points: DataFrame, inits: dict, *, features: str = "features",
               stop: str = "sum_sq", tol: float = 1e-3, max_iter: int = 10_000,
               on_empty: str = "keep", cache: bool = True, start_iteration: int = 1,
               on_iteration: Callable[[object, Iteration, DataFrame], None] | None = None
               ) -> dict:
    """Run Lloyd's algorithm for several independent starts, sharing each scan.

    ``points`` holds valid vectors in ``features``; ``inits`` maps a run name
    to its starting centres ``{cluster: vector}``. Iterations are numbered
    from ``start_iteration``; ``max_iter`` caps the total iteration number, so
    a resumed run counts its earlier iterations. ``on_iteration(run, it, base)``
    is called after each update (``base`` holds the coordinate columns and
    every other column of ``points``).

    Returns ``{run: KMeansResult}``.
    """
    if stop not in STOP_RULES:
        raise ValueError(f"stop must be one of {STOP_RULES}")
    if on_empty not in EMPTY_POLICIES:
        raise ValueError(f"on_empty must be one of {EMPTY_POLICIES}")
    names = list(inits)
    d = len(next(iter(inits[names[0]].values())))
    for name in names:
        _check_centres(inits[name], d)
    keep = [c for c in points.columns if c != features]
    base = with_coordinates(points, d, features, keep)
    if cache:
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = {i: {int(c): [float(x) for x in v] for c, v in inits[n].items()}
                   for i, n in enumerate(names)}
        history = {i: [] for i in current}
        done = {}
        iteration = start_iteration - 1
        while current and iteration < max_iter:
            iteration += 1
            stats = cluster_stats(base, current, d)
            for r in list(current):
                it = update_centres(current[r], stats[r], on_empty, iteration)
                history[r].append(it)
                if on_iteration is not None:
                    on_iteration(names[r], it, base)
                if not it.centres:
                    raise ValueError("every cluster became empty")
                current[r] = it.centres
                if _stopped(it, stop, tol):
                    done[r] = True
                    del current[r]
        results = {}
        for r, name in enumerate(names):
            hist = history[r]
            if hist:
                last = hist[-1]
                results[name] = KMeansResult(last.centres, last.sizes, last.iteration,
                                             bool(done.get(r)), hist)
            else:  # no iteration was allowed (start_iteration > max_iter)
                results[name] = KMeansResult(inits[name], {}, start_iteration - 1, False, hist)
        return results
    finally:
        if cache:
            base.unpersist()


def lloyd(points: DataFrame, init: dict, **kwargs) -> KMeansResult:
    """Lloyd's algorithm from starting centres ``init`` (``{cluster: vector}``)."""
    return lloyd_many(points, {"run": init}, **kwargs)["run"]


def costs_and_sizes(points: DataFrame, runs: dict, features: str = "features") -> dict:
    """One job: for each run's centres, the points nearest each centre and their cost.

    Returns ``{run: {cluster: ClusterStats}}``; clusters nobody is nearest to
    are absent.
    """
    names = list(runs)
    d = len(next(iter(runs[names[0]].values())))
    base = with_coordinates(points, d, features)
    stats = cluster_stats(base, {i: runs[n] for i, n in enumerate(names)}, d)
    return {n: stats[i] for i, n in enumerate(names)}


def set_costs(points: DataFrame, sets: Iterable[dict], d: int, features: str = "features") -> Iterator[float]:
    """The cost of ``points`` under each of any number of centre sets, in order.

    ``SETS_PER_SCAN`` sets share a scan, with one sum for each.
    """
    base, sets = with_coordinates(points, d, features), iter(sets)
    while block := dict(enumerate(islice(sets, SETS_PER_SCAN))):
        sums = label_runs(base, block, d).agg(*[F.sum(f"_d{i}") for i in block]).first()
        yield from (float(x or 0.0) for x in sums)


# --- seeding ---------------------------------------------------------------

def md5_rank_key(seed: int, key) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``: a repeatable pseudo-random order."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def sample_seeds(points: DataFrame, k: int, seed: int = 42, key: str = "id",
                 features: str = "features", rank: Column | None = None,
                 tie_keys=None) -> list:
    """``k`` points without replacement, ordered by the MD5 of ``'<seed>:<key>'``.

    Returns ``[(cluster, key value, vector), ...]``. Planned as a distributed
    top-k (each task keeps its best k), so only k rows reach the driver.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    h = rank if rank is not None else md5_rank_key(seed, key)
    ties = list(tie_keys) if tie_keys is not None else [key]
    rows = (points.select(h.alias("_h"), *ties, features)
            .orderBy("_h", *ties).limit(k).collect())
    if len(rows) < k:
        raise ValueError(f"k = {k} exceeds the {len(rows)} available points")
    return [(i, tuple(r[t] for t in ties) if len(ties) > 1 else r[ties[0]],
             [float(x) for x in r[features]]) for i, r in enumerate(rows)]


def uniform_seeds(k: int, d: int, seed: int = 42) -> dict:
    """k centres in [0, 1)^d: coordinate p of centre c is the first 8 hex digits
    of MD5(``'<seed>:<c>:<p>'``) read as an unsigned integer, divided by 2^32."""
    return {c: [int(hashlib.md5(f"{seed}:{c}:{p}".encode()).hexdigest()[:8], 16) / 2 ** 32
                for p in range(d)] for c in range(k)}


def load_centres(centres: DataFrame, width: int | None = None) -> dict:
    """``{cluster: vector}`` from rows ``cluster, center`` of one centre set (copies collapse)."""
    out = {}
    for r in centres.select("cluster", "center").distinct().collect():
        out[int(r["cluster"])] = [float(x) for x in r["center"]]
    if width is not None:
        _check_centres(out, width)
    return out


def fit_mllib(points: DataFrame, k: int, *, seed: int = 42, tol: float = 1e-3,
              max_iter: int = 10_000, init_mode: str = "random",
              features: str = "features") -> dict:
    """Spark ML's k-means with the given settings; returns ``{cluster: centre}``.

    Random initialisation, tolerance 0.001 and 10,000 iterations match the
    settings of the library-based clustering job (Spark's own defaults differ).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    vecs = points.select(array_to_vector(F.col(features)).alias("v")) \
                 .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, initMode=init_mode, tol=tol, maxIter=max_iter, seed=seed,
                       featuresCol="v").fit(vecs)
    finally:
        vecs.unpersist()
    return {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())}
