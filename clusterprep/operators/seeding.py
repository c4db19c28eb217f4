"""Starting centres that lie apart, drawn in a few rounds over all points.

Each round draws points with chances in proportion to their squared distance
from the nearest candidate so far. That takes one scan and sends a few rows to
the driver, so the number of scans does not grow with k. The candidates,
weighted by the points nearest to each, are then reduced to k centres on the
driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterprep.operators import kmeans as km

ROUNDS = 3
REDUCING_STEPS = 30


def _waiting_time(rate: Column, *seeds) -> Column:
    """Repeatable exponential random number with the given rate.

    The rows with the smallest ones are a draw without replacement in which
    each row's chance is in proportion to its rate.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(*seeds), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return -F.log(uniform) / rate


def _reduced(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centres for the weighted ``candidates``: drawn apart from each other, then moved to local means."""
    random = np.random.default_rng(seed)

    def away(centres: list | np.ndarray) -> np.ndarray:
        return ((candidates[:, None] - np.asarray(centres)[None]) ** 2).sum(axis=2)

    centres = [candidates[random.choice(len(candidates), p=weights / weights.sum())]]
    while len(centres) < k and (chance := weights * away(centres).min(axis=1)).any():
        centres.append(candidates[random.choice(len(candidates), p=chance / chance.sum())])
    centres = np.array(centres)
    for _ in range(REDUCING_STEPS):
        nearest = away(centres).argmin(axis=1)
        own = weights * (nearest == np.arange(len(centres))[:, None])
        size = own.sum(axis=1, keepdims=True)
        centres = np.where(size > 0, own @ candidates / np.where(size > 0, size, 1), centres)
    return centres


def spread_seeds(points: DataFrame, k: int, seed: int = 42, key: str = "id", features: str = "features",
                 rounds: int = ROUNDS) -> dict:
    """``{cluster: centre}`` with ``k`` starting centres for ``points``, far apart where the points are.

    ``points`` holds finite vectors of one width. A round draws ``2 * k``
    candidates. The result is the same for the same points and ``seed``. With
    fewer than ``k`` distinct vectors there are fewer centres.
    """
    candidates = [v for _, _, v in km.sample_seeds(points, 1, seed, key, features)]
    base = km.with_coordinates(points, len(candidates[0]), features, keep=(key, features))
    for n in range(rounds):
        away = km.label_runs(base, {0: dict(enumerate(candidates))}, len(candidates[0]), keep=(key, features))
        wait = _waiting_time(F.col("_d0"), F.lit(seed), F.lit(n), F.col(key))
        drawn = away.where("_d0 > 0").select(wait.alias("wait"), key, features).orderBy("wait", key).limit(2 * k).collect()
        candidates += [list(v) for v in dict.fromkeys(tuple(r[features]) for r in drawn)]
    stats = km.costs_and_sizes(points, {0: dict(enumerate(candidates))}, features)[0]
    used = sorted(stats)
    centres = _reduced(np.array([candidates[c] for c in used]), np.array([float(stats[c].size) for c in used]), k, seed)
    return {c: v.tolist() for c, v in enumerate(centres)}
