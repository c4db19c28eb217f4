"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Of all
rates that give each source its target number of words, the ones chosen are
closest in entropy to taking every document once. They have the form
``exp(tilt * size)``, cut at the largest allowed rate, with one tilt per
source, which Newton's method finds. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterprep.llm.stored import stored

WEIGHTS = (3, 1, 2)   # of the sources in order, repeating
TOTAL_SHARE = 1.5     # words of the mix against those of the input
MAX_COPIES = 2        # of one document, and of a source's size
BINS = 4096           # of the priorities that decide who is rounded up

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: float = MAX_COPIES) -> dict[str | None, float]:
    """Target words of each source.

    Sources in code-point order, null last, share ``total_share`` of all words
    by ``weights``. A target stops at ``max_copies`` times the source's size;
    what is cut goes to the other sources by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(order)}
    most = {s: max_copies * n for s, n in order}
    left, open_, target = total_share * sum(n for _, n in order), set(weight), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > most[s]}
        for s in over or open_:
            target[s] = float(most[s]) if over else unit * weight[s]
            left -= target[s] if over else 0.0
        open_ = open_ - over if over else set()
    return target


def _rate(tilt: Column, size: Column, mean: Column, max_copies: float) -> Column:
    return F.least(F.exp(F.least(tilt * size / mean, F.lit(50.0))), F.lit(float(max_copies)))


def _per_source(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A small table with one row per source, to be broadcast."""
    return F.broadcast(spark.createDataFrame(rows, f"key string, {columns}"))


def solve_tilt(size: np.ndarray, n: np.ndarray, mean: float, target: float, max_copies: float) -> float:
    """The tilt at which ``n`` documents of each ``size`` give ``target`` words.

    A Newton step that leaves the interval known to hold the solution halves
    that interval instead.
    """
    tilt, low, high = 0.0, -math.inf, math.inf
    for _ in range(100):
        rate = np.minimum(np.exp(np.minimum(tilt * size / mean, 50.0)), max_copies)
        words = n * size * rate
        gap, slope = words.sum() - target, (words * size / mean)[rate < max_copies].sum()
        if abs(gap) <= 1e-6 * target:
            break
        low, high = (low, tilt) if gap > 0 else (tilt, high)
        step = tilt - gap / slope if slope > 0 else math.inf
        if not low < step < high:
            step = (low + high) / 2 if math.isfinite(low) and math.isfinite(high) else 2 * tilt + math.copysign(1, -gap)
        tilt = step
    return float(tilt)


def _solve_tilts(histogram: DataFrame, sources: dict, max_copies: float) -> dict[str | None, float]:
    """The tilt of each source at which its rates give its target.

    ``sources`` maps a source to (size, mean size, target). All sources are
    solved in one job, each in one task: k distinct sizes take k * k / 2 words
    at least, so even a source of 10 ** 12 words has fewer than 1.5 million.
    """
    tilt = {s: math.inf if target >= max_copies * size else 0.0 for s, (size, _, target) in sources.items()}
    goals = [(s, float(mean), float(target)) for s, (size, mean, target) in sources.items() if 0 < target < max_copies * size]
    if not goals:
        return tilt

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        size, n = rows["size"].to_numpy(np.float64), rows["n"].to_numpy(np.float64)
        found = solve_tilt(size, n, rows["mean"].iat[0], rows["goal"].iat[0], max_copies)
        return pd.DataFrame({"key": rows["key"].iloc[:1], "tilt": [found]})

    now = _per_source(histogram.sparkSession, goals, "mean double, goal double")
    solved = (histogram.join(now, F.col("source").eqNullSafe(F.col("key"))).select("key", "size", "n", "mean", "goal")
              .groupBy("key").applyInPandas(solve, "key string, tilt double").collect())
    return tilt | {r["key"]: r["tilt"] for r in solved}


def _round_up(rows: DataFrame, missing: dict, start: dict) -> tuple[dict, dict]:
    """How far to round up by priority: (priorities, words still missing), by source.

    From its ``start`` on, a source's documents get one copy more until the
    next would exceed what is ``missing``; documents larger than that are left
    out. The place is found in two passes over sums per bin, each finer than
    the last, so that no source has to be sorted in one task.
    """
    spark = rows.sparkSession
    until, left, open_, width = dict(start), dict(missing), set(missing), 1.0
    for _ in range(2):
        if not open_:
            break
        width /= BINS
        at = _per_source(spark, [(s, until[s], float(left[s]), float(missing[s])) for s in open_],
                         "start double, need double, most double")
        bins = (rows.join(at, F.col("source").eqNullSafe(F.col("key")))
                .withColumn("bin", F.floor((F.col("priority") - F.col("start")) / width))
                .where((F.col("bin") >= 0) & (F.col("bin") < BINS) & (F.col("size") <= F.col("most")))
                .groupBy("key", "need", "bin").agg(F.sum("size").alias("words")))
        total = F.sum("words").over(Window.partitionBy("key").orderBy("bin"))
        steps = bins.withColumn("total", total).groupBy("key").agg(
            F.min(F.when(F.col("total") > F.col("need"), F.struct("bin", "total", "words"))).alias("over"),
            F.max("total").alias("all")).collect()
        found = {r["key"]: r for r in steps}
        for s in list(open_):
            if s in found and found[s]["over"]:
                over = found[s]["over"]
                until[s] += over["bin"] * width
                left[s] -= over["total"] - over["words"]
            else:  # all of them are needed
                until[s] += width * BINS
                left[s] -= found[s]["all"] if s in found else 0
                open_.discard(s)
    return until, left


def _with_rates(rows: DataFrame, facts: list[tuple], max_copies: float) -> DataFrame:
    """``rows`` with its source's size and target, whole copies, and the priority for one more."""
    table = _per_source(rows.sparkSession, facts, "source_size long, mean double, target double, tilt double")
    rate = F.when(F.col("size") == 0, F.lit(1.0)).when(F.col("target") == 0, F.lit(0.0)).when(
        F.col("tilt") == math.inf, F.lit(float(max_copies))).otherwise(
        _rate(F.col("tilt"), F.col("size"), F.col("mean"), max_copies))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / F.lit(2.0 ** 53)
    part = F.col("rate") - F.floor("rate")
    return (rows.join(table, F.col("source").eqNullSafe(F.col("key"))).withColumn("rate", rate)
            .withColumn("whole", F.floor("rate")).withColumn("priority", F.when(part > 0, draw / (draw + part)))
            .drop("key", "mean", "tilt", "rate"))


def _sized(docs: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    return docs.withColumn("size", F.size(words).cast("long"))


def _with_copies(docs: DataFrame, whole_rows: bool, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                 max_copies: int = MAX_COPIES) -> DataFrame:
    """The documents' sizes, or with ``whole_rows`` all their columns, with ``copies``."""
    spark = docs.sparkSession
    sized = stored(_sized(docs).select("doc_id", "source", "size"), "document-sizes")
    histogram = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "size-histogram")
    totals = histogram.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("docs")).collect()
    target = source_targets([(r["source"], r["words"]) for r in totals], weights, total_share, max_copies)
    sources = {r["source"]: (r["words"], max(r["words"] / r["docs"], 1.0), target[r["source"]]) for r in totals}
    tilt = _solve_tilts(histogram, sources, max_copies)
    facts = [(s, size, mean, goal, tilt[s]) for s, (size, mean, goal) in sources.items()]

    rated = stored(_with_rates(sized, facts, max_copies), "document-rates")
    whole = {r["source"]: r["words"] for r in rated.groupBy("source").agg(
        F.sum(F.col("whole") * F.col("size")).alias("words")).collect()}
    # Each round fills what the one before left with smaller documents.
    open_rows = rated.where("priority is not null")
    left, until = {s: target[s] - whole[s] for s in sources}, {s: 0.0 for s in sources}
    out = _with_rates(_sized(docs), facts, max_copies) if whole_rows else rated
    copies, limits, columns = F.col("whole"), {s: (s,) for s in sources}, []
    for i in range(3):
        start, most = until, left
        until, left = _round_up(open_rows, most, start)
        limits = {s: (*row, start[s], until[s], float(most[s])) for s, row in limits.items()}
        columns += [f"from{i} double", f"until{i} double", f"most{i} double"]
        copies = copies + F.when((F.col("priority") >= F.col(f"from{i}")) & (F.col("priority") < F.col(f"until{i}"))
                                 & (F.col("size") <= F.col(f"most{i}")), 1).otherwise(0)
    table = _per_source(spark, list(limits.values()), ", ".join(columns))
    out = out.join(table, F.col("source").eqNullSafe(F.col("key"))).drop("key")
    return out.withColumn("copies", copies.cast("int"))


def document_copies(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``; a null source is a source of its
    own. A document's size is its number of words, 0 for null or empty text;
    such a document is taken once. Repeated rows are documents of their own
    that share one fate. An empty table gives an empty result. Which documents
    are rounded up depends on a hash of ``doc_id`` only, so reruns agree. Only
    one row per source reaches the driver. ``options``: ``weights``,
    ``total_share`` and ``max_copies``, as in ``source_targets``.

    Returns ``doc_id, source, size, source_size, target, copies``.
    """
    return _with_copies(docs, False, **options).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as ``document_copies`` says, with ``copy`` from 1.

    The documents do not move: what decides about one is in its row and its source.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    docs = docs.select(F.struct(*columns).alias("document"), "doc_id", "source", "text")
    return (_with_copies(docs, True, **options).where("copies > 0")
            .select("document.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
