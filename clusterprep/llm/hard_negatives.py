"""Hard negatives: rows of other labels that score close below an anchor's positives.

Each positive of an anchor asks for the best negatives within a window of
scores that depends on its own score. The upper limits of an anchor's windows
cut the scores into disjoint slots. Every task keeps the best few negatives of
each slot, and as a window reaches from its upper limit down, its answer is
that of the next lower window with the rows of its own slot put in front.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterprep.llm.stored import stored
from clusterprep.storage import new_run_dir

POSITIVES = 5              # of each anchor
NEGATIVES = 10             # of each positive
WINDOW = (30, 90)          # a negative's score in percent of the positive's
SCALE = 256                # components are multiplied by this and cut to whole numbers
ANCHORS_PER_SCAN = 8_192   # anchors that one scan of the rows serves; bounds what tasks are sent
ROWS_PER_STEP = 2_048      # rows that are scored at once

FOUND = "anchor int, slot int, score long, id long"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score long, negative_score long")
NONE = np.iinfo(np.int64).min
LIMIT = 2 ** 51            # of a score, so that sums of doubles are exact and scores can carry a row number


def _matrix(vectors: pa.Array | list, width: int = 0) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones count as if they ended in zeros."""
    if not isinstance(vectors, list):
        ends = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
        sizes, flat = np.diff(ends), vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        sizes, flat = np.array([len(v) for v in vectors]), np.array([x for v in vectors for x in v])
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(SCALE * flat.astype(np.float64))
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    width = min(anchors.shape[1], rows.shape[1])
    if width * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) >= LIMIT:
        raise ValueError("vector components are too large for exact whole-number scores")
    return (anchors[:, :width] @ rows[:, :width].T).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of each row of ``scores``, ties by smaller id."""
    order = np.lexsort((ids, -np.maximum(scores, NONE + 1)))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _slot_combiner(anchors: list, limits: np.ndarray, k: int, same_label: bool
                   ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that keeps the ``k`` best of a task's rows for each anchor and slot.

    Slot ``j`` of anchor ``i`` holds scores up to ``limits[i, j]`` and above ``limits[i, j + 1]``.
    """
    ids, vectors = np.array([a["id"] for a in anchors]), _matrix([a["vector"] for a in anchors])
    labels = pd.Index(pd.unique(pd.Series([a["label"] for a in anchors])))
    own = labels.get_indexer([a["label"] for a in anchors])
    slots = limits.shape[1] - 1

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.full((len(ids), k), NONE), np.zeros((len(ids), k), np.int64)) for _ in range(slots)]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(start, ROWS_PER_STEP)
                part = part.take(pa.array(np.argsort(part["id"].to_numpy(), kind="stable")))
                row_ids, n = part["id"].to_numpy(), part.num_rows
                scores = _scores(vectors, _matrix(part["vector"]))
                same = own[:, None] == labels.get_indexer(part["label"].to_pandas())
                fits = same & (ids[:, None] != row_ids) if same_label else ~same
                # Scores with the row number behind them: no ties, and the smaller id is ahead.
                keys = scores * ROWS_PER_STEP + np.arange(ROWS_PER_STEP - 1, ROWS_PER_STEP - 1 - n, -1)
                for j in range(slots):
                    inside = fits & (scores <= limits[:, j, None]) & (scores > limits[:, j + 1, None])
                    if not inside.any():
                        continue
                    slot = np.where(inside, keys, NONE)
                    top = np.argpartition(slot, max(n - k, 0), axis=1)[:, -k:]
                    new = np.where(np.take_along_axis(inside, top, 1), np.take_along_axis(scores, top, 1), NONE)
                    best[j] = _best(np.hstack([best[j][0], new]), np.hstack([best[j][1], row_ids[top]]), k)
        for j, (scores, found) in enumerate(best):
            anchor, place = np.nonzero(scores != NONE)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.astype(np.int32)), pa.array(np.full(len(anchor), j, np.int32)),
                pa.array(scores[anchor, place]), pa.array(found[anchor, place])], ["anchor", "slot", "score", "id"])

    return combine


def _best_of_slots(rows: DataFrame, anchors: list, limits: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """``anchor, slot, score, id, place``: the ``k`` best rows of each anchor's slots, from place 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(_slot_combiner(anchors, limits, k, same_label), FOUND)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))


def _windows(positives: list, percent: tuple[int, int]) -> list[tuple[int, int, int, int]]:
    """``(upper, lower, score, id)`` for each positive that some score can match, highest first."""
    low, high = percent
    found = [(high * p["score"] // 100, -(-low * p["score"] // 100), p["score"], p["id"]) for p in positives]
    return sorted((w for w in found if w[0] >= w[1]), key=lambda w: (-w[2], w[3]))


def _slot_limits(windows: list, slots: int) -> list[int]:
    """The distinct upper limits from the highest down, then the end of the lowest window."""
    uppers = sorted({w[0] for w in windows}, reverse=True)
    end = min((w[1] for w in windows), default=0) - 1
    return uppers + [end] * (slots + 1 - len(uppers))


def _answers(anchors: list, windows: list[list], k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that merges one anchor's slots from the lowest up and answers each window."""

    def answer(found: pd.DataFrame) -> pd.DataFrame:
        anchor = int(found["anchor"].iat[0])
        slots = {slot: list(zip(part["score"], part["id"])) for slot, part in found.sort_values("place").groupby("slot")}
        uppers, suffix, below = sorted({w[0] for w in windows[anchor]}), [], {}
        for i, upper in enumerate(uppers):
            suffix = (slots.get(len(uppers) - 1 - i, []) + suffix)[:k]
            below[upper] = suffix
        rows = [(anchors[anchor]["id"], id_, rank, negative, score, close)
                for upper, lower, score, id_ in windows[anchor]
                for rank, (close, negative) in enumerate(below[upper], 1) if close >= lower]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return answer


def _usable(rows: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector"))


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """The best negatives for every positive of the rows where ``anchor`` is true.

    Reads ``vec_id``, ``label`` and ``embedding``. A score is the inner product
    of two vectors in whole numbers (components times 256, rounded down); higher
    scores come first, ties by smaller ``vec_id``. An anchor's positives are its
    ``positives`` best rows of the same label. Each gets the ``negatives`` best
    rows of other labels whose score lies within ``window``, in percent of the
    positive's score; a positive without any gives no row.

    Rows without an id, a label or a vector of finite numbers take no part.
    Vectors may differ in length; missing components count as 0. Repeated rows
    are rows of their own, but an anchor never meets its own id, and a repeated
    anchor counts once. An empty table gives an empty result.

    Anchors are handled in blocks of bounded size. The rows stay where they
    are; each task sends on a few of them for every anchor of the block.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession
    asked = stored(_usable(rows.where(anchor)).distinct(), "anchors")
    rows, path, blocks = _usable(rows), new_run_dir(spark, "hard-negatives"), 0
    waiting = (r.asDict() for r in asked.toLocalIterator())
    while block := list(islice(waiting, ANCHORS_PER_SCAN)):
        everything = np.tile([LIMIT, -LIMIT], (len(block), 1))
        close = [[] for _ in block]
        for r in _best_of_slots(rows, block, everything, positives, same_label=True).collect():
            close[r["anchor"]].append(r)
        windows = [_windows(found, window) for found in close]
        limits = np.array([_slot_limits(w, positives) for w in windows])
        found = _best_of_slots(rows, block, limits, negatives, same_label=False)
        found.groupBy("anchor").applyInPandas(_answers(block, windows, negatives), RESULT).write.parquet(f"{path}/block={blocks}")
        blocks += 1
    return spark.read.schema(RESULT).parquet(path).drop("block") if blocks else spark.createDataFrame([], RESULT)
