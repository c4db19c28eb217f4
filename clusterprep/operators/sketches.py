"""Bounded-error word statistics that avoid shuffling every distinct word.

* :func:`approx_distinct` uses Spark's HyperLogLog++ (``approx_count_distinct``);
  its result does not depend on row order.
* :func:`frequent_words` finds heavy hitters with Spark's frequent-items sketch
  (``approx_top_k``). Each task sends one sketch of bounded size, whatever the
  vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(words: DataFrame, col: str = "word", rsd: float = 0.01) -> DataFrame:
    """One row: ``tokens`` (exact occurrences) and ``distinct_words`` (HLL++ estimate)."""
    return words.agg(F.count(F.col(col)).alias("tokens"),
                     F.approx_count_distinct(F.col(col), rsd).cast("bigint")
                     .alias("distinct_words"))


def frequent_words(words: DataFrame, support: float = 1 / 1000, error: float = 1 / 2000,
                   col: str = "word") -> DataFrame:
    """Words whose share of all tokens may reach ``support``: ``word, est_count``.

    Guarantees, with N tokens and c(w) a word's exact count: every word with
    c(w) >= support * N is returned; no word with c(w) < error * N is; and
    c(w) <= est_count <= c(w) + error * N. Requires ``error < support``.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    # Estimates are too high by less than ``slack * N``: the sketch errs by at
    # most 3.5 / (size of its table), and three quarters of the table are used.
    slack = min(error, support - error)
    tracked, most = math.ceil(3 / slack), math.ceil(1 / (support - slack))
    top = words.where(F.col(col).isNotNull()).select(F.col(col).alias("word")).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("word").alias("n"))
    return (top.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * F.lit(support))
            .select(F.col("item").alias("word"), F.col("count").alias("est_count")))
