"""A history of k-means centres: one Parquet folder per saved iteration.

``<store>/iteration=<n>/`` holds ``cluster int, center array<double>``.
Saving an iteration that already exists fails, so history is never
overwritten; reading the store returns every saved iteration.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.operators.kmeans import CENTRES_SCHEMA

log = logging.getLogger(__name__)


def save_centres(spark: SparkSession, store: str, iteration: int, centres: dict) -> None:
    """Save ``{cluster: centre}`` as iteration ``iteration`` of ``store``."""
    rows = [(int(c), [float(x) for x in v]) for c, v in sorted(centres.items())]
    spark.createDataFrame(rows, CENTRES_SCHEMA).coalesce(1).write.mode("errorifexists") \
        .parquet(f"{store}/iteration={int(iteration)}")
    log.info("saved %d centres of iteration %d to %s", len(rows), iteration, store)


def read_centres(spark: SparkSession, store: str) -> DataFrame:
    """Every saved iteration: ``iteration int, cluster int, center array<double>``."""
    df = spark.read.schema("cluster int, center array<double>, iteration int").parquet(store)
    return df.select(F.col("iteration").cast("int"), "cluster", "center")
