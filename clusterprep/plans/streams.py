"""Streaming jobs over the input tables, run until the available input is consumed.

Each function streams a table from ``data_dir`` and keeps its output and
checkpoint in fresh folders below the shared checkpoint folder, unless
``out_dir`` and ``checkpoint`` are given. Calling it again with the same two
folders resumes the query from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterprep.plans.vectors import seed_centres
from clusterprep.storage import new_run_dir
from clusterprep.streaming import jobs


def _folders(spark, name, out_dir, checkpoint):
    root = new_run_dir(spark, name) if not (out_dir and checkpoint) else None
    return out_dir or f"{root}/out", checkpoint or f"{root}/checkpoint"


def word_count_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Running word counts over streamed corpus lines."""
    out_dir, checkpoint = _folders(spark, "word-count-stream", out_dir, checkpoint)
    lines = jobs.read_table_stream(spark, data_dir, "corpus_lines", max_files_per_trigger)
    return jobs.word_count_stream(lines.select("value"), out_dir, checkpoint)


def review_features_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Unscaled features of streamed reviews, appended as they arrive."""
    out_dir, checkpoint = _folders(spark, "review-features-stream", out_dir, checkpoint)
    reviews = jobs.read_table_stream(spark, data_dir, "reviews", max_files_per_trigger)
    return jobs.review_features_stream(reviews, out_dir, checkpoint)


def feature_bounds_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running scaling bounds over streamed reviews."""
    out_dir, checkpoint = _folders(spark, "feature-bounds-stream", out_dir, checkpoint)
    reviews = jobs.read_table_stream(spark, data_dir, "reviews", max_files_per_trigger)
    return jobs.feature_bounds_stream(reviews, out_dir, checkpoint)


def assign_points_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed points labelled with the nearest ``k3_start`` centre."""
    out_dir, checkpoint = _folders(spark, "assign-points-stream", out_dir, checkpoint)
    _, centres = seed_centres(spark, data_dir, "k3_start", 0)
    pts = jobs.read_table_stream(spark, data_dir, "points", max_files_per_trigger)
    return jobs.assign_points_stream(pts, centres, out_dir, checkpoint)


def cluster_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running point counts per nearest ``k3_start`` centre over streamed points."""
    out_dir, checkpoint = _folders(spark, "cluster-counts-stream", out_dir, checkpoint)
    _, centres = seed_centres(spark, data_dir, "k3_start", 0)
    pts = jobs.read_table_stream(spark, data_dir, "points", max_files_per_trigger)
    return jobs.cluster_counts_stream(pts, centres, out_dir, checkpoint)


def review_lines_stream_quarantine(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None, checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed raw review lines parsed, malformed ones quarantined, counted per file."""
    out_dir, checkpoint = _folders(spark, "review-lines-stream", out_dir, checkpoint)
    lines = jobs.read_table_stream(spark, data_dir, "review_lines", max_files_per_trigger)
    return jobs.review_lines_quarantine_stream(lines, out_dir, checkpoint)
