"""Jobs that learn from star ratings and store what they learned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterprep.operators.ratings import learn_word_ratings, predict_ratings, rating_factors
from clusterprep.plans.tables import table
from clusterprep.sources.reviews import malformed, parse_review_lines, well_formed
from clusterprep.storage import checkpointed, new_run_dir


def predict_rating_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from ``reviews`` which rating words suggest, then rate the texts of ``review_lines``.

    Writes ``<out>/model``, ``<out>/quarantine`` (``line_id, file_name, line,
    reason`` of malformed lines) and ``<out>/ratings``, and returns the ratings
    read back: ``line_id, overall, predicted, score``.
    """
    out_dir = out_dir or new_run_dir(spark, "predict-ratings")
    learn_word_ratings(table(spark, data_dir, "reviews", "reviewText", "overall"), f"{out_dir}/model")
    keep = ("line_id", "file_name", "line")
    parsed = checkpointed(parse_review_lines(table(spark, data_dir, "review_lines", *keep), keep=keep))
    malformed(parsed, keep=keep).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    predict_ratings(well_formed(parsed), f"{out_dir}/model").write.mode("errorifexists").parquet(f"{out_dir}/ratings")
    return spark.read.parquet(f"{out_dir}/ratings")


def rating_factors_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Taste factors of every reviewer and product with a rating, written to ``out_dir`` and read back."""
    out_dir = out_dir or new_run_dir(spark, "rating-factors")
    rating_factors(table(spark, data_dir, "reviews", "reviewerID", "asin", "overall")) \
        .write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
