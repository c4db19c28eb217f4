"""Review clusters as a stored model: learned once, applied to later reviews.

A model is one row that holds the scaling bounds and the centres together,
since centres mean nothing without the bounds their features were scaled by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterprep.functions.reviews import REVIEW_COLUMNS
from clusterprep.functions.text import tokens
from clusterprep.operators import kmeans as km
from clusterprep.operators.reviews import feature_bounds, feature_vectors, review_features, scale_features
from clusterprep.plans.clustering import fit_review_clusters
from clusterprep.plans.reviews import scaled_review_vectors
from clusterprep.plans.tables import table
from clusterprep.plans.vectors import WIDTH
from clusterprep.sources.reviews import malformed, parse_review_lines, well_formed
from clusterprep.storage import checkpointed, new_run_dir


def learn_review_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Learn bounds and three clusters from the reviews in ``data_dir`` and store both in ``path``."""
    bounds = feature_bounds(review_features(table(spark, data_dir, "reviews", *REVIEW_COLUMNS)))
    learned = bounds.first()
    if not learned["kept_rows"]:
        raise ValueError("there is no usable review to learn from")
    centres = sorted(fit_review_clusters(spark, data_dir).centres.items())
    schema = T.StructType([T.StructField("bounds", bounds.schema), T.StructField("centres", T.ArrayType(km.CENTRES_SCHEMA))])
    spark.createDataFrame([(learned, centres)], schema).coalesce(1).write.mode("errorifexists").parquet(path)


def label_reviews(reviews: DataFrame, model_path: str, keep=()) -> DataFrame:
    """``keep, cluster, distance`` of every usable review, by the model stored in ``model_path``.

    Features are scaled by the model's bounds, so a review's row depends on
    nothing but itself and the model. Scaled values may leave [0, 1]. The
    distance is the Euclidean one to the nearest centre; ties go to the lower
    cluster.
    """
    model = reviews.sparkSession.read.parquet(model_path)
    centres = km.load_centres(model.select(F.inline("centres")), WIDTH)
    scaled = scale_features(review_features(reviews, keep=keep), model.select("bounds.*"), keep=keep)
    return km.assign(feature_vectors(scaled, keep=keep), centres, keep=keep, distance="euclidean")


def label_new_reviews_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn clusters from ``reviews``, then label the newly arrived ``review_lines``.

    Writes ``<out>/model``, ``<out>/quarantine`` (``line_id, file_name, line,
    reason`` of malformed lines) and ``<out>/labels``, and returns the labels
    read back: ``line_id, asin, cluster, distance``. Incomplete reviews get no
    label.
    """
    out_dir = out_dir or new_run_dir(spark, "label-new-reviews")
    learn_review_model(spark, data_dir, f"{out_dir}/model")
    keep = ("line_id", "file_name", "line")
    parsed = checkpointed(parse_review_lines(table(spark, data_dir, "review_lines", *keep), keep=keep))
    malformed(parsed, keep=keep).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    label_reviews(well_formed(parsed), f"{out_dir}/model", keep=("line_id", "asin")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")


def cluster_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each review cluster: ``cluster, word, count, lift``.

    ``lift`` is a word's share of the cluster's words over its share of all
    words. All three totals come from the counts by cluster and word, which
    hold at most one row per cluster for each word; the texts are read once.
    """
    centres = fit_review_clusters(spark, data_dir).centres
    labelled = km.assign(scaled_review_vectors(spark, data_dir, keep=("reviewText",)), centres, keep=("reviewText",))
    counts = checkpointed(labelled.select("cluster", F.explode(tokens("reviewText")).alias("word"))
                          .groupBy("cluster", "word").agg(F.count(F.lit(1)).alias("count")))
    sizes = counts.groupBy("cluster").agg(F.sum("count").alias("size"))  # one row for each centre
    sizes = sizes.withColumn("total", F.sum("size").over(Window.partitionBy(F.lit(0))))
    overall = F.sum("count").over(Window.partitionBy("word")) / F.col("total")
    return counts.join(F.broadcast(sizes), "cluster").select(
        "cluster", "word", "count", (F.col("count") / F.col("size") / overall).alias("lift"))
