"""Products grouped by what their reviews say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterprep.operators.sparse_kmeans import sparse_kmeans, unit_vectors
from clusterprep.operators.words import word_weights
from clusterprep.plans.tables import table
from clusterprep.storage import new_run_dir


def product_text_clusters_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three clusters of products by the words of their reviews: ``asin, cluster, distance``.

    A word counts by how few products have it (tf-idf), and the length of a
    product's texts does not matter. Products without a word that sets them
    apart are left out. Writes ``<out>/centres`` (``cluster, word, weight``) and
    ``<out>/labels``, and returns the labels read back.
    """
    out_dir = out_dir or new_run_dir(spark, "product-text-clusters")
    weights = word_weights(table(spark, data_dir, "reviews", "asin", "reviewText"), "reviewText", "asin")
    labels, centres = sparse_kmeans(unit_vectors(weights, "asin"), "asin")
    centres.write.mode("errorifexists").parquet(f"{out_dir}/centres")
    labels.write.mode("errorifexists").parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")
