"""Streaming jobs: word counts, review features and bounds, point labels, quarantine.

Each ``*_stream`` function takes a streaming DataFrame, an output folder and
a checkpoint folder, runs the query until the available input is consumed
(``trigger(availableNow=True)``), and returns the result read back from the
output. Running it again with the same folders after a stop, or after more
input arrived, continues from the saved progress and takes each row once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.operators import kmeans as km
from clusterprep.operators.reviews import feature_bounds, review_features
from clusterprep.operators.words import token_column
from clusterprep.sources.reviews import malformed, parse_review_lines, well_formed
from clusterprep.storage import is_directory


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files ``<folder>/<name>.parquet`` (a file or a folder of parts).

    The schema is taken from the files once, when the stream is defined.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _batch_writer(out_dir: str, parts: dict):
    """foreachBatch function writing ``parts[name](batch)`` to ``out/name/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, make in parts.items():
                make(batch).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _latest(spark: SparkSession, path: str, keys: list, values: list) -> DataFrame:
    """Latest value per key of a per-batch change log (highest ``batch_id`` wins)."""
    log = spark.read.parquet(path)
    return log.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


def word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                      text_col: str = "value") -> DataFrame:
    """Running word counts, kept in Spark's state store.

    Each batch writes the words whose counts changed (update mode); the
    current counts are the latest value per word.
    """
    counts = token_column(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(_batch_writer(out_dir, {"changes": lambda b: b}))
         .option("checkpointLocation", checkpoint))
    spark = lines.sparkSession
    return _latest(spark, f"{out_dir}/changes", ["word"], ["count"])


def review_features_stream(reviews: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Unscaled features of arriving usable reviews, appended to a Parquet table."""
    feats = review_features(reviews, keep=("asin", "reviewerID", "unixReviewTime"))
    _run(feats.writeStream.format("parquet").option("path", f"{out_dir}/features")
         .option("checkpointLocation", checkpoint))
    return reviews.sparkSession.read.parquet(f"{out_dir}/features")


def feature_bounds_stream(reviews: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Running kept-row count and scaling bounds over arriving reviews."""
    bounds = feature_bounds(review_features(reviews))
    _run(bounds.writeStream.outputMode("update")
         .foreachBatch(_batch_writer(out_dir, {"bounds": lambda b: b}))
         .option("checkpointLocation", checkpoint))
    log = reviews.sparkSession.read.parquet(f"{out_dir}/bounds")
    return log.orderBy(F.col("batch_id").desc()).limit(1).drop("batch_id")


def assign_points_stream(points: DataFrame, centres: dict, out_dir: str, checkpoint: str,
                         width: int = 7) -> DataFrame:
    """Label arriving vectors with their nearest centre; invalid ones set aside.

    Writes ``labels`` (``id, cluster, sq_distance``) and ``invalid``
    (``id, width, reason``) per batch; returns the labels.
    """
    def labelled(b):
        return km.assign(km.valid_points(b, width=width), centres, keep=("id",))

    def invalid(b):
        return km.invalid_points(b, width=width)

    _run(points.select("id", "features").writeStream
         .foreachBatch(_batch_writer(out_dir, {"labels": labelled, "invalid": invalid}))
         .option("checkpointLocation", checkpoint))
    return points.sparkSession.read.parquet(f"{out_dir}/labels").drop("batch_id")


def cluster_counts_stream(points: DataFrame, centres: dict, out_dir: str, checkpoint: str,
                          width: int = 7) -> DataFrame:
    """Running count of arriving valid vectors per nearest centre (state store)."""
    labelled = km.assign(km.valid_points(points.select("id", "features"), width=width), centres,
                         keep=("id",))
    counts = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("points"))
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(_batch_writer(out_dir, {"changes": lambda b: b}))
         .option("checkpointLocation", checkpoint))
    return _latest(points.sparkSession, f"{out_dir}/changes", ["cluster"], ["points"])


def review_lines_quarantine_stream(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Parse arriving raw review lines; typed rows and quarantined lines go to
    their own tables, and per-file line counts are kept per batch.

    Returns ``file_name, lines, parsed, malformed`` summed over all batches.
    """
    keep = ("line_id", "file_name", "line")

    def parsed(b):
        return parse_review_lines(b.select(*keep), keep=keep)

    def counts(b):
        return b.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason").isNull()).alias("parsed"),
            F.count_if(F.col("reason").isNotNull()).alias("malformed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        p = parsed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            well_formed(p, keep=("line_id",)).write.mode("overwrite") \
                .parquet(f"{out_dir}/reviews/batch_id={batch_id}")
            malformed(p, keep=keep).write.mode("overwrite") \
                .parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
            counts(p).write.mode("overwrite").parquet(f"{out_dir}/file_counts/batch_id={batch_id}")
        finally:
            p.unpersist()

    _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    per_batch = lines.sparkSession.read.parquet(f"{out_dir}/file_counts")
    return per_batch.groupBy("file_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("lines", "parsed", "malformed")])
