import os

from pyspark.sql import functions as F

from clusterprep.operators.words import word_count
from clusterprep.streaming import jobs
from tests.conftest import rows_of


def _split_table(spark, src, dest, parts):
    """Write a table as several Parquet files so the stream sees several batches."""
    df = spark.read.parquet(src).withColumn("_part", F.abs(F.hash("*")) % parts)
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{dest}/p{p}")
    return [f"{dest}/p{p}" for p in range(parts)]


def _stage(spark, folders, into, upto):
    """Move the part files of the first ``upto`` folders into the stream folder."""
    os.makedirs(into, exist_ok=True)
    for i, f in enumerate(folders[:upto]):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                target = os.path.join(into, f"{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(f, name), target)


def test_word_count_stream_restarts_exactly_once(spark, sf0001, tmp_path):
    folders = _split_table(spark, f"{sf0001}/corpus_lines.parquet", str(tmp_path / "parts"), 4)
    src = str(tmp_path / "in" / "corpus_lines.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _stage(spark, folders, src, 2)
    lines = jobs.read_table_stream(spark, str(tmp_path / "in"), "corpus_lines", 1)
    jobs.word_count_stream(lines.select("value"), out, ck)
    _stage(spark, folders, src, 4)
    lines = jobs.read_table_stream(spark, str(tmp_path / "in"), "corpus_lines", 1)
    got = jobs.word_count_stream(lines.select("value"), out, ck)
    want = word_count(spark.read.parquet(f"{sf0001}/corpus_lines.parquet"), "value")
    assert rows_of(got) == rows_of(want)
    batches = spark.read.parquet(f"{out}/changes").select("batch_id").distinct().count()
    assert batches == 4


def test_review_streams_match_batch(spark, sf0001, tmp_path):
    from clusterprep.operators.reviews import feature_bounds, review_features
    folders = _split_table(spark, f"{sf0001}/reviews.parquet", str(tmp_path / "parts"), 3)
    _stage(spark, folders, str(tmp_path / "in" / "reviews.parquet"), 3)
    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet")
    s = jobs.read_table_stream(spark, str(tmp_path / "in"), "reviews", 1)
    got = jobs.review_features_stream(s, str(tmp_path / "o1"), str(tmp_path / "c1"))
    assert rows_of(got) == rows_of(review_features(reviews, keep=("asin", "reviewerID", "unixReviewTime")))
    s = jobs.read_table_stream(spark, str(tmp_path / "in"), "reviews", 1)
    got = jobs.feature_bounds_stream(s, str(tmp_path / "o2"), str(tmp_path / "c2"))
    assert rows_of(got) == rows_of(feature_bounds(review_features(reviews)))


def test_point_streams_match_batch(spark, sf0001, tmp_path):
    from clusterprep.operators import kmeans as km
    from clusterprep.plans.vectors import points, seed_centres
    _, centres = seed_centres(spark, sf0001, "k3_start", 0)
    folders = _split_table(spark, f"{sf0001}/points.parquet", str(tmp_path / "parts"), 3)
    _stage(spark, folders, str(tmp_path / "in" / "points.parquet"), 3)
    s = jobs.read_table_stream(spark, str(tmp_path / "in"), "points", 1)
    got = jobs.assign_points_stream(s, centres, str(tmp_path / "o1"), str(tmp_path / "c1"))
    want = km.assign(points(spark, sf0001), centres)
    assert rows_of(got) == rows_of(want)
    s = jobs.read_table_stream(spark, str(tmp_path / "in"), "points", 1)
    got = jobs.cluster_counts_stream(s, centres, str(tmp_path / "o2"), str(tmp_path / "c2"))
    assert rows_of(got) == rows_of(want.groupBy("cluster").agg(F.count(F.lit(1)).alias("points")))


def test_review_line_quarantine_stream(spark, sf0001, tmp_path):
    from clusterprep.sources.reviews import parse_review_lines
    s = jobs.read_table_stream(spark, sf0001, "review_lines")
    got = jobs.review_lines_quarantine_stream(s, str(tmp_path / "o"), str(tmp_path / "c"))
    lines = spark.read.parquet(f"{sf0001}/review_lines.parquet")
    parsed = parse_review_lines(lines, keep=("file_name",))
    want = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("parsed"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"))
    assert rows_of(got) == rows_of(want)
    q = spark.read.parquet(str(tmp_path / "o" / "quarantine"))
    assert q.count() == want.agg(F.sum("malformed")).first()[0]
