"""Review preparation jobs: raw reviews or review JSON lines to features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.functions.reviews import (
    REVIEW_COLUMNS, finite_rating, is_am, is_pm, is_weekday, is_weekend, pair_ratio)
from clusterprep.functions.text import utf16_length
from clusterprep.operators.reviews import (
    SCALED_FEATURES, drop_incomplete, feature_bounds, feature_vectors, merge_reviews,
    null_profile, prepare_reviews, review_features)
from clusterprep.plans.tables import table
from clusterprep.sources.reviews import (
    malformed, parse_review_lines, read_feature_json, well_formed, write_feature_json)
from clusterprep.sources.vectors import read_vectors, write_vectors
from clusterprep.storage import checkpointed, new_run_dir

log = logging.getLogger(__name__)


def _reviews(spark, data_dir):
    return table(spark, data_dir, "reviews", *REVIEW_COLUMNS)


def _log_left_out(reviews: DataFrame) -> None:
    """Log how many reviews have a rating that is not a finite number; a scan of one column."""
    if n := reviews.where(~finite_rating()).count():
        log.warning("%d reviews without a finite rating are left out", n)


def clean_review_data_job(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Reviews to the seven scaled features, written as JSON lines and read back."""
    return clean_review_local_time_job(spark, data_dir, out_dir, "UTC")


def clean_review_local_time_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                tz: str = "America/New_York") -> DataFrame:
    """The seven scaled features with weekday and morning flags as clocks in ``tz`` showed them.

    Written as JSON lines and read back. Daylight saving time counts; the time
    zone of the session does not matter.
    """
    out_dir = out_dir or new_run_dir(spark, "clean-reviews")
    reviews = _reviews(spark, data_dir)
    _log_left_out(reviews)
    write_feature_json(prepare_reviews(reviews, tz=tz), out_dir)
    return read_feature_json(spark, out_dir)


def clean_review_json_job(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Raw review JSON lines to scaled features.

    Lines are parsed with the fixed review schema. Malformed lines go to
    ``<out>/quarantine`` with ``line_id``, ``file_name``, the full line and
    the reason; features go to ``<out>/features`` as JSON lines. The parse is
    checkpointed once, so both outputs come from one pass over the lines.
    """
    out_dir = out_dir or new_run_dir(spark, "clean-review-json")
    lines = table(spark, data_dir, "review_lines", "line_id", "file_name", "line")
    parsed = checkpointed(parse_review_lines(lines, keep=("line_id", "file_name", "line")))
    malformed(parsed, keep=("line_id", "file_name", "line")).write.mode("errorifexists") \
        .parquet(f"{out_dir}/quarantine")
    reviews = well_formed(parsed, keep=())
    _log_left_out(reviews)
    write_feature_json(prepare_reviews(reviews), f"{out_dir}/features")
    return read_feature_json(spark, f"{out_dir}/features")


def clean_review_to_vectors_job(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Reviews straight to stored feature vectors in clustering order."""
    out_dir = out_dir or new_run_dir(spark, "review-vectors")
    write_vectors(feature_vectors(prepare_reviews(_reviews(spark, data_dir))), out_dir)
    return read_vectors(spark, out_dir)


def read_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows of the well-formed raw review lines, keyed by ``line_id``."""
    lines = table(spark, data_dir, "review_lines", "line_id", "line")
    return well_formed(parse_review_lines(lines))


def malformed_review_lines(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """``line_id, file_name, reason`` of raw review lines that are not a review.

    The lines themselves are kept beside their reason in ``out_dir``, by
    default a new folder, so that they can be mended and read again.
    """
    out_dir = out_dir or new_run_dir(spark, "malformed-review-lines")
    keep = ("line_id", "file_name", "line")
    lines = table(spark, data_dir, "review_lines", *keep)
    malformed(parse_review_lines(lines, keep=keep), keep=keep).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("line_id", "file_name", "reason")


def complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with no missing top-level field."""
    return drop_incomplete(_reviews(spark, data_dir))


def unscaled_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, reviewerID, unixReviewTime`` and the seven unscaled features."""
    return review_features(_reviews(spark, data_dir),
                           keep=("asin", "reviewerID", "unixReviewTime"))


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-16 lengths of each review's body and title."""
    r = table(spark, data_dir, "reviews", "asin", "reviewText", "summary")
    return r.select("asin", utf16_length("reviewText").alias("review_length"),
                    utf16_length("summary").alias("summary_length"))


def review_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, weekend, AM and PM flags of each review time, in UTC."""
    r = table(spark, data_dir, "reviews", "asin", "unixReviewTime")
    t = F.col("unixReviewTime")
    return r.select("asin", "unixReviewTime", is_weekday(t).alias("weekDay"),
                    is_weekend(t).alias("weekend"), is_am(t).alias("AM"), is_pm(t).alias("PM"))


def helpful_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, helpful, pctHelpful`` for every review."""
    r = table(spark, data_dir, "reviews", "asin", "helpful")
    return r.select("asin", "helpful", pair_ratio("helpful").alias("pctHelpful"))


def review_feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-row count and the scaling bounds over usable reviews."""
    return feature_bounds(review_features(_reviews(spark, data_dir)))


def review_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per review column, from one scan."""
    return null_profile(_reviews(spark, data_dir))


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star rating of the usable reviews: how many, how long, how helpful, and
    the shares written at weekends and in the morning (UTC).

    One pass; the five-or-so rating groups are pre-aggregated in every task,
    so even a rating held by most reviews costs one row per task in the shuffle.
    """
    feats = review_features(_reviews(spark, data_dir))
    return feats.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("reviewLength").alias("avg_review_length"),
        F.avg("pctHelpful").alias("avg_pct_helpful"),
        F.avg("weekend").alias("weekend_share"),
        F.avg("AM").alias("am_share")).withColumnRenamed("score", "rating")


def review_features_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product the number of usable reviews and the mean of each scaled feature.

    The scaling bounds are those of all products together. Every task sends one
    row for each product it saw, so a product that holds much of the table is
    no larger in the shuffle than any other.
    """
    return prepare_reviews(_reviews(spark, data_dir), keep=("asin",)).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), *[F.avg(c).alias(f"avg_{c}") for c in SCALED_FEATURES])


def merge_new_reviews_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the newly arrived ``review_lines`` into ``reviews``, one review per reviewer and product.

    Writes ``<out>/quarantine`` (``line_id, file_name, line, reason`` of
    malformed lines), ``<out>/without_key`` (reviews that lack their reviewer or
    product; ``line_id`` is null for stored ones) and ``<out>/reviews``, and
    returns the merged reviews read back. Merging the same lines into the
    result again changes no review.
    """
    out_dir = out_dir or new_run_dir(spark, "merge-reviews")
    keep = ("line_id", "file_name", "line")
    parsed = checkpointed(parse_review_lines(table(spark, data_dir, "review_lines", *keep), keep=keep))
    malformed(parsed, keep=keep).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    stored, arrived = _reviews(spark, data_dir), well_formed(parsed)
    stored.unionByName(arrived, allowMissingColumns=True) \
        .where(F.col("asin").isNull() | F.col("reviewerID").isNull()) \
        .write.mode("errorifexists").parquet(f"{out_dir}/without_key")
    merge_reviews(stored, arrived).write.mode("errorifexists").parquet(f"{out_dir}/reviews")
    return spark.read.parquet(f"{out_dir}/reviews")


def scaled_review_vectors(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Usable reviews as scaled 7-wide vectors (``features``) in clustering order."""
    scaled = prepare_reviews(_reviews(spark, data_dir), keep=keep)
    return feature_vectors(scaled, keep=keep)




# --- reference SQL (DuckDB, over views named like the tables) ---------------

def _utf16(c: str) -> str:
    # UTF-16 units: code points plus one more for each one outside the BMP.
    return (f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))"
            ")::DOUBLE")


def _flags(t: str) -> str:
    day = f"isodow(make_timestamp({t} * 1000000))"
    sod = f"((({t} % 86400) + 86400) % 86400)"
    return (f"({day} <= 5)::DOUBLE AS weekDay, ({day} > 5)::DOUBLE AS weekend, "
            f"({sod} < 43199)::DOUBLE AS AM, ({sod} >= 43199)::DOUBLE AS PM")


_RATIO = ("CASE WHEN helpful IS NULL OR len(helpful) < 2 OR helpful[1] IS NULL "
          "OR helpful[2] IS NULL THEN NULL WHEN helpful[2] = 0 THEN 0.0::DOUBLE "
          "ELSE helpful[1]::DOUBLE / helpful[2]::DOUBLE END")
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in REVIEW_COLUMNS)
_USABLE = f"{_ALL_PRESENT} AND isfinite(overall) AND len(helpful) >= 2 AND helpful[1] IS NOT NULL AND helpful[2] IS NOT NULL"

COMPLETE_REVIEWS_SQL = f"SELECT {', '.join(REVIEW_COLUMNS)} FROM reviews WHERE {_ALL_PRESENT}"

REVIEW_FEATURES_SQL = (f"SELECT asin, reviewerID, unixReviewTime, overall AS score, "
                       f"{_utf16('reviewText')} AS reviewLength, {_flags('unixReviewTime')}, "
                       f"{_RATIO} AS pctHelpful FROM reviews WHERE {_USABLE}")

TEXT_LENGTH_SQL = (f"SELECT asin, {_utf16('reviewText')} AS review_length, "
                   f"{_utf16('summary')} AS summary_length FROM reviews")

REVIEW_TIME_FLAGS_SQL = f"SELECT asin, unixReviewTime, {_flags('unixReviewTime')} FROM reviews"

HELPFUL_RATIO_SQL = f"SELECT asin, helpful, {_RATIO} AS pctHelpful FROM reviews"

FEATURE_BOUNDS_SQL = ("SELECT count(*)::BIGINT AS kept_rows, min(score) AS min_score, "
                      "max(score) AS max_score, min(reviewLength) AS min_review_length, "
                      "max(reviewLength) AS max_review_length, min(pctHelpful) AS min_pct_helpful, "
                      f"max(pctHelpful) AS max_pct_helpful FROM ({REVIEW_FEATURES_SQL})")

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_rows, "
    f"count(*)::BIGINT AS rows FROM reviews" for c in REVIEW_COLUMNS)


def _scale(x: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {hi} = {lo} THEN 0.0::DOUBLE ELSE ({x} - {lo}) / ({hi} - {lo}) END"


_SCALED_FROM = (f"FROM ({REVIEW_FEATURES_SQL}) f CROSS JOIN ({FEATURE_BOUNDS_SQL}) b")
_SCALED_COLS = {
    "normScore": _scale("score", "min_score", "max_score"),
    "normReviewLength": _scale("reviewLength", "min_review_length", "max_review_length"),
    "weekDay": "weekDay", "weekend": "weekend", "AM": "AM", "PM": "PM",
    "normPctHelpful": _scale("pctHelpful", "min_pct_helpful", "max_pct_helpful"),
}

SCALED_FEATURES_SQL = ("SELECT " + ", ".join(f"{e} AS {n}" for n, e in _SCALED_COLS.items())
                       + " " + _SCALED_FROM)

REVIEW_VECTORS_SQL = ("SELECT [" + ", ".join(_SCALED_COLS[n] for n in
                                             ("AM", "PM", "normPctHelpful", "normReviewLength",
                                              "normScore", "weekDay", "weekend"))
                      + "] AS features " + _SCALED_FROM)

RATING_PROFILE_SQL = ("SELECT score AS rating, count(*)::BIGINT AS reviews, "
                      "avg(reviewLength) AS avg_review_length, avg(pctHelpful) AS avg_pct_helpful, "
                      "avg(weekend) AS weekend_share, avg(AM) AS am_share "
                      f"FROM ({REVIEW_FEATURES_SQL}) GROUP BY score")
