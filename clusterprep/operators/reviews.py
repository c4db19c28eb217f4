"""Review preparation: completeness filter, seven features, bounds, scaling.

The plan is fully declarative: the bounds are one global aggregate (partial
per task, one row after the merge) joined back to the rows with a broadcast
nested-loop join of that single row. The whole preparation therefore reads the
input twice (bounds, then rows), shuffles nothing but the partial bounds, and
never brings a row to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterprep.functions.reviews import (
    REVIEW_COLUMNS, is_am, is_pm, is_weekday, is_weekend, no_missing_field, pair_ratio,
    review_length, usable_review)

# Raw feature columns, in the order the preparation job writes them.
RAW_FEATURES = ("score", "reviewLength", "weekDay", "weekend", "AM", "PM", "pctHelpful")
# Scaled feature columns, in the order the preparation job writes them.
SCALED_FEATURES = ("normScore", "normReviewLength", "weekDay", "weekend", "AM", "PM",
                   "normPctHelpful")
# Feature order inside vectors: the written names sorted, as a JSON reader
# that infers the schema presents them to the clustering jobs.
VECTOR_ORDER = ("AM", "PM", "normPctHelpful", "normReviewLength", "normScore", "weekDay",
                "weekend")
# Columns that are min-max scaled, and their scaled names.
SCALED_PAIRS = (("score", "normScore"), ("reviewLength", "normReviewLength"),
                ("pctHelpful", "normPctHelpful"))


def drop_incomplete(df: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """Rows whose ``columns`` are all non-null, unchanged; repeats stay.

    Only top-level nulls count: NaN, empty strings, empty arrays and null
    array elements do not make a row incomplete. (``na.drop`` would also drop
    NaN, so it is not used.)
    """
    return df.where(no_missing_field(columns))


def review_features(df: DataFrame, keep=(), tz: str = "UTC") -> DataFrame:
    """The seven unscaled features of every usable review.

    A review is usable when its nine fields are non-null, its rating is finite
    and ``helpful`` has at least two elements, the first two non-null. Days and
    times of day are those in the time zone ``tz``. ``keep`` columns are passed
    through in front of the features.
    """
    t = F.col("unixReviewTime")
    return df.where(usable_review()).select(
        *keep,
        F.col("overall").cast("double").alias("score"),
        review_length("reviewText").alias("reviewLength"),
        is_weekday(t, tz).alias("weekDay"),
        is_weekend(t, tz).alias("weekend"),
        is_am(t, tz).alias("AM"),
        is_pm(t, tz).alias("PM"),
        pair_ratio("helpful").alias("pctHelpful"))


def feature_bounds(features: DataFrame) -> DataFrame:
    """One row: ``kept_rows`` and the minimum and maximum of the scaled columns."""
    return features.agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.min("reviewLength").alias("min_review_length"),
        F.max("reviewLength").alias("max_review_length"),
        F.min("pctHelpful").alias("min_pct_helpful"),
        F.max("pctHelpful").alias("max_pct_helpful"))


_BOUND_NAMES = {"score": ("min_score", "max_score"),
                "reviewLength": ("min_review_length", "max_review_length"),
                "pctHelpful": ("min_pct_helpful", "max_pct_helpful")}


def minmax(x, lo, hi):
    """``(x - lo) / (hi - lo)``, or 0.0 when ``hi = lo`` (a constant column)."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def scale_features(features: DataFrame, bounds: DataFrame | None = None, keep=()) -> DataFrame:
    """Min-max scale score, length and ratio; flags pass through unchanged.

    ``bounds`` is the one-row result of :func:`feature_bounds`; when omitted it
    is computed from ``features``. Output columns: ``keep`` then
    :data:`SCALED_FEATURES`.
    """
    if bounds is None:
        bounds = feature_bounds(features)
    joined = features.crossJoin(F.broadcast(bounds.drop("kept_rows")))
    cols = []
    for name in SCALED_FEATURES:
        raw = next((r for r, s in SCALED_PAIRS if s == name), None)
        if raw is None:
            cols.append(F.col(name))
        else:
            lo, hi = _BOUND_NAMES[raw]
            cols.append(minmax(F.col(raw), F.col(lo), F.col(hi)).alias(name))
    return joined.select(*keep, *cols)


def prepare_reviews(df: DataFrame, keep=(), tz: str = "UTC") -> DataFrame:
    """Raw reviews to the seven scaled features (the review-cleaning job)."""
    feats = review_features(df, keep=keep, tz=tz)
    return scale_features(feats, keep=keep)


def feature_vectors(scaled: DataFrame, keep=(), name: str = "features") -> DataFrame:
    """Scaled feature columns packed into ``array<double>`` in :data:`VECTOR_ORDER`."""
    return scaled.select(*keep, F.array(*[F.col(c).cast("double") for c in VECTOR_ORDER])
                         .alias(name))


def null_profile(df: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """One row per column: ``column_name, null_rows, rows``, from a single scan."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
        for i, c in enumerate(columns)]))
    return agg.select(stacked.alias("s"), "rows").select(
        "s.column_name", F.col("s.null_rows").cast("bigint").alias("null_rows"),
        F.col("rows").cast("bigint").alias("rows"))


def merge_reviews(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The latest review of each reviewer and product: the review columns, ``source``, ``versions``.

    ``arrived`` has a ``line_id`` beside the review columns. Of all rows with
    the same ``reviewerID`` and ``asin`` the one with the latest time stays. At
    equal times arrived rows win over stored ones, then the higher ``line_id``,
    then the greater rating, text and so on, so the result does not depend on
    the order of rows. ``source`` says where the kept row came from and
    ``versions`` how many rows there were. Rows without a reviewer or product
    are left out.

    The kept row is the largest struct of its group, so each task sends one row
    per group however many versions a group has.
    """
    order = ("unixReviewTime", "is_new", "line_id", "overall", "reviewText", "summary", "reviewerName",
             "reviewTime", "helpful")
    rows = stored.select(*REVIEW_COLUMNS, F.lit(False).alias("is_new"), F.lit(None).cast("bigint").alias("line_id")) \
        .unionByName(arrived.select(*REVIEW_COLUMNS, F.lit(True).alias("is_new"), "line_id"))
    latest = rows.dropna(subset=["reviewerID", "asin"]).groupBy("reviewerID", "asin").agg(
        F.max(F.struct(*order)).alias("kept"), F.count(F.lit(1)).alias("versions"))
    return latest.select("reviewerID", "asin", "kept.*", "versions").select(
        *REVIEW_COLUMNS, F.when(F.col("is_new"), "new").otherwise("stored").alias("source"), "versions")
