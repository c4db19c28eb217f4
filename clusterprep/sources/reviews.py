"""Raw review JSON lines: strict parsing, quarantine, and feature JSON output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.functions.json_lines import parse_review
from clusterprep.functions.reviews import REVIEW_COLUMNS

SCALED_FEATURE_SCHEMA = ("normScore double, normReviewLength double, weekDay double, "
                         "weekend double, AM double, PM double, normPctHelpful double")


def parse_review_lines(lines: DataFrame, line: str = "line", keep=("line_id",)) -> DataFrame:
    """Every line with ``keep``, ``reason`` (null when well formed) and the nine fields.

    The schema is fixed, never inferred: strings, ``overall`` a number,
    ``unixReviewTime`` an integer, ``helpful`` an array of integers or nulls.
    ``reason`` is ``not_object`` or ``bad_type`` for a malformed line.
    """
    parsed = lines.select(*keep, parse_review(F.col(line)).alias("_r"))
    return parsed.select(*keep, "_r.reason", *[F.col(f"_r.{c}").alias(c) for c in REVIEW_COLUMNS])


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw review JSON-lines files under ``path`` parsed with the fixed schema.

    Returns ``file_name`` (full path), ``line`` and the :func:`parse_review_lines`
    columns. Lines end only at ``\\n``.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))
    return parse_review_lines(lines, keep=("file_name", "line"))


def well_formed(parsed: DataFrame, keep=("line_id",)) -> DataFrame:
    """Typed review rows of the well-formed lines."""
    return parsed.where(F.col("reason").isNull()).select(*keep, *REVIEW_COLUMNS)


def malformed(parsed: DataFrame, keep=("line_id",)) -> DataFrame:
    """``keep`` and ``reason`` of the malformed lines."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def write_feature_json(features: DataFrame, path: str) -> None:
    """Write scaled features as JSON lines, keys in column order; refuses an existing path."""
    features.write.mode("errorifexists").json(path)


def read_feature_json(spark: SparkSession, path: str) -> DataFrame:
    """Read what :func:`write_feature_json` wrote, with its fixed schema."""
    return spark.read.schema(SCALED_FEATURE_SCHEMA).json(path)
