"""Vector jobs: feature JSON lines to keyed vectors, checks, maths and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.functions.json_lines import json_object_map
from clusterprep.functions.vectors import (
    absolute, add, divide, element_sum, euclidean_distance, l1_distance, midpoint, root,
    squared_distance, subtract)
from clusterprep.operators.kmeans import invalid_points as invalid_point_rows
from clusterprep.operators.kmeans import load_centres, valid_points
from clusterprep.operators.vectors import feature_line_vectors
from clusterprep.plans.tables import table
from clusterprep.sources.text import read_lines_with_offsets
from clusterprep.sources.vectors import read_vectors, write_vectors
from clusterprep.storage import checkpointed, new_run_dir

WIDTH = 7


def feature_json_to_vectors_job(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Feature JSON lines to stored 7-wide vectors keyed by ``file_name, byte_offset``.

    Writes ``<out>/vectors`` (Parquet) and ``<out>/rejected`` (``line_id,
    file_name, byte_offset, reason`` of skipped and rejected lines) from one
    checkpointed parse, and returns the stored vectors read back.
    """
    lines = table(spark, data_dir, "feature_lines", "line_id", "file_name", "byte_offset", "line")
    return _stored_line_vectors(lines, out_dir or new_run_dir(spark, "feature-vectors"), ("line_id", "file_name", "byte_offset"))


def feature_files_to_vectors_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Feature JSON-lines files under ``root`` to stored 7-wide vectors.

    They are keyed by ``file_name``, the path below ``root``, and ``byte_offset``,
    where the line begins in the file. Writes and returns the same as
    :func:`feature_json_to_vectors_job`.
    """
    lines = read_lines_with_offsets(spark, root).withColumnRenamed("value", "line")
    return _stored_line_vectors(lines, out_dir or new_run_dir(spark, "feature-file-vectors"), ("file_name", "byte_offset"))


def _stored_line_vectors(lines: DataFrame, out_dir: str, keep: tuple[str, ...]) -> DataFrame:
    """Write the vectors of ``lines`` and, apart from them, ``keep`` and ``reason`` of the lines without one."""
    parsed = checkpointed(feature_line_vectors(lines, keep=keep))
    parsed.where(F.col("reason").isNotNull()).drop("features") \
        .write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    write_vectors(parsed.where(F.col("reason").isNull()).select("file_name", "byte_offset",
                                                                "features"),
                  f"{out_dir}/vectors")
    return read_vectors(lines.sparkSession, f"{out_dir}/vectors")


def feature_line_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, record`` (text-to-text map) for every feature line that is a JSON object."""
    lines = table(spark, data_dir, "feature_lines", "line_id", "line")
    return lines.select("line_id", json_object_map(F.col("line")).alias("record")) \
        .where(F.col("record").isNotNull())


def malformed_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, file_name, byte_offset, reason`` of lines that cannot be a 7-wide vector."""
    lines = table(spark, data_dir, "feature_lines", "line_id", "file_name", "byte_offset", "line")
    return feature_line_vectors(lines, keep=("line_id", "file_name", "byte_offset")) \
        .where(F.col("reason").isNotNull()).drop("features")


def feature_line_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, byte_offset, features`` of the usable feature lines (not stored)."""
    lines = table(spark, data_dir, "feature_lines", "file_name", "byte_offset", "line")
    return feature_line_vectors(lines).where(F.col("reason").isNull()).drop("reason")


def invalid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, width, reason`` of stored vectors that clustering must not use."""
    return invalid_point_rows(table(spark, data_dir, "points", "id", "features"), width=WIDTH)


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points: ``id, features`` with 7 finite coordinates."""
    return valid_points(table(spark, data_dir, "points", "id", "features"), width=WIDTH)


def vectors_round_trip(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Store every point's vector and load it back from storage."""
    out_dir = out_dir or new_run_dir(spark, "vectors")
    write_vectors(table(spark, data_dir, "points", "id", "features"), out_dir)
    return read_vectors(spark, out_dir).select("id", "features")


def seed_centres(spark: SparkSession, data_dir: str, seed_set: str,
                 iteration: int | None = None, width: int | None = WIDTH) -> tuple[int, dict]:
    """``(iteration, {cluster: centre})`` of a saved centre set.

    ``iteration=None`` takes the set's highest iteration.
    """
    sc = table(spark, data_dir, "seed_centers").where(F.col("seed_set") == seed_set)
    if iteration is None:
        top = sc.agg(F.max("iteration")).first()[0]
        if top is None:
            raise ValueError(f"no saved centres in set {seed_set!r}")
        iteration = int(top)
    return iteration, load_centres(sc.where(F.col("iteration") == iteration), width)


def vector_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise arithmetic of every valid point against centre 0 of ``k3_start``."""
    _, centres = seed_centres(spark, data_dir, "k3_start", 0)
    c = centres[0]
    p = F.col("features")
    return points(spark, data_dir).select(
        "id", add(p, c).alias("added"), subtract(p, c).alias("subtracted"),
        absolute(subtract(p, c)).alias("absolute"), divide(p, 2.0).alias("halved"),
        midpoint(p, c).alias("midpoint"), root(p).alias("root"),
        element_sum(p).alias("element_sum"))


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared Euclidean, Euclidean and L1 distance of every valid point to each
    ``k3_start`` centre: one row per point and centre, no join."""
    _, centres = seed_centres(spark, data_dir, "k3_start", 0)
    p = F.col("features")
    per_centre = F.array(*[
        F.struct(F.lit(k).alias("cluster"), squared_distance(p, v).alias("sq_euclidean"),
                 euclidean_distance(p, v).alias("euclidean"), l1_distance(p, v).alias("l1"))
        for k, v in sorted(centres.items())])
    return points(spark, data_dir).select("id", F.inline(per_centre))


# --- reference SQL (DuckDB, over views named like the tables) ---------------

_VALID = ("features IS NOT NULL AND len(features) = 7 AND "
          "list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))")

INVALID_POINTS_SQL = ("SELECT id, (CASE WHEN features IS NULL THEN NULL ELSE len(features) END)"
                      "::INTEGER AS width, CASE WHEN features IS NULL THEN 'null' "
                      "WHEN len(features) <> 7 THEN 'width' ELSE 'element' END AS reason "
                      f"FROM points WHERE NOT coalesce({_VALID}, false)")

VECTORS_SQL = "SELECT id, features FROM points"

_K3 = "(SELECT cluster, center FROM seed_centers WHERE seed_set = 'k3_start' AND iteration = 0)"


def _sum_terms(term: str, n: int = WIDTH) -> str:
    # Summed left to right, in the same order as the Spark expression.
    return " + ".join(term.format(i=i) for i in range(1, n + 1))


VECTOR_DISTANCE_SQL = (
    "SELECT p.id, c.cluster, "
    + _sum_terms("(p.features[{i}] - c.center[{i}]) * (p.features[{i}] - c.center[{i}])")
    + " AS sq_euclidean, sqrt("
    + _sum_terms("(p.features[{i}] - c.center[{i}]) * (p.features[{i}] - c.center[{i}])")
    + ") AS euclidean, " + _sum_terms("abs(p.features[{i}] - c.center[{i}])") + " AS l1 "
    f"FROM (SELECT id, features FROM points WHERE {_VALID}) p CROSS JOIN {_K3} c")


def _vec(expr: str) -> str:
    return "[" + ", ".join(expr.format(i=i) for i in range(1, WIDTH + 1)) + "]"


VECTOR_ARITHMETIC_SQL = (
    "SELECT p.id, " + _vec("p.features[{i}] + c.center[{i}]") + " AS added, "
    + _vec("p.features[{i}] - c.center[{i}]") + " AS subtracted, "
    + _vec("abs(p.features[{i}] - c.center[{i}])") + " AS absolute, "
    + _vec("p.features[{i}] / 2.0::DOUBLE") + " AS halved, "
    + _vec("(p.features[{i}] + c.center[{i}]) / 2.0::DOUBLE") + " AS midpoint, "
    + _vec("CASE WHEN p.features[{i}] < 0 THEN 'NaN'::DOUBLE ELSE sqrt(p.features[{i}]) END")
    + " AS root, 0.0::DOUBLE + " + _sum_terms("p.features[{i}]") + " AS element_sum "
    f"FROM (SELECT id, features FROM points WHERE {_VALID}) p CROSS JOIN "
    "(SELECT center FROM seed_centers WHERE seed_set = 'k3_start' AND iteration = 0 "
    "AND cluster = 0) c")
