from pyspark.sql import functions as F
from clusterprep.sources.reviews import parse_review_lines


def test_parse_review_lines_in_spark(spark):
    # Made-up raw lines: one good, one with a quoted number, one truncated.
    lines = spark.createDataFrame(
        [(1, '{"asin":"X1","overall":4.0,"helpful":[1,2]}'), (2, '{"asin":"X2","overall":"4"}'),
         (3, '{"asin":')], "line_id bigint, line string")
    got = {r["line_id"]: (r["reason"], r["asin"], r["helpful"]) for r in
           parse_review_lines(lines).collect()}
    assert got == {1: (None, "X1", [1, 2]), 2: ("bad_type", None, None), 3: ("not_object", None, None)}


def test_feature_lines_table_every_line_once(spark, sf001):
    from clusterprep.plans.vectors import (
        feature_line_map, feature_line_vectors_table, malformed_feature_lines)
    total = spark.read.parquet(f"{sf001}/feature_lines.parquet").count()
    used = feature_line_vectors_table(spark, sf001).count()
    rejected = malformed_feature_lines(spark, sf001)
    assert used + rejected.count() == total
    skipped = rejected.where(F.col("reason") == "not_object").count()
    assert feature_line_map(spark, sf001).count() == total - skipped


def test_review_lines_partition(spark, sf001):
    from clusterprep.plans.reviews import malformed_review_lines, read_review_json
    total = spark.read.parquet(f"{sf001}/review_lines.parquet").count()
    good = read_review_json(spark, sf001).select("line_id")
    bad = malformed_review_lines(spark, sf001).select("line_id")
    assert good.count() + bad.count() == total
    assert good.union(bad).distinct().count() == total


def test_read_review_files(spark, tmp_path):
    from clusterprep.sources.reviews import read_review_files
    (tmp_path / "r").mkdir()
    # Made-up review lines: one well formed, one with trailing text.
    (tmp_path / "r" / "part.json").write_text('{"asin":"X1","overall":5}\n{"asin":"X2"} tail\n')
    got = {(r["asin"], r["reason"]) for r in read_review_files(spark, str(tmp_path / "r")).collect()}
    assert got == {(None, "not_object"), ("X1", None)}
