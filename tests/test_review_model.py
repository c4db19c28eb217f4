"""Learned review clusters applied to new lines, and the words of each cluster."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clusterprep.functions.reviews import REVIEW_SCHEMA
from clusterprep.operators.kmeans import load_centres
from clusterprep.operators.reviews import VECTOR_ORDER, review_features
from clusterprep.plans import clustering, review_model
from clusterprep.plans.reviews import review_feature_bounds

ORDER = {"normScore": ("score", "min_score", "max_score"), "normPctHelpful": ("pctHelpful", "min_pct_helpful", "max_pct_helpful"),
         "normReviewLength": ("reviewLength", "min_review_length", "max_review_length")}


@pytest.fixture(scope="module")
def labelled(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("labels") / "run")
    return out, review_model.label_new_reviews_job(spark, sf0001, out).collect()


def test_labels_follow_from_the_stored_model(spark, sf0001, labelled):
    out, rows = labelled
    model = spark.read.parquet(f"{out}/model").first()
    assert model["bounds"] == review_feature_bounds(spark, sf0001).first()
    fitted = {r["cluster"]: r["center"] for r in clustering.review_clusters(spark, sf0001).collect()}
    centres = {c["cluster"]: c["center"] for c in model["centres"]}
    assert centres.keys() == fitted.keys() and all(math.dist(centres[c], fitted[c]) < 1e-9 for c in fitted)

    from clusterprep.plans.reviews import read_review_json
    raw = {r["line_id"]: r for r in review_features(read_review_json(spark, sf0001), keep=("line_id",)).collect()}
    assert raw.keys() == {r["line_id"] for r in rows} and len(raw) == len(rows)
    b = model["bounds"]
    for r in rows:
        f = raw[r["line_id"]]
        point = [(f[ORDER[c][0]] - b[ORDER[c][1]]) / (b[ORDER[c][2]] - b[ORDER[c][1]]) if c in ORDER else f[c] for c in VECTOR_ORDER]
        away = {c: math.dist(point, v) for c, v in centres.items()}
        assert math.isclose(r["distance"], min(away.values()), abs_tol=1e-12)
        assert math.isclose(away[r["cluster"]], r["distance"], abs_tol=1e-12)


def test_a_label_does_not_depend_on_the_other_lines(spark, sf0001, labelled):
    from clusterprep.plans.reviews import read_review_json
    out, rows = labelled
    some = read_review_json(spark, sf0001).where(F.col("line_id") % 3 == 0)
    # A made-up review far outside the learned bounds.
    far = spark.createDataFrame([(-1, "X", [9, 1], 100.0, "x" * 100_000, "d", "u", "n", "s", 0)], "line_id long, " + REVIEW_SCHEMA)
    again = review_model.label_reviews(some.unionByName(far), f"{out}/model", keep=("line_id", "asin")).collect()
    assert {tuple(r) for r in again if r["line_id"] >= 0} == {tuple(r) for r in rows if r["line_id"] % 3 == 0}
    assert [r["distance"] > 10 for r in again if r["line_id"] < 0] == [True]


def test_malformed_lines_are_set_aside(spark, sf0001, labelled):
    out, rows = labelled
    aside = spark.read.parquet(f"{out}/quarantine").collect()
    assert aside and all(r["file_name"] and r["reason"] for r in aside)
    assert not {r["line_id"] for r in aside} & {r["line_id"] for r in rows}


def test_nothing_to_learn_from(spark, tmp_path):
    spark.createDataFrame([], REVIEW_SCHEMA).write.parquet(str(tmp_path / "reviews.parquet"))
    with pytest.raises(ValueError, match="no usable review"):
        review_model.learn_review_model(spark, str(tmp_path), str(tmp_path / "model"))


def test_ratings_that_are_not_finite_change_nothing(spark, sf0001, tmp_path):
    # Made-up ratings; the JSON number 1e999 reads as infinity.
    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet")
    odd = reviews.where("overall is not null").limit(3).withColumn("overall", F.lit(float("nan")))
    odd = odd.unionByName(odd.withColumn("overall", F.lit(float("-inf"))))
    reviews.unionByName(odd).write.parquet(str(tmp_path / "reviews.parquet"))
    spark.read.parquet(f"{sf0001}/seed_centers.parquet").write.parquet(str(tmp_path / "seed_centers.parquet"))
    got, want = (sorted((r["cluster"], r["size"]) for r in clustering.review_clusters(spark, d).collect()) for d in (str(tmp_path), sf0001))
    assert got == want

    from clusterprep.plans.reviews import clean_review_json_job
    lines = [json.dumps({"asin": f"A{i}", "helpful": [1, 2], "overall": 1 + i, "reviewText": "t" * i, "reviewTime": "d", "reviewerID": "r",
                         "reviewerName": "n", "summary": "s", "unixReviewTime": i}) for i in range(5)]
    lines.append(lines[0].replace('"overall": 1', '"overall": 1e999'))
    spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id long, file_name string, line string") \
        .write.parquet(str(tmp_path / "review_lines.parquet"))
    assert sorted(r["normScore"] for r in clean_review_json_job(spark, str(tmp_path)).collect()) == [0, .25, .5, .75, 1]


def test_word_profile_counts_every_word_of_each_cluster(spark, sf0001):
    centres = load_centres(clustering.review_clusters(spark, sf0001))
    from clusterprep.operators.kmeans import assign
    from clusterprep.plans.reviews import scaled_review_vectors
    texts = assign(scaled_review_vectors(spark, sf0001, keep=("reviewText",)), centres, keep=("reviewText",)).collect()
    counts = Counter((r["cluster"], w) for r in texts
                     for w in r["reviewText"].translate({ord(c): " " for c in "\t\n\r\f"}).split(" ") if w)
    size, word = Counter(), Counter()
    for (c, w), n in counts.items():
        size[c] += n
        word[w] += n
    rows = review_model.cluster_word_profile(spark, sf0001).collect()
    assert {(r["cluster"], r["word"]): r["count"] for r in rows} == counts and len(rows) == len(counts)
    for r in rows:
        assert math.isclose(r["lift"], r["count"] / size[r["cluster"]] / (word[r["word"]] / sum(word.values())))
