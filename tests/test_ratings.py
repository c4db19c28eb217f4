"""Ratings suggested by words, and taste factors, against plain Python and NumPy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterprep.operators.ratings import learn_word_ratings, predict_ratings, rating_factors
from clusterprep.plans.ratings import predict_rating_job, rating_factors_job
from clusterprep.plans.reviews import read_review_json


def _words(text):
    return [w for w in text.translate({ord(c): " " for c in "\t\n\r\f"}).split(" ") if w]


def test_predicted_ratings_equal_a_plain_computation(spark, sf0001, tmp_path):
    got = {r["line_id"]: r for r in predict_rating_job(spark, sf0001, str(tmp_path / "out")).collect()}
    known = [r for r in spark.read.parquet(f"{sf0001}/reviews.parquet").select("overall", "reviewText").collect()
             if r["reviewText"] is not None and r["overall"] is not None]
    rows, counts = Counter(r["overall"] for r in known), defaultdict(Counter)
    for r in known:
        counts[r["overall"]].update(_words(r["reviewText"]))
    learned = set().union(*counts.values())
    texts = [r for r in read_review_json(spark, sf0001).collect() if r["reviewText"] is not None]
    assert got.keys() == {r["line_id"] for r in texts}
    for r in texts:
        scores = {c: math.log(rows[c] / len(known)) + sum(
            math.log((counts[c][w] + 1) / (counts[c].total() + len(learned))) for w in _words(r["reviewText"]) if w in learned)
            for c in rows}
        best = max(scores.values())
        row = got[r["line_id"]]
        assert math.isclose(row["score"], best, rel_tol=1e-9) and math.isclose(scores[row["predicted"]], best, rel_tol=1e-9)
        assert row["overall"] == r["overall"]
    aside = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert aside.count() and not {r["line_id"] for r in aside.collect()} & got.keys()


def test_unknown_words_ties_and_nothing_to_learn(spark, tmp_path):
    known = spark.createDataFrame([(1.0, "bad bad"), (5.0, "good good"), (float("nan"), "odd"), (3.0, None)],
                                  "overall double, reviewText string")
    learn_word_ratings(known, str(tmp_path / "model"))
    new = spark.createDataFrame([(1, None, "good odd"), (2, 2.0, "bad"), (3, 2.0, "odd"), (4, 2.0, ""), (5, 2.0, None)],
                                "line_id long, overall double, reviewText string")
    got = {r["line_id"]: r["predicted"] for r in predict_ratings(new, str(tmp_path / "model")).collect()}
    assert got == {1: 5.0, 2: 1.0, 3: 1.0, 4: 1.0}
    with pytest.raises(ValueError, match="distinct ratings"):
        learn_word_ratings(known.where("reviewText is null"), str(tmp_path / "none"))


def test_factors_are_best_for_every_reviewer(spark, sf0001, tmp_path):
    rows = rating_factors_job(spark, sf0001, str(tmp_path / "out")).collect()
    found = {(r["kind"], r["code"]): np.array(r["factors"]) for r in rows}
    ratings = spark.read.parquet(f"{sf0001}/reviews.parquet").where("reviewerID is not null and overall is not null").collect()
    assert len(found) == len(rows)
    for kind, c in (("reviewer", "reviewerID"), ("product", "asin")):
        assert {r["code"]: r["ratings"] for r in rows if r["kind"] == kind} == Counter(r[c] for r in ratings)
    by_reviewer = defaultdict(list)
    for r in ratings:
        by_reviewer[r["reviewerID"]].append((found["product", r["asin"]], r["overall"]))
    errors = []
    for reviewer, given in by_reviewer.items():
        q, y, n = np.array([p for p, _ in given]), np.array([o for _, o in given]), len(given)

        def cost(u):
            return ((y - q @ u) ** 2).sum() + 0.1 * n * (u @ u)
        u = found["reviewer", reviewer]
        assert u.shape == (10,) and np.isfinite(u).all()
        assert cost(u) <= 1.001 * cost(np.linalg.solve(q.T @ q + 0.1 * n * np.eye(10), q.T @ y))
        errors.extend((y - q @ u) ** 2)
    assert np.mean(errors) < np.var([r["overall"] for r in ratings])


def test_factors_leave_out_what_is_no_rating(spark):
    rows = [("r1", "p1", 4.0), ("r1", "p1", 4.0), ("r2", "p1", 2.0), (None, "p2", 1.0), ("r3", "p3", None), ("r4", "p1", float("inf"))]
    reviews = spark.createDataFrame(rows, "reviewerID string, asin string, overall double").withColumn("code", F.lit("x"))
    got = {(r["kind"], r["code"]): r["ratings"] for r in rating_factors(reviews).collect()}
    assert got == {("reviewer", "r1"): 2, ("reviewer", "r2"): 1, ("product", "p1"): 3}
