"""Arriving reviews merged into stored ones."""

import random

from clusterprep.functions.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA
from clusterprep.operators.reviews import merge_reviews
from clusterprep.plans.reviews import merge_new_reviews_job, read_review_json
from tests.conftest import rows_of


def _rank(v):
    """Null lowest, NaN greatest, text by code point, arrays element by element."""
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1, v != v, 0.0 if v != v else v)
    return (1, [_rank(x) for x in v]) if isinstance(v, list) else (1, v)


def _merged(stored, arrived):
    order = ("unixReviewTime", "new", "line_id", "overall", "reviewText", "summary", "reviewerName", "reviewTime", "helpful")
    groups = {}
    for r in [{**r, "new": 0, "line_id": None} for r in stored] + [{**r, "new": 1} for r in arrived]:
        if r["reviewerID"] is not None and r["asin"] is not None:
            groups.setdefault((r["reviewerID"], r["asin"]), []).append(r)
    kept = [(max(g, key=lambda r: [_rank(r[c]) for c in order]), len(g)) for g in groups.values()]
    return sorted(repr([r[c] for c in REVIEW_COLUMNS] + ["new" if r["new"] else "stored", n]) for r, n in kept)


def _lines(df):
    return sorted(repr(list(r)) for r in df.collect())


def test_the_latest_row_of_each_group_stays(spark):
    rng = random.Random(5)

    def row():
        pick = rng.choice
        return (pick(["A", "a", "", None]), pick([None, [], [1], [None, 2], [1, 2]]), pick([1.0, 5.0, None, float("nan")]),
                pick(["é", "z", "\U0001f600", "￮", None]), pick(["d", None]), pick(["R", "R ", None]), pick(["n", None]),
                pick(["s", "t"]), pick([None, 1, 2]))
    stored = spark.createDataFrame([row() for _ in range(300)], REVIEW_SCHEMA)
    arrived = spark.createDataFrame([(i, *row()) for i in range(40)], "line_id long, " + REVIEW_SCHEMA)
    want = _merged([r.asDict() for r in stored.collect()], [r.asDict() for r in arrived.collect()])
    assert _lines(merge_reviews(stored, arrived)) == want
    assert _lines(merge_reviews(stored.repartition(7), arrived.repartition(3))) == want
    assert _lines(merge_reviews(stored.limit(0), arrived.limit(0))) == []


def test_merging_again_changes_no_review(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    once = merge_new_reviews_job(spark, sf0001, out)
    again = merge_reviews(once.select(*REVIEW_COLUMNS), read_review_json(spark, sf0001))
    assert rows_of(again.select(*REVIEW_COLUMNS)) == rows_of(once.select(*REVIEW_COLUMNS))
    assert {r["source"] for r in once.select("source").distinct().collect()} == {"new", "stored"}
    assert spark.read.parquet(f"{out}/quarantine").where("file_name is not null").count()
    aside = spark.read.parquet(f"{out}/without_key")
    rows = spark.read.parquet(f"{sf0001}/reviews.parquet").count() + read_review_json(spark, sf0001).count()
    assert aside.count() + once.agg({"versions": "sum"}).first()[0] == rows
