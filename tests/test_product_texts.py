"""Products clustered by their words, against a plain k-means over whole vectors."""

import hashlib
import math
from collections import Counter

from pyspark.sql import functions as F

from clusterprep.functions.reviews import REVIEW_SCHEMA
from clusterprep.operators import sparse_kmeans
from clusterprep.plans.product_texts import product_text_clusters_job


def _vectors(rows):
    counts = {}
    for r in rows:
        words = counts.setdefault(r["asin"], Counter())
        words.update(w for w in (r["reviewText"] or "").translate({ord(c): " " for c in "\t\n\r\f"}).split(" ") if w)
    products = Counter(w for words in counts.values() for w in words)
    out = {}
    for asin, words in counts.items():
        v = {w: n * math.log(len(counts) / products[w]) for w, n in words.items()}
        length = math.sqrt(sum(x * x for x in v.values()))
        if length:
            out[asin] = {w: x / length for w, x in v.items()}
    return out


def _distance(a, b):
    return math.sqrt(sum((a.get(w, 0) - b.get(w, 0)) ** 2 for w in a.keys() | b.keys()))


def _nearest(v, centres):
    away = [_distance(v, c) for c in centres]
    cluster = next(i for i, d in enumerate(away) if d <= min(away) + 1e-9)
    return cluster, away[cluster]


def _kmeans(vectors, k=3):
    first = sorted(vectors, key=lambda a: hashlib.md5(f"42:{a}".encode()).hexdigest())[:k]
    centres = [vectors[a] for a in first]
    while True:
        members = [[] for _ in centres]
        for v in vectors.values():
            members[_nearest(v, centres)[0]].append(v)
        new = [{w: sum(v.get(w, 0) for v in vs) / len(vs) for w in set().union(*vs)} if vs else c
               for vs, c in zip(members, centres)]
        moved = max(_distance(a, b) for a, b in zip(new, centres))
        centres = new
        if moved <= 1e-3:
            return {a: _nearest(v, centres) for a, v in vectors.items()}


def test_clusters_equal_whole_vectors(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/reviews.parquet").select("asin", "reviewText").collect()
    want = _kmeans(_vectors(rows))
    got = {r["asin"]: r for r in product_text_clusters_job(spark, sf0001, str(tmp_path / "out")).collect()}
    assert got.keys() == want.keys()
    for asin, (cluster, distance) in want.items():
        assert got[asin]["cluster"] == cluster and math.isclose(got[asin]["distance"], distance, abs_tol=1e-6)
    centres = spark.read.parquet(str(tmp_path / "out" / "centres"))
    assert {r["cluster"] for r in centres.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_clusters_do_not_depend_on_how_many_words_count_as_frequent(spark, tmp_path, monkeypatch):
    texts = ["red sun", "red sky", "red sun sky", "blue sea", "blue sea fish", "fish sea", "old tree", "tree bark old", "bark"]
    rows = [(f"P{i}", text) for i, text in enumerate(texts)]
    vectors = _vectors([{"asin": a, "reviewText": t} for a, t in rows])
    want = {a: (c, round(d, 6)) for a, (c, d) in _kmeans(vectors).items()}
    assert _texts(spark, tmp_path / "all", rows) == want
    monkeypatch.setattr(sparse_kmeans, "FREQUENT_WORDS", 3)
    assert _texts(spark, tmp_path / "three", rows) == want


def _texts(spark, path, rows):
    df = spark.createDataFrame(rows, "asin string, reviewText string")
    for field in spark.createDataFrame([], REVIEW_SCHEMA).schema:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    df.write.parquet(f"{path}/reviews.parquet")
    return {r["asin"]: (r["cluster"], round(r["distance"], 6)) for r in product_text_clusters_job(spark, str(path)).collect()}


def test_repeated_reviews_change_nothing_and_plain_products_are_left_out(spark, tmp_path):
    rows = [("A", "red the"), ("A", "bright"), ("B", "blue the"), ("C", "the"), ("D", None), ("D", "the")]
    once = _texts(spark, tmp_path / "once", rows)
    assert set(once) == {"A", "B"} and {d for _, d in once.values()} == {0.0}  # every product has 'the'
    assert _texts(spark, tmp_path / "again", rows + rows[:2]) == once
    assert _texts(spark, tmp_path / "none", []) == {}
