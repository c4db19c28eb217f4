"""Stages of the corpus pipeline on small made-up tables with repeated ids, null ids and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clusterprep.llm.line_dedup import without_repeated_lines

HELPERS = ["_id", "_key", "_block", "_bits", "_score", "_document", "_repeated", "_may_match", "_lost", "block", "may_match", "n"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


def documents(spark, rows):
    """Rows of (id, text) with further columns, some named like helper columns of the operators."""
    df = spark.createDataFrame([(i, t, "en", "web", len(t) if t is not None else None) for i, t in rows], SCHEMA)
    return df.select("*", *[F.concat(F.lit(f"{name} of "), F.coalesce("text", F.lit(""))).alias(name) for name in HELPERS])


def checked(result, docs):
    """The rows as (id, text); every other column still belongs to its row."""
    assert result.columns == docs.columns
    rows = result.collect()
    originals = {tuple(r[name] for name in HELPERS) for r in docs.collect()}
    assert all(tuple(r[name] for name in HELPERS) in originals for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_leaking_texts_go_and_their_ids_may_stay(spark, tmp_path):
    item, clean, other = words(1, 30), words(2, 60), words(3, 60)
    spark.createDataFrame([(1, item), (2, "the"), (3, "boiling point")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"{words(4, 20)} {item} {words(5, 20)}"
    rows = [(None, leak), (7, leak), (7, clean), (8, f"the boiling point {other}"), (None, clean), (9, None), (9, "")]
    docs = documents(spark, rows)
    got = checked(corpus_pipeline.clean_documents(spark, docs, str(tmp_path)), docs)
    assert got == sorted([r for r in rows if r[1] != leak], key=repr)


def test_new_lines(spark):
    line, own = words(10, 12), words(11, 12)
    rows = [(1, f"{line}\n{own}"), (2, f"{line}\n{words(12, 9)}"), (3, line), (4, None), (5, " \n")]
    docs = documents(spark, rows)
    got = corpus_pipeline.new_lines(spark, docs, "")
    assert checked(got, docs) == sorted([rows[0], (2, words(12, 9)), rows[3], rows[4]], key=repr)
    assert {r.doc_id: r.n_chars for r in got.collect()}[2] == len(words(12, 9))
    assert without_repeated_lines(docs).columns == docs.columns + ["n_dropped"]


def test_distinct_documents(spark):
    a, b = words(20, 60), words(21, 60)
    rows = [(1, a), (1, a), (2, a + " more"), (2, b), (None, b), (3, None)]
    docs = documents(spark, rows)
    assert checked(corpus_pipeline.distinct_documents(spark, docs, ""), docs) == sorted([(1, a), (2, b), (3, None)], key=repr)


def test_good_documents(spark, tmp_path):
    good = [(i, words(30 + i, 40)) for i in range(300)]
    bad = [(1000 + i, "BUY NOW!!! " * 8 + words(400 + i, 9)) for i in range(300)]
    docs = documents(spark, good + bad)
    spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in good + bad], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert checked(corpus_pipeline.good_documents(spark, docs, str(tmp_path)), docs) == sorted(good, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_all_stages(spark, data_root, folder):
    import os
    mixed = corpus_pipeline.run(spark, os.path.join(data_root, folder))
    assert {"doc_id", "text", "copy"} <= set(mixed.columns) and mixed.count() > 50
