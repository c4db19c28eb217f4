from clusterprep.operators.words import word_count
from clusterprep.plans.text import approx_distinct_words, approx_top_words


def test_distinct_estimate_within_five_percent(spark, sf001):
    (row,) = approx_distinct_words(spark, sf001).collect()
    exact = word_count(spark.read.parquet(f"{sf001}/corpus_lines.parquet"), "value")
    n_words = exact.count()
    n_tokens = exact.agg({"count": "sum"}).first()[0]
    assert row["tokens"] == n_tokens
    assert abs(row["distinct_words"] - n_words) <= 0.05 * n_words


def test_frequent_words_bounds(spark, sf001):
    exact = {r["word"]: r["count"] for r in
             word_count(spark.read.parquet(f"{sf001}/corpus_lines.parquet"), "value").collect()}
    n = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in approx_top_words(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= n / 1000:
            assert w in got
        if c < n / 2000:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= n / 2000


def test_frequent_words_with_tiny_capacity(spark):
    # Many distinct words force the summaries to evict; the bounds must hold.
    from clusterprep.operators.sketches import frequent_words
    words = [("hot",)] * 300 + [("warm",)] * 60 + [(f"w{i}",) for i in range(640)]
    df = spark.createDataFrame(words, "word string").repartition(4)
    got = {r["word"]: r["est_count"] for r in frequent_words(df, support=0.05, error=0.02).collect()}
    n = len(words)
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 300) <= 0.02 * n and abs(got["warm"] - 60) <= 0.02 * n
    assert all(not w.startswith("w") or w == "warm" for w in got)
