"""Physical plan shape: pruning, pushdown, no Python in hot paths, no needless shuffles."""

from clusterprep.operators import kmeans as km
from clusterprep.plans import clustering, reviews, text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_partial_then_final_aggregate(spark, sf001):
    p = _plan(text.corpus_word_count(spark, sf001))
    assert p.count("HashAggregate") == 2 and p.count("Exchange") == 1
    assert "Python" not in p and "ArrowEval" not in p
    assert "ReadSchema: struct<value:string>" in p


def test_review_features_prune_and_push_down(spark, sf001):
    p = _plan(reviews.unscaled_review_features(spark, sf001))
    assert "PushedFilters: [IsNotNull(asin)" in p
    assert "Exchange" not in p and "Python" not in p


def test_scaling_broadcasts_one_row_of_bounds(spark, sf001):
    p = _plan(reviews.scaled_review_vectors(spark, sf001))
    assert "BroadcastNestedLoopJoin" in p
    assert "SortMergeJoin" not in p


def test_nearest_centroid_needs_no_shuffle(spark, sf001):
    p = _plan(clustering.nearest_centroid(spark, sf001))
    assert "Exchange hashpartitioning" not in p and "SortMergeJoin" not in p
    assert "ReadSchema: struct<id:bigint,features:array<double>>" in p


def test_sample_seeds_is_top_k(spark, sf001):
    from clusterprep.plans.vectors import points
    pts = points(spark, sf001)
    df = pts.select(km.md5_rank_key(42, "id").alias("_h"), "id", "features").orderBy("_h", "id").limit(3)
    assert "TakeOrderedAndProject" in _plan(df)
