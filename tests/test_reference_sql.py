"""Each query with reference SQL returns exactly what DuckDB returns on sf0.01."""

import duckdb
import pytest

from clusterprep.plans import clustering, reviews, streams, text, vectors
from tests.conftest import norm, rows_of

TABLES = ("reviews", "review_lines", "feature_lines", "points", "seed_centers", "corpus_lines",
          "manuscripts")

CASES = {
    "tokenize": (text.tokenize_corpus, text.TOKENS_SQL),
    "tokenize_split": (text.tokenize_corpus_split, text.SPLIT_TOKENS_SQL),
    "corpus_word_count": (text.corpus_word_count, text.WORD_COUNT_SQL),
    "word_counts_round_trip": (text.word_counts_round_trip, text.WORD_COUNT_SQL),
    "word_pairs": (text.word_pairs_job, text.WORD_PAIRS_SQL),
    "top_words": (text.corpus_top_words, text.TOP_WORDS_SQL),
    "review_text_word_count": (text.review_text_word_count, text.REVIEW_TEXT_WORD_COUNT_SQL),
    "manuscript_word_count": (text.manuscript_word_count, text.MANUSCRIPT_WORD_COUNT_SQL),
    "manuscript_chunks": (text.manuscript_chunks, text.MANUSCRIPT_CHUNKS_SQL),
    "chunk_text_no_tail": (text.chunk_text_no_tail, text.CHUNKS_NO_TAIL_SQL),
    "drop_incomplete": (reviews.complete_reviews, reviews.COMPLETE_REVIEWS_SQL),
    "review_features": (reviews.unscaled_review_features, reviews.REVIEW_FEATURES_SQL),
    "text_length": (reviews.text_lengths, reviews.TEXT_LENGTH_SQL),
    "review_time_flags": (reviews.review_time_flags, reviews.REVIEW_TIME_FLAGS_SQL),
    "helpful_ratio": (reviews.helpful_ratio, reviews.HELPFUL_RATIO_SQL),
    "review_feature_bounds": (reviews.review_feature_bounds, reviews.FEATURE_BOUNDS_SQL),
    "review_null_profile": (reviews.review_null_profile, reviews.NULL_PROFILE_SQL),
    "clean_review_data_job": (reviews.clean_review_data_job, reviews.SCALED_FEATURES_SQL),
    "clean_review_to_vectors_job": (reviews.clean_review_to_vectors_job, reviews.REVIEW_VECTORS_SQL),
    "invalid_points": (vectors.invalid_points, vectors.INVALID_POINTS_SQL),
    "vectors_round_trip": (vectors.vectors_round_trip, vectors.VECTORS_SQL),
    "vector_distance": (vectors.vector_distance, vectors.VECTOR_DISTANCE_SQL),
    "vector_arithmetic": (vectors.vector_arithmetic, vectors.VECTOR_ARITHMETIC_SQL),
    "nearest_centroid": (clustering.nearest_centroid, clustering.NEAREST_CENTROID_SQL),
    "init_sample": (clustering.init_sample, clustering.INIT_SAMPLE_SQL),
    "cluster_counts_stream": (streams.cluster_counts_stream, clustering.CLUSTER_COUNTS_SQL),
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    fn, sql = CASES[name]
    df = fn(spark, sf001)
    cur = duck.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    from collections import Counter
    want = Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
    assert rows_of(df) == want
