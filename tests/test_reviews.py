from collections import defaultdict
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest

from clusterprep.functions.reviews import REVIEW_SCHEMA, is_am, is_pm, is_weekday, is_weekend
from clusterprep.operators.reviews import (
    SCALED_FEATURES, drop_incomplete, feature_bounds, feature_vectors, null_profile,
    prepare_reviews, review_features)
from clusterprep.plans import reviews as plans
from tests.conftest import rows_of

# Made-up reviews covering the feature rules: bounds, a zero divisor, the last
# morning second, an emoji, a ratio above 1, a weekend, and an incomplete row.
MINI = [
    ("r1", [3, 4], 5.0, "abcdefghij", 1704067200),      # Mon 00:00:00
    ("r2", [0, 0], 1.0, "ab", 1704110398),              # Mon 11:59:58
    ("r3", [3, 2], 3.0, "abcd\U0001F600", 1704110399),  # Mon 11:59:59
    ("r4", [3, 8], 4.0, "abcd", 1704542400),            # Sat 12:00:00
    ("r5", [0, 5], 2.0, "abcdefgh", 1704585600),        # Sun 00:00:00
]


def _reviews(spark, extra=()):
    rows = [(a, h, o, t, "d", "u", "name", "s", ts) for a, h, o, t, ts in MINI]
    rows.append(("r6", [9, 1], 5.0, "abcdefghijklmnopqrst", "d", "u", None, "s", 1704067200))
    rows.extend(extra)
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_drop_incomplete_keeps_nan_and_empty(spark):
    extra = [("n1", [], float("nan"), "", "d", "u", "", "s", 1),
             ("n2", [None, 1], 1.0, "x", "d", "u", "n", "s", 1)]
    kept = {r["asin"] for r in drop_incomplete(_reviews(spark, extra)).collect()}
    assert kept == {"r1", "r2", "r3", "r4", "r5", "n1", "n2"}


def test_scaled_features_by_hand(spark):
    got = {r["asin"]: tuple(r)[1:] for r in prepare_reviews(_reviews(spark), keep=("asin",)).collect()}
    assert got == {
        "r1": (1.0, 1.0, 1.0, 0.0, 1.0, 0.0, 0.5),
        "r2": (0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0),
        "r3": (0.5, 0.5, 1.0, 0.0, 0.0, 1.0, 1.0),
        "r4": (0.75, 0.25, 0.0, 1.0, 0.0, 1.0, 0.25),
        "r5": (0.25, 0.75, 0.0, 1.0, 1.0, 0.0, 0.0),
    }


def test_constant_column_scales_to_zero(spark):
    one = _reviews(spark).where("asin = 'r1'")
    (row,) = prepare_reviews(one).collect()
    assert (row["normScore"], row["normReviewLength"], row["normPctHelpful"]) == (0.0, 0.0, 0.0)


def test_features_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = {r["asin"]: (r["weekDay"], r["AM"]) for r in
               review_features(_reviews(spark), keep=("asin",)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {"r1": (1.0, 1.0), "r2": (1.0, 1.0), "r3": (1.0, 0.0), "r4": (0.0, 0.0),
                   "r5": (0.0, 1.0)}


def test_feature_laws_on_tables(spark, sf001):
    from clusterprep.plans.reviews import scaled_review_vectors, unscaled_review_features
    feats = unscaled_review_features(spark, sf001)
    bad = feats.where("AM + PM != 1 OR weekDay + weekend != 1").count()
    assert bad == 0
    vecs = scaled_review_vectors(spark, sf001).collect()
    assert all(len(v[0]) == 7 and all(0.0 <= x <= 1.0 for x in v[0]) for v in vecs)


def test_bounds_and_vector_order(spark):
    b = feature_bounds(review_features(_reviews(spark))).first()
    assert tuple(b) == (5, 1.0, 5.0, 2.0, 10.0, 0.0, 1.5)
    scaled = prepare_reviews(_reviews(spark), keep=("asin",))
    assert tuple(scaled.columns[1:]) == SCALED_FEATURES
    v = {r["asin"]: r["features"] for r in feature_vectors(scaled, keep=("asin",)).collect()}
    # AM, PM, normPctHelpful, normReviewLength, normScore, weekDay, weekend
    assert v["r4"] == [0.0, 1.0, 0.25, 0.25, 0.75, 0.0, 1.0]


def test_null_profile(spark):
    got = {r["column_name"]: (r["null_rows"], r["rows"]) for r in null_profile(_reviews(spark)).collect()}
    assert got["reviewerName"] == (1, 6)
    assert sum(n for n, _ in got.values()) == 1


@pytest.mark.parametrize("pair,want", [([3, 4], 0.75), ([0, 0], 0.0), ([5, 2], 2.5), ([1], None),
                                       ([None, 2], None), ([1, None], None), (None, None),
                                       ([None, 0], None), ([2, 4, 9], 0.5)])
def test_helpful_ratio_guards(spark, pair, want):
    from clusterprep.functions.reviews import pair_ratio
    df = spark.createDataFrame([(pair,)], "helpful array<bigint>")
    assert df.select(pair_ratio("helpful")).first()[0] == want


def test_rating_profile_matches_sql_within_rounding(spark, sf001):
    import math

    import duckdb

    from clusterprep.plans.reviews import RATING_PROFILE_SQL, rating_profile
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reviews AS SELECT * FROM '{sf001}/reviews.parquet'")
    want = {r[0]: r for r in con.execute(RATING_PROFILE_SQL).fetchall()}
    got = {r["rating"]: tuple(r) for r in rating_profile(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][1] == want[k][1]
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[k][2:], want[k][2:]))


def test_malformed_lines_keep_their_text(spark, sf0001, tmp_path):
    from clusterprep.plans.reviews import malformed_review_lines

    out = str(tmp_path / "quarantine")
    reasons = {r.line_id: r.reason for r in malformed_review_lines(spark, sf0001, out).collect()}
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{sf0001}/review_lines.parquet").collect()}
    kept = spark.read.parquet(out).collect()
    assert reasons and {r.line_id: (r.line, r.reason) for r in kept} == {i: (lines[i], r) for i, r in reasons.items()}


@pytest.mark.parametrize("tz", ["America/New_York", "Asia/Kathmandu", "Australia/Lord_Howe", "UTC"])
def test_flags_follow_the_clocks_of_the_zone(spark, tz):
    # Both sides of clock changes, the last morning seconds and midnight of many days, and times before 1970.
    changes = [datetime(2013, 3, 10, 7, tzinfo=timezone.utc), datetime(2013, 11, 3, 6, tzinfo=timezone.utc)]
    times = [int(t.timestamp()) + s for t in changes for s in (-3601, -1, 0, 1, 3599, 3600)]
    times += [day * 86400 * 13 + hour * 3600 + s for day in range(-100, 1300, 7) for hour in (4, 5, 15, 16, 17) for s in (-1, 0, 3599)]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select("t", is_weekday("t", tz), is_weekend("t", tz), is_am("t", tz), is_pm("t", tz)).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    for t, *flags in got:
        local = datetime.fromtimestamp(t, ZoneInfo(tz))
        week, morning = local.weekday() < 5, (local.hour, local.minute, local.second) < (11, 59, 59)
        assert flags == [week, not week, morning, not morning], (t, local)


def test_times_without_zone_rules_do_not_fail(spark):
    df = spark.createDataFrame([(10 ** 17,), (-10 ** 17,), (None,)], "t long")
    assert [r[0] is None for r in df.select(is_am("t", "America/New_York")).collect()] == [False, False, True]


def test_local_time_job_differs_in_flags_only(spark, sf0001):
    utc = rows_of(plans.clean_review_data_job(spark, sf0001))
    assert rows_of(plans.clean_review_local_time_job(spark, sf0001, tz="UTC")) == utc
    local = rows_of(plans.clean_review_local_time_job(spark, sf0001))
    scaled = [sorted(r[:2] + r[6:] for r in rows.elements()) for rows in (local, utc)]
    assert local != utc and scaled[0] == scaled[1]


def test_product_means(spark, sf0001):
    from clusterprep.operators.reviews import prepare_reviews as prepared
    rows = defaultdict(list)
    for r in prepared(spark.read.parquet(f"{sf0001}/reviews.parquet"), keep=("asin",)).collect():
        rows[r["asin"]].append(r[1:])
    got = plans.review_features_by_product(spark, sf0001).collect()
    assert len(got) == len(rows) > 50
    for r in got:
        assert r["reviews"] == len(rows[r["asin"]])
        assert r[2:] == pytest.approx([sum(c) / len(c) for c in zip(*rows[r["asin"]])])
