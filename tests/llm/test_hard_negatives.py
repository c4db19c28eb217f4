"""Hard negatives against a sort of all rows, with ties, odd vectors and several blocks of anchors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterprep.llm import hard_negatives as module
from clusterprep.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label string, embedding array<float>, id string, slot int"


def brute_force(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    usable = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, own, a in {u[0]: u for u in usable if is_anchor(u[0])}.values():
        scored = sorted((-int(v @ a), i, label) for i, label, v in usable)
        for close, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:positives]:
            fit = [s for s in scored if s[2] != own and low * -close <= 100 * -s[0] <= high * -close]
            found += [(anchor, positive, rank, i, -close, -s) for rank, (s, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("per_scan", [3, 8_192])
def test_equals_a_sort_of_all_rows(spark, monkeypatch, per_scan):
    monkeypatch.setattr(module, "ANCHORS_PER_SCAN", per_scan)
    rng = random.Random(5)
    centre = {label: [rng.gauss(0, 1) for _ in range(6)] for label in "abc"}
    # Coarse components give many equal scores.
    rows = [(i, label, [round(2 * (x + rng.gauss(0, 1))) / 8 for x in centre[label]], "x", 1)
            for i, label in enumerate(rng.choices("abc", [6, 2, 1], k=700))]
    rows += [(900 + i, "c", rows[3][2], None, None) for i in range(300)]  # one very common vector
    rows += [(2001, None, [1.0] * 6, "", 0), (2002, "a", None, "", 0), (2003, "a", [1.0, None, 1.0, 1.0, 1.0, 1.0], "", 0),
             (2010, "a", [float("nan")] * 6, "", 0), (2020, "b", [float("inf")] * 6, "", 0), (None, "a", [1.0] * 6, "", 0)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 50 == 0).collect()
    want = brute_force(rows, lambda i: i % 50 == 0)
    assert sorted(map(tuple, got)) == want and len(want) > 300


def test_repeated_anchors_short_vectors_and_too_few_rows(spark):
    rows = [(0, "a", [1.0, 1.0], "", 0), (0, "a", [1.0, 1.0], "", 0), (1, "a", [1.0], "", 0), (2, "b", [0.5, 0.0], "", 0)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2, 65536, 32768)]


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, "a", [1.0], "", 0)], SCHEMA)
    for docs, anchor in ((rows, F.lit(False)), (rows, F.lit(True)), (rows.where("false"), F.lit(True))):
        assert hard_negatives(docs, anchor).collect() == []


def test_components_beyond_exact_scores_are_refused(spark):
    rows = spark.createDataFrame([(1, "a", [1e30], "", 0), (2, "a", [1e30], "", 0)], SCHEMA)
    with pytest.raises(Exception, match="too large for exact"):
        hard_negatives(rows, F.lit(True)).collect()
