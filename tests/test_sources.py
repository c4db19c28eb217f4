import math

from clusterprep.sources.centres import read_centres, save_centres


def _vectors(spark):
    # Made-up vectors: a null vector, a null element, NaN and a short one.
    rows = [(1, [0.1, 0.2]), (2, None), (3, [None, 1.5]), (4, [float("nan"), -0.0]), (5, [1e-300])]
    return spark.createDataFrame(rows, "id bigint, features array<double>")


def _same(a, b):
    if a is None or b is None:
        return a is b
    return all((x is None and y is None) or (x is not None and y is not None and
               (x == y or (math.isnan(x) and math.isnan(y)))) for x, y in zip(a, b)) and len(a) == len(b)


def test_centre_history_never_overwritten(spark, tmp_path):
    import pytest
    store = str(tmp_path / "c")
    save_centres(spark, store, 0, {0: [0.0, 1.0], 1: [2.0, 3.0]})
    save_centres(spark, store, 1, {0: [0.5, 1.0]})
    with pytest.raises(Exception):
        save_centres(spark, store, 1, {0: [9.0, 9.0]})
    got = sorted(tuple(r) for r in read_centres(spark, store).collect())
    assert got == [(0, 0, [0.0, 1.0]), (0, 1, [2.0, 3.0]), (1, 0, [0.5, 1.0])]
