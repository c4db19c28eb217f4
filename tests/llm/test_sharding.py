"""Shards in random order: exact round trip, equal counts and copies without a hot bucket."""

from collections import Counter

import pytest

from clusterprep.llm.sharding import shuffled_shards

SCHEMA = "doc_id long, text string, shard string, place long, bucket string"


def test_rows_come_back_once_in_equal_shards_without_gaps(spark):
    rows = [(i, f"text {i}", "own", i, "b") for i in range(101)] + [(None, None, None, None, None), (3, "", "x", 0, "")]
    got = shuffled_shards(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.text, r.place, r.bucket) for r in got) == Counter((r[0], r[1], r[3], r[4]) for r in rows)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))


def test_copies_of_one_row_spread_over_buckets_and_the_order_is_random(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.createDataFrame([(1, "same text " * 20, None, i, None) for i in range(4000)], SCHEMA).coalesce(1).write.parquet(path)
    read = lambda seed: [r.place for r in shuffled_shards(spark.read.parquet(path), 3, seed, 50_000)
                         .orderBy("shard", "slot").collect()]
    first = read(1)
    assert sorted(first) == list(range(4000)) and first == read(1) != read(2)
    # Neighbours in the input stand as far apart as chance puts them: a third of the length on average.
    at = {place: i for i, place in enumerate(first)}
    assert 1200 < sum(abs(at[i] - at[i + 1]) for i in range(3999)) / 3999 < 1470


@pytest.mark.parametrize("n", [0, 1, 5])
def test_fewer_rows_than_shards(spark, n):
    got = shuffled_shards(spark.createDataFrame([(i, "t", None, i, None) for i in range(n)], SCHEMA)).collect()
    assert len(got) == n and all(r.slot == 0 for r in got) and len({r.shard for r in got}) == n
