"""Shards in random order, by an external shuffle in two passes.

The first pass scatters the rows uniformly over buckets that fit in memory,
by a seeded hash. The second shuffles each bucket with the Fisher-Yates method
and writes it. One after the other, the buckets are a random order of the
whole table, and shards are runs of that order with equally many rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clusterprep.llm.stored import stored

SHARDS = 8
SEED = 17
BUCKET_BYTES = 64 * 2 ** 20  # of text in a bucket
MAX_BUCKETS = 2 ** 20        # more text makes larger buckets; keeps the table of their sizes small
BUCKETS_PER_SHARD = 4        # at least, so that a small table is spread over tasks too


def _shuffled(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that puts the rows of one bucket in random order and numbers them."""

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        # Rows arrive in any order. Starting from their places makes the outcome repeatable.
        order = np.argsort(rows["place"].to_numpy())
        np.random.default_rng([seed, rows["bucket"][0].as_py()]).shuffle(order)
        for start in range(0, len(order), 1000):
            some = order[start:start + 1000]
            taken = rows.take(pa.array(some))
            yield from taken.set_column(
                taken.schema.get_field_index("place"), "place",
                pa.array(np.arange(start, start + len(some)))).combine_chunks().to_batches()

    return shuffle


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in random order over ``shards`` shards whose row counts differ by one at most.

    Returns the columns of ``docs`` with ``shard int`` (from 0) and ``slot
    long``, the place in the shard, without gaps from 0; columns of these names
    in ``docs`` give way. Only ``text`` is looked at, for its length, and it may
    be null. Rows go by their place in the table, not by their content, so
    repeated rows and repeated ids spread like any others. With fewer rows than
    shards some shards stay empty; an empty table gives an empty result.

    ``docs`` should be a stored table: read in the same splits, it gives the
    same shards for the same ``seed``. The result is read from the buckets
    written, so it stays the same whenever it is used.
    """
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = min(max(math.ceil(total / bucket_bytes), BUCKETS_PER_SHARD * shards), MAX_BUCKETS)
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")])
    placed = docs.select(document.alias("document"), F.monotonically_increasing_id().alias("place"))
    scattered = placed.withColumn("bucket", F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(buckets)).cast("int"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in scattered.schema])
    written = stored(scattered.repartitionById(buckets, "bucket").mapInArrow(_shuffled(seed), schema), "shuffled-buckets")

    sizes = written.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"),
                          F.sum("n").over(Window.partitionBy(F.lit(0))).alias("rows"))
    at = F.col("start") + F.col("place")
    shard = F.expr(f"(start + place) * {shards} div rows")
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return (written.join(F.broadcast(starts), "bucket").withColumn("shard", shard)
            .select("document.*", F.col("shard").cast("int").alias("shard"), (at - first).alias("slot")))
