"""K-means over long, sparse vectors.

A vector is one row: a key, its words and their weights. The vocabulary grows
with the data, so no task holds a whole centre. The most frequent words make up
nearly all entries; every task gets their part of the centres as one array of
bounded size, and takes its vectors' distances and sums in one go. The centres'
other words stay in a table that is joined by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterprep.llm.stored import stored
from clusterprep.operators.kmeans import md5_rank_key
from clusterprep.storage import checkpointed

# Distances that differ by less count as equal; the lower cluster then wins.
SAME_DISTANCE = 1e-9
# Words whose part of the centres every task gets; 2 MB for each cluster.
FREQUENT_WORDS = 2 ** 18


def unit_vectors(weights: DataFrame, key: str) -> DataFrame:
    """``key, words, weights``: the positive weights of each key, scaled to length 1; keys without any are left out."""
    positive = weights.where((F.col("weight") > 0) & F.col(key).isNotNull())
    # Hardly any rows have a key in common before they are dealt out by it, so nothing is gathered earlier.
    return positive.repartition(key).groupBy(key).agg(
        F.collect_list(F.struct("word", "weight")).alias("entries"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")).select(
        key, F.col("entries.word").alias("words"),
        F.transform("entries.weight", lambda w: w / F.col("length")).alias("weights"))


def _with_places(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Splits vectors into frequent words, given by their places in ``frequent``, and rare ones.

    Places and weights of the frequent words are arrays of 32-bit integers and of
    doubles, as bytes: every pass reads them all.
    """
    def split(batches):
        for batch in batches:
            key, words, weights = batch.columns
            row, words, weights = np.repeat(np.arange(len(key)), words.value_lengths()), words.flatten(), weights.flatten()
            places = pc.index_in(words, value_set=frequent.value)
            ends = lambda chosen: np.cumsum(np.bincount(row[chosen.to_numpy(zero_copy_only=False)], minlength=len(key)))
            known, rare = places.is_valid(), places.is_null()
            parts = [[part.tobytes() for part in np.split(values.filter(known).to_numpy(), ends(known)[:-1])]
                     for values in (places, weights)]
            offsets = pa.array(np.append(0, ends(rare)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [key, *[pa.array(part, pa.binary()) for part in parts],
                 *[pa.ListArray.from_arrays(offsets, values.filter(rare)) for values in (words, weights)]],
                [batch.schema.names[0], "places", "weights", "rare", "rare_weights"])
    return split


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and weight of each frequent word in ``batch``."""
    place, weight = (np.frombuffer(b"".join(batch[name].to_pylist()), kind)
                     for name, kind in (("places", np.int32), ("weights", np.float64)))
    return np.repeat(np.arange(len(batch)), pc.binary_length(batch["places"]).to_numpy() // 4), place, weight


def _nearest(batch: pa.RecordBatch, centres: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and distance of each vector; ``dot0 ..`` have the rare words' part of its dot products."""
    row, place, weight = _entries(batch)
    dots = np.stack([np.bincount(row, weight * c[place], len(batch)) + batch[f"dot{i}"].to_numpy()
                     for i, c in enumerate(centres)])
    away = np.sqrt(np.maximum(0.0, 1.0 + squares[:, None] - 2 * dots))
    cluster = np.argmax(away <= away.min(axis=0) + SAME_DISTANCE, axis=0)
    return cluster, away[cluster, np.arange(len(batch))]


def _labels(state) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches):
        for batch in batches:
            cluster, distance = _nearest(batch, *state.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             [batch.schema.names[0], "cluster", "distance"])
    return label


def _sums(state) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of the vectors in each cluster: by place, by rare word, and their number where both are null.

    Rows that have a ``cluster`` already stay in it.
    """
    def add(batches):
        centres, squares = state.value
        k, size = centres.shape
        names = ["place", "word", *[f"c{i}" for i in range(k)]]
        total, members = np.zeros(k * size), np.zeros(k)
        for batch in batches:
            cluster = batch["cluster"].to_numpy() if "cluster" in batch.schema.names else _nearest(batch, centres, squares)[0]
            row, place, weight = _entries(batch)
            np.add.at(total, cluster[row] * size + place, weight)
            members += np.bincount(cluster, minlength=k)
            if len(rare := batch["rare"].flatten()):
                own = np.repeat(cluster, batch["rare"].value_lengths())
                weight = batch["rare_weights"].flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(rare), pa.int32()), rare, *[pa.array(np.where(own == i, weight, 0.0)) for i in range(k)]], names)
        total = total.reshape(k, size)
        found = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array([*found.tolist(), None], pa.int32()), pa.nulls(len(found) + 1, pa.string()),
             *[pa.array(np.append(t[found], n)) for t, n in zip(total, members)]], names)
    return add


def _moved(old: DataFrame, sums: DataFrame, sizes: np.ndarray, names: list[str]) -> tuple[DataFrame, np.ndarray]:
    """The rare words' part of the new centres, and of the squares of their movement and length."""
    both = sums.select("word", *[F.col(c).alias(f"s_{c}") for c in names]).join(old, "word", "full").fillna(0.0)
    new = [F.col(f"s_{c}") / float(n) if n else F.col(c) for c, n in zip(names, sizes)]
    moved = checkpointed(both.select("word", *[n.alias(c) for c, n in zip(names, new)],
                                     *[F.pow(n - F.col(c), 2).alias(f"m_{c}") for c, n in zip(names, new)]))
    squares = moved.agg(*[F.sum(f"m_{c}") for c in names], *[F.sum(F.col(c) * F.col(c)) for c in names]).first()
    return moved.select("word", *names), np.array([s or 0.0 for s in squares])


def sparse_kmeans(vectors: DataFrame, key: str, k: int = 3, seed: int = 42, tol: float = 1e-3,
                  max_iter: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Cluster the unit vectors ``key, words, weights``; returns the labels and the centres.

    Starts from the ``k`` keys (all, if fewer) that come first by the MD5 of
    ``'<seed>:<key>'`` and stops when every centre moves at most ``tol``. A
    centre that gets no vector keeps its place. Labels are ``key, cluster,
    distance`` (Euclidean, to the nearest final centre), centres ``cluster,
    word, weight``.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select(key, "words", "weights"), "unit-vectors")
    counts = checkpointed(vectors.select(F.explode("words").alias("word")).groupBy("word").count())
    frequent = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).select("word").toArrow()["word"].combine_chunks()
    has_rare = counts.count() > len(frequent)
    seeds = [r[key] for r in vectors.select(key, md5_rank_key(seed, key).alias("rank")).orderBy("rank", key).limit(k).collect()]
    k, names = len(seeds), [f"c{i}" for i in range(len(seeds))]
    kind = vectors.schema[key].dataType.simpleString()
    if not k:
        return spark.createDataFrame([], f"`{key}` {kind}, cluster int, distance double"), \
            spark.createDataFrame([], "cluster int, word string, weight double")
    placed = vectors.mapInArrow(
        _with_places(spark.sparkContext.broadcast(frequent)),
        f"`{key}` {kind}, places binary, weights binary, rare array<string>, rare_weights array<double>")
    # Rare words' dot products are joined by key in each pass, so the vectors are dealt out and sorted by it once.
    placed = placed.repartition(key).sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY) if has_rare else checkpointed(placed)
    rare_words = placed.select(key, F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("rare_weights").alias("weight"))))

    def with_dots(rare: DataFrame | None) -> DataFrame:
        if rare is None:
            return placed.withColumns({f"dot{i}": F.lit(0.0) for i in range(k)})
        dots = rare_words.join(rare, "word").groupBy(key).agg(
            *[F.sum(F.col("weight") * F.col(c)).alias(f"dot{i}") for i, c in enumerate(names)])
        return placed.join(dots, key, "left").fillna(0.0, [f"dot{i}" for i in range(k)])

    centres, squares, rare = np.zeros((k, len(frequent))), np.zeros(k), None
    members = placed.where(F.col(key).isin(seeds)).withColumn(
        "cluster", F.array_position(F.array(*[F.lit(s) for s in seeds]), F.col(key)).cast("int") - 1)
    for done in range(max_iter + 1):
        state = spark.sparkContext.broadcast((centres, squares))
        sums = members.mapInArrow(_sums(state), "place int, word string, " + ", ".join(f"{c} double" for c in names)) \
            .groupBy("place", "word").agg(*[F.sum(c).alias(c) for c in names])
        sums = checkpointed(sums) if has_rare else sums
        found = sums.where("word is null").drop("word").toArrow()
        place, total = found["place"].to_numpy(), np.stack([found[c].to_numpy() for c in names])
        sizes, is_word = total[:, np.isnan(place)][:, 0], ~np.isnan(place)
        new = np.zeros_like(centres)
        new[:, place[is_word].astype(int)] = total[:, is_word]
        new = np.where(sizes[:, None] > 0, new / np.maximum(sizes, 1)[:, None], centres)
        shifts, squares = ((new - centres) ** 2).sum(axis=1), (new ** 2).sum(axis=1)
        if has_rare:
            found = sums.where("word is not null").drop("place")
            rare, more = _moved(found.limit(0) if rare is None else rare, found, sizes, names)
            shifts, squares = shifts + more[:k], squares + more[k:]
        centres = new
        state.unpersist()
        members = with_dots(rare)
        if done and (np.sqrt(shifts) <= tol).all():
            break
    cluster, place = np.nonzero(centres)
    weights = spark.createDataFrame(pa.table({"cluster": pa.array(cluster, pa.int32()), "word": frequent.take(pa.array(place)),
                                              "weight": centres[cluster, place]}))
    if has_rare:
        weights = weights.unionByName(rare.select(F.posexplode(F.array(*names)).alias("cluster", "weight"), "word").where("weight > 0"))
    labels = checkpointed(members.mapInArrow(_labels(spark.sparkContext.broadcast((centres, squares))),
                                             f"`{key}` {kind}, cluster int, distance double"))
    placed.unpersist()
    return labels, weights
