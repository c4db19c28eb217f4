"""Passages that repeat across the corpus, found by content-defined chunking.

A gear rolling hash covers the last 16 bytes at the end of each word. A chunk
ends where no word around has a smaller one. So the cuts depend on the
text near them only, text put in before a passage does not move the cuts
within it, and chunks are neither very short nor very long. They are compared
by digest; neighbouring chunks that occurred earlier form a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterprep.llm.ngrams import mixed, slices
from clusterprep.llm.stored import stored

REACH = 3         # words on either side that a cut is compared with; a chunk has 2 * REACH + 1 words on average
MIN_BYTES = 130   # a shorter repeat is not reported: about 20 words

# The gear table: one 16-bit number for each byte.
GEAR = (mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Places of the first white space after each word, and of the last byte of characters that are written without spaces."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = space.copy()
    ends[1:] &= ~space[:-1]
    # In UTF-8, Chinese and Japanese characters begin with E3 to E9, Thai and Lao ones with E0 B8 to E0 BB.
    ends[2:] |= (data[:-2] >= 0xE3) & (data[:-2] <= 0xE9)
    ends[2:] |= (data[:-2] == 0xE0) & (data[1:-1] >= 0xB8) & (data[1:-1] <= 0xBB)
    return np.flatnonzero(ends)


def cut_points(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Ends (exclusive) of the chunks of a text's bytes. Joined, the chunks give the text."""
    h = GEAR[data]
    for step in (1, 2, 4, 8):  # each doubles the number of bytes that the hash covers
        h[step:] += h[:-step] << np.uint16(step)
    ends = _word_ends(data)
    value = np.pad(h[ends].astype(np.int64), reach, constant_values=2 ** 16)
    here, least = value[reach:reach + len(ends)], np.ones(len(ends), bool)
    for step in range(1, reach + 1):  # equal ones all count, so a word that is said over and over is cut each time
        least &= (here <= value[reach - step:][:len(ends)]) & (here <= value[reach + step:][:len(ends)])
    ends = ends[least] + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, part in slices(batch["text"]):
            digests, ends = [], []
            for text in part:
                data = np.frombuffer(text, np.uint8)
                if not len(data):
                    digests.append([])
                    ends.append([])
                    continue
                cuts = cut_points(data)
                starts = np.concatenate(([0], cuts[:-1]))
                place = (np.arange(len(data)) - np.repeat(starts, cuts - starts)).astype(np.uint64)
                value = mixed((data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                              + place * np.uint64(0x94D049BB133111EB))
                digests.append(mixed(np.add.reduceat(value, starts) + (cuts - starts).astype(np.uint64)).view(np.int64))
                ends.append(cuts.astype(np.int32))
            rows = batch.iloc[first:first + len(part)]
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "text_key": rows["text_key"].to_numpy(),
                                "digests": digests, "ends": ends})


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row for each passage of a document that occurred earlier in the corpus.

    Reads ``doc_id`` and ``text``. Earlier means a smaller ``doc_id`` (null
    first), or an earlier place in the same text. A passage is a run of whole
    chunks of ``min_bytes`` or more. Null and empty texts have none. Rows that
    repeat both ``doc_id`` and text count once. A passage may begin and end up
    to a chunk later and earlier than what the texts have in common.

    Returns ``doc_id``, ``first_doc_id`` (where most
    of the passage's chunks occurred first), ``start`` and ``end`` in bytes of the UTF-8 text.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    chunked = stored(texts.mapInPandas(
        _chunks, "doc_id long, text_key long, digests array<long>, ends array<int>"), "text-chunks")
    at = F.struct("doc_id", "text_key", "pos")
    chunks = (chunked.select("doc_id", "text_key", F.posexplode("digests").alias("pos", "digest")))
    firsts = stored(chunks.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last"))
                    .where("first < last").select("digest", "first"), "repeated-chunks")
    later = chunks.join(firsts, "digest").where(at > F.col("first")).select(
        "doc_id", "text_key", "pos", F.col("first.doc_id").alias("first_doc_id")).distinct()
    order = Window.partitionBy("doc_id", "text_key").orderBy("pos")
    runs = (later.withColumn("run", F.col("pos") - F.row_number().over(order))
            .groupBy("doc_id", "text_key", "run").agg(
                F.min("pos").alias("from"), F.max("pos").alias("to"), F.mode("first_doc_id", True).alias("first_doc_id"))
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("from", "to", "first_doc_id")).alias("runs")))
    ends = chunked.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "ends").dropDuplicates(["id", "key"])
    placed = runs.join(ends, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).select(
        "doc_id", F.explode(F.transform("runs", lambda r: F.struct(
            r["first_doc_id"].alias("first_doc_id"),
            F.coalesce(F.get("ends", r["from"] - 1), F.lit(0)).alias("start"),
            F.get("ends", r["to"]).alias("end")))).alias("r"))
    return placed.select("doc_id", "r.*").where(F.col("end") - F.col("start") >= min_bytes)
