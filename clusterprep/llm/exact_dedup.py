"""Exact duplicates of documents, found with a two-pass Bloom filter.

The first pass marks, for every text digest, a place in a bit table and keeps
the places marked more than once. The second pass tests every digest against
that table: a digest whose place was marked once is certainly unique, and its
row passes straight through. Only the others are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterprep.llm.bloom import fitting_bits, repeat_filter, with_filter_flag
from clusterprep.llm.stored import stored


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null gives ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, filter_bits: int | None = None) -> DataFrame:
    """One row per row of ``docs`` telling which document of equal texts stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when they agree after ``normalised_text``, so null and empty texts form one
    group. Of a group the smallest ``doc_id`` stays. Rows that repeat a
    ``doc_id`` are all reported and share its fate; a null ``doc_id`` stays
    only in a group that has no other. The filter has ``filter_bits`` bits, by
    default a size that fits the number of rows.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = stored(docs.select(
        "doc_id", F.unhex(F.sha2(normalised_text(F.col("text")), 256)).alias("digest")), "digests")
    filter_bits = filter_bits or fitting_bits(rows.count())
    flagged = with_filter_flag(rows, "digest", repeat_filter(rows, "digest", filter_bits),
                               filter_bits=filter_bits)
    alone = flagged.where(~F.col("may_match")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    several = flagged.where("may_match").select("doc_id", "digest")
    # Stored, so that Spark may split a digest which a large share of the rows has.
    groups = stored(several.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    grouped = several.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
