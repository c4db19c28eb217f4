"""Preparing a corpus for training, from raw documents to the final mix.

Each stage takes the documents that the one before kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.llm.bloom import repeat_filter, with_filter_flag, without_ids
from clusterprep.llm.decontamination import benchmark_leaks
from clusterprep.llm.jaccard_join import near_copies
from clusterprep.llm.line_dedup import without_repeated_lines
from clusterprep.llm.mixing import mixed_documents
from clusterprep.llm.quality import ACCEPT_SCORE, fit_quality_model, with_quality_score
from clusterprep.llm.stored import free_name, stored
from clusterprep.plans.tables import table

# A benchmark item of fewer words ("Boiling point?") occurs in clean documents too, and removes none.
LEAK_WORDS = 5


def without_documents(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without those of ``gone``, which has ``doc_id`` and ``text_key``, the 64-bit hash of the text."""
    key = free_name(docs, "_document")
    named = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return without_ids(named, stored(gone.select(F.struct("doc_id", "text_key").alias(key)).distinct(), "removed-documents"),
                       key).select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality model accepts."""
    labels = table(spark, sf_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    score = free_name(docs, "_score")
    scored = with_quality_score(docs, fit_quality_model(docs, labels), score)
    return scored.where(F.col(score) >= ACCEPT_SCORE).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that came earlier; those with no other words go."""
    cut = without_repeated_lines(docs)
    return (cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows that repeat both ``doc_id`` and text are one document, and stay as one
    row. Different texts with the same ``doc_id`` are different documents.
    """
    kept = without_documents(docs, near_copies(docs))
    # Only rows that may be repeated are shuffled.
    document, repeated = free_name(docs, "_document"), free_name(docs, "_repeated")
    named = F.struct("doc_id", F.xxhash64("text")).alias(document)
    flagged = with_filter_flag(kept.select("*", named), document, repeat_filter(docs.select(named), document), repeated)
    return (flagged.where(~F.col(repeated)).unionByName(flagged.where(repeated).dropDuplicates(["doc_id", "text"]))
            .select(docs.columns))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of ``LEAK_WORDS`` words or more."""
    leaks = benchmark_leaks(docs, table(spark, sf_dir, "benchmark"))
    return without_documents(docs, leaks.where(F.col("n_words") >= LEAK_WORDS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for, numbered by ``copy``."""
    return mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("line dedup", new_lines),
    ("near copies", distinct_documents),
    ("benchmark leaks", clean_documents),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table; each result is stored before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
