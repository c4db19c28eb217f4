"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.llm.decontamination import benchmark_leaks
from clusterprep.llm.divergence import source_divergence
from clusterprep.llm.exact_dedup import exact_duplicates
from clusterprep.llm.jaccard_join import similar_documents
from clusterprep.llm.licences import licence_notices
from clusterprep.llm.line_dedup import without_repeated_lines
from clusterprep.llm.mixing import document_copies
from clusterprep.llm.passages import repeated_passages
from clusterprep.llm.personal_data import KINDS, personal_data, span_list
from clusterprep.llm.quality import ACCEPT_SCORE, fit_quality_model, with_quality_score
from clusterprep.llm.token_counts import token_counts
from clusterprep.llm.sharding import shuffled_shards
from clusterprep.plans.tables import table


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and the one that stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts under the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return token_counts(table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores; labels of every fifth document by hash are held out of the fit."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    model = fit_quality_model(docs, table(spark, data_dir, "labels").where(_fold() != 0))
    return with_quality_score(docs, model).select(
        "doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 150 % mix takes from each document."""
    return document_copies(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    return licence_notices(table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the personal data in each document."""
    found = personal_data(table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that came earlier in the corpus."""
    return without_repeated_lines(table(spark, data_dir, "documents", "doc_id", "text"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("text_key")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that occurred earlier in the corpus."""
    return repeated_passages(table(spark, data_dir, "documents"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by similar word shingles."""
    return similar_documents(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each document after a shuffle of the whole corpus; shards hold equally many rows."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in wording between the sources of each language."""
    return source_divergence(table(spark, data_dir, "documents"))
