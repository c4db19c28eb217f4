"""Word counting, tokenizing and chunking jobs over corpora and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.operators.chunking import chunk_files, chunk_text, write_chunks
from clusterprep.operators.sketches import approx_distinct, frequent_words
from clusterprep.operators.words import (
    DIALECTS, differing_counts, token_column, tokenize, top_words, word_count, word_pairs, word_weights)
from clusterprep.plans.tables import table
from clusterprep.sources.text import read_lines, read_word_counts, write_word_counts
from clusterprep.storage import checkpointed, new_run_dir


# --- jobs over text files ---------------------------------------------------

def word_count_files_job(spark: SparkSession, corpus_root: str, out_dir: str | None = None,
                         dialect: str = "tokens") -> DataFrame:
    """Count the words of every text file under ``corpus_root`` (searched recursively).

    ``dialect="tokens"`` writes ``word<TAB>count`` lines, sorted by word within
    each output file; ``dialect="split"`` writes ``(word,count)`` lines.
    Returns the counts read back from ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, f"word-count-{dialect}")
    style = "tsv" if dialect == "tokens" else "tuple"
    write_word_counts(word_count(read_lines(spark, corpus_root), "value", dialect), out_dir, style)
    return read_word_counts(spark, out_dir, style)


def split_text_files_job(spark: SparkSession, text_root: str, out_dir: str | None = None,
                         every: int = 40) -> DataFrame:
    """Cut each file under ``text_root`` into chunks of ``every`` spaces.

    Writes one output file per input file (each chunk followed by a line feed,
    in order) and returns ``file_name, chunk_no, chunk``. Files are read in
    blocks by many tasks, so a file far larger than one task's share is fine.
    """
    out_dir = out_dir or new_run_dir(spark, "split-text")
    chunked = checkpointed(chunk_files(spark, text_root, every))
    write_chunks(chunked, out_dir)
    return chunked


def word_count_compare_job(spark: SparkSession, corpus_root: str, out_dir: str | None = None) -> DataFrame:
    """Words that the two word counts of the files under ``corpus_root`` do not agree on.

    Runs both counts, writes them below ``out_dir`` and compares the written
    files: ``word, tokenize_count, split_count``.
    """
    out_dir = out_dir or new_run_dir(spark, "word-count-compare")
    found = [word_count_files_job(spark, corpus_root, f"{out_dir}/{dialect}", dialect) for dialect in DIALECTS]
    return differing_counts(*found, names=("tokenize_count", "split_count"))


def chunk_word_count_job(spark: SparkSession, text_root: str, out_dir: str | None = None) -> DataFrame:
    """Cut each file under ``text_root`` into chunks, write them, and count the words of the written files."""
    out_dir = out_dir or new_run_dir(spark, "chunk-word-count")
    split_text_files_job(spark, text_root, f"{out_dir}/chunks")
    return word_count_files_job(spark, f"{out_dir}/chunks", f"{out_dir}/counts", "split")


# --- queries over the corpus table -----------------------------------------

def corpus_word_count(spark: SparkSession, data_dir: str, dialect: str = "tokens") -> DataFrame:
    """Word counts over ``corpus_lines.value``."""
    return word_count(table(spark, data_dir, "corpus_lines", "value"), "value", dialect)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, token`` for every token of every corpus line."""
    lines = table(spark, data_dir, "corpus_lines", "line_id", "value")
    return tokenize(lines, "value", ("line_id",), "tokens") \
        .withColumn("position", F.col("position").cast("int"))


def tokenize_corpus_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, token`` with lines split at white-space runs (split dialect)."""
    lines = table(spark, data_dir, "corpus_lines", "line_id", "value")
    return tokenize(lines, "value", ("line_id",), "split") \
        .withColumn("position", F.col("position").cast("int"))


def corpus_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each corpus file, weighted by how few files have them."""
    return word_weights(table(spark, data_dir, "corpus_lines", "file_name", "value"))


def word_pairs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Phrases of the corpus: neighbouring words, written to ``out_dir`` and read back."""
    out_dir = out_dir or new_run_dir(spark, "word-pairs")
    word_pairs(table(spark, data_dir, "corpus_lines", "value")).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def corpus_top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent corpus words: ``rank, word, count``."""
    return top_words(corpus_word_count(spark, data_dir), n)


def word_counts_round_trip(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the corpus word counts as ``word<TAB>count`` text and read them back."""
    out_dir = out_dir or new_run_dir(spark, "word-counts")
    write_word_counts(corpus_word_count(spark, data_dir), out_dir, "tsv")
    return read_word_counts(spark, out_dir, "tsv")


def review_text_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the bodies of all reviews (null bodies give nothing)."""
    return word_count(table(spark, data_dir, "reviews", "reviewText"), "reviewText", "tokens")


def manuscript_chunks(spark: SparkSession, data_dir: str, every: int = 40,
                      keep_tail: bool = True) -> DataFrame:
    """``file_name, chunk_no, chunk`` for every manuscript body."""
    bodies = table(spark, data_dir, "manuscripts", "file_name", "body")
    return chunk_text(bodies, "body", ("file_name",), every, keep_tail)


def chunk_text_no_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manuscript chunks without the last chunk of each body."""
    return manuscript_chunks(spark, data_dir, 40, keep_tail=False)


def manuscript_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the 40-space chunks of every manuscript."""
    return word_count(manuscript_chunks(spark, data_dir), "chunk", "tokens")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token total and a HyperLogLog estimate of the distinct corpus words."""
    words = token_column(table(spark, data_dir, "corpus_lines", "value"), "value")
    return approx_distinct(words, "word", rsd=0.01)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent corpus words (share >= 1/1000) with counts within N/2000."""
    words = token_column(table(spark, data_dir, "corpus_lines", "value"), "value")
    return frequent_words(words, support=1 / 1000, error=1 / 2000)


# --- reference SQL (DuckDB, over views named like the tables) ---------------

# Tokens: maximal runs of characters other than space, tab, LF, CR, FF.
_TOKENS = r"regexp_extract_all({col}, '[^ \t\n\r\f]+')"
# Split dialect: runs of space, tab, LF, VT, FF, CR; leading empty word kept.
_SPLIT = (r"CASE WHEN {col} = '' THEN [''] "
          r"WHEN NOT regexp_matches({col}, '[^ \t\n\x0B\f\r]') THEN []::VARCHAR[] "
          r"ELSE list_filter(string_split_regex({col}, '[ \t\n\x0B\f\r]+'), "
          r"lambda x, i: x <> '' OR i = 1) END")

WORD_COUNT_SQL = ("SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest("
                  + _TOKENS.format(col="value") + ") AS word FROM corpus_lines) GROUP BY word")

SPLIT_WORD_COUNT_SQL = ("SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest("
                        + _SPLIT.format(col="value") + ") AS word FROM corpus_lines) GROUP BY word")

TOKENS_SQL = ("SELECT line_id, (generate_subscripts(t, 1) - 1)::INTEGER AS position, "
              "unnest(t) AS token FROM (SELECT line_id, " + _TOKENS.format(col="value")
              + " AS t FROM corpus_lines)")

SPLIT_TOKENS_SQL = ("SELECT line_id, (generate_subscripts(t, 1) - 1)::INTEGER AS position, "
                    "unnest(t) AS token FROM (SELECT line_id, " + _SPLIT.format(col="value")
                    + " AS t FROM corpus_lines)")

TOP_WORDS_SQL = ("SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, "
                 "word, count FROM (" + WORD_COUNT_SQL + ") ORDER BY count DESC, word LIMIT 100")

WORD_PAIRS_SQL = (
    "SELECT first, second, count, count::DOUBLE * (sum(count) OVER ())::DOUBLE "
    "/ ((sum(count) OVER (PARTITION BY first))::DOUBLE * (sum(count) OVER (PARTITION BY second))::DOUBLE) AS lift "
    "FROM (SELECT first, second, count(*)::BIGINT AS count FROM (SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second "
    "FROM (SELECT " + _TOKENS.format(col="value") + " AS t FROM corpus_lines) WHERE len(t) > 1) GROUP BY first, second)")

REVIEW_TEXT_WORD_COUNT_SQL = ("SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest("
                              + _TOKENS.format(col="reviewText")
                              + ") AS word FROM reviews) GROUP BY word")

MANUSCRIPT_WORD_COUNT_SQL = ("SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest("
                             + _TOKENS.format(col="body")
                             + ") AS word FROM manuscripts) GROUP BY word")

_CHUNKS = r"regexp_extract_all(body, '(?s)(?:[^ ]* ){40}|.+')"

MANUSCRIPT_CHUNKS_SQL = ("SELECT file_name, (generate_subscripts(c, 1) - 1)::BIGINT AS chunk_no, "
                         "unnest(c) AS chunk FROM (SELECT file_name, " + _CHUNKS
                         + " AS c FROM manuscripts)")

CHUNKS_NO_TAIL_SQL = ("SELECT file_name, chunk_no, chunk FROM (SELECT file_name, "
                      "(generate_subscripts(c, 1) - 1)::BIGINT AS chunk_no, unnest(c) AS chunk, "
                      "len(c) AS n FROM (SELECT file_name, " + _CHUNKS
                      + " AS c FROM manuscripts)) WHERE chunk_no < n - 1")

CORPUS_LINES_SQL = "SELECT file_name, line_no, value FROM corpus_lines"
