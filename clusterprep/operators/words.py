"""Tokenizing and word counting.

Word counting is a map-side partial aggregate followed by one shuffle on the
word: Spark plans ``Generate -> HashAggregate(partial) -> Exchange ->
HashAggregate(final)``, so each task ships at most one row per distinct word it
saw, however skewed the word frequencies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterprep.functions.text import split_words, tokens
from clusterprep.llm.stored import stored
from clusterprep.storage import checkpointed

DIALECTS = ("tokens", "split")
COMMON_WORDS = 100_000


def _words(text_col, dialect: str):
    if dialect == "tokens":
        return tokens(text_col)
    if dialect == "split":
        return split_words(text_col)
    raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")


def tokenize(df: DataFrame, text_col: str = "value", key_cols=("line_id",),
             dialect: str = "tokens") -> DataFrame:
    """One row per token occurrence: ``key_cols``, ``position`` (0-based), ``token``."""
    return df.select(*key_cols, F.posexplode(_words(F.col(text_col), dialect))
                     .alias("position", "token"))


def token_column(df: DataFrame, text_col: str = "value", dialect: str = "tokens",
                 name: str = "word") -> DataFrame:
    """One row per token occurrence with the single column ``name``."""
    return df.select(F.explode(_words(F.col(text_col), dialect)).alias(name))


def word_count(df: DataFrame, text_col: str = "value", dialect: str = "tokens") -> DataFrame:
    """``word string, count bigint``: occurrences of each distinct word."""
    return (token_column(df, text_col, dialect)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_weights(df: DataFrame, text_col: str = "value", key: str = "file_name",
                 dialect: str = "tokens") -> DataFrame:
    """How much each word sets its file apart: ``key, word, count, files, weight``.

    ``df`` holds the files' lines; all rows with the same ``key`` are one file.
    ``weight`` is ``count * ln(N / files)``, where ``files`` of the N files have
    the word. A file without words counts towards N and gives no row.

    A common word has a row for nearly every file, so joining its number of
    files by a shuffle would put them all into one task. At most
    ``COMMON_WORDS`` words can each hold more than one in ``COMMON_WORDS`` of
    the rows; theirs are joined by broadcast, the others by a shuffle.
    """
    total = df.select(F.count_distinct(key)).first()[0]
    counts = stored(df.select(key, F.explode(_words(F.col(text_col), dialect)).alias("word"))
                    .groupBy(key, "word").agg(F.count(F.lit(1)).alias("count")), "words-of-files")
    files = checkpointed(counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")))
    rows = files.agg(F.sum("files")).first()[0] or 0
    is_common = F.col("files") * COMMON_WORDS > rows
    marked = counts.join(F.broadcast(files.where(is_common)), "word", "left")
    joined = marked.where(F.col("files").isNotNull()).unionByName(
        marked.where(F.col("files").isNull()).drop("files").join(files.where(~is_common), "word"))
    return joined.select(key, "word", "count", "files",
                         (F.col("count") * F.log(F.lit(total) / F.col("files"))).alias("weight"))


def word_pairs(df: DataFrame, text_col: str = "value", dialect: str = "tokens") -> DataFrame:
    """Words that stand side by side: ``first, second, count, lift``.

    A pair is a word and the next one of the same row. ``lift`` is how much more
    often the pair occurs than its words would meet by chance: ``count * T /
    (f * s)``, with T pairs in all, f of them with this first word and s with
    this second word. All totals come from the counted pairs, so the texts are
    read once. A common word stands in many pairs; Spark splits the partitions
    that it makes too large (adaptive skew join).
    """
    words = df.select(_words(F.col(text_col), dialect).alias("words"))
    following = F.slice("words", F.lit(2), F.size("words"))
    pairs = words.where(F.size("words") > 1) \
        .select(F.inline(F.arrays_zip(F.col("words").alias("first"), following.alias("second")))) \
        .where(F.col("second").isNotNull())
    counts = checkpointed(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")))
    firsts = counts.groupBy("first").agg(F.sum("count").cast("double").alias("f"))
    seconds = counts.groupBy("second").agg(F.sum("count").cast("double").alias("s"))
    total = float(counts.agg(F.sum("count")).first()[0] or 0)
    return counts.join(firsts, "first").join(seconds, "second").select(
        "first", "second", "count", (F.col("count") * F.lit(total) / (F.col("f") * F.col("s"))).alias("lift"))


def differing_counts(left: DataFrame, right: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Words that two word counts do not agree on: ``word`` and each one's count, 0 where it lacks the word."""
    a, b = (counts.select("word", F.col("count").alias(name)) for counts, name in zip((left, right), names))
    both = a.join(b, "word", "full").select("word", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    return both.where(F.col(names[0]) != F.col(names[1]))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: ``rank int, word string, count bigint``.

    Ranked by count, highest first, ties by word in code-point order. Spark
    plans the ``orderBy().limit()`` as a distributed top-k: every task keeps
    its own best ``n`` and only those reach the final merge.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # The ranking window sees at most n rows: the limit has already run.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")
