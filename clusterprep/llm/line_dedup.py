"""Repeated lines: lines that equal an earlier line, or are one edit away from one, are removed.

Two lines are one edit apart when deleting one character makes them equal, in
one of them or at the same place in both. Writing out every such variant of
every line would multiply the text, so a line is first cut into four pieces:
an edit leaves three of them as they are. Only where another line agrees in
three pieces are the variants of the fourth written out, as hashed keys. Equal
variants meet, their edit distance is verified, and the earliest line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterprep.llm.bloom import member_filter, with_filter_flag
from clusterprep.llm.stored import free_name, once, stored

PIECES = 4      # _cuts relies on this number
MIN_CHARS = 20  # in shorter lines one edit makes another line ("Part 1", "Part 2"): only equal ones are copies


def _cut(code: Column, start: Column, end: Column | None = None) -> Column:
    """Characters ``start`` to ``end`` of UTF-32 bytes; every character takes four, so none is searched for."""
    return F.substring(code, 4 * start + 1, F.length(code) if end is None else 4 * (end - start))


def _without(code: Column, i: Column) -> Column:
    """``code`` without its character ``i``."""
    return F.concat(_cut(code, F.lit(0), i), _cut(code, i + 1))


def _cuts(code: Column, k: int, longer: int) -> Column:
    """Where piece ``k`` starts. With ``longer`` = 1 the line is cut as one that has a character less."""
    return F.shiftright(k * (F.shiftright(F.length(code), 2) - longer), 2)


def _with_rests(lines: DataFrame) -> DataFrame:
    """``lines`` with ``rests``: for each piece, a hash of all the other pieces.

    The first hashes are of the line as it is. For the others it is cut as a
    line that has one character less, but for the left-out piece, which keeps
    the extra character. So these rests equal those of the shorter line.
    """
    code = F.col("_code")

    def hashes(longer: int, shift: int) -> list[Column]:
        return [F.xxhash64(_cut(code, _cuts(code, k, longer) + shift, _cuts(code, k + 1, longer) + shift)) for k in range(PIECES)]
    parts = {"_equal": hashes(0, 0), "_before": hashes(1, 0), "_after": hashes(1, 1)}
    hashed = lines.withColumn("_code", F.encode("line", "UTF-32")).withColumns(
        {f"{name}{k}": h for name, hs in parts.items() for k, h in enumerate(hs)})

    def rests(longer: int, before: str, after: str) -> list[Column]:
        size = F.shiftright(F.length(code), 2) - longer
        return [F.xxhash64(size, F.lit(k), *[F.col(f"{before if i < k else after}{i}") for i in range(PIECES) if i != k])
                for k in range(PIECES)]
    return hashed.withColumn("rests", F.array(*rests(0, "_equal", "_equal"), *rests(1, "_before", "_after"))).drop(
        "_code", *[f"{name}{k}" for name in parts for k in range(PIECES)])


def _pieces(code: Column) -> Column:
    """The pieces in the order of ``rests``; where the line counts as ``longer``, with the extra character."""
    return F.array(*[F.struct(F.lit(longer).alias("longer"),
                              _cut(code, _cuts(code, k, longer), _cuts(code, k + 1, longer) + longer).alias("piece"))
                     for longer in (0, 1) for k in range(PIECES)])


def _lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Long enough lines, by default all that are not blank, with their place and a key of their content. Lines are compared without outer white space."""
    line = F.btrim("value", F.lit(" \t\n\x0b\f\r"))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "value"))
            .select(F.struct("doc_id", "text_key", "line_no").alias("at"), line.alias("line"))
            .where(F.length("line") >= min_chars)
            .withColumn("same", F.struct(F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"))))


def _likely(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``keys``, so that a join moves little."""
    return with_filter_flag(rows, column, member_filter(keys, column)).where("may_match").drop("may_match")


def _near_lines(docs: DataFrame, keys: DataFrame, min_chars: int) -> DataFrame:
    """Places of lines that are one edit away from an earlier, different line."""
    rests = keys.select("at", "same", F.explode("rests").alias("rest"))
    # Rests that different lines have in common.
    line = F.col("same.h1")
    shared = stored(rests.groupBy("rest").agg(F.min(line).alias("low"), F.max(line).alias("high"))
                    .where("low < high").select("rest"), "repeated-rests")
    # Of equal lines only the first takes part; the others go in any case.
    wanted = stored(_likely(rests, "rest", shared).groupBy("rest", "same").agg(F.min("at").alias("at"))
                    .join(shared, "rest").select("at", "rest"), "shared-rests")
    near = _with_rests(_likely(_lines(docs, min_chars), "at", wanted))
    pieces = near.select("at", F.explode(F.arrays_zip("rests", once(F.encode("line", "UTF-32"), _pieces).alias("pieces"))).alias("p"))
    pieces = _likely(pieces.select("at", F.col("p.rests").alias("rest"), "p.pieces.*"),
                     "rest", shared).join(wanted, ["at", "rest"], "left_semi")

    # Equal-length lines meet at the same deleted character (``place``); a
    # longer line meets a shorter one where its variant is the shorter piece.
    piece, n = F.col("piece"), F.shiftright(F.length("piece"), 2)

    def variant(i):
        return F.struct(i.alias("place"), F.xxhash64(_without(piece, i)).alias("key"))

    def shorter(i):
        return F.struct(F.lit(-1).alias("place"), F.xxhash64(_without(piece, i)).alias("key"))

    places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    itself = F.array(F.struct(F.lit(-1).alias("place"), F.xxhash64(piece).alias("key")))
    variants = stored(pieces.select("at", "rest", "longer", "piece", F.explode(F.array_distinct(
        F.when(F.col("longer") == 1, F.transform(places, shorter))
        .otherwise(F.concat(F.transform(places, variant), itself)))).alias("v"))
        .select("at", "longer", "piece", F.xxhash64("rest", "v.place", "v.key").alias("key"), (F.col("v.place") >= 0).alias("swap")),
        "line-variants")
    # Most variants meet no other; only those that may are shuffled with their text.
    repeated = variants.groupBy("key").count().where("count > 1")
    variants = stored(_likely(variants, "key", repeated), "meeting-variants")
    line = F.struct("at", "piece")
    met = variants.groupBy("key").agg(
        F.min(F.when(F.col("longer") == 0, line)).alias("short"), F.min(F.when(F.col("longer") == 1, line)).alias("long"),
        F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.when(F.col("swap") | (F.col("longer") == 1), F.col("short")).otherwise(F.col("long"))
    # Copies of one line meet in all their variants; their distance is not worth computing.
    one_edit = F.when(F.col("piece") != F.col("other.piece"), F.levenshtein(
        F.decode("piece", "UTF-32"), F.decode("other.piece", "UTF-32"), 1) == 1)
    return (variants.join(stored(met, "met-variants"), "key").withColumn("other", other)
            .where((F.col("other.at") < F.col("at")) & one_edit).select("at").distinct())


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text_key, dropped``: numbers (from 0) of each document's repeated lines."""
    # Without rests, a short line takes part in the search for equal lines only.
    rests = F.when(F.length("line") >= min_chars, F.col("rests")).alias("rests")
    keys = stored(_with_rests(_lines(docs)).select("at", "same", rests), "line-keys")
    copied = stored(keys.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1"), "copied-lines")
    again = (_likely(keys.select("at", "same"), "same", copied).join(copied, "same")
             .where(F.col("at") > F.col("first")).select("at"))
    dropped = again.unionByName(_near_lines(docs, keys, min_chars)).select("at.*")
    return dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("dropped"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and their number as ``n_dropped``.

    A line goes when an earlier line, in order of ``doc_id`` and place, equals
    it, or is one edit (a character put in, taken out or replaced) away and
    both have at least ``min_chars`` characters. Blank lines always stay.
    Repeated rows are one document: they lose the same lines. Null text stays null, and a
    text may become empty. Other columns are kept.
    """
    dropped = stored(repeated_lines(docs, min_chars), "dropped-lines")
    docs = docs.drop("n_dropped")
    key, may_lose, lost = (free_name(docs, name) for name in ("_key", "_may_lose", "_lost"))
    # Documents that lose nothing pass straight through.
    flagged = with_filter_flag(docs.withColumn(key, F.xxhash64("text")), key, member_filter(dropped, "text_key"), may_lose)
    none = F.lit(0).cast("int")
    whole = flagged.where(~F.col(may_lose)).drop(may_lose, key).withColumn("n_dropped", none)
    some = flagged.where(may_lose).join(
        dropped.select(F.struct("doc_id", "text_key", "dropped").alias(lost)),
        F.col("doc_id").eqNullSafe(F.col(f"{lost}.doc_id")) & (F.col(key) == F.col(f"{lost}.text_key")), "left")
    lines = F.col(f"{lost}.dropped")
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    gone = F.map_from_arrays(lines, F.transform(lines, lambda i: F.lit(True)))
    kept = F.transform(F.filter(numbered, lambda x: ~F.map_contains_key(gone, x["i"])), lambda x: x["line"])
    cut = some.withColumn("text", F.when(lines.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))) \
        .withColumn("n_dropped", F.coalesce(F.size(lines), none)).drop(may_lose, key, lost)
    return whole.unionByName(cut)
