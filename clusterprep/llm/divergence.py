"""How much the sources of a language differ in the words they use.

The counts of the kept terms form a matrix with a row for each source and a
column for each term, most of it zero. It is held as a quadtree: a quadrant
without any count is not stored. Two sources are compared by walking their
quadrants together. Where both are empty, every term adds the same known
difference, so only quadrants in which one of them has counts are opened.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterprep.llm.stored import stored

MIN_DOCS = 30       # documents of a language that a kept term occurs in, at least
TOP_TERMS = 50      # reported for each source
SMOOTHING = 5       # added to every count
UNIT = 1_000_000_000

# Letters and everything beyond ASCII, as UTF-8 bytes.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
HELD_TERMS = 300_000  # distinct terms that a task counts before it passes them on

LEAF = 8            # sources and terms on a side of the smallest quadrant
TILE = 256          # sources compared in one task, on either side; also the side of the quadrants it starts from
BLOCK_TERMS = 1024  # terms compared in one task, about
STEP = 20_000       # pairs of smallest quadrants compared at once

COUNTS = "lang string, source string, term string, n long, docs long"
PAIRS = "lang string, source string, other string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source.

    An empty term stands for the source itself, which may have no terms.
    """
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in docs.items():
            terms = list(found)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([uses[lang, source][t] for t in terms], pa.int64()),
                pa.array(list(found.values()), pa.int64())], ["lang", "source", "term", "n", "docs"])
        uses.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = TERM.findall(text.lower())  # of bytes: only A-Z change
            uses[lang, source].update(terms)
            docs[lang, source].update({b"", *terms})
        if sum(map(len, docs.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _share(count: Column, size: Column, terms: Column) -> Column:
    """Smoothed share of ``count`` in ``size`` in billionths, from 1; exact for any long values."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    whole = F.nullif(size.cast("decimal(20,0)") + terms.cast("decimal(18,0)") * SMOOTHING, F.lit(0).cast("decimal(20,0)"))
    return F.lit(1) + F.call_function("div", part, whole)


def _shared_quadrants(rows: np.ndarray, columns: np.ndarray, width: int, tile: int, apart: bool) -> tuple[np.ndarray, ...]:
    """Smallest quadrants to compare, as ``(row, other row, column)`` in units of ``LEAF``.

    The walk starts from quadrants of side ``tile``. It leaves out those in
    which neither row has a count and goes on with the quarters of the others.
    """
    column = np.arange(-(-width // tile))
    row, other, side = np.zeros_like(column), np.full_like(column, int(apart)), tile
    while True:
        full = np.unique(rows // side * width + columns // side)
        open_ = np.isin(row * width + column, full) | np.isin(other * width + column, full)
        row, other, column = row[open_], other[open_], column[open_]
        if side == LEAF:
            return row, other, column
        half = np.array([[i, j, k] for i in (0, 1) for j in (0, 1) for k in (0, 1)])
        row, other, column = ((2 * x[:, None] + half[:, i]).ravel() for i, x in enumerate((row, other, column)))
        row, other, column = (x[row <= other] for x in (row, other, column))
        side //= 2


def _differences(rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, zero: np.ndarray, apart: bool
                 ) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of rows, the summed differences over the quadrants opened, and the columns in them.

    ``zero`` holds each row's share for a term that it lacks. Columns beyond the
    last count like any others without a count, on both sides of the account.
    """
    width = int(columns.max(initial=0)) + 1
    codes, at = np.unique(rows // LEAF * width + columns // LEAF, return_inverse=True)
    empty = np.repeat(zero.reshape(-1, LEAF, 1), LEAF, axis=2)
    full = empty[codes // width]
    full[at, rows % LEAF, columns % LEAF] = shares
    quadrants = np.concatenate([full, empty])

    def place(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        code = row * width + column
        found = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
        return np.where(codes[found] == code, found, len(codes) + row) if len(codes) else row

    side = len(empty)
    total, seen = np.zeros((side, side, LEAF, LEAF), np.int64), np.zeros((side, side), np.int64)
    row, other, column = _shared_quadrants(rows, columns, width, len(zero) // 2, apart)
    for start in range(0, len(row), STEP):
        r, o, c = (x[start:start + STEP] for x in (row, other, column))
        gaps = np.abs(quadrants[place(r, c)][:, :, None] - quadrants[place(o, c)][:, None]).sum(axis=-1)
        np.add.at(total, (r, o), gaps)
        np.add.at(seen, (r, o), LEAF)
    return total.transpose(0, 2, 1, 3).reshape(len(zero), -1), seen.repeat(LEAF, 0).repeat(LEAF, 1)


def _source_comparer(tile: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """A function that finds what one block of terms adds to the difference of each pair of sources."""

    def compare(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        lang, low, high, block = key
        own, counts = cells[cells["term"].isna()].sort_values("row"), cells[cells["term"].notna()]
        zero = np.zeros(2 * tile, np.int64)
        zero[own["row"]] = own["share"]
        # Terms of the same sources stand together, which leaves larger quadrants empty.
        by_term = counts.groupby("term")["row"].agg(["min", "max", "count"]).sort_values(["min", "max", "count"])
        columns = by_term.index.get_indexer(counts["term"])
        total, seen = _differences(counts["row"].to_numpy(), columns, counts["share"].to_numpy(), zero, low != high)
        row, names = own["row"].to_numpy(), own["source"].to_numpy()
        across = (row[:, None] < tile) & (row >= tile) if low != high else True
        i, j = np.nonzero((row[:, None] < row) & across)
        a, b = row[i], row[j]
        # The terms that no quadrant held are counted once, with the first block.
        unseen = (int(own["terms"].iat[0]) if block == 0 and len(own) else 0) - seen[a, b]
        value = total[a, b] + unseen * np.abs(zero[a] - zero[b])
        used = (seen[a, b] > 0) | (block == 0)
        return pd.DataFrame({"lang": lang, "source": names[i][used], "other": names[j][used], "value": value[used]})

    return compare


def _by_pair(cells: DataFrame, groups: DataFrame, side: int, block_terms: int) -> DataFrame:
    """``lang, source, other, value`` for each pair of sources of a language, in one direction."""
    blocks = F.greatest(F.ceil(F.col("terms") / block_terms), F.lit(1)).cast("int")
    tile = F.floor(F.col("number") / side).cast("int")
    columns = ["lang", "source", "number", "sources", "terms"]
    rows = cells.where("term != ''").select(*columns, "term", "share", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    own = groups.select(*columns, F.lit(None).cast("string").alias("term"),
                        F.coalesce(_share(F.lit(0), F.col("size"), F.col("terms")), F.lit(0)).alias("share"),
                        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    met = (rows.unionByName(own).withColumn("tile", tile)
           .withColumn("met", F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / side).cast("int"))))
           .withColumn("low", F.least("tile", "met")).withColumn("high", F.greatest("tile", "met"))
           .select("lang", "low", "high", "block", "source", "terms", "term", "share",
                   (F.col("number") % side + F.when(F.col("tile") > F.col("low"), side).otherwise(0)).cast("int").alias("row")))
    return (met.groupBy("lang", "low", "high", "block").applyInPandas(_source_comparer(side), PAIRS)
            .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
                      tile: int = TILE, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """How far each source's words are from those of other sources and of its language.

    Reads ``text``, ``lang`` and ``source``; a null counts as an empty string.
    Terms are runs of letters and non-ASCII characters, with A-Z in lower case.
    A language keeps the terms that occur in ``min_docs`` of its documents or
    more; repeated rows are documents of their own. A term's share in a source,
    or in the whole language, is its smoothed part of all occurrences there, in
    whole billionths.

    Returns ``lang, source, part, item, value, rank``, ranked within each
    source and part. Part ``pair`` has a row for each other source of the
    language, with the summed differences of their shares over all kept terms.
    Part ``term`` has the source's ``top_terms`` terms whose share is farthest
    above the language's. A source without terms is compared all the same; the
    only source of a language has no pairs. An empty table gives an empty result.

    A task compares ``tile`` sources (a power of two, 8 or more) with as many
    others over about ``block_terms`` terms.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*names[:2], names[2].cast("binary").alias("text")).mapInArrow(_count_terms, COUNTS)
    term = Window.partitionBy("lang", "term")
    kept = stored(counted.repartition("lang", "term").groupBy("lang", "source", "term")
                  .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .withColumn("lang_n", F.sum("n").over(term)).withColumn("lang_docs", F.sum("docs").over(term))
                  .where((F.col("term") == "") | (F.col("lang_docs") >= min_docs))
                  .select("lang", "source", "term", "n", "lang_n"), "term-counts")

    langs = kept.groupBy("lang").agg(F.count_distinct(F.nullif("term", F.lit(""))).alias("terms"),
                                     F.sum("n").alias("lang_size"), F.count_if(F.col("term") == "").alias("sources"))
    groups = stored(kept.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(langs, "lang")
                    .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1),
                    "sources")
    cells = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("size"), F.col("terms")))

    above = F.col("share") - _share(F.col("lang_n"), F.col("lang_size"), F.col("terms"))
    terms = _ranked(cells.where("term != ''").select("lang", "source", F.lit("term").alias("part"),
                                                     F.col("term").alias("item"), above.alias("value"))
                    .where("value > 0")).where(F.col("rank") <= top_terms)
    ways = F.array(*[F.struct(F.col(a).alias("source"), F.lit("pair").alias("part"), F.col(b).alias("item"))
                     for a, b in (("source", "other"), ("other", "source"))])
    return terms.unionByName(_ranked(_by_pair(cells, groups, tile, block_terms).select("lang", F.inline(ways), "value")))
