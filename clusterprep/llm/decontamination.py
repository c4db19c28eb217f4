"""Benchmark items that leaked into documents.

Documents are read in windows of the size of a benchmark item. A window and
an item are compared by 64-bit SimHash fingerprints: cut into 21 blocks, two
fingerprints that differ in at most 20 bits agree in a block. Pairs that meet
in a block within that radius are verified by their weighted shingles.

A window that is similar to an item has one of the item's rarest shingles, a
quarter of them and one more. So only windows with such a shingle are
fingerprinted, and compared with the items they have it from; it also tells
where they start. Text that many items have in common leads to none of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterprep.llm.bloom import member_filter, with_filter_flag
from clusterprep.llm.stored import once, stored

SHINGLE = 5         # words
SIMILARITY = 0.75   # least Jaccard similarity of a leak, weighted or plain
BLOCKS, BLOCK_BITS = 21, 3
RADIUS = BLOCKS - 1
BROADCAST_ROWS = 1_000_000  # shingles of the benchmark; with more, Spark shuffles them

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words: each character counts as one.
UNSPACED = (r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3041-\u30FA\u30FC-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}")
PUNCTUATION = r"\x00-\x2F\x3A-\x60\x7B-\x7F\u3000-\u3004\u3008-\u3040\u30FB\uFF00-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65"
WORD = f"[^{PUNCTUATION}{UNSPACED}]+|[{UNSPACED}]"


def _words() -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))


def _shingles(words: Column, size: int = SHINGLE) -> Column:
    """The hashes of the ``size`` words from each word on."""
    n = F.greatest(F.size(words) - size + 1, F.lit(0))
    shifted = F.arrays_zip(*[F.slice(words, k + 1, n).alias(f"w{k}") for k in range(size)])
    return F.transform(shifted, lambda x: F.xxhash64(*[x[f"w{k}"] for k in range(size)]))


def _with_shingles(rows: DataFrame) -> DataFrame:
    return rows.withColumn("shingles", once(_words(), lambda words: _shingles(words)))


def _short_leaks(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Places of the ``items`` of fewer than five words. Each is one shingle, which a window has or has not."""
    sizes = [r["n_words"] for r in items.groupBy("n_words").count().collect()]
    if not sizes:
        return None

    def windows(words: Column) -> Column:
        return F.concat(*[F.transform(_shingles(words, n), lambda h, i: F.struct(
            h.alias("h"), i.alias("start"), F.lit(n).alias("n_words"))) for n in sizes])

    wanted = items.select("item_id", "n_words", F.col("shingles")[0].alias("h"))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode_outer(once(_words(), windows)).alias("w"))
            .select("doc_id", "text_key", "w.*")
            .join(wanted, ["h", "n_words"])
            .groupBy("doc_id", "text_key", "item_id", "n_words").agg(F.min("start").alias("start"))
            .select("doc_id", "text_key", "item_id", F.lit(1.0).alias("similarity"), "start", "n_words"))


def with_fingerprint(rows: DataFrame, key: list[str], hashes: str) -> DataFrame:
    """``key`` and ``fingerprint``: bit i is set when most of the hashes have it set.

    Two bits are counted in the halves of each sum.
    """
    halves = 0x0000000100000001
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(halves))).alias(f"s{i}") for i in range(32)]
    counted = rows.select(*key, F.explode(F.array_distinct(hashes)).alias("h")).groupBy(*key).agg(F.count("*").alias("n"), *sums)

    def bit(i: int) -> Column:
        ones = F.shiftrightunsigned(f"s{i % 32}", 32 * (i // 32)).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(2 * ones > F.col("n"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    return counted.select(*key, reduce(Column.bitwiseOR, [bit(i) for i in range(64)]).alias("fingerprint"))


def _blocks() -> Column:
    return F.array(*[F.shiftrightunsigned("fingerprint", BLOCK_BITS * b).bitwiseAND(F.lit(2 ** BLOCK_BITS - 1))
                     + b * 2 ** BLOCK_BITS for b in range(BLOCKS)])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Words are compared in lower case, without punctuation. The
    similarity is the larger of two: the plain one, and one where a shingle
    that several items share counts for less. An item of fewer than five
    words is found where all its words stand in order. In scripts without
    spaces each character is a word. Texts without words match nothing. Repeated rows, and a null id, give
    one row like any other.

    Returns ``doc_id, item_id, start_word, n_words, similarity, text_key`` of
    the most similar window (of equal ones the first). ``text_key`` is
    ``xxhash64(text)``; it tells texts with the same ``doc_id`` apart.
    """
    def read(words: Column) -> Column:
        whole = F.array(F.xxhash64(words))  # equals the hash of the same words one by one
        return F.struct(F.size(words).alias("n_words"),
                        F.when(F.size(words) < SHINGLE, whole).otherwise(_shingles(words)).alias("shingles"))

    known = stored(benchmark.select("item_id", "text").dropDuplicates().select(
        F.monotonically_increasing_id().alias("item"), "item_id", once(_words(), read).alias("r"))
        .select("item", "item_id", "r.*").where("n_words > 0"), "benchmark-shingles")
    items = known.where(F.col("n_words") >= SHINGLE)
    placed = items.select("item", "n_words", F.posexplode("shingles").alias("offset", "h"))
    weights = placed.select("h", "item").distinct().groupBy("h").agg((1 / F.count("*")).alias("weight"))
    weighted = stored(placed.select("h", "item").distinct().join(weights, "h").groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("weight", "h")), False).alias("weighted"), F.sum("weight").alias("total"))
        .join(items.select("item", "item_id"), "item"), "weighted-shingles")
    rare = weighted.select("item", F.explode(F.slice("weighted", F.lit(1), F.floor(F.size("weighted") / 4).cast("int") + 1)).alias("w"))
    starts = stored(placed.join(rare.select("item", "w.h"), ["item", "h"]).select("h", "n_words", "offset", "item"), "benchmark-places")
    if starts.count() <= BROADCAST_ROWS:
        starts = F.broadcast(starts)
    texts = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    found = (_with_shingles(texts).select("doc_id", "text_key", F.posexplode_outer("shingles").alias("pos", "h"))  # outer: else a filter computes them twice
             .join(starts, "h")
             .select("doc_id", "text_key", F.greatest(F.col("pos") - F.col("offset"), F.lit(0)).alias("start"), "n_words", "item"))
    # One row per document, so that its text is needed once.
    wanted = stored(found.distinct().groupBy("text_key").agg(
        F.collect_set(F.struct("start", "n_words")).alias("windows"), F.collect_set(F.struct("start", "n_words", "item")).alias("asked")), "leak-windows")
    near = with_filter_flag(texts, "text_key", member_filter(wanted, "text_key")).where("may_match").drop("may_match")
    cut = (_with_shingles(near.join(wanted.drop("asked"), "text_key")).select("doc_id", "text_key", "shingles", F.explode("windows").alias("w"))
           .select("doc_id", "text_key", "w.*", F.slice("shingles", F.col("w.start") + 1, F.col("w.n_words") - SHINGLE + 1).alias("shingles")))
    windows = stored(cut.dropDuplicates(["doc_id", "text_key", "start", "n_words"]), "leak-shingles")

    key = ["doc_id", "text_key", "start", "n_words"]
    asked = wanted.select("text_key", F.explode("asked").alias("a")).select("text_key", "a.*")
    left = (with_fingerprint(windows, key, "shingles").join(asked, ["text_key", "start", "n_words"])
            .withColumn("block", F.explode(_blocks())))
    right = with_fingerprint(items, ["item"], "shingles").withColumn("block", F.explode(_blocks()))
    pairs = (left.join(right.withColumnRenamed("fingerprint", "other"), ["item", "block"])
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS)
             .select(*key, "item").distinct())

    own = F.array_distinct("shingles")
    common = F.filter("weighted", lambda x: F.array_contains("shingles", x["h"]))
    shared = F.aggregate(common, F.lit(0.0), lambda s, x: s + x["weight"])
    # A shingle that only the window has weighs as much as the item's do on average.
    size, extra = F.size("weighted"), F.size(own) - F.size(common)
    weighted_similarity = shared / (F.col("total") * (1 + extra / size))
    match = [F.col(f"p.{c}").eqNullSafe(F.col(f"w.{c}")) for c in key]
    scored = (pairs.alias("p").join(windows.alias("w"), reduce(Column.__and__, match))
              .select("p.*", "w.shingles").join(weighted, "item")
              .withColumn("similarity", F.greatest(weighted_similarity, F.size(common) / (size + extra)))
              .where(F.col("similarity") >= similarity).select("doc_id", "text_key", "item_id", "similarity", "start", "n_words"))
    short = _short_leaks(docs, known.where(F.col("n_words") < SHINGLE))
    if short is not None:
        scored = scored.unionByName(short)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best")
    return scored.groupBy("doc_id", "text_key", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.similarity", "text_key")
