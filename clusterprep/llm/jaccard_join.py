"""Documents linked by the Jaccard similarity of their word shingles.

Shingles are hashed into groups, and a document's numbers of shingles per
group make it a point. Two documents share at most the sum, over the groups,
of the smaller number; an R-tree over the points applies the same bound to
whole boxes of documents. Only documents with a pair that the bound cannot rule
out are sent on with their texts. Such pairs are verified with the full shingle
sets, and only the links that join something are returned.

Points of unrelated texts lie close together, so one tree over a whole corpus
would compare nearly everything. Documents are therefore first dealt into
blocks by min-hash keys, and there is a tree in each block. Two documents at
the threshold share no block with a probability of 2e-8, more similar ones
with a far smaller one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterprep.llm.bloom import member_filter, repeat_filter, with_filter_flag
from clusterprep.llm.components import components
from clusterprep.llm.ngrams import mixed, shingle_sets, slices
from clusterprep.llm.stored import stored

SHINGLE = 5          # words
PERCENT = 75         # least similarity of a link
HASHES = 64          # min-hashes of a document
KEYS = 48            # blocks of a document; each key joins three min-hashes
GROUPS = 64          # coordinates of a point
LEAF = 32            # points in a leaf of the tree
TILE = 1024          # documents of a block that meet as many others in one task
TILE_WORDS = 2 ** 20 # about, in the documents of a tile

_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_JOINED = (np.arange(KEYS)[:, None] + [0, 5, 18]) % HASHES  # no two keys have more than one min-hash in common


def block_keys(found: np.ndarray) -> np.ndarray:
    """The block keys of a shingle set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 4096):
        part = found[i:i + 4096] * _SEEDS[:, None]
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=1))
    a, b, c = mixed(least)[_JOINED.T]
    return mixed(mixed(a * _SEEDS[0] + b) * _SEEDS[1] + c + np.arange(KEYS, dtype=np.uint64))


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, part in slices(batch["text"]):
            sets = shingle_sets(part, SHINGLE)
            rows = batch.iloc[first:first + len(part)]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "text_key": rows["text_key"].to_numpy(),
                "n": [len(s) for s in sets],
                "shingle_set": [int(mixed(mixed(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in sets],
                "keys": [block_keys(s).view(np.int64) if len(s) else [] for s in sets],
                "point": [packed_point(s) for s in sets]})


def packed_point(found: np.ndarray) -> bytes:
    """The point of a shingle set, with one byte for each coordinate if all fit, else four."""
    point = np.bincount(found % np.uint64(GROUPS), minlength=GROUPS)
    return point.astype(np.uint8 if point.max() < 256 else np.int32).tobytes()


def unpacked_points(packed: pd.Series) -> np.ndarray:
    """The points, one in each row."""
    return np.stack([np.frombuffer(p, np.uint8 if len(p) == GROUPS else np.int32).astype(np.int32) for p in packed])


def possible_links(sizes: np.ndarray, points: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions that the bound cannot rule out, by a two-level R-tree.

    ``sizes`` must be ascending. A leaf's box is given by its largest
    coordinates and its smallest size.
    """
    starts = np.arange(0, len(sizes), LEAF)
    corner = np.maximum.reduceat(points, starts, axis=0)
    needed = lambda total: percent * total / (100 + percent)  # words in common, of so many in both
    for i, start in enumerate(starts):
        mine = slice(start, start + LEAF)
        most = np.minimum(corner[i:], corner[i]).sum(axis=1)
        open_ = (most >= needed(sizes[start] + sizes[starts[i:]])) & (
            100 * sizes[mine][-1] >= percent * sizes[starts[i:]])
        for j in np.flatnonzero(open_) + i:
            other = slice(starts[j], starts[j] + LEAF)
            common = np.minimum(points[mine][:, None], points[other][None]).sum(axis=2)
            a, b = np.nonzero(common >= needed(sizes[mine][:, None] + sizes[other][None]))
            a, b = a + start, b + starts[j]
            yield a[a < b], b[a < b]


def similar_to(own: np.ndarray, others: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Which of the sorted sets ``others`` are similar enough to the sorted set ``own``; none is empty."""
    sizes = np.array([len(s) for s in others])
    flat = np.concatenate(others)
    shared = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
    common = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * common >= percent * (len(own) + sizes - common)


def _all_sets(texts: pd.Series) -> list[np.ndarray]:
    return [found for _, part in slices(texts) for found in shingle_sets(part, SHINGLE)]


def _hub_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of the members of a group with the hub they were dealt to."""
    sets, node, hub = _all_sets(rows["text"]), rows["node"].to_numpy(), rows["hub"].iat[0]
    found = similar_to(sets[int(np.flatnonzero(node == hub)[0])], sets) & (node != hub)
    return pd.DataFrame({"a": node[found], "b": hub})


def _may_link(sizes: pd.Series, points: pd.Series, other_sizes: pd.Series, other_points: pd.Series) -> pd.Series:
    """Whether the bound leaves it open that two sets are similar."""
    common = np.minimum(unpacked_points(points), unpacked_points(other_points)).sum(axis=1) if len(sizes) else sizes
    return pd.Series((100 + PERCENT) * common >= PERCENT * (sizes + other_sizes))


def _open_pairs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members of a block, in different components, that the bound cannot rule out; ``n`` must be ascending.

    A pair that shares several blocks is looked at in the one with the smallest key only.
    """
    group, keys, block = rows["component"].to_numpy(), np.stack(rows["keys"]), rows["key"].iat[0]
    pairs = [np.empty((2, 0), np.int64)]
    for a, b in possible_links(rows["n"].to_numpy(), unpacked_points(rows["point"])):
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        if len(a):
            least = np.where(keys[a] == keys[b], keys[a], np.iinfo(np.int64).max).min(axis=1)
            pairs.append(np.stack([a, b])[:, least == block])
    first, second = np.concatenate(pairs, axis=1)
    return first, second


def _open_members(rows: pd.DataFrame) -> pd.DataFrame:
    """The members of a block that are in such a pair. Their texts are not needed for this."""
    rows = rows.sort_values("n", ignore_index=True)
    return rows.loc[np.union1d(*_open_pairs(rows)), ["key", "low", "high", "node", "component"]]


def _tree_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the components in one block, no more than it takes to join them."""
    rows = rows.sort_values(["n", "node"], ignore_index=True)
    node, group = rows["node"].to_numpy(), rows["component"].to_numpy(copy=True)
    first, second = _open_pairs(rows)
    used, links = np.union1d(first, second), []
    sets = dict(zip(used.tolist(), _all_sets(rows["text"].iloc[used])))
    order = np.argsort(first, kind="stable")
    for others in np.split(order, np.flatnonzero(np.diff(first[order])) + 1) if len(order) else []:
        a, b = first[others[0]], second[others]
        b = b[group[b] != group[a]]
        for joined in b[similar_to(sets[a], [sets[i] for i in b])] if len(b) else []:
            if group[joined] != group[a]:
                links.append((node[a], node[joined]))
                group[group == group[joined]] = group[a]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def block_members(keyed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``key, node, members, words, who`` of the rows ``node, n, key`` that may link with another one of their block.

    Sets whose sizes differ too much can't be similar, so a member stays only if
    the next smaller or the next larger one of the block is close enough.
    ``members`` and ``words`` are the block's totals, and ``who`` tells blocks
    with different members apart. The rows are shuffled once for all of this.
    """
    block, n = Window.partitionBy("key"), F.col("n").cast("long")
    close = lambda small, large: 100 * small >= percent * large
    by_size = block.orderBy("n")
    fits = keyed.withColumn("fits", close(F.lag(n).over(by_size), n) | close(n, F.lead(n).over(by_size))).where("fits")
    return fits.select("key", "node", F.count("*").over(block).alias("members"), F.sum("n").over(block).alias("words"),
                       F.bit_xor(F.xxhash64("node")).over(block).alias("who"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row per row of ``docs``.

    A document's set has its distinct five-word shingles; with fewer words, the
    whole sequence is one shingle. Documents link when their sets have a
    Jaccard similarity of 0.75 or more, and a component is all that links lead
    to; its id is its smallest ``doc_id``. Null texts and texts without words
    are linked with nothing. Repeated rows are each reported.
    """
    return _with_first(docs).select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key`` of the documents that are not the first of their component.

    The first has the smallest ``doc_id`` (null last), then the smallest
    ``text_key``, the 64-bit hash of the text. So texts that share a ``doc_id``
    are told apart.
    """
    other = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
    return _with_first(docs).where((F.col("n") > 0) & other).select("doc_id", "text_key").distinct()


def _rows_of(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` may be in ``wanted``: all that are, and few others."""
    return with_filter_flag(rows, column, member_filter(wanted, column)).where("may_match").drop("may_match")


def _node_texts(texts: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, text`` of the ``nodes`` that are in ``wanted``."""
    keys = stored(nodes.select("node", "text_key").join(wanted.select("node").distinct(), "node"), "text-keys")
    return stored(_rows_of(texts.select("text_key", "text"), keys, "text_key").dropDuplicates(["text_key"])
                  .join(keys, "text_key").select("node", "text"), "node-texts")


def _with_first(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n`` of each row, and ``first``: the first document of its component, null without words."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    described = stored(texts.mapInPandas(
        _describe, "doc_id long, text_key long, n long, shingle_set long, keys array<long>, point binary"), "shingle-points")
    # Documents with the same set are one node, so groups of copies never meet.
    # Only rows whose set may be repeated are shuffled for that.
    named = described.where("n > 0").select(
        F.col("shingle_set").alias("node"), F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key").alias("least"),
        F.struct("text_key", "n", "keys", "point").alias("d"))
    flagged = with_filter_flag(named, "node", repeat_filter(named, "node"), "repeated")
    nodes = stored(flagged.where("not repeated").select("node", "least", "d.*").unionByName(
        flagged.where("repeated").groupBy("node").agg(F.min("least").alias("least"), F.min("d").alias("d"))
        .select("node", "least", "d.*")), "shingle-nodes")

    keyed = nodes.select("node", F.col("n").cast("int").alias("n"), F.explode("keys").alias("key"))
    near = stored(block_members(keyed), "block-members")
    met_nodes = stored(_rows_of(nodes.drop("least"), near, "node"), "nodes-in-blocks")

    # First each node is compared with one other only: of its blocks' members the
    # one that shares most blocks with others. In a group of near copies that is
    # the text they were made from, so the group is joined at once.
    met = near.groupBy("node").agg(F.sum("members").alias("met"))
    hubs = stored(near.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("hub"))
                  .select("key", F.col("hub.met").alias("met"), F.col("hub.node").alias("hub")), "block-hubs")
    star = stored(near.join(hubs, "key").where("node != hub").groupBy("node", "hub").agg(
        F.count("*").alias("count"), F.max("met").alias("met")).groupBy("node").agg(
        F.max_by("hub", F.struct("count", "met", "hub")).alias("hub")), "nodes-of-hubs")
    may_link = F.pandas_udf(_may_link, "boolean")
    points = met_nodes.select("node", "n", "point")
    of_hub = points.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("point").alias("hub_point"))
    star = stored(star.join(points, "node").join(of_hub, "hub").where(may_link("n", "point", "hub_n", "hub_point"))
                  .select("node", "hub"), "open-nodes-of-hubs")
    # A hub's nodes are dealt into parts, and the hub goes to each of them.
    parts = star.groupBy("hub").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    dealt = star.join(parts, "hub").select("hub", "node", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"))
    with_hub = dealt.unionByName(parts.select("hub", F.col("hub").alias("node"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    hub_texts = _node_texts(texts, met_nodes, with_hub)
    links = stored(with_hub.join(hub_texts, "node").groupBy("hub", "part").applyInPandas(_hub_links, "a long, b long"), "hub-links")
    joined = components(links)

    # Then the rest: in each block, members of different components. Blocks with
    # the same members are one.
    member = near.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_blocks = (member.groupBy("key", "members", "who").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        .groupBy("members", "who").agg(F.min("key").alias("key")).select("key"))
    # A large block is dealt into tiles; every two tiles of it meet in a task,
    # first by their points alone, then those members that are left, with texts.
    tiles = F.ceil(F.greatest(F.col("members") / TILE, F.col("words") / TILE_WORDS)).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(2)), tiles).cast("int")
    dealt = (member.join(mixed_blocks, "key").join(met_nodes, "node")
             .select("key", "node", "component", "n", "point", "keys", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    left = stored(dealt.groupBy("key", "low", "high").applyInPandas(
        _open_members, "key long, low int, high int, node long, component long"), "open-members")
    met_again = (left.join(_rows_of(met_nodes.select("node", "n", "point", "keys"), left, "node"), "node")
                 .join(_node_texts(texts, met_nodes, left), "node"))
    more = stored(met_again.groupBy("key", "low", "high").applyInPandas(_tree_links, "a long, b long"), "tree-links")

    groups = components(links.unionByName(more))
    named = nodes.select("node", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = stored(named.groupBy("component").agg(F.min("least").alias("first")), "component-firsts")
    ids = stored(named.join(least, "component").select(F.col("node").alias("shingle_set"), "first"), "document-components")
    return described.select("doc_id", "text_key", "n", "shingle_set").join(ids, "shingle_set", "left").drop("shingle_set")
