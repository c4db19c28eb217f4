"""Token counts of documents, with a cache of counts by content digest.

Tokenizing is the expensive step, so each distinct text is encoded once for
each tokenizer. Counts are stored under the digest of the text and the digest
of the tokenizer file; a later run encodes only texts it has not seen.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterprep.llm.bloom import repeat_filter, with_filter_flag
from clusterprep.llm.stored import stored
from clusterprep.storage import new_run_dir, path_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def read_tokenizer(path: str) -> tuple[bytes, str]:
    """The tokenizer file's content and its digest, which names its version."""
    with open(path, "rb") as f:
        content = f.read()
    return content, hashlib.sha256(os.path.basename(path).encode() + b"\0" + content).hexdigest()


def _counter(kind: str, content: bytes):
    """A function from a list of texts to their token counts."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(pieces.encode(t)) for t in texts]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoding = _byte_level_encoding(json.loads(content))

    def count(text: str) -> int:
        if encoding:
            try:
                return len(encoding.encode(text, allowed_special="all"))
            except ValueError:  # its splitter gives up on very long runs of white space
                pass
        return len(tokenizer.encode(text, add_special_tokens=False))

    return lambda texts: [count(t) for t in texts]


# How byte-level vocabularies split a text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level_encoding(spec: dict):
    """A ``tiktoken`` encoding equal to a plain byte-level BPE file, else None.

    It is several times faster. It applies where tokens are numbered in the
    order of their merges and special tokens match their exact strings.
    """
    model, split, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "ignore_merges", "unk_token", "byte_fallback",
                                                "continuing_subword_prefix", "end_of_word_suffix"))
             and all(t["special"] and not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in added))
    if not plain:
        return None
    import tiktoken

    special = {t["content"]: t["id"] for t in added}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    made = [model["vocab"][m.replace(" ", "", 1)] for m in merges]
    if made != list(range(256, 256 + len(made))):
        return None
    # Printable bytes stand for themselves; the others were moved up from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _encode(kind: str, content):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(kind, content.value)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": count(batch["text"].tolist())})
    return encode


def _cached(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    if path_exists(spark, cache_path):
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    else:
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return cache.where(F.col("tokenizer") == version).select("digest", "n_tokens")


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None,
                 limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_path`` is a ``tokenizers`` file (.json) or a ``sentencepiece``
    model (.model), read here and sent to the tasks. No special tokens are
    added and nothing is cut or padded. Null text counts as empty. Repeated
    rows are each counted; columns other than ``doc_id`` and ``text`` are
    ignored.

    ``cache_path`` names a Parquet folder of counts that this call reads and
    appends to; by default a new one below the shared folder. One call at a
    time may write to a cache.
    """
    spark = docs.sparkSession
    content, version = read_tokenizer(tokenizer_path)
    cache_path = cache_path or new_run_dir(spark, "token-cache")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    rows = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"),
                  "content-digests")

    # A text that occurs once and is not in the cache is encoded where it is
    # read. Only the others move, to find one copy of each that is not cached.
    known = _cached(spark, cache_path, version)
    seen = rows.select("digest").unionByName(known.select("digest")).unionByName(known.select("digest"))
    flagged = with_filter_flag(texts.select("digest", "text"), "digest", repeat_filter(seen, "digest"))
    alone = flagged.where(~F.col("may_match")).select("digest", "text")
    shared = (flagged.where("may_match").select("digest", "text")
              .join(known, "digest", "left_anti")
              .groupBy("digest").agg(F.first("text").alias("text")))
    sent = spark.sparkContext.broadcast(content)
    kind = os.path.splitext(tokenizer_path)[1]
    misses = alone.unionByName(shared).mapInPandas(_encode(kind, sent), "digest binary, n_tokens long")
    misses.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    return rows.join(_cached(spark, cache_path, version), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
