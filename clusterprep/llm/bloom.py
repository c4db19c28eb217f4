"""Bloom filters of bounded size, built and tested with DataFrame operations.

A key sets one bit. More bits for each would have to be shuffled too, and let
through no fewer of the other keys once a filter is well filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterprep.llm.stored import free_name

# Bits in one block of the filter: what one bitmap of bitmap_construct_agg holds.
BLOCK_BITS = 32_768

# Default size of the filter. Its blocks take 16 MB at most, whatever the input.
FILTER_BITS = 2 ** 27

# A filter that is fitted to its keys has this many bits for each, but takes 64 MB at most.
BITS_PER_KEY = 32
MAX_FILTER_BITS = 2 ** 29


def fitting_bits(keys: int) -> int:
    """The size of a filter for so many keys: a power of two."""
    return min(max(2 ** (BITS_PER_KEY * keys - 1).bit_length(), BLOCK_BITS), MAX_FILTER_BITS)


def _block(key: Column, filter_bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(filter_bits // BLOCK_BITS)).cast("int")


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(BLOCK_BITS))


def _is_set(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0


def _blocks(keys: DataFrame, column: str, filter_bits: int, marks: int) -> DataFrame:
    key = F.col(column)
    places = keys.select(_block(key, filter_bits).alias("block"), _place(key).alias("place"))
    often = places.groupBy("block", "place").count().where(F.col("count") >= marks)
    return often.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))


def repeat_filter(keys: DataFrame, column: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Filter for the values that occur in two or more rows of ``keys``.

    It has at most ``filter_bits / 32,768`` rows of 4 KB, so it can always be
    broadcast. Beyond about one key per four bits it lets more other values
    through, which costs time but never changes a result.
    """
    return _blocks(keys, column, filter_bits, marks=2)


def member_filter(keys: DataFrame, column: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Filter for the values that occur in ``keys`` at all; of the same bounded size."""
    return _blocks(keys, column, filter_bits, marks=1)


def with_filter_flag(rows: DataFrame, column: str, blocks: DataFrame, name: str = "may_match",
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with the boolean ``name``: false only where ``column`` is certainly not in the filter."""
    key, block, bits = F.col(column), free_name(rows, "_block"), free_name(rows, "_bits")
    probed = (rows.withColumn(block, _block(key, filter_bits))
              .join(F.broadcast(blocks.select(F.col("block").alias(block), F.col("bits").alias(bits))), block, "left"))
    return probed.withColumn(name, F.coalesce(_is_set(F.col(bits), _place(key)), F.lit(False))).drop(block, bits)


def without_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``column`` is in ``ids``; only rows that may be meant are shuffled."""
    flag = free_name(docs, "_may_match")
    flagged = with_filter_flag(docs, column, member_filter(ids, column), flag)
    stay = flagged.where(~F.col(flag)).drop(flag)
    return stay.unionByName(flagged.where(flag).drop(flag).join(ids.select(column), column, "left_anti")
                            .select(docs.columns))
