"""A blocked Bloom filter in DataFrame terms: a small stand-in for a large set of keys.

All bits of one key lie in one block of 512 bits. A join on the block brings a
row everything it needs, and the filter is built by a plain aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 12
#: 64 bytes each: 16 MB in each executor. More keys fill the blocks more, so more rows pass than belong to the set.
MAX_BLOCKS = 1 << 18
WORDS = [f"bloom{i}" for i in range(8)]


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: str) -> list[Column]:
    """One bit for each of the eight words of a key's block, from six bits of a second hash each."""
    second = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(second, 6 * i).bitwiseAND(63).cast("int")) for i in range(len(WORDS))]


def with_possible(rows: DataFrame, key: str, keys: DataFrame, size: int) -> DataFrame:
    """``rows`` with a column possible: false if their key is surely not among ``keys``, which has about ``size`` rows.

    A null key is not among them.
    """
    blocks = min(max(size * BITS_PER_KEY // 512, 1), MAX_BLOCKS)
    table = keys.groupBy(_block(key, blocks).alias("block")).agg(
        *[F.bit_or(bit).alias(word) for word, bit in zip(WORDS, _bits(key), strict=True)])
    possible = F.col(key).isNotNull()
    for word, bit in zip(WORDS, _bits(key), strict=True):
        possible = possible & (F.col(word).bitwiseAND(bit) != 0)
    # At most MAX_BLOCKS rows.
    return (rows.withColumn("block", _block(key, blocks)).join(F.broadcast(table), "block", "left")
            .withColumn("possible", F.coalesce(possible, F.lit(False))).drop("block", *WORDS))
