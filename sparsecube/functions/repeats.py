"""Finding the few rows whose key comes again, without moving all the others.

Keys that come again are marked in a bitmap by their hash. Its size is fixed, so it goes to
every task, and only the rows it marks need a shuffle. It may mark some other rows too, never
fewer: what is done to marked rows must be right for a row that comes once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has at most so many rows, of 64 bits each.
WORD_BITS = 20


def _word(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - WORD_BITS)


def _bit(key_hash: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(F.lit(63)).cast("int"))


def bitmap(hashes: DataFrame) -> DataFrame:
    """The bitmap of the 64-bit hashes in the only column of ``hashes``."""
    key_hash = F.col(hashes.columns[0])
    return hashes.groupBy(_word(key_hash).alias("_word")).agg(F.bit_or(_bit(key_hash)).alias("_bits"))


def with_mark(rows: DataFrame, key_hash: Column, marked: DataFrame) -> DataFrame:
    """Add ``_again``: whether the bitmap ``marked`` has the hash of the row's key."""
    joined = rows.withColumn("_hash", key_hash).withColumn("_word", _word(F.col("_hash"))).join(F.broadcast(marked), "_word", "left")
    again = F.coalesce(F.col("_bits").bitwiseAND(_bit(F.col("_hash"))) != 0, F.lit(False))
    return joined.withColumn("_again", again).drop("_hash", "_word", "_bits")


def fingerprint(*values: Column) -> Column:
    """128 bits that stand for ``values``, to group by instead of long labels. Nulls inside an array are skipped."""
    return F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))
