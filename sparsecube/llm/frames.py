"""Shared pieces of the corpus operators: words as column expressions, saved
intermediate tables and joins against small decision tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsecube.sinks.storage import checkpoint_root

# White space between words: space and the ASCII controls tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
# The most bytes of keys a decision table may hold to be sent to every executor.
BROADCAST_BYTES = 8 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from
    there, so that a lost executor costs no recomputation of what lies before."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame, *keys: str) -> DataFrame:
    """``df``, a saved table, marked for broadcast only if its measured size allows it."""
    n_bytes = df.agg(
        F.sum(sum((F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)) for k in keys), F.lit(64)))
    ).first()[0]
    return F.broadcast(df) if (n_bytes or 0) <= BROADCAST_BYTES else df


# Documents without an id are given one below this while they are judged.
NO_ID = -(1 << 62)


def keep_documents(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in what ``judge`` makes of them, with the columns of ``docs``.

    A document without an id is judged by its text, under an id of its own, and still has none
    afterwards. A document that ``docs`` repeats (same id, same text) is returned once, unless
    ``judge`` also returns ``uses``: then as often as that says. Only ids that occur more than
    once are looked at for repeats, so other rows aren't grouped.
    """
    own = NO_ID - F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    named = docs.withColumn("doc_id", F.coalesce("doc_id", own))
    row = named.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    judged = judge(named)
    uses = F.col("uses") if "uses" in judged.columns else F.lit(1)
    ids = judged.groupBy(F.col("doc_id").alias("kept_id")).agg(F.max(uses).alias("uses"))
    rows = row.join(ids, F.col("row.doc_id") == F.col("kept_id")).select("row", "uses")
    repeated = saved(
        named.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("again_id"))
    )
    if not repeated.isEmpty():
        twice = F.col("row.doc_id") == F.col("again_id")
        small = sized(repeated, "again_id")
        first = (
            rows.join(small, twice, "left_semi")
            .groupBy(F.col("row.doc_id"), F.sha2(F.col("row.text"), 256))
            .agg(F.first("row").alias("row"), F.max("uses").alias("uses"))
            .select("row", "uses")
        )
        rows = rows.join(small, twice, "left_anti").unionAll(first)
    if "uses" in judged.columns:
        rows = rows.where("uses > 0").select("row", F.explode(F.sequence(F.lit(1), "uses")))
    return rows.select("row.*").withColumn("doc_id", F.when(F.col("doc_id") > NO_ID, F.col("doc_id")))
