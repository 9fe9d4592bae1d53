"""Exact duplicates by content-defined chunk recipes.

Every text is cut where its own bytes say so, so that equal texts are cut alike
wherever they lie. A chunk goes by a short identifier, and a document becomes the
ordered list of its chunks' identifiers, its recipe. The table of chunks holds every
different chunk once and shows which identifiers stand for several; only there the
digests of the chunks decide. Documents are compared by recipe, so a long text never
moves between executors; about one byte in twenty-five does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.frames import saved, sized

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Bytes a cut depends on, and the mean chunk length in bytes (a power of two).
CONTEXT = 32
MEAN_CHUNK = 1024
# Bits of a chunk's identifier, and the rows from which a group of copies is sent to its rows.
ID_BITS, LARGE_GROUP = 64, 10_000
GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Where chunks of ``data`` end: each place where a hash of the 32 bytes before it hits zero."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    reach = 1
    while reach < CONTEXT and reach < len(h):
        h[reach:] += h[:-reach] << np.uint32(reach)
        reach *= 2
    ends = np.flatnonzero(h >> np.uint32(32 - MEAN_CHUNK.bit_length() + 1) == 0) + 1
    return [*ends[ends < len(data)].tolist(), len(data)]


def recipe(data: bytes) -> list[bytes]:
    """The digests of the chunks of ``data`` in order; an empty text has one empty chunk."""
    start, out = 0, []
    for end in cut_points(data):
        out.append(hashlib.sha256(data[start:end]).digest())
        start = end
    return out


def recipes(docs: DataFrame, id_bits: int = ID_BITS) -> DataFrame:
    """Id and digest of the normalised text of every row of ``docs``, and identifier and digest of its chunks in order."""
    unused = np.uint64(64 - id_bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_buffer().to_pybytes().translate(LOWER) for x in batch["text"]]
            digests = [recipe(t) for t in texts]
            ids = [(np.frombuffer(b"".join(d), "<u8")[::4] >> unused).view(np.int64) for d in digests]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                "ids": pa.array(ids, pa.list_(pa.int64())),
                "digests": pa.array(digests, pa.list_(pa.binary())),
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", text.alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, text_sha256 string, ids array<long>, digests array<binary>"
    )


def chunk_table(cut: DataFrame) -> DataFrame:
    """Every different chunk of the recipes once: ``id``, ``digest`` and ``uses``, how often it stands in them."""
    chunks = cut.select(F.explode(F.arrays_zip("ids", "digests")).alias("chunk"))
    return chunks.groupBy(F.col("chunk.ids").alias("id"), F.col("chunk.digests").alias("digest")).agg(F.count("*").alias("uses"))


def told_apart(cut: DataFrame) -> DataFrame:
    """``cut`` with ``apart``: place and digest of the chunks whose identifier another chunk has too; mostly none."""
    shared = saved(chunk_table(cut).groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"))
    chunks = cut.select("row", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "chunk"))
    unclear = chunks.join(sized(shared, "id"), F.col("chunk.ids") == F.col("id"), "left_semi")
    apart = unclear.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", F.hex("chunk.digests")))).cast("string").alias("apart"))
    return cut.join(sized(saved(apart), "apart"), "row", "left").withColumn("apart", F.coalesce("apart", F.lit("")))


def group_copies(docs: DataFrame, id_bits: int = ID_BITS) -> DataFrame:
    """Find documents with the same text but for the case of A to Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each row
    of ``docs`` gives one row: ``doc_id``, ``keep_id`` (the largest id of its
    group, whose row stays), ``group_size`` in rows, ``kept``, ``text_sha256``
    of the normalised text and ``n_chunks``. A null text equals an empty one. A
    null id is kept only if the whole group has none. Rows that repeat an id and
    its text are one document and share its verdict. Texts of any length are read
    whole. An empty table gives none.
    """
    cut = told_apart(saved(recipes(docs, id_bits).withColumn("row", F.monotonically_increasing_id())))
    key = ["ids", "apart"]
    cut = cut.select("doc_id", "text_sha256", *key)
    groups = saved(cut.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # Rows of large groups are matched where they lie, so that no task gets a whole one.
    large = cut.join(sized(groups.where(F.col("group_size") >= LARGE_GROUP), *key), key, "left")
    small = groups.where(F.col("group_size") < LARGE_GROUP)
    rows = large.where("group_size is not null").unionByName(large.where("group_size is null").select(*cut.columns).join(small, key))
    return rows.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", F.size("ids").alias("n_chunks"),
    )
