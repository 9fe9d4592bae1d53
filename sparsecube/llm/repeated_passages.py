"""Removing passages of twenty words or more that the corpus has said before.

A first pass counts, in a count-min sketch of fixed size, in how many documents the
anchor of a window occurs; an anchor is the ten-word run in a window of twenty with
the smallest hash, so equal windows have equal anchors, and neighbours mostly share
one. Every partition fills its own sketch and Spark adds them up. The sketch can only
overestimate, so a second pass groups by their full hashes just those windows whose
anchor it finds twice, and no repeated window is lost. On a corpus that fills the
sketch more windows are grouped, with the same result. Repeats inside one document
are found in that document alone, and of equal texts only the first is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.llm.frames import saved, sized
from sparsecube.llm.hashing import run_hashes, word_hashes

WINDOW, ANCHOR = 20, 10
# The sketch has two rows of this many cells; its map of cells counted twice takes 32 MB.
CELL_BITS = 27
# Cells are counted in parts of this size: a list of a part's cells takes four bytes a cell.
PART_BITS = 18
OTHER_STEP = np.uint64(0xAF251AF3B0F025B5)


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The smallest hash of a ten-word run inside each window of twenty words."""
    low = run_hashes(words, ANCHOR)
    for reach in (1, 2, 4):
        low = np.minimum(low[:-reach], low[reach:])
    return np.minimum(low[:-3], low[3:])


def _cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of an anchor in either row of the sketch."""
    mask = np.uint64((1 << CELL_BITS) - 1)
    return (anchors >> np.uint64(64 - CELL_BITS)).astype(np.int64), ((anchors >> np.uint64(8)) & mask).astype(np.int64) + (1 << CELL_BITS)


def repeated_cells(texts: DataFrame) -> np.ndarray:
    """A bit for every cell of the sketch: whether two documents or more count in it."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(found: list[np.ndarray]) -> pa.RecordBatch:
            cells, n = np.unique(np.concatenate([c for x in found for c in _cells(x)] or [np.zeros(0, np.int64)]), return_counts=True)
            packed = (((cells & ((1 << PART_BITS) - 1)) << 1) | (n > 1)).astype("<u4")
            part, first = np.unique(cells >> PART_BITS, return_index=True)
            lists = [x.tobytes() for x in np.split(packed, first[1:])][:len(part)]
            return pa.record_batch({"part": pa.array(part, pa.int64()), "cells": pa.array(lists, pa.binary())})

        found, size = [], 0
        for batch in batches:
            for x in batch["text"]:
                words = word_hashes(x.as_buffer())
                if len(words) >= WINDOW:
                    found.append(np.unique(window_anchors(words)))
                    size += len(found[-1])
                if size > 1_000_000:
                    yield counted(found)
                    found, size = [], 0
        yield counted(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the lists of each part; they follow one another, so one part is held at a time."""

        def bits(part: int, held: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"part": pa.array([part], pa.int64()), "bits": pa.array([np.packbits(held > 1, bitorder="little").tobytes()], pa.binary())})

        last, held = None, None
        for batch in batches:
            for part, cells in zip(batch["part"].to_pylist(), batch["cells"], strict=True):
                if part != last:
                    if held is not None:
                        yield bits(last, held)
                    last, held = part, np.zeros(1 << PART_BITS, np.uint8)
                packed = np.frombuffer(cells.as_buffer(), "<u4")
                at = packed >> 1
                held[at] = np.minimum(held[at] + 1 + (packed & 1), 2)
        if held is not None:
            yield bits(last, held)

    lists = texts.select("text").mapInArrow(sketch, "part long, cells binary")
    merged = lists.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part long, bits binary")
    out = np.zeros((1 << (CELL_BITS + 1 - PART_BITS), 1 << (PART_BITS - 6)), np.uint64)
    for part, packed in merged.collect():  # one bit for each cell of the sketch
        out[part] = np.frombuffer(packed, "<u8")
    return out.reshape(-1)


def candidate_windows(texts: DataFrame, repeated: np.ndarray) -> DataFrame:
    """Windows whose anchor the sketch counts twice: 128-bit hash, document and first start in it."""
    sent = texts.sparkSession.sparkContext.broadcast(repeated)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sent.value
        for batch in batches:
            for doc_id, x in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = word_hashes(x.as_buffer())
                if len(words) < WINDOW:
                    continue
                one, two = _cells(window_anchors(words))
                twice = [(bits[c >> 6] >> (c & 63).astype(np.uint64)) & np.uint64(1) for c in (one, two)]
                starts = np.flatnonzero(twice[0] & twice[1])
                if not len(starts):
                    continue
                hashes, first = np.unique(run_hashes(words, WINDOW)[starts], return_index=True)
                starts = starts[first]
                other = run_hashes(words, WINDOW, OTHER_STEP)[starts]
                yield pa.record_batch({
                    "h1": pa.array(hashes.view(np.int64)), "h2": pa.array(other.view(np.int64)),
                    "doc_id": pa.array(np.full(len(starts), doc_id, np.int64)), "start": pa.array(starts.astype(np.int32)),
                })

    return texts.mapInArrow(search, "h1 long, h2 long, doc_id long, start int")


def _without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out windows said before: all of a copy's, those in ``starts``, and repeats within the text."""
    for batch in batches:
        totals, removed, texts = [], [], []
        for x, starts, copy in zip(batch["text"], batch["starts"], batch["copy"].to_pylist(), strict=True):
            words = x.as_buffer().to_pybytes().split()
            keep = np.ones(len(words), bool)
            if len(words) >= WINDOW:
                hashes = run_hashes(word_hashes(x.as_buffer()), WINDOW)
                again = np.ones(len(hashes), bool)
                if not copy:
                    again[np.unique(hashes, return_index=True)[1]] = False
                    if starts.is_valid:
                        again[starts.values.to_numpy()] = True
                edges = np.zeros(len(words) + 1, np.int64)
                edges[:len(again)] += again
                edges[WINDOW:] -= again
                keep = np.cumsum(edges[:-1]) == 0
            totals.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            texts.append(b" ".join(compress(words, keep.tolist())))
        yield pa.record_batch(
            [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window of twenty words that also starts earlier.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Earlier
    means in a document with a smaller id, or before in the same one; windows are
    judged on the texts as given. Each row gives one row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (UTF-8 bytes), the other words joined by single
    spaces. A null text has no words, and texts under twenty words are never
    touched. Rows that repeat an id aren't compared with each other, rows with a
    null id only with themselves. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digest = F.unhex(F.sha2(text, 256))
    named = docs.where("doc_id is not null").select("doc_id", text.alias("text"), digest.alias("digest"))
    digests = saved(named.select("doc_id", "digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copies = saved(digests.join(first, "digest").where("doc_id > first_id").select("doc_id", "digest").distinct())
    once = named.join(sized(copies, "doc_id", "digest"), ["doc_id", "digest"], "left_anti").select("doc_id", "text")

    windows = candidate_windows(once, repeated_cells(once))
    so_far = Window.partitionBy("h1", "h2").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = windows.withColumn("first_id", F.min("doc_id").over(so_far)).where("doc_id > first_id")  # windows are shuffled once
    starts = saved(later.groupBy("doc_id").agg(F.collect_list("start").alias("starts")))  # no longer than the text

    whole = docs.select("doc_id", text.alias("text"), digest.alias("digest"))
    marked = copies.withColumn("copy", F.lit(True))
    return (
        whole.join(sized(marked, "doc_id", "digest"), ["doc_id", "digest"], "left")
        .join(starts, "doc_id", "left")
        .select("doc_id", "text", "starts", F.coalesce("copy", F.lit(False)).alias("copy"))
        .mapInArrow(_without_windows, "doc_id long, n_words long, n_removed long, kept_text binary")
    )
