"""Passages that say the same words over and over: all periodic runs of a text.

A run is a stretch of words that repeats with a period at least twice and can't be extended
to either side. Runs are found with string synchronising sets (Kempa and Kociumaka 2019): at
scale ``t`` a position is chosen if the smallest hash of the ``t`` words at it and at each of
the next ``t`` positions stands at either end. Equal stretches of ``2 t`` words are thus
chosen alike, so a run with a period of three to six times ``t`` holds two chosen positions
one period apart with the same words behind them. Such pairs propose periods, which are then
extended as far as they hold. Stretches with a period of at most a third of ``t`` are no use
as marks and are left out of the choice; being runs of smaller scales they are known by
then, and two of them that touch propose the periods which would be missed.

Stretches are compared exactly, by ranks of all stretches of 1, 2, 4, ... words. A text in
which no four words come twice has no run, and most are done with then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.hashing import mixed

SHORTEST = 12
# Periods up to this many words are found by comparing each word with the one so far behind.
NEAR = 5
NEVER = np.uint64(2**64 - 1)


class Stretches:
    """Ranks of the stretches of 1, 2, 4, ... words of a text; equal stretches have equal ranks."""

    def __init__(self, ids: np.ndarray) -> None:
        self.n, self.ranks = len(ids), [ids]
        while len(last := self.ranks[-1]) > (half := 1 << (len(self.ranks) - 1)):
            pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
            different, rank = np.unique(pairs, return_inverse=True)
            if len(different) == len(pairs):  # nor is anything longer repeated
                break
            self.ranks.append(rank)

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from ``i`` on equal those from ``j`` on; ``i`` and ``j`` differ."""
        start, i, j = i, i.copy(), j.copy()
        for k in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[k]
            fits = np.maximum(i, j) < len(rank)
            same = fits & (rank[np.where(fits, i, 0)] == rank[np.where(fits, j, 0)])
            i += same.astype(np.int64) << k
            j += same.astype(np.int64) << k
        return i - start

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words before ``i`` equal those before ``j``."""
        start, i, j = i, i.copy(), j.copy()
        for k in range(len(self.ranks) - 1, -1, -1):
            rank, fits = self.ranks[k], np.minimum(i, j) >= 1 << k
            same = fits & (rank[np.where(fits, i - (1 << k), 0)] == rank[np.where(fits, j - (1 << k), 0)])
            i -= same.astype(np.int64) << k
            j -= same.astype(np.int64) << k
        return start - i

    def extended(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Rows of start, end and period: how far each period holds around ``at``, if at least twice."""
        start, end = at - self.behind(at, at + period), at + period + self.ahead(at, at + period)
        return np.unique(np.stack([start, end, period], 1)[end - start >= 2 * period], axis=0)


def near_runs(ids: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of start, end and period for periods up to ``NEAR``."""
    for period in range(1, min(NEAR, len(ids) // 2) + 1):
        edges = np.flatnonzero(np.diff(ids[:-period] == ids[period:], prepend=False, append=False))
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= 2 * period
        yield np.stack([start[long], end[long], np.full(long.sum(), period)], 1)


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """``runs`` without those that cover the same words as one with a smaller period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[:len(runs)]]


def synchronising(stretches: Stretches, k: int, runs: np.ndarray) -> np.ndarray:
    """Positions chosen at scale ``2**k``; ``runs`` has all runs with a period up to a third of it."""
    scale, rank = 1 << k, stretches.ranks[k]
    value = mixed(rank.astype(np.uint64) + np.uint64(k + 1))
    inside = np.zeros(len(value) + 1, np.int64)
    tight = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    np.add.at(inside, tight[:, 0], 1)
    np.add.at(inside, tight[:, 1] - scale + 1, -1)
    value[np.cumsum(inside[:-1]) > 0] = NEVER
    if len(value) <= scale:
        return np.zeros(0, np.int64)
    low = value
    for step in range(k):
        low = np.minimum(low[:-(1 << step)], low[1 << step:])
    low = np.minimum(low[:-1], low[1:])
    return np.flatnonzero(((low == value[:-scale]) | (low == value[scale:])) & (low != NEVER))


def touching(stretches: Stretches, scale: int, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods (three to six times ``scale``) at which two touching runs of one small period agree."""
    tight = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= 3 * scale)]
    tight = tight[np.lexsort((tight[:, 0], tight[:, 2]))]
    for (a, a_end, small), (b, b_end, other) in zip(tight[:-1].tolist(), tight[1:].tolist(), strict=True):
        if small != other or b > a_end + 1:
            continue
        rank, reach = stretches.ranks[small.bit_length() - 1], small - (1 << (small.bit_length() - 1))
        x, y = a_end - small, np.arange(b, b + small)
        same = y[(rank[y] == rank[x]) & (rank[y + reach] == rank[x + reach])]
        if len(same):
            first = 3 * scale + (int(same[0]) - x - 3 * scale) % small
            period = np.arange(first, min(6 * scale, b_end - a), small)
            at = np.maximum(a, b - period)
            fits = (at < a_end) & (at + period < b_end)
            yield at[fits], period[fits]


def find_runs(ids: np.ndarray) -> np.ndarray:
    """All runs of at least ``SHORTEST`` words in a text given as word numbers: start, end, period."""
    stretches = Stretches(ids)
    if len(stretches.ranks) < 3:  # no four words come twice
        return np.zeros((0, 3), np.int64)
    runs = smallest_periods(np.concatenate(list(near_runs(ids))))
    for k in range(1, len(stretches.ranks) - 1):
        scale, context = 1 << k, stretches.ranks[k + 1]
        chosen = synchronising(stretches, k, runs)
        chosen = chosen[np.bincount(context)[context[chosen]] > 1]
        words, found = context[chosen], [*touching(stretches, scale, runs)]
        for ahead in range(1, len(chosen)):
            apart = chosen[ahead:] - chosen[:-ahead]
            near = apart < 6 * scale
            if not near.any():
                break
            pair = np.flatnonzero(near & (apart >= 3 * scale) & (words[ahead:] == words[:-ahead]))
            found.append((chosen[pair], apart[pair]))
        found = [stretches.extended(at, period) for at, period in found if len(at)]
        if found:
            runs = smallest_periods(np.concatenate([runs, *found]))
    runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, columns, texts = [0], [np.zeros((0, 3), np.int64)], []
        for x in batch["text"]:
            words = x.as_buffer().to_pybytes().split()
            number: dict[bytes, int] = {}
            ids = np.fromiter(map(number.setdefault, words, range(len(words))), np.int64, len(words))
            runs = find_runs(ids) if len(words) >= SHORTEST else columns[0]
            if len(runs):
                said = np.zeros(len(words) + 1, np.int64)
                np.add.at(said, runs[:, 0] + runs[:, 2], 1)
                np.add.at(said, runs[:, 1], -1)
                words = compress(words, (np.cumsum(said[:-1]) == 0).tolist())
            counts.append(counts[-1] + len(runs))
            columns.append(runs)
            texts.append(b" ".join(words))
        start, end, period = np.concatenate(columns).T
        runs = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
        yield pa.record_batch(
            [batch["doc_id"], pa.ListArray.from_arrays(pa.array(counts, pa.int32()), runs), pa.array(texts, pa.binary())],
            ["doc_id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every periodic run of words in each text, and the text with each run said once.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words end at
    ASCII white space and are compared exactly. Each row gives one row: ``doc_id``, ``runs``
    (``start`` and ``length`` in words and ``period``, the smallest; by start, then period) and
    ``collapsed`` (UTF-8 bytes): the words that no run holds after its first period, joined by
    single spaces. A run has twelve words or more and at least two periods. A null or empty
    text has no runs. Repeated rows each give their own, null ids stay null, and an empty table
    gives an empty result. A text is worked on whole; that takes about 200 bytes of memory for each word.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", text).mapInArrow(_text_runs, f"doc_id long, runs {runs}, collapsed binary")


def run_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_runs``, the longest run and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times length by
    period, rounded down) are those of the longest run, the first and then the one with the
    smallest period of several; null without runs.
    """
    longest = F.sort_array(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(longest, F.lit(0)).alias("best"),
        F.sha2(F.concat_ws("", F.transform(line, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, start, period = -F.col("best.col1"), F.col("best.start"), F.col("best.period")
    return found.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
