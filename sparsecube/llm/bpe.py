"""Byte-level BPE encoding and decoding with a published rank file.

A text is split by the tokenizer's pattern; every piece is encoded by itself, so
the pieces a batch has not met yet are encoded together as rows of a padded numpy
matrix, one matrix for each range of lengths. In every round each row merges its
leftmost pair of lowest rank; pair ranks come from a hash table in two arrays,
and removing the merged cell compacts the matrix by one column. Token ids are kept
as packed little-endian unsigned 32-bit integers, the form training jobs map into
memory.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces up to this many bytes are rows of a matrix; longer ones are merged by a heap.
MATRIX_BYTES = 128
# Encoded pieces a worker remembers between batches.
REMEMBERED_PIECES = 200_000
# Characters of text whose new pieces are encoded together.
GROUP_CHARS = 1_000_000
# Rows whose texts, ids and decoded bytes a worker holds at once.
GROUP_ROWS = 2_000
NO_PAIR = np.uint32(0xFFFFFFFF)


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file in rank order (one base64 token and its rank a line)."""
    rows = spark.read.text(path).collect()  # a vocabulary, not data: its size is the tokenizer's
    ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in (r[0].split() for r in rows if r[0]))
    if [r for r, _ in ranks] != list(range(len(ranks))):
        raise ValueError(f"{path} does not list ranks 0 to n once each")
    return [token for _, token in ranks]


class Codec:
    """Encodes pieces and decodes ids by a list of tokens in rank order."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = np.array(tokens, object)
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.byte_rank = np.array([self.rank[bytes([b])] for b in range(256)], np.uint32)
        self.pieces: dict[str, bytes] = {}
        pairs = {
            (self.rank[t[:k]] << 32) | self.rank[t[k:]]: i
            for i, t in enumerate(tokens)
            for k in range(1, len(t))
            if t[:k] in self.rank and t[k:] in self.rank
        }
        self._build(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.uint32, len(pairs)))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _build(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing: a key lies in the first free slot after its own."""
        self.bits = max(4, int(len(keys) * 4).bit_length())
        size = 1 << self.bits
        self.keys, self.ranks, self.probes = np.full(size + 64, ~np.uint64(0)), np.full(size + 64, NO_PAIR), 1
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == ~np.uint64(0)]
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], ranks[put]
            left = np.setdiff1d(left, put, assume_unique=True)
            slots[left] += 1
            self.probes += bool(len(left))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's token, or ``NO_PAIR``."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right
        slots, out = self._slots(keys), np.full(keys.shape, NO_PAIR)
        for k in range(self.probes):
            hit = self.keys[slots + k] == keys
            out[hit] = self.ranks[slots[hit] + k]
        return out

    def _encode_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length, as rows of one matrix padded with ``NO_PAIR``."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_rank[raw], NO_PAIR)
        pairs = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            best = pairs.argmin(1) if pairs.shape[1] else np.zeros(len(rows), np.int64)
            at = np.arange(len(rows))
            rank = pairs[at, best] if pairs.shape[1] else np.full(len(rows), NO_PAIR)
            done = rank == NO_PAIR
            packed, step = ids[done].astype("<u4", copy=False).tobytes(), 4 * ids.shape[1]
            sizes = 4 * (ids[done] != NO_PAIR).sum(1)
            for k, (row, size) in enumerate(zip(rows[done].tolist(), sizes.tolist(), strict=True)):
                out[row] = packed[k * step:k * step + size]
            rows, ids, pairs, best, rank = (x[~done] for x in (rows, ids, pairs, best, rank))
            if not len(rows):
                break
            at, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[at, best] = rank
            keep = np.ones(ids.shape, bool)
            keep[at, best + 1] = False
            ids = ids[keep].reshape(len(rows), width)
            pairs = pairs[keep[:, 1:]].reshape(len(rows), width - 1)
            after = best < width - 1
            pairs[at[after], best[after]] = self.pair_ranks(ids[at[after], best[after]], ids[at[after], best[after] + 1])
            before = best > 0
            pairs[at[before], best[before] - 1] = self.pair_ranks(ids[at[before], best[before] - 1], ids[at[before], best[before]])
        return out

    def _encode_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, in time n log n: a heap of pairs over a linked list."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (r := self.rank.get(parts[i] + parts[after[i]])) is not None:
                heapq.heappush(heap, (r, i, parts[i], parts[after[i]]))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = a + b, b"", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.rank[p] for p in parts if p], "<u4").tobytes()

    def learn(self, new: list[str]) -> None:
        """Encode ``new`` pieces into the memory of pieces, one matrix for each range of lengths."""
        by_width: dict[int, list[str]] = {}
        for piece in new:
            by_width.setdefault((len(piece.encode()) + 3) // 4, []).append(piece)
        for width, pieces in by_width.items():
            if 4 * width > MATRIX_BYTES:
                self.pieces.update((x, self._encode_long(x.encode())) for x in pieces)
                continue
            for start in range(0, len(pieces), 20_000):
                part = pieces[start:start + 20_000]
                self.pieces.update(zip(part, self._encode_rows([x.encode() for x in part]), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text; pieces new to a group of texts are encoded together."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (size == 0 or size < GROUP_CHARS):
                size += len(texts[end]) + 1
                end += 1
            split = [regex.findall(PATTERN, text) for text in texts[start:end]]
            if len(self.pieces) > REMEMBERED_PIECES:
                self.pieces.clear()
            self.learn(list(set().union(*split).difference(self.pieces)))
            yield from (b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split)
            start = end

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ``ids`` stand for."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")])


@functools.lru_cache(maxsize=1)
def _codec(tokens: tuple[bytes, ...]) -> Codec:
    return Codec(list(tokens))


# Steps of a worker: the column that one reads, the binary column that it makes, and how.
ENCODE = ("text", "ids", lambda codec, texts: codec.encode(texts))
DECODE = ("ids", "bytes", lambda codec, ids: map(codec.decode, ids))


def _mapped(rows: DataFrame, steps: list[tuple[str, str, Callable[[Codec, list], Iterable[bytes]]]],
            tokens: list[bytes], kept: list[str]) -> DataFrame:
    """The columns ``kept`` of ``rows`` and those that ``steps`` make, one after the other in the same worker."""
    vocabulary = rows.sparkSession.sparkContext.broadcast(tuple(tokens))
    names = [*kept, *(target for _, target, _ in steps)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_ROWS):
                part = batch.slice(start, GROUP_ROWS)
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                for source, target, convert in steps:
                    columns[target] = pa.array(convert(codec, columns[source].to_pylist()), pa.binary())
                yield pa.record_batch([columns[name] for name in names], names)

    schema = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept] + [f"{target} binary" for _, target, _ in steps]
    return rows.mapInArrow(run, ", ".join(schema))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encode the whole text of every row of ``docs``: ``doc_id`` and packed ``ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and gives no ids. Repeated rows are each returned; an
    empty table gives an empty result. No text is treated as a special token.
    """
    return _mapped(_texts(docs), [ENCODE], tokens, ["doc_id"])


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``doc_id``, ``ids`` and their ``bytes``, for every row of packed ``ids``."""
    return _mapped(encoded.select("doc_id", "ids"), [DECODE], tokens, ["doc_id", "ids"])


def round_trip(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """What :func:`decode` makes of :func:`encode`, by one worker a task instead of two that each hold the vocabulary."""
    return _mapped(_texts(docs), [ENCODE, DECODE], tokens, ["doc_id"])


def token_digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the text decoded from them."""
    return round_trip(docs, tokens).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
