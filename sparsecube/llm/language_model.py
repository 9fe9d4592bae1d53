"""How likely every text is: a byte model that mixes hashed contexts, and word counts beside it.

A text, its letters A to Z lower-cased, is a row of bytes and an end mark, and each of these a
short row of bits under a prefix code of the corpus. Several predictors guess each bit, each by
how often it was set after the same last 2, 3 or 5 bytes in the training texts. Their guesses
are added up with weights that depend on how certain the longest context is, and the sum is
corrected by how far such sums have been off. Weights and corrections start alike in every text
and are learned while it is read, a block at a time. The bits' probabilities multiply to that of
the text.

Bits are counted over all training texts, in cells found by hash: every task counts its own and
Spark adds them up. So is every word of the training texts, whose table grows with them. The
words of a text are looked up in it by a join, but for the few that make up most of a corpus.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.frames import saved

ORDERS = (2, 3, 5)
# Each context length has this many cells, counted and sent to the executors in parts.
CELL_BITS, PART_BITS = 20, 16
END = 256
# Bytes whose bits are looked at together, and the bits after which weights are learned again.
PIECE, FIRST_BLOCK, LAST_BLOCK = 1 << 15, 2048, 8192
# A guess is the logarithm of the odds in sixteenths.
UNIT, PRIOR = 16, 0.2
BUCKETS = 32
START_WEIGHT, RATE, SHIFT_RATE = 0.4, 0.005, 0.02
# A word that is more than one in this many of all tokens is sent to every executor: no more than so many can be.
FREQUENT = 1 << 18
# Different words held by a task before their counts are handed on.
HELD_WORDS = 500_000
END_WORD = b" "  # no word holds a space

_RANDOM = np.random.default_rng(17)
NODE = _RANDOM.integers(0, 1 << CELL_BITS, END + 1)
MIX = _RANDOM.integers(0, 2**63, len(ORDERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ByteCode:
    """A prefix code for bytes and the end mark, short for frequent ones: the choices on the way to each."""

    def __init__(self, counts: np.ndarray) -> None:
        heap = [(int(n), symbol, [symbol]) for symbol, n in enumerate(counts)]
        heapq.heapify(heap)
        ways: list[list[tuple[int, int]]] = [[] for _ in heap]
        node = 0
        while len(heap) > 1:
            (n, first, ones), (m, second, zeros) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, symbols in ((1, ones), (0, zeros)):
                for symbol in symbols:
                    ways[symbol].append((node, bit))
            heapq.heappush(heap, (n + m, min(first, second), ones + zeros))
            node += 1
        self.length = np.array([len(way) for way in ways])
        self.start = np.cumsum(self.length) - self.length
        self.node, self.bit = np.array([step for way in ways for step in reversed(way)]).T

    def bits(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of bits of each of ``symbols``, and the place in the code and value of every bit."""
        length = self.length[symbols]
        at = np.arange(length.sum()) + np.repeat(self.start[symbols] - np.cumsum(length) + length, length)
        return length, self.node[at], self.bit[at]


def coded(texts: list[bytes], code: ByteCode) -> Iterator[tuple[list[tuple[int, int]], list[np.ndarray], np.ndarray]]:
    """The bits of ``texts`` in groups: whose they are, their cell for each context length and their values.

    Short texts share a group and long ones take several; the first part lists the number of
    each text in the group and where its bits end.
    """
    group, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text) + 1, PIECE):
            group.append((number, text[max(start - 8, 0):start].rjust(8, b"\0"), text[start:start + PIECE], start + PIECE > len(text)))
            size += len(group[-1][2])
            if size >= PIECE:
                yield _coded_group(group, code)
                group, size = [], 0
    if group:
        yield _coded_group(group, code)


def _coded_group(group: list[tuple[int, bytes, bytes, bool]], code: ByteCode) -> tuple[list[tuple[int, int]], list[np.ndarray], np.ndarray]:
    data = b"".join(before + piece + b"\0" for _, before, piece, _ in group)
    n_symbols = np.array([len(piece) + ends for _, _, piece, ends in group])
    last = np.cumsum(n_symbols)
    first_at = np.cumsum([0] + [len(piece) + 9 for _, _, piece, _ in group[:-1]])
    at = np.arange(last[-1]) + np.repeat(first_at - last + n_symbols, n_symbols)
    before = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))[at]  # the eight bytes before each symbol
    symbols = np.frombuffer(data, np.uint8)[8:][at].astype(np.int64)
    symbols[last[[ends for _, _, _, ends in group]] - 1] = END
    length, node, bit = code.bits(symbols)
    place, cells = NODE[node], []
    for order, odd in zip(ORDERS, MIX, strict=True):
        context = (before >> np.uint64(64 - 8 * order)) * odd
        context = (context ^ (context >> np.uint64(32))) * odd >> np.uint64(64 - CELL_BITS)
        cells.append(np.repeat(context.astype(np.int64), length) ^ place)
    ends = np.cumsum(length)[last - 1].tolist()
    return [(number, end) for (number, *_), end in zip(group, ends, strict=True)], cells, bit


def normalised(x: pa.Scalar) -> bytes:
    return x.as_buffer().to_pybytes().lower()  # of bytes, only A to Z


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and how often it stands in the texts; ``END_WORD`` counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(held: Counter) -> pa.RecordBatch:
            return pa.record_batch([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            held[END_WORD] += len(batch)
            for x in batch["text"]:
                held.update(normalised(x).split())
                if len(held) > HELD_WORDS:
                    yield out(held)
                    held = Counter()
        yield out(held)

    return docs.select("text").mapInArrow(count, "word binary, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def byte_counts(counts: DataFrame) -> np.ndarray:
    """How often each byte and the end mark stand in the texts that ``counts`` was made from.

    White space is taken as single spaces. Every byte counts once more, so that all have a code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(END)
        for batch in batches:
            words, n = batch["word"], batch["n"].to_numpy()
            data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
            length = np.array([len(x.as_buffer()) for x in words], np.int64)
            total += np.bincount(data, np.repeat(n, length), END)
            total[32] += n.sum()
        yield pa.record_batch({"byte": pa.array(np.arange(END)), "n": pa.array(total)})

    found = counts.where(F.col("word") != F.lit(END_WORD)).mapInArrow(count, "byte long, n double").groupBy("byte").agg(F.sum("n"))
    out = np.ones(END + 1)
    for byte, n in found.collect():  # 256 rows
        out[byte] += n
    out[END] += counts.where(F.col("word") == F.lit(END_WORD)).agg(F.sum("n")).first()[0] or 0
    return out


def learned_odds(docs: DataFrame, code: ByteCode) -> np.ndarray:
    """For each context length and cell, the logarithm of the odds that a bit there is set, over all texts."""
    sent = docs.sparkSession.sparkContext.broadcast(code)
    slots = 1 << (CELL_BITS + 1)  # a cell has one for clear and one for set bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ORDERS), slots), np.uint32)
        for batch in batches:
            for _, cells, bit in coded([normalised(x) for x in batch["text"]], sent.value):
                for row, of_order in zip(counts, cells, strict=True):
                    np.add.at(row, of_order * 2 + bit, np.uint32(1))
        parts = counts.reshape(-1, 1 << PART_BITS)
        for part, held in enumerate(parts):
            for scale in (1, 1 << 8, 1 << 16, 1 << 24):  # digits of the counts: mostly small ones
                digit = (held // scale).astype(np.uint8)
                at = np.flatnonzero(digit)
                if len(at):
                    yield pa.record_batch({
                        "part": pa.array([part], pa.int64()), "scale": pa.array([scale], pa.int64()),
                        "slots": pa.array([at.astype("<u2").tobytes()], pa.binary()), "digits": pa.array([digit[at].tobytes()], pa.binary()),
                    })

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def odds(part: int, held: np.ndarray) -> pa.RecordBatch:
            value = np.log((held[1::2] + PRIOR) / (held[::2] + PRIOR)) * UNIT
            packed = np.clip(np.rint(value), -127, 127).astype(np.int8).tobytes()
            return pa.record_batch({"part": pa.array([part], pa.int64()), "odds": pa.array([packed], pa.binary())})

        last, held = None, np.zeros(0)
        for batch in batches:  # the rows of a part follow one another
            for part, scale, at, digits in zip(*(batch[c] for c in ("part", "scale", "slots", "digits")), strict=True):
                if part.as_py() != last:
                    if last is not None:
                        yield odds(last, held)
                    last, held = part.as_py(), np.zeros(1 << PART_BITS)
                held[np.frombuffer(at.as_buffer(), "<u2")] += np.frombuffer(digits.as_buffer(), np.uint8) * float(scale.as_py())
        if last is not None:
            yield odds(last, held)

    lists = docs.select("text").mapInArrow(count, "part long, scale long, slots binary, digits binary")
    added = lists.repartition("part").sortWithinPartitions("part").mapInArrow(add, "part long, odds binary")
    out = np.zeros((len(ORDERS) * slots >> PART_BITS, 1 << (PART_BITS - 1)), np.int8)
    for part, odds in added.collect():  # one byte for each cell
        out[part] = np.frombuffer(odds, np.int8)
    return out.reshape(len(ORDERS), -1)


class Mixer:
    """What is learned while one text is read: weights of the guesses and corrections of their sum."""

    def __init__(self) -> None:
        self.weights = np.full(2 * len(ORDERS), START_WEIGHT, np.float32)
        self.weights[len(ORDERS):] = 0  # what certainty adds to the weights
        self.shift, self.size, self.total = np.zeros(BUCKETS, np.float32), FIRST_BLOCK, 0.0

    def read(self, guesses: np.ndarray, signs: np.ndarray) -> None:
        """Add up the cost of the next bits (``signs``: 1 or -1), learning after each block."""
        start = 0
        while start < len(signs):
            seen, sign = guesses[:, start:start + self.size], signs[start:start + self.size]
            mixed = self.weights @ seen
            bucket = np.clip(mixed * 2 + BUCKETS // 2, 0, BUCKETS - 1).astype(np.int64)
            against = np.exp(np.minimum(-sign * (mixed + self.shift[bucket]), 60))
            self.total += float(np.log1p(against).sum(dtype=np.float64))
            error = sign * (against / (1 + against)) / np.float32(len(sign) ** 0.5)
            self.weights += RATE * (seen @ error)
            self.shift += SHIFT_RATE * np.bincount(bucket, error, BUCKETS)
            start += self.size
            self.size = min(2 * self.size, LAST_BLOCK)


def text_bits(texts: list[bytes], code: ByteCode, odds: np.ndarray) -> list[float]:
    """Minus the binary logarithm of the probability of each text."""
    mixers = [Mixer() for _ in texts]
    for owners, cells, bit in coded(texts, code):
        guesses = np.empty((2 * len(ORDERS), len(bit)), np.float32)
        for guess, row, at in zip(guesses, odds, cells, strict=False):
            np.multiply(row[at], np.float32(1 / UNIT), out=guess)
        certainty = np.abs(guesses[len(ORDERS) - 1]) / 4
        np.multiply(guesses[:len(ORDERS)], certainty, out=guesses[len(ORDERS):])
        signs, start = (2 * bit - 1).astype(np.float32), 0
        for number, end in owners:
            mixers[number].read(guesses[:, start:end], signs[start:end])
            start = end
    return [mixer.total / float(np.log(2)) for mixer in mixers]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """The probability of every text by a model of the bytes, and by the words alone.

    ``docs`` needs ``doc_id`` (long) and ``text``; rows where ``training`` is true are learned
    from. Returns for each row ``doc_id``, ``n_tokens`` (its words and an end), ``n_known``
    (those that the training texts have), ``train_tokens``, ``base_score`` (the sum over its
    tokens of the decimal logarithm of their share in the training tokens, with one added to
    every count), ``score`` (the decimal logarithm of the byte model's probability) and
    ``bits_per_byte``. A null text is an empty one, which has an end only and, having no
    byte, counts as one. Repeated rows each give their own and null ids stay null. Without
    training texts all bits are even chances. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    learned = docs.where(training).select(text)
    counts = saved(word_counts(learned))
    train_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") > train_tokens // FREQUENT).collect()  # fewer than FREQUENT rows
    code = ByteCode(byte_counts(counts))
    context = docs.sparkSession.sparkContext
    model = context.broadcast((code, learned_odds(learned, code)))
    frequent = context.broadcast(dict((bytes(word), n) for word, n in common))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {word: (n, float(np.log10(n + 1))) for word, n in frequent.value.items()}
        for batch in batches:
            rows, texts = [], [normalised(x) for x in batch["text"]]
            for data, bits in zip(texts, text_bits(texts, *model.value), strict=True):
                words = Counter(data.split())
                words[END_WORD] = 1
                found = [(known[word], n) for word, n in words.items() if word in known]
                rare = [(word, n) for word, n in words.items() if word not in known]
                rows.append((words.total(), sum(n for _, n in found), sum(log * n for (_, log), n in found),
                             [word for word, _ in rare], [n for _, n in rare], bits, max(len(data), 1)))
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.float64(), pa.int64())
            names = ["n_tokens", "n_common", "common_score", "rare", "times", "bits", "n_bytes"]
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", *names])

    scored = docs.select("doc_id", text).mapInArrow(
        score, "doc_id long, n_tokens long, n_common long, common_score double, rare array<binary>, times array<long>, bits double, n_bytes long"
    )
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", "w.rare", "w.times")
    seldom = counts.where(F.col("n") <= train_tokens // FREQUENT).select(F.col("word").alias("rare"), "n")
    found = rare.join(seldom, "rare").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("rare_score")
    )
    nothing = F.lit(0)
    words_score = F.col("common_score") + F.coalesce("rare_score", nothing) - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + n_words + 1)))
    return scored.drop("rare", "times").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", nothing)).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        words_score.alias("base_score"), (-F.col("bits") * float(np.log10(2))).alias("score"), (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
