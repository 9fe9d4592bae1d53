"""Near-duplicate documents by consistent weighted sampling.

A text is a bag of five-word shingles weighted by TF-IDF. Improved consistent
weighted sampling (Ioffe 2010) draws from each bag shingles that two bags share
with the probability of their weighted Jaccard similarity; three draws make a
band, and texts that agree in a band are candidates. In a small group of candidates
all are compared with each other. In a large one the most central text leads and the others
are compared with it, so a group of n texts costs about n comparisons.

Texts that share a passage or a template agree in their bands without being near copies.
Where some don't match their leader, the group is searched once more by prefixes (Chaudhuri,
Ganti and Kaushik 2006): if all shingles are put in one order, near copies share one among the
first of either text. In an order from rare to frequent these are not the shared passage's, so
the groups are small, and no pair is lost. Equal texts are compared once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.components import components
from sparsecube.llm.frames import saved, sized
from sparsecube.llm.hashing import mixed, run_hashes, word_hashes

SHINGLE = 5
BANDS, ROWS = 10, 3
# The most members of a group that are all compared with each other.
SMALL = 16
# Texts that hold a shingle are counted in this many cells to put shingles in order.
ORDER_BITS = 20
# Weights are added up in floating point; this much is allowed for where a text is cut.
ROUNDING = 1e-3
# Word frequencies are counted in this many cells, so that every executor can hold them.
CELLS = 1 << 16
# How much the rarest shingle outweighs one that every text holds. Copies make their own
# shingles frequent; a small share keeps them near the plain Jaccard similarity.
IDF_SHARE = 0.1

_RANDOM = np.random.default_rng(5)
_DRAWS = 1 << 16
GAMMA = _RANDOM.gamma(2, 1, _DRAWS).astype(np.float32)
LOG_GAMMA = np.log(_RANDOM.gamma(2, 1, _DRAWS)).astype(np.float32)
UNIFORM = _RANDOM.random(_DRAWS, dtype=np.float32)
DRAWS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _cells(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """Share of all texts with a word of each hash cell: a count over the whole table, merged by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(CELLS + 1, np.int64), 0
        for batch in batches:
            for x in batch["text"]:
                held[np.unique(_cells(word_hashes(x.as_buffer())))] += 1
                texts += 1
        held[CELLS] = texts
        cell = np.flatnonzero(held)
        yield pa.record_batch({"cell": pa.array(cell, pa.int64()), "n": pa.array(held[cell], pa.int64())})

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    sums = docs.select(text).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(CELLS + 1)
    for cell, n in sums.collect():  # CELLS + 1 rows at most
        out[cell] = n
    return (out[:CELLS] / max(out[CELLS], 1)).astype(np.float32)


def cell_weights(shares: np.ndarray) -> np.ndarray:
    """The weight of a word by its cell: 1 for one in every text, up to ``1 + IDF_SHARE`` for the rarest."""
    rarity = -np.log(np.clip(shares, 1e-3, 1))
    return (1 + IDF_SHARE * rarity / -np.log(1e-3)).astype(np.float32)


def weighted_shingles(text: bytes, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of a text, sorted, and their weights: count times that of the rarest word.

    A text of fewer than five words is one shingle.
    """
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    length = min(SHINGLE, len(words))
    of_word = weights[_cells(words)]
    n = len(words) - length + 1
    rarest = of_word[:n].copy()
    for i in range(1, length):
        np.maximum(rarest, of_word[i:i + n], out=rarest)
    shingles, first, count = np.unique(run_hashes(words, length), return_index=True, return_counts=True)
    return shingles, rarest[first] * count


def band_keys(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key for each band of consistent weighted samples."""
    log_w, best, key = np.log(weights), np.full(len(DRAWS), np.inf, np.float32), np.zeros(len(DRAWS), np.uint64)
    for start in range(0, len(shingles), 4096):
        some = shingles[start:start + 4096]
        h = some[:, None] * DRAWS
        r = GAMMA[(h >> np.uint64(48)).astype(np.intp)]
        beta = UNIFORM[((h >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.intp)]
        t = np.floor(log_w[start:start + 4096, None] / r + beta)
        log_a = LOG_GAMMA[((h >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.intp)] - r * (t - beta + 1)
        at = log_a.argmin(0)
        draw = np.arange(len(DRAWS))
        better = log_a[at, draw] < best
        best[better] = log_a[at, draw][better]
        key[better] = (some[at] + t[at, draw].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[better]
    rows = mixed(key).reshape(BANDS, ROWS)
    return mixed(rows[:, 0] + np.uint64(3) * rows[:, 1] + np.uint64(7) * rows[:, 2])


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of shingles; 0 if either is empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    total = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - shared
    return shared / total if total else 0.0


def shingle_order(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """In how many of ``texts`` a shingle of each hash cell stands."""
    sent = texts.sparkSession.sparkContext.broadcast(weights)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            for x in batch["text"]:
                held[np.unique(weighted_shingles(x.as_buffer(), sent.value)[0] >> np.uint64(64 - ORDER_BITS))] += 1
        for part, counts in enumerate(held.reshape(-1, CELLS)):
            cell = np.flatnonzero(counts)
            if len(cell):
                yield pa.record_batch({"cell": pa.array(cell + part * CELLS), "n": pa.array(counts[cell])})

    out = np.zeros(1 << ORDER_BITS, np.int64)
    for cell, n in texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():  # a row a cell
        out[cell] = n
    return out


def first_shingles(texts: DataFrame, weights: np.ndarray, order: np.ndarray, threshold: float) -> DataFrame:
    """The first shingles of each text (``key``), from rare to frequent, with the weight ``before`` each.

    Similar texts share at least ``threshold`` of either, so one shingle at least that has no
    more than the rest before it.
    """
    sent = texts.sparkSession.sparkContext.broadcast((weights, order))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_words, counts = sent.value
        for batch in batches:
            for doc_id, x, of_class in zip(*(batch[c] for c in ("doc_id", "text", "class_id")), strict=True):
                shingles, weight = weighted_shingles(x.as_buffer(), of_words)
                sort = np.lexsort((shingles, counts[(shingles >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]))
                before = np.cumsum(weight[sort], dtype=np.float64) - weight[sort]
                size = float(weight.sum(dtype=np.float64))
                n = int(np.searchsorted(before, (1 - threshold) * size + ROUNDING, "right"))
                yield pa.record_batch({
                    "doc_id": pa.repeat(doc_id, n), "class_id": pa.repeat(of_class, n), "size": pa.repeat(size, n),
                    "key": pa.array(shingles[sort[:n]].view(np.int64)), "before": pa.array(before[:n]),
                })

    return texts.select("doc_id", "text", "class_id").mapInArrow(cut, "doc_id long, class_id long, size double, key long, before double")


def prefix_pairs(keys: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``doc_id``, ``leader``) of different classes that share a first shingle.

    What two texts must share grows with their weights, and with it what may stand before the
    first shared shingle shrinks; for the lighter one that can be said without the other. A
    class offers the text that has the least before a shingle; texts of one class are linked already.
    """
    shared = keys.groupBy("key").agg(F.min("class_id").alias("one"), F.max("class_id").alias("other")).where("one < other").select("key")
    keys = saved(keys.join(shared, "key"))
    part = threshold / (1 + threshold)
    light = keys.where(F.col("before") <= (1 - 2 * part) * F.col("size") + ROUNDING)
    first = F.min(F.struct(F.col("before") / F.col("size"), "doc_id", "size", "before"))
    offered = light.groupBy("key", F.col("class_id").alias("leader_class")).agg(first.alias("lead"))
    common = part * (F.col("size") + F.col("lead.size")) - ROUNDING
    fits = (F.col("before") <= F.col("size") - common) & (F.col("lead.before") <= F.col("lead.size") - common)
    pairs = keys.join(offered, (keys["key"] == offered["key"]) & (F.col("class_id") != F.col("leader_class")) & fits)
    return pairs.select("doc_id", F.col("lead.doc_id").alias("leader")).distinct()


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, a digest of the text, its weight and the band keys (none for a text without words)."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for x in batch["text"]:
                bag = weighted_shingles(x.as_buffer(), sent.value)
                sizes.append(float(bag[1].sum(dtype=np.float64)))
                keys.append(band_keys(*bag).astype(np.int64) if len(bag[0]) else [])
            yield pa.record_batch(
                [batch["doc_id"], batch["digest"], pa.array(sizes, pa.float64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "digest", "size", "bands"],
            )

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")).mapInArrow(
        sign, "doc_id long, digest binary, size double, bands array<long>"
    )


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs to compare in each group (``key``): ``doc_id``, a ``leader`` and ``large``.

    Small groups give all their pairs, ``large`` ones each member with the most central, the
    one that shares groups with the most texts: of many versions of one text, the least changed.
    """
    groups = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    grouped = saved(members.join(groups, "key"))
    many = grouped.where(F.col("n") > SMALL)
    many = many.join(many.groupBy("doc_id").agg(F.sum("n").alias("met")), "doc_id")
    leaders = many.groupBy("key").agg(F.max(F.struct("met", -F.col("size"), "doc_id"))["doc_id"].alias("leader"))
    led = many.join(leaders, "key").where("doc_id != leader").select("doc_id", "leader", F.lit(True).alias("large"))
    few = grouped.where(F.col("n") <= SMALL).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")))["doc_id"].alias("ids"))
    longer = F.transform("ids", lambda x, i: F.transform(
        F.slice("ids", i + 2, F.lit(SMALL)), lambda y: F.struct(y.alias("doc_id"), x.alias("leader"), F.lit(False).alias("large"))
    ))
    return led.union(few.select(F.inline(F.flatten(longer)))).groupBy("doc_id", "leader").agg(F.bool_or("large").alias("large"))


def compared(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """``pairs`` with ``matched``, whether their texts are at least ``threshold`` similar."""
    sent = pairs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lead = None, None
        for batch in batches:
            matched = []
            for leader, a, b in zip(batch["leader"].to_pylist(), batch["a"], batch["b"], strict=True):
                if leader != last:  # pairs of a leader mostly follow one another
                    last, lead = leader, weighted_shingles(b.as_buffer(), sent.value)
                matched.append(similarity(weighted_shingles(a.as_buffer(), sent.value), lead) >= threshold)
            yield pa.record_batch([batch["doc_id"], batch["leader"], batch["large"], pa.array(matched, pa.bool_())], ["doc_id", "leader", "large", "matched"])

    member = texts.select("doc_id", F.col("text").alias("a"))
    lead = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("b"))
    leaders = saved(pairs.select("leader").distinct())
    return (
        member.join(sized(pairs, "doc_id", "leader"), "doc_id")
        .join(lead.join(sized(leaders, "leader"), "leader"), "leader")
        .select("doc_id", "leader", "large", "a", "b")
        .mapInArrow(compare, "doc_id long, leader long, large boolean, matched boolean")
    )


def find_links(signed: DataFrame, docs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Links (``doc_id``, ``leader``) between similar texts; ``signed`` has each text once."""
    rows = signed.select("doc_id", "size", F.posexplode("bands").alias("band", "key"))
    pairs = saved(candidate_pairs(rows.select("doc_id", "size", F.xxhash64("band", "key").alias("key"))))
    wanted = pairs.select("doc_id").union(pairs.select("leader")).distinct()
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    texts = saved(docs.select("doc_id", whole).join(wanted, "doc_id").dropDuplicates(["doc_id"]))
    judged = saved(compared(pairs, texts, weights, threshold))
    links = judged.where("matched").select("doc_id", "leader")

    mixed_groups = judged.where("large and not matched").select("leader").distinct()
    again = judged.where("large").join(mixed_groups, "leader")
    again = saved(again.select("doc_id").union(again.select("leader")).distinct())
    if again.isEmpty():
        return links
    classes = components(links).withColumnRenamed("id", "doc_id")
    again = saved(again.join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    members = texts.join(again, "doc_id")
    voters = again.groupBy("class_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")  # copies count once
    keys = first_shingles(members, weights, shingle_order(texts.join(voters, "doc_id"), weights), threshold)
    pairs = saved(prefix_pairs(saved(keys), threshold).withColumn("large", F.lit(False)))
    return links.union(compared(pairs, texts, weights, threshold).where("matched").select("doc_id", "leader"))


def group_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Put documents whose texts are near copies, directly or through others, into classes.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Each
    row gives one row: ``doc_id``, ``class_id`` (the smallest id of its class) and
    ``kept`` (true for that document). Null texts equal empty ones; texts without
    words are near copies only of equal texts. Rows that repeat an id and text
    share their result. Rows with a null id can't be named: each stands alone,
    with a null class, and is kept. An empty table gives an empty result.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    weights = cell_weights(word_frequencies(named))
    signed = saved(signatures(named, weights))
    once = signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    once = saved(signed.join(once, ["digest", "doc_id"]).dropDuplicates(["digest"]))
    classes = components(find_links(once, named, weights, threshold))
    by_text = once.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    out = signed.select("doc_id", "digest").join(by_text, "digest").select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )
    unnamed = docs.where(F.col("doc_id").isNull()).select("doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(True).alias("kept"))
    return out.unionAll(unnamed)
