"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. The vector of three
letters in a row is the product of their vectors, each permuted by its place, and a
text is the sum of its trigrams' vectors. A language's prototype is the sum of its
texts, and a text belongs to the language whose prototype has the highest cosine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1024
# Letters are told apart by this many codes; rare ones may share a code.
CODES = 1 << 10
UNKNOWN = "und"
# Texts a prototype is learned from, per language.
TRAINING_TEXTS = 3000
_RANDOM = np.random.default_rng(3)
FIRST = _RANDOM.choice(np.array([-1, 1], np.int8), (CODES, SIZE))
SECOND, THIRD = np.roll(FIRST, 1, axis=1), np.roll(FIRST, 2, axis=1)


@functools.lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """The code of every character: 0 unless it is a letter."""
    codes = np.zeros(0x110000, np.uint32)
    letters = np.fromiter((c for c in range(0x110000) if chr(c).isalpha()), np.int64)
    codes[letters] = letters % (CODES - 1) + 1
    return codes


def profile(text: str) -> np.ndarray | None:
    """The unit vector of a text, or ``None`` if it has no letter. Words count with one space around them."""
    codes = _letter_codes()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    if len(codes) < 3:
        return None
    packed = (codes[:-2] << np.uint32(20)) | (codes[1:-1] << np.uint32(10)) | codes[2:]
    grams, counts = np.unique(packed[codes[1:-1] > 0], return_counts=True)
    out = np.zeros(SIZE, np.float32)
    for start in range(0, len(grams), 4096):
        g = grams[start:start + 4096]
        vectors = FIRST[g & 1023] * SECOND[(g >> 10) & 1023] * THIRD[g >> 20]
        out += counts[start:start + 4096].astype(np.float32) @ vectors.astype(np.float32)
    return out / max(float(np.linalg.norm(out)), 1e-9)


def learn_prototypes(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """The prototype of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Of a language with more than ``max_texts`` texts about that many are used,
    chosen by a hash of their ids; every language is used.
    """
    labelled = labelled.where("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(max_texts)) / F.count("*")).alias("share")).collect()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = F.lit(False)
    for row in share:
        chosen = chosen | ((F.col("lang") == row["lang"]) & (chance <= row["share"]))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if (v := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + v
        yield pa.record_batch({
            "lang": pa.array(list(sums), pa.string()),
            "v": pa.array([x.astype(np.float64) for x in sums.values()], pa.list_(pa.float64())),
        })

    parts = labelled.where(chosen).select("lang", "text").mapInArrow(bundle, "lang string, v array<double>")
    sums = parts.select("lang", F.posexplode("v").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    out: dict[str, np.ndarray] = {}
    for lang, at, x in sums.collect():  # SIZE numbers for each language
        out.setdefault(lang, np.zeros(SIZE, np.float32))[at] = x
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in sorted(out.items())}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 at least) for every row of ``docs``.

    Only ``text`` is looked at, as a whole. A null text, one without a letter, and
    any text when there is no prototype get ``und`` and 0. Ties go to the first
    language in alphabetical order. An empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(
        (list(prototypes), np.array(list(prototypes.values()), np.float32).reshape(-1, SIZE))
    )
    ids = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors = sent.value
        for batch in batches:
            langs, scores = [], []
            for text in batch["text"].to_pylist():
                v = profile(text or "") if names else None
                cosines = vectors @ v if v is not None else None
                best = int(cosines.argmax()) if cosines is not None else 0
                langs.append(names[best] if cosines is not None else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines[best]))) if cosines is not None else 0.0)
            yield pa.record_batch([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {ids}, lang_pred string, score double")
