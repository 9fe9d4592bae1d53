"""A quality classifier that learns from whole documents which passages matter.

A document is a bag of passages of 512 bytes. Each passage is encoded by a small
network from its bytes, gated attention (Ilse and others 2018) weighs the passages,
and the weighted sum is scored. Only documents have labels; the attention weights
are learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 512
INPUTS, HIDDEN, GATES = 257, 32, 16
# A model learns from about this many labelled documents at most, and from so many passages spread over each.
TRAINING_DOCUMENTS, TRAINING_PASSAGES = 4000, 128


def passages(text: bytes) -> np.ndarray:
    """One row per passage: the square roots of its byte shares, and the share of byte pairs that are new to it."""
    data = np.frombuffer(text or b" ", np.uint8).astype(np.int64)
    passage = np.arange(len(data)) // PASSAGE
    n = int(passage[-1]) + 1
    counts = np.bincount(passage * 256 + data, minlength=n * 256).reshape(n, 256)
    sizes = counts.sum(1, keepdims=True)
    pairs = np.unique((passage[1:] << 16) | (data[:-1] << 8) | data[1:]) >> 16
    variety = np.bincount(pairs, minlength=n)[:, None] / sizes
    return np.hstack([np.sqrt(counts / sizes), variety]).astype(np.float32)


class AttentionModel:
    """Parameters and passes of the network; a batch is stacked passages and the first row of each document."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        shapes = {"encode": (INPUTS, HIDDEN), "value": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "score": (HIDDEN,)}
        self.p = {k: random.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}
        self.p |= {"encode_bias": np.zeros(HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        """Every document's score, and what the backward pass needs."""
        p, sizes = self.p, np.diff(np.append(first, len(x)))
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        v, g = np.tanh(h @ p["value"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (v * g) @ p["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), sizes))
        a = e / np.repeat(np.add.reduceat(e, first), sizes)
        z = np.add.reduceat(a[:, None] * h, first)
        score = 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["bias"], -30, 30)))
        return score, (h, v, g, a, z, sizes)

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p = self.p
        score, (h, v, g, a, z, sizes) = self.forward(x, first)
        error = ((score - label) / len(label)).astype(np.float32)
        dz = np.repeat(error, sizes)[:, None] * p["score"]
        da = (dz * h).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first), sizes))
        dvg = de[:, None] * p["attend"]
        dv, dg = dvg * g * (1 - v * v), dvg * v * g * (1 - g)
        dh = (a[:, None] * dz + dv @ p["value"].T + dg @ p["gate"].T) * (1 - h * h)
        return {
            "encode": x.T @ dh, "encode_bias": dh.sum(0), "value": h.T @ dv, "gate": h.T @ dg,
            "attend": (v * g).T @ de, "score": z.T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.005) -> None:
        """Adam over shuffled batches of documents."""
        random, step = np.random.default_rng(2), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = random.permutation(len(bags))
            for start in range(0, len(order), batch):
                some = [bags[i] for i in order[start:start + batch]]
                first = np.cumsum([0, *map(len, some[:-1])])
                grads = self.gradients(np.concatenate(some).astype(np.float32), first, labels[order[start:start + batch]])
                step += 1
                for k, d in grads.items():
                    mean[k] += 0.1 * (d - mean[k])
                    square[k] += 0.001 * (d * d - square[k])
                    self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def spread(bag: np.ndarray, most: int) -> np.ndarray:
    """``bag``, or ``most`` of its rows at even distances from first to last if it has more."""
    return bag if len(bag) <= most else bag[np.linspace(0, len(bag) - 1, most).astype(np.int64)]


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, max_passages: int = TRAINING_PASSAGES) -> AttentionModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    About ``max_documents`` labelled documents are used, chosen by a hash of their
    ids, of any length: at most ``max_passages`` passages of each, spread over the whole
    text. Null labels and null texts are ignored, and a repeated row counts as often as it
    stands there. Without any label every score is 0.5.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, max_documents / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= F.lit(int(share * (1 << 30))))
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [spread(passages(x.as_buffer().to_pybytes()), max_passages).astype(np.float16).tobytes() for x in batch["text"]]
            yield pa.record_batch([pa.array(bags, pa.binary()), batch["quality"], batch["doc_id"]], ["bag", "quality", "doc_id"])

    rows = (
        texts.join(F.broadcast(chosen), "doc_id")  # about max_documents rows of two numbers
        .select("text", F.col("quality").cast("int").alias("quality"), F.col("doc_id").cast("string").alias("doc_id"))
        .mapInArrow(encode, "bag binary, quality int, doc_id string").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["bag"]))
    model = AttentionModel()
    if rows:
        bags = [np.frombuffer(r["bag"], np.float16).reshape(-1, INPUTS) for r in rows]
        model.fit(bags, np.array([r["quality"] for r in rows], np.float32))
    else:
        model.p["score"][:] = 0
    return model


def score_quality(docs: DataFrame, model: AttentionModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row of ``docs``.

    Only the whole ``text`` is looked at. Null and empty texts are scored as one
    blank passage. Repeated rows get equal scores; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    ids = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(sent.value.forward(passages(x.as_buffer().to_pybytes()), np.array([0]))[0][0]) for x in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    scored = docs.select("doc_id", text).mapInArrow(score, f"doc_id {ids}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
