"""From raw documents to tokens: the corpus operators as stages over one table.

Each stage reads what its predecessor kept and returns it without the documents it
rejects; the last one returns tokens. Null and empty texts, repeated rows, ties and
empty tables are treated as the stage's operator says, and texts of any length are
read whole. ``run`` writes every stage's result as Parquet to the session's shared
checkpoint folder and reads it back, so a stage never recomputes the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparsecube.llm import bpe, exact_dedup, host_rules, jobs, mixing, near_dedup
from sparsecube.llm.frames import keep_documents
from sparsecube.sinks.storage import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that mostly does."""
    return keep_documents(docs, lambda named: host_rules.judge_documents(named).where("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_documents(docs, lambda named: exact_dedup.group_copies(named).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return keep_documents(docs, lambda named: near_dedup.group_near_copies(named).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents with the target weights; one that it uses several times is there as often."""
    return keep_documents(docs, lambda named: mixing.mix(named).where("selected").select("doc_id", "uses"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, packed token ``ids`` and their number."""
    return bpe.encode(docs, jobs.vocabulary(spark)).selectExpr(
        "doc_id", "ids", "cast(octet_length(ids) / 4 as long) as n_tokens"
    )


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``; returns the last one's rows."""
    docs, folder = jobs.documents(spark, sf_dir), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
