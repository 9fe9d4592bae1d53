"""The corpus operators bound to a folder of tables: one job of ``(spark, root)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsecube.llm import (
    bpe,
    exact_dedup,
    host_rules,
    language,
    language_model,
    mixing,
    near_dedup,
    personal_data,
    quality_model,
    repeated_passages,
    url_rules,
)

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> list[bytes]:
    """The tokens of ``byte_bpe_50k.tiktoken`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(spark, f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Chance and choice of every document when sources, languages and topics are evened out."""
    return mixing.mix(documents(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    return bpe.token_digests(documents(spark, root), vocabulary(spark))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_dedup.group_near_copies(documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it stays."""
    return exact_dedup.group_copies(documents(spark, root))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document and its verdict, its host's record included."""
    return host_rules.judge_documents(documents(spark, root))


def fold(n: int):
    """One of ``n`` folds that a document's id puts it into."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document by prototypes learned without fold 2 of 4."""
    docs, held_out = documents(spark, root), F.coalesce(fold(4) == 2, F.lit(False))
    prototypes = language.learn_prototypes(docs.where(~held_out))
    return language.predict_language(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the others."""
    return repeated_passages.remove_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, by form and by context."""
    return personal_data.span_digests(documents(spark, root))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of ``URL_RULES`` on the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document by a model learned without fold 0 of 5."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = quality_model.train(docs, labels.where(~held_out))
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document by a model learned without fold 2 of 7."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return language_model.score_texts(documents(spark, root), ~held_out).select(
        "doc_id", held_out.alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte",
    )
