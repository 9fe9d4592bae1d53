"""Judging URLs by a list of host and path rules.

Every URL is expanded into the expressions a rule could name: each suffix of its
host with each directory that its path begins with. A short hash prefix of the
expression finds the rules that may fit by an equi-join; the full digest and the
rest of the rule's path then confirm them, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.frames import saved, sized

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hex digits of the digest that the join compares.
PREFIX = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else ``""``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; ``""`` without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, most: int) -> Column:
    """The host and the domains above it, of up to ``most`` labels."""
    labels = F.split(host, r"\.")
    n = F.least(F.size(labels), F.lit(most))
    return F.transform(F.sequence(F.lit(1), n), lambda k: F.array_join(F.slice(labels, -k, k), "."))


def path_directories(path: Column, most: int) -> Column:
    """``""`` and the beginnings of ``path`` that end in one of its first ``most`` slashes."""
    parts = F.split(path, "/")
    n = F.least(F.size(parts) - 1, F.lit(most))
    return F.transform(
        F.sequence(F.lit(0), n),
        lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, F.greatest(k, F.lit(1))), "/"), F.lit("/"))),
    )


def digest(host: Column, directory: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), directory), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Give every URL of ``pages`` (``page_id``, ``url``) the verdict of its longest fitting rule.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``). A rule
    fits its host and all subdomains if the URL's path starts with the rule's. Of
    rules of one length, ``block`` wins. URLs that no rule fits get ``otherwise``.
    Rules without a host or verdict are ignored, and a null path counts as empty.

    Each row of ``pages`` gives one row: ``page_id``, ``host``, ``path``, ``rule`` (host
    and path, or null) and ``verdict``. A null URL has an empty host and path.
    Repeated rows share their result; an empty table gives an empty result.
    """
    path = F.coalesce("path", F.lit(""))
    listed = saved(
        rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .select(F.translate("host", UPPER, LOWER).alias("rule_host"), path.alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .withColumn("directory", F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0))
        .withColumn("digest", digest(F.col("rule_host"), F.col("directory")))
        .withColumn("prefix", F.substring("digest", 1, PREFIX))
    )
    labels, slashes = listed.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("directory", "/")) - 1)
    ).first()
    # No rule names a longer expression, so none is made.
    urls = saved(pages.select("page_id", F.col("url")).select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    expressions = (
        urls.select("host", "path").distinct()
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"), labels or 1)))
        .withColumn("start", F.explode(path_directories(F.col("path"), slashes or 0)))
        .withColumn("full", digest(F.col("suffix"), F.col("start")))
        .withColumn("prefix", F.substring("full", 1, PREFIX))
    )
    fitting = expressions.join(sized(listed, "rule_host", "rule_path", "digest"), "prefix").where(
        (F.col("full") == F.col("digest")) & F.startswith("path", "rule_path")
    )
    rule = F.concat("rule_host", "rule_path")
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("length"), (F.col("rule_verdict") == "block").alias("block"), rule.alias("rule"), "rule_verdict")).alias("best")
    )
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"),
    )
