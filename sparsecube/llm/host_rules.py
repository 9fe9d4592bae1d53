"""Quality rules judged per document and per host.

Each document is measured (words, symbols, repeated lines, repeated five-word
windows) and held against four rules. A host that breaks a rule in most of its
documents is a bad source even where a single document looks fine, but a host
with three documents proves little: failure rates are therefore shrunk towards
the corpus with a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.frames import let, saved, sized, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
RULES = ("too_short", "repetitive", "symbols", "dup_lines")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""

    def repeated_starts(hashes: Column, mask: Column) -> Column:
        """Starts of windows whose hash occurs again.

        Sorting longs that hold a hash's upper part and the position below it
        brings equal windows together; their whole hashes are then compared.
        ``mask`` has the bits that hold a position.
        """
        keys = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

        def start(keys: Column, k: Column) -> Column:
            return F.get(keys, k).bitwiseAND(mask).cast("int")

        return let(
            keys,
            lambda s: F.array_compact(F.transform(s, lambda x, k: let(
                start(s, k),
                lambda at: F.when(
                    (F.get(hashes, at) == F.get(hashes, start(s, k - 1))) | (F.get(hashes, at) == F.get(hashes, start(s, k + 1))),
                    at,
                ),
            ))),
        )

    def covered(hashes: Column) -> Column:
        bits = F.ceil(F.log2(F.size(hashes) + 1)).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.aggregate(
            F.sort_array(let(mask, lambda m: repeated_starts(hashes, m))),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, at: F.struct(
                (acc["n"] + at + WINDOW - F.greatest(at, acc["end"])).alias("n"), (at + WINDOW).alias("end")
            ),
            lambda acc: acc["n"],
        )

    def windows(word_hashes: Column) -> Column:
        """One hash for each window, from the hashes of its words (strings are hashed once, not five times)."""
        firsts = F.slice(word_hashes, 1, F.greatest(F.size(tokens) - WINDOW + 1, F.lit(0)))
        return F.transform(firsts, lambda h, i: F.xxhash64(h, *(F.get(word_hashes, i + k) for k in range(1, WINDOW))))

    return let(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), windows),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )


def measures(text: Column) -> Column:
    """The counts the rules read, as one struct of longs."""
    whole = F.coalesce(text, F.lit(""))
    symbols = sum((F.length(whole) - F.length(F.replace(whole, F.lit(s), F.lit(""))) for s in SYMBOLS), F.lit(0))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kept"))).alias("lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def measured(docs: DataFrame, host: str) -> DataFrame:
    """One row per row of ``docs``: id, host, counts and the rules it breaks."""
    m = F.col("m")
    return (
        docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), measures(F.col("text")).alias("m"))
        .select(
            "doc_id", "host", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"), (m["lines"]["n"] - m["lines"]["kept"]).cast("long").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"), m["lines"]["n"].alias("n_lines"),
        )
        .withColumns({
            "too_short": F.col("n_words") < 10,
            "repetitive": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
            "symbols": 100 * F.col("n_symbols") > 50 * F.col("n_words"),
            "dup_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
        })
    )


def host_verdicts(rated: DataFrame, reject_rate: float = 0.5) -> DataFrame:
    """One row per host and rule: documents, failures, shrunk failure rate, verdict.

    The prior of a rule is a beta distribution with the mean and variance of the
    hosts' rates (method of moments). Few or equal hosts say little about the
    spread; the prior then weighs as much as ten documents.
    """
    per_rule = (
        rated.groupBy("host")
        .agg(F.count("*").alias("n"), *(F.sum(F.col(r).cast("long")).alias(r) for r in RULES))
        .select("host", "n", F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.col(r))))).alias("rule", "failed"))
    )
    per_rule = saved(per_rule)
    rate = F.col("failed") / F.col("n")
    prior = per_rule.groupBy("rule").agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("var")
    )
    strength = F.when(
        (F.col("var") > 0) & (F.col("var") < F.col("mean") * (1 - F.col("mean"))),
        F.col("mean") * (1 - F.col("mean")) / F.col("var") - 1,
    ).otherwise(F.lit(10.0))
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return (
        per_rule.join(F.broadcast(prior), "rule")  # one row for each of the four rules
        .withColumn("strength", strength)
        .select("host", "rule", "n", "failed", shrunk.alias("rate"), (shrunk > reject_rate).alias("rejected"))
    )


def judge_documents(docs: DataFrame, host: str = "source", reject_rate: float = 0.5) -> DataFrame:
    """Measure every document and decide whether it stays.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``host``; other
    columns are ignored. A document goes if it breaks a rule itself, or if its
    host breaks one in more than ``reject_rate`` of its documents after
    shrinking. Null text counts as no words (too short), a null host as the host
    ``""``. Repeated rows are each judged and returned; an empty table gives an
    empty result.
    """
    rated = saved(measured(docs, host))
    bad = saved(host_verdicts(rated, reject_rate).where("rejected").groupBy("host").agg(F.count("*").alias("host_rules")))
    own = F.greatest(*(F.col(r).cast("int") for r in RULES)) == 1
    return rated.join(sized(bad, "host"), "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("too_short") | F.col("repetitive")).alias("base_failed"),
        (~own & F.col("host_rules").isNull()).alias("kept"),
        F.col("host_rules").isNotNull().alias("host_rejected"),
    )
