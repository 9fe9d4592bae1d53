"""Finding personal data by form and by context.

Addresses, card and phone numbers are found by their form. They are also the seeds
of a bootstrap: the words that stand before them become patterns, and patterns and
the identifiers they introduce score each other over the whole corpus. What stands
behind a pattern that mostly introduces known identifiers is taken for one too,
whatever its form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.frames import SPACES, let, saved, sized

# The forms, possessive where that changes no match, so that long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
# A word that may be an identifier: it has a digit or an at sign.
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
# The last two words of a text that is turned round, which takes linear time.
CONTEXT = r"^[\x20\x09-\x0D]*+([^\x20\x09-\x0D]++[\x20\x09-\x0D]++[^\x20\x09-\x0D]++)"
# Stands for the words that are missing before the first ones of a text.
NO_WORDS = "\x02 \x02"

SPANS = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"
BLOCK = 128


def spans(text: Column, pattern: str, kind: int, context: bool = False) -> Column:
    """Every match of ``pattern`` with its place in code points, as structs; with ``context``, for
    a pattern of whole words, also the two words before it, matches included."""

    def last_words(acc: Column, x: Column) -> Column:
        if not context:
            return F.lit("")
        return F.reverse(F.regexp_extract(F.reverse(F.concat(acc["read"], x["before"])), CONTEXT, 1))

    def place(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["before"])
        return let(start, lambda at: let(at + F.length(x["value"]), lambda end: let(last_words(acc, x), lambda before: F.struct(
            end.alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"), before.alias("before"),
            ))).alias("out"),
            (F.concat(before, F.lit(" "), x["value"]) if context else before).alias("read"),
        ))))

    def place_block(acc: Column, block: Column) -> Column:
        empty = F.struct(acc["at"].alias("at"), F.array().cast(SPANS).alias("out"), acc["read"].alias("read"))
        placed = F.aggregate(block, empty, place)
        return let(placed, lambda x: F.struct(x["at"].alias("at"), F.concat(acc["out"], x["out"]).alias("out"), x["read"].alias("read")))

    def placed(between: Column, found: Column) -> Column:
        matches = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("before"), found.alias("value"))
        # Arrays are copied when they grow: in blocks, a text full of numbers costs little more than others.
        blocks = let(matches, lambda m: F.transform(F.sequence(F.lit(1), F.size(m), F.lit(BLOCK)), lambda i: F.slice(m, i, BLOCK)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"), F.lit(f"{NO_WORDS} ").alias("read"))
        return F.aggregate(blocks, start, place_block, lambda acc: acc["out"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda m: F.when(F.size(m) > 0, placed(F.split(text, pattern, -1), m)).otherwise(F.array().cast(SPANS)))


def luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    turned = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(turned, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> Column:
    """Addresses and numbers of valid form, in order."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    none = F.array().cast(SPANS)

    def digits(x: Column) -> Column:
        return F.regexp_replace(x["value"], "[^0-9]", "")

    numbers = F.concat(
        F.filter(spans(text, IP, 1), lambda x: x["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        F.filter(spans(text, CARD, 2), lambda x: let(digits(x), lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))),
        F.filter(spans(text, PHONE, 3), lambda x: F.length(digits(x)).between(10, 15)),
    )
    return F.sort_array(F.concat(
        F.when(F.contains(text, F.lit("@")), spans(text, EMAIL, 0)).otherwise(none),
        F.when(text.rlike("[0-9]"), numbers).otherwise(none),
    ))


def confident_patterns(mentions: DataFrame, rounds: int = 3, confidence: float = 0.5, support: int = 3) -> DataFrame:
    """Patterns that mostly introduce identifiers.

    ``mentions`` has one row for each pattern and instance, with ``seed`` true for
    identifiers of known form. A pattern's score is the mean score of its instances,
    shrunk towards 0; an instance's that of its best pattern, or 1 for a seed. A
    pattern needs ``support`` different seeds to be trusted.
    """
    scored = mentions.withColumn("belief", F.col("seed").cast("double"))
    patterns = None
    for _ in range(rounds):
        patterns = saved(scored.groupBy("pattern").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("score"), F.sum(F.col("seed").cast("int")).alias("seeds")
        ))
        best = mentions.join(patterns, "pattern").groupBy("instance").agg(F.max("score").alias("belief"))
        scored = saved(mentions.join(best, "instance").withColumn("belief", F.when(F.col("seed"), 1.0).otherwise(F.col("belief"))))
    return saved(patterns.where((F.col("score") >= confidence) & (F.col("seeds") >= support)).select("pattern"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``found`` for every row of ``docs``: spans by form, and by context alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A span has
    ``start``, ``kind`` (a place in ``KINDS``; 4 for identifiers known by context),
    ``end`` and ``value``. Null and empty texts have none, repeated rows have equal
    ones, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
        .select("row", "doc_id", base_spans(F.col("text")).alias("base"),
                F.when(F.col("text").rlike("[0-9@]"), spans(F.col("text"), TOKEN, 4, context=True)).alias("tokens"))
    )
    token = F.col("token")
    tokens = saved(
        rows.select("row", "base", F.explode("tokens").alias("token"))
        .select(
            "row", token.dropFields("before").alias("token"),
            F.regexp_replace(F.regexp_replace(F.lower(token["before"]), "[0-9]+", "0"), SPACES, " ").alias("pattern"),
            F.exists("base", lambda b: (b["start"] < token["end"]) & (b["end"] > token["start"])).alias("seed"),
        )
    )
    mentions = saved(tokens.groupBy("pattern", F.xxhash64("token.value").alias("instance")).agg(F.max("seed").alias("seed")))
    trusted = confident_patterns(mentions)
    found = tokens.where("not seed").join(sized(trusted, "pattern"), "pattern").groupBy("row").agg(F.sort_array(F.collect_list("token")).alias("found"))
    plain = F.transform("base", lambda x: x.dropFields("before"))
    return rows.join(found, "row", "left").select(
        "doc_id", plain.alias("base"), F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")).alias("found")
    )


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in (*KINDS, "identifier")))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts of each kind, a digest of the spans found by form, and all spans as text."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")

    return find_personal_data(docs).select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.sort_array(F.concat("base", "found"))).alias("spans"),
    )
