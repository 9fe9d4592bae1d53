"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed by source, language and topic. The cells of that table are
raked until its marginals equal the targets, and how often a document is to be used
is its cell's raked weight against the tokens the cell holds. Documents of scarce
cells are used more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.frames import let, saved, sized, words

# Words that name a topic; a text has the first topic one of whose words it holds.
TOPICS = {
    "legal": ("license", "copyright", "lizenz", "licencia", "licence"),
    "code": ("http", "token =", "import ", "function"),
    "table": (" | ",),
}
OTHER = "other"
DIMS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """The topic of a text by ``TOPICS``, else ``other``."""

    def choose(low: Column) -> Column:
        out = F.lit(OTHER)
        for topic, keys in reversed(TOPICS.items()):
            found = F.lit(False)
            for key in keys:
                found = found | F.contains(low, F.lit(key))
            out = F.when(found, F.lit(topic)).otherwise(out)
        return out

    return let(F.lower(F.coalesce(text, F.lit(""))), choose)


def tempered(cells: DataFrame, dim: str, power: float) -> DataFrame:
    """Target shares of ``dim``: token shares raised to ``power``, so that large values give way to small ones."""
    sums = saved(cells.groupBy(dim).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share")))
    total = sums.agg(F.sum("share")).first()[0]
    return sums.withColumn("share", F.col("share") / F.lit(total or 1.0))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01, max_sweeps: int = 20) -> DataFrame:
    """``cells`` with ``weight``, the shares whose marginals are ``targets`` and whose odds are those of ``tokens``.

    A sweep scales the weights to each target in turn. Sweeps end when none
    changes a weight by more than ``tolerance`` of itself; targets that no weights
    can meet together end at ``max_sweeps`` with the last target met exactly. A
    value that a target doesn't list gets no weight.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    cells = cells.withColumn("weight", F.col("tokens") / F.lit(float(total or 1)))
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", F.col("weight"))
        for dim, target in targets.items():
            sums = cells.groupBy(dim).agg(F.sum("weight").alias("held"))
            scale = sums.join(target, dim, "left").select(
                dim, F.when(F.col("held") > 0, F.coalesce("share", F.lit(0.0)) / F.col("held")).otherwise(0.0).alias("scale")
            )
            cells = cells.join(scale, dim).withColumn("weight", F.col("weight") * F.col("scale")).drop("scale")
        cells = saved(cells)
        moved = cells.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("before", F.lit(1e-12)))).first()[0]
        cells = cells.drop("before")
        if (moved or 0) <= tolerance:
            break
    return cells


def sampling_rates(cells: DataFrame, keep: float) -> DataFrame:
    """``cells`` with ``rate``, the expected uses of each of its documents: proportional to weight
    by token, and such that the share ``keep`` of the number of all tokens is expected."""
    total, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    scale = keep * total / weight if total and weight else 0.0
    return cells.withColumn("rate", F.col("weight") / F.col("tokens") * F.lit(scale))


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = 0.7,
        keep: float = 0.9, seed: int = 17) -> DataFrame:
    """Sample documents so that tokens follow the target shares of source, language and topic.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; other columns are
    ignored. ``targets`` maps a dimension to the share of each value; a dimension
    without targets gets its own shares raised to ``power``. The sample has about
    the share ``keep`` of the number of all tokens, repeated ones included.

    Each row of ``docs`` gives one row: id, the three dimensions, ``n_tokens``
    (words, at least 1, so that empty texts can be sampled too), ``rate``, the
    expected number of uses, ``uses``, its whole part and by chance one more, and
    ``selected``, whether it is used at all. The targets hold for tokens times
    ``uses``. Null sources and languages count as the value ``""``. The
    choice depends on the id and ``seed`` alone, so repeated rows share it. An
    empty table gives an empty result.
    """
    rows = saved(docs.select(
        "doc_id",
        *(F.coalesce(F.col(d), F.lit("")).alias(d) for d in ("source", "lang")),
        topic_of(F.col("text")).alias("topic"),
        F.greatest(F.size(words(F.col("text"))), F.lit(1)).cast("long").alias("n_tokens"),
    ))
    cells = saved(rows.groupBy(*DIMS).agg(F.sum("n_tokens").alias("tokens")))
    shares = {}
    for dim in DIMS:
        if targets and dim in targets:
            total = sum(targets[dim].values())
            given = [(value, share / total) for value, share in targets[dim].items()]
            shares[dim] = docs.sparkSession.createDataFrame(given, f"{dim} string, share double")
        else:
            shares[dim] = tempered(cells, dim, power)
    rated = saved(sampling_rates(rake(cells, shares), keep)).select(*DIMS, "rate")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return rows.join(sized(rated, *DIMS), list(DIMS)).select(
        "doc_id", *DIMS, "n_tokens", "rate", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).alias("uses")
    ).withColumn("selected", F.col("uses") > 0)
