"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id of its component) for every id in ``links``.

    ``links`` has two columns of long ids. Ids are first put in a random order by a
    hash that maps no two to one value. In every round each hooks onto its first
    neighbour in that order and the links are redrawn between what they hooked onto,
    which leaves a fraction of the ids, in a long chain as in a star.
    """
    a, b = links.columns
    ids = links.select(F.col(a).alias("id")).union(links.select(F.col(b).alias("id"))).distinct()
    ids = saved(ids.select("id", F.xxhash64("id").alias("node")))
    ends = links.select(F.xxhash64(a).alias("a"), F.xxhash64(b).alias("b"))
    pairs = saved(ends.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).where("lo < hi").distinct())
    classes = ids.select("node", F.col("node").alias("root"))
    while not pairs.isEmpty():
        both = pairs.union(pairs.select("hi", "lo"))
        hooks = both.groupBy(F.col("lo").alias("id")).agg(F.min("hi").alias("near"))
        hooks = saved(hooks.select("id", F.least("id", "near").alias("root")))
        pairs = saved(
            pairs.join(hooks.select(F.col("id").alias("lo"), F.col("root").alias("new_lo")), "lo")
            .join(hooks.select(F.col("id").alias("hi"), F.col("root").alias("new_hi")), "hi")
            .select(F.least("new_lo", "new_hi").alias("lo"), F.greatest("new_lo", "new_hi").alias("hi"))
            .where("lo < hi")
            .distinct()
        )
        moved = hooks.select(F.col("id").alias("root"), F.col("root").alias("next"))
        classes = saved(classes.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
    rooted = saved(ids.join(classes, "node").select("id", "root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("id").alias("class_id")), "root").select("id", "class_id")
