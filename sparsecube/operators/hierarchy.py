"""Hierarchies inside dimensions: depths, kinds of option, listings.

A dimension's options form a tree either through parent ids or, when no
option names a parent, through the indentation of their labels. Depths are
computed for every dimension of the catalogue at once: parent links by pointers
that double their reach, indentation by a dense rank per dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.sinks.storage import checkpoint_root
from sparsecube.sources.metadata import dimension_rows, option_rows
from sparsecube.vocabulary import DEFAULT, Vocabulary


def parent_edges(options: DataFrame) -> DataFrame:
    """Options with ``parent_pos``: the position of their parent in the same
    dimension, or null when they have no valid parent link.

    A link is valid when the parent id is set, is not the option's own id and
    names an option of the same dimension; the first option holding that id
    is the parent.
    """
    firsts = options.groupBy("code", "dim_index", "option_id").agg(F.min("option_pos").alias("parent_pos"))
    firsts = firsts.withColumnRenamed("option_id", "_pid")
    o = options.alias("o")
    joined = o.join(
        firsts.alias("f"),
        (F.col("o.code") == F.col("f.code"))
        & (F.col("o.dim_index") == F.col("f.dim_index"))
        & (F.col("o.parent_id") == F.col("f._pid"))
        & (F.col("o.parent_id") != F.col("o.option_id")),
        "left",
    )
    return joined.select("o.*", F.col("f.parent_pos"))


def edge_dimensions(edges: DataFrame) -> DataFrame:
    """``code, dim_index, has_edges`` for every dimension."""
    return edges.groupBy("code", "dim_index").agg(F.bool_or(F.col("parent_pos").isNotNull()).alias("has_edges"))


def depth_from_parents(edges: DataFrame) -> DataFrame:
    """Depth by parent hops for every option of dimensions with a valid link.

    Every option points at an ancestor and knows how many hops away it is. Each
    pass follows the ancestor's own pointer, so the distance covered doubles and
    a chain of n parents takes log n passes. Every pass brings some options to
    their root as long as any can get there; those left when a pass brings none
    lie on or lead into a cycle and get a null depth with ``in_cycle`` true.
    """
    checkpoint_root(edges.sparkSession)
    dim = ["code", "dim_index"]
    linked = edges.join(edge_dimensions(edges).where("has_edges").select(*dim), dim, "left_semi")
    hops = F.when(F.col("parent_pos").isNull(), 0).otherwise(1)
    walk = linked.select(*dim, "option_pos", F.col("parent_pos").alias("up"), hops.alias("depth")).checkpoint()
    left, before = walk.where("up IS NOT NULL").count(), -1
    while left and left != before:
        ancestors = walk.select(*dim, F.col("option_pos").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        walk = walk.join(ancestors, [*dim, "up"], "left").select(
            *dim, "option_pos", F.col("_up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")
        ).checkpoint()
        left, before = walk.where("up IS NOT NULL").count(), left
    in_cycle = F.col("up").isNotNull()
    return walk.select(*dim, "option_pos", F.when(~in_cycle, F.col("depth")).cast("int").alias("depth"), in_cycle.alias("in_cycle"))


def depth_from_indentation(edges: DataFrame) -> DataFrame:
    """Depth by indentation for every option of dimensions without parent links.

    ``indent`` counts the label's leading white space. Fewer than two distinct
    indents means a flat dimension, depth 0; otherwise depth is the dense rank
    of the indent among the dimension's indents, from 0.
    """
    flat_dims = edge_dimensions(edges).where("NOT has_edges").select("code", "dim_index")
    opts = edges.join(flat_dims, ["code", "dim_index"], "left_semi")
    indent = F.length(F.regexp_extract(F.coalesce(F.col("label"), F.lit("")), r"(?U)^(\s*)", 1)).cast("int")
    with_indent = opts.select("code", "dim_index", "option_pos", indent.alias("indent"))
    dim = Window.partitionBy("code", "dim_index")
    ranked = with_indent.withColumn("_rank", F.dense_rank().over(dim.orderBy("indent")) - 1).withColumn(
        "_widths", F.max("_rank").over(dim) + 1
    )
    depth = F.when(F.col("_widths") < 2, F.lit(0)).otherwise(F.col("_rank")).cast("int")
    return ranked.select("code", "dim_index", "option_pos", "indent", depth.alias("depth"))


def option_depths(docs: DataFrame) -> DataFrame:
    """Every option of the catalogue with ``depth``, ``is_total`` and its
    dimension's deepest depth and number of depths."""
    opts = option_rows(dimension_rows(docs))
    edges = parent_edges(opts)
    by_parent = depth_from_parents(edges).select("code", "dim_index", "option_pos", "depth")
    by_indent = depth_from_indentation(edges).select("code", "dim_index", "option_pos", "depth")
    depths = by_parent.unionByName(by_indent)
    out = opts.join(depths, ["code", "dim_index", "option_pos"], "left")
    dim = Window.partitionBy("code", "dim_index")
    return out.select(
        "*",
        L.is_total(F.col("label")).alias("is_total"),
        F.max("depth").over(dim).alias("max_depth"),
        F.size(F.collect_set("depth").over(dim)).cast("int").alias("n_depths"),
    )


def kind_flags(depths: DataFrame) -> DataFrame:
    """Add ``is_group`` and ``is_leaf``; on flat dimensions both are false.

    A group sits above the deepest depth or is a total; a leaf sits at the
    deepest depth and is not a total. A kind is a level, so a childless
    aggregate is still a group.
    """
    hier = F.col("n_depths") >= 2
    group = hier & (F.coalesce(F.col("depth") < F.col("max_depth"), F.lit(False)) | F.col("is_total"))
    leaf = hier & F.coalesce(F.col("depth") == F.col("max_depth"), F.lit(False)) & ~F.col("is_total")
    return depths.withColumn("is_group", group).withColumn("is_leaf", leaf)


def select_kind(depths: DataFrame, kind: str) -> DataFrame:
    """Options of one kind: ``groups``, ``leaves`` or ``total``."""
    flagged = kind_flags(depths)
    cond = {"groups": F.col("is_group"), "leaves": F.col("is_leaf"), "total": F.col("is_total")}
    if kind not in cond:
        raise ValueError(f"unknown kind {kind!r}; expected groups, leaves or total")
    return flagged.where(cond[kind]).select("code", "dim_index", "option_pos", "label", F.lit(kind).alias("kind"))


def _first_three(flag: str) -> F.Column:
    picked = F.filter(F.col("_ordered"), lambda x: x[flag])
    labels = F.transform(F.slice(picked, 1, 3), lambda x: x["label"])
    return F.array_join(labels, " | ")


def profile_dimensions(depths: DataFrame, classified: DataFrame) -> DataFrame:
    """Per dimension: role, option count, number of depths, and the count and
    first three trimmed labels of its groups, leaves and totals."""
    flagged = kind_flags(depths)
    per_dim = flagged.groupBy("code", "dim_index").agg(
        F.count("*").cast("int").alias("n_options"),
        F.first("n_depths").alias("n_depths"),
        F.count_if("is_group").cast("int").alias("n_groups"),
        F.count_if("is_leaf").cast("int").alias("n_leaves"),
        F.count_if("is_total").cast("int").alias("n_totals"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("option_pos").alias("pos"),
                    L.strip(F.coalesce(F.col("label"), F.lit(""))).alias("label"),
                    F.col("is_group"), F.col("is_leaf"), F.col("is_total"),
                )
            )
        ).alias("_ordered"),
    )
    out = classified.select("code", "dim_index", "role", F.col("n_options").alias("_n")).join(
        per_dim, ["code", "dim_index"], "left"
    )
    return out.select(
        "code", "dim_index", "role",
        F.coalesce(F.col("n_options"), F.col("_n")).cast("int").alias("n_options"),
        F.coalesce(F.col("n_depths"), F.lit(0)).cast("int").alias("n_depths"),
        F.coalesce(F.col("n_groups"), F.lit(0)).alias("n_groups"),
        F.coalesce(F.col("n_leaves"), F.lit(0)).alias("n_leaves"),
        F.coalesce(F.col("n_totals"), F.lit(0)).alias("n_totals"),
        F.coalesce(_first_three("is_group"), F.lit("")).alias("first_groups"),
        F.coalesce(_first_three("is_leaf"), F.lit("")).alias("first_leaves"),
        F.coalesce(_first_three("is_total"), F.lit("")).alias("first_totals"),
    )


def list_options(docs: DataFrame, limit: int = 10, vocab: Vocabulary = DEFAULT, kind: str | None = None) -> DataFrame:
    """Each dimension's first ``limit`` options in published order, labels
    untrimmed, with their total flag; only those of a ``kind`` (``groups``,
    ``leaves`` or ``total``) if given. Without a kind the options array is cut
    before it is exploded, so a huge dimension costs no more than a small one."""
    if kind is not None:
        chosen = select_kind(option_depths(docs), kind)
        order = Window.partitionBy("code", "dim_index").orderBy("option_pos")
        chosen = chosen.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= limit)
        return chosen.select("code", "dim_index", "option_pos", "label", L.is_total(F.col("label"), vocab).alias("is_total"))
    dims = dimension_rows(docs).withColumn("options", F.slice(F.col("options"), 1, limit))
    opts = option_rows(dims)
    return opts.select("code", "dim_index", "option_pos", "label", L.is_total(F.col("label"), vocab).alias("is_total"))
