"""What each dimension means, inferred for a whole catalogue in one job.

A dimension's role (territory, time, activity classification, unit, other)
comes from the service's flags, from words in its label, or from a vote among
its first options. Whether a territorial dimension holds localities, and which
territorial levels an indicator reaches, follow from the same evidence. All of
it is computed per ``(code, dim_index)`` with grouped and array expressions;
nothing loops over indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.sources.metadata import dimension_rows, option_rows
from sparsecube.sources.tables import bounded_broadcast
from sparsecube.vocabulary import DEFAULT, Vocabulary

SETTLEMENT_TYPES = ("municipiu", "oras", "sector")
ADMIN_LEVELS = ("judet", "macroregiune", "regiune")


def gazetteer_keys(gazetteer: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The distinct folded county names, marked for broadcast after a size check."""
    keys = gazetteer.select(L.gazetteer_key("county_name", vocab).alias("_gkey")).distinct()
    return bounded_broadcast(keys)


def with_places(df: DataFrame, label_col: str, gaz_keys: DataFrame, out: str = "place",
                vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Add ``out`` = struct(siruta, level, type, name) parsed from ``label_col``.

    County names are recognised through a left join with the (broadcast)
    gazetteer keys; the key set is distinct, so no row is repeated.
    """
    keyed = df.withColumn("_lkey", L.gazetteer_key(F.col(label_col), vocab))
    joined = keyed.join(gaz_keys, keyed["_lkey"] == gaz_keys["_gkey"], "left")
    return joined.withColumn(out, L.place_parts(F.col(label_col), F.col("_gkey").isNotNull(), vocab)).drop(
        "_lkey", "_gkey"
    )


def _sample_array(options, vocab: Vocabulary):
    """The first options whose trimmed label is not exactly TOTAL."""
    kept = F.filter(options, lambda o: ~L.is_exact_total(F.coalesce(o["label"], F.lit("")), vocab))
    return F.slice(kept, 1, vocab.sample_size)


def sample_votes(dims: DataFrame, gaz_keys: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Per dimension, how its sampled options vote.

    ``n_sample``: options sampled; ``n_places``: settlements with a type prefix
    or administrative units; ``n_settlements``: any locality label;
    ``n_typed``: settlements with a type prefix; ``n_numeric``: labels whose
    first word is a number.
    """
    sample = dims.select(
        "code", "dim_index", F.explode(_sample_array(F.col("options"), vocab)).alias("opt")
    ).select("code", "dim_index", F.col("opt.label").alias("label"))
    parsed = with_places(sample, "label", gaz_keys, vocab=vocab)
    typed = F.col("place.type").isin(*SETTLEMENT_TYPES)
    admin = F.col("place.level").isin(*ADMIN_LEVELS)
    return parsed.groupBy("code", "dim_index").agg(
        F.count("*").alias("n_sample"),
        F.count_if(F.coalesce(typed | admin, F.lit(False))).alias("n_places"),
        F.count_if(F.col("place.type").isNotNull()).alias("n_settlements"),
        F.count_if(F.coalesce(typed, F.lit(False))).alias("n_typed"),
        F.count_if(L.leading_code(F.col("label")).isNotNull()).alias("n_numeric"),
    )


def _most(n, total):
    return F.coalesce((F.col(n) * 2) > F.col(total), F.lit(False)) & (F.coalesce(F.col(total), F.lit(0)) > 0)


def classify_dimensions(docs: DataFrame, gazetteer: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Every dimension of every current document with its role and flags.

    Columns: the dimension rows of the metadata plus ``folded_label``,
    ``is_territorial``, ``role``, ``is_locality``, ``is_caen`` and the vote
    counts. Roles are tested in order: territory, time, activity
    classification, unit, other.
    """
    gaz = gazetteer_keys(gazetteer, vocab)
    dims = dimension_rows(docs)
    votes = sample_votes(dims, gaz, vocab)
    d = dims.join(votes, ["code", "dim_index"], "left")
    folded = L.fold(F.col("label"), vocab)
    by_flag = F.col("dim_code").isNotNull() & F.coalesce(
        F.col("dim_code").isin(*[F.col(k) for k in vocab.territory_keys]), F.lit(False)
    )
    by_label = F.lit(False)
    for hint in vocab.territory_hints:
        by_label = by_label | folded.contains(hint)
    is_terr = by_flag | by_label | _most("n_places", "n_sample")
    is_time = F.coalesce(F.col("dim_code") == F.col(vocab.time_key), F.lit(False))
    is_caen = F.coalesce(F.col("dim_code").isin(*[F.col(k) for k in vocab.caen_keys]), F.lit(False)) | folded.contains(
        vocab.caen_hint
    )
    is_unit = F.lower(L.strip(F.coalesce(F.col("label"), F.lit("")))).startswith(vocab.unit_prefix)
    role = (
        F.when(is_terr, "teritoriu").when(is_time, "timp").when(is_caen, "caen").when(is_unit, "um").otherwise("alt")
    )
    numeric = _most("n_numeric", "n_sample")
    is_loc = (
        F.when(F.coalesce(F.col("dim_code") == F.col(vocab.locality_key), F.lit(False)), True)
        .when(~is_terr, False)
        .when(folded.contains("localit"), F.col("matSiruta").isNotNull() | numeric)
        .otherwise(numeric & _most("n_settlements", "n_sample"))
    )
    return d.select(
        "*",
        folded.alias("folded_label"),
        is_terr.alias("is_territorial"),
        role.alias("role"),
        is_loc.alias("is_locality"),
        is_caen.alias("is_caen"),
        is_time.alias("is_time"),
    )


def territorial_options(classified: DataFrame, gazetteer: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Every option of every territorial dimension with its parsed place.

    Columns: ``code, dim_index, is_locality, dim_code, option_pos, option_id,
    label, parent_id, place`` and ``level``, where a locality dimension's
    options are all ``localitate``.
    """
    terr = classified.where("is_territorial")
    opts = option_rows(terr, "is_locality", "dim_code")
    parsed = with_places(opts, "label", gazetteer_keys(gazetteer, vocab), vocab=vocab)
    return parsed.withColumn(
        "level", F.when(F.col("is_locality"), F.lit("localitate")).otherwise(F.col("place.level"))
    )


def dimension_levels(terr_options: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Per territorial dimension: its levels, coarse to fine."""
    return terr_options.groupBy("code", "dim_index", "is_locality").agg(
        L.order_levels(F.collect_set("level"), vocab).alias("levels")
    )


def indicator_levels(terr_options: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Per indicator with territory: ``levels`` (array, coarse to fine),
    ``finest_level`` (null when no real level) and ``n_territorial``."""
    agg = terr_options.groupBy("code").agg(
        L.order_levels(F.collect_set("level"), vocab).alias("levels"),
        F.count_distinct("dim_index").cast("int").alias("n_territorial"),
    )
    return agg.withColumn("finest_level", L.finest_real_level(F.col("levels")))


def roles(classified: DataFrame) -> DataFrame:
    """``code, dim_index, label, role``: one row per dimension."""
    return classified.select("code", "dim_index", "label", "role")


def localities(classified: DataFrame) -> DataFrame:
    """``code, dim_index, is_locality`` for every territorial dimension."""
    return classified.where("is_territorial").select("code", "dim_index", "is_locality")


def territorial_levels(classified: DataFrame, gazetteer: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Per indicator with territory: levels joined by comma, the finest real
    level (``necunoscut`` when only that exists) and the number of territorial
    dimensions."""
    n_terr = classified.where("is_territorial").groupBy("code").agg(
        F.count("*").cast("int").alias("n_territorial")
    )
    levels = indicator_levels(territorial_options(classified, gazetteer, vocab), vocab).drop("n_territorial")
    out = n_terr.join(levels, "code", "left")
    return out.select(
        "code",
        F.coalesce(F.array_join("levels", ","), F.lit("")).alias("levels"),
        F.coalesce(F.col("finest_level"), F.lit("necunoscut")).alias("finest_level"),
        "n_territorial",
    )


def territory_columns(classified: DataFrame, gazetteer: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Per indicator with territory: the finest territorial dimension (first
    locality dimension, else first territorial one) and the derived columns its
    options justify, as a comma list of ``siruta, nivel, tip, nume``."""
    terr = classified.where("is_territorial")
    pick = Window.partitionBy("code").orderBy(F.col("is_locality").desc(), F.col("dim_index"))
    chosen = terr.withColumn("_rn", F.row_number().over(pick)).where("_rn = 1").drop("_rn")
    opts = option_rows(chosen)
    parsed = with_places(opts, "label", gazetteer_keys(gazetteer, vocab), vocab=vocab)
    trimmed = F.coalesce(L.strip(F.col("label")), F.lit(""))
    flags = parsed.groupBy("code", "dim_index").agg(
        F.bool_or(F.col("place.siruta").isNotNull()).alias("has_siruta"),
        F.bool_or(F.col("place.type").isNotNull()).alias("has_type"),
        F.bool_or(F.col("place.name") != trimmed).alias("has_name"),
    )
    out = chosen.select("code", "dim_index").join(flags, ["code", "dim_index"], "left")
    derived = F.concat_ws(
        ",",
        F.when(F.col("has_siruta"), F.lit("siruta")),
        F.lit("nivel"),
        F.when(F.col("has_type"), F.lit("tip")),
        F.when(F.col("has_name"), F.lit("nume")),
    )
    return out.select("code", "dim_index", derived.alias("derived"))
