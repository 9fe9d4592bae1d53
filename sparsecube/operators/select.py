"""Choosing options: territorial levels, paired county and locality
dimensions, probe slices, option ids, and the sizes of selections.

Everything here works on option tables (metadata scale) for the whole
catalogue at once. Observations are filtered afterwards by joining a kept
option set, broadcast after a size check, on the observed labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.operators.registry import cell_product
from sparsecube.sources.metadata import dimension_rows, option_rows
from sparsecube.sources.tables import bounded_broadcast
from sparsecube.vocabulary import DEFAULT, Vocabulary


def _nomloc(vocab: Vocabulary = DEFAULT):
    return F.coalesce(F.col("dim_code") == F.col(vocab.locality_key), F.lit(False))


def filter_levels(classified: DataFrame, terr_opts: DataFrame, wanted=("judet",)) -> DataFrame:
    """Options of the wanted levels on every territorial dimension that does
    not hold localities; a dimension without any keeps its national options,
    or all when it has none. Indicators lacking every wanted level are
    reported once with ``error`` true and no options."""
    wanted = list(wanted)
    has_wanted = terr_opts.groupBy("code").agg(F.bool_or(F.col("level").isin(*wanted)).alias("_any"))
    opts = terr_opts.where(~F.col("is_locality"))
    dim = Window.partitionBy("code", "dim_index")
    flagged = opts.select(
        "code", "dim_index", "option_pos", "label", "level",
        F.max(F.col("level").isin(*wanted).cast("int")).over(dim).alias("_dw"),
        F.max((F.col("level") == "national").cast("int")).over(dim).alias("_dn"),
    )
    keep = (
        F.when(F.col("_dw") == 1, F.col("level").isin(*wanted))
        .when(F.col("_dn") == 1, F.col("level") == "national")
        .otherwise(F.lit(True))
    )
    kept = flagged.where(keep).join(has_wanted.where("_any"), "code", "left_semi").select(
        "code", "dim_index", "option_pos", "label", "level", F.lit(False).alias("error")
    )
    errors = has_wanted.where(~F.col("_any")).select(
        "code", F.lit(None).cast("int").alias("dim_index"), F.lit(None).cast("int").alias("option_pos"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("level"),
        F.lit(True).alias("error"),
    )
    return kept.unionByName(errors)


def filter_paired_levels(classified: DataFrame, terr_opts: DataFrame, want_localities: bool = True,
                         vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Options of paired county and locality dimensions.

    With localities wanted: every locality but the ``TOTAL`` and every county
    option. Otherwise: the locality ``TOTAL`` only, and county options at
    ``judet`` (falling back to national options, then to all).
    """
    loc_dims = classified.where(_nomloc(vocab)).select("code", "dim_index").withColumn("_loc", F.lit(True))
    paired = classified.where(F.col("is_territorial")).groupBy("code").agg(
        F.bool_or(_nomloc(vocab)).alias("_has_loc"), F.count("*").alias("_n_terr")
    ).where(F.col("_has_loc") & (F.col("_n_terr") >= 2)).select("code")
    opts = terr_opts.join(paired, "code", "left_semi").join(loc_dims, ["code", "dim_index"], "left")
    is_loc = F.col("_loc").isNotNull()
    total = L.is_exact_total(F.col("label"), vocab)
    if want_localities:
        kept = opts.where(~is_loc | ~total)
    else:
        dim = Window.partitionBy("code", "dim_index")
        county_level = F.col("place.level")
        marked = opts.select(
            "*",
            F.max((county_level == "judet").cast("int")).over(dim).alias("_dj"),
            F.max((county_level == "national").cast("int")).over(dim).alias("_dn"),
        )
        county_keep = (
            F.when(F.col("_dj") == 1, county_level == "judet")
            .when(F.col("_dn") == 1, county_level == "national")
            .otherwise(F.lit(True))
        )
        kept = marked.where(F.when(is_loc, total).otherwise(county_keep))
    return kept.select("code", "dim_index", "option_pos", "label")


def probe_slice(classified: DataFrame, vocab: Vocabulary = DEFAULT, locality_sample: int = 20) -> DataFrame:
    """A small slice of every indicator: the latest year, the first real county
    and its localities (or the first localities), other territories whole,
    and the first option of every other dimension."""
    dims = classified.select(
        "code", "dim_index", "dim_code", "options", "is_territorial", "is_locality",
        _nomloc(vocab).alias("_is_nomloc"),
        F.coalesce(F.col("dim_code") == F.col(vocab.time_key), F.lit(False)).alias("_is_time"),
    )
    has_nomloc = dims.groupBy("code").agg(F.bool_or("_is_nomloc").alias("_paired"))
    county_dim = dims.where(F.col("is_territorial") & ~F.col("_is_nomloc")).groupBy("code").agg(
        F.min("dim_index").alias("_county_dim")
    )
    d = dims.join(has_nomloc, "code").join(county_dim, "code", "left")
    opts = option_rows(d, "_is_nomloc", "_is_time", "is_territorial", "_paired", "_county_dim")
    is_county = F.col("_paired") & (F.col("dim_index") == F.col("_county_dim"))
    is_loc = F.col("_paired") & F.col("_is_nomloc")
    # the chosen county per code: first non-TOTAL option of the county dimension
    counties = opts.where(is_county & ~L.is_exact_total(F.col("label"), vocab)).groupBy("code").agg(
        F.min_by("option_pos", "option_pos").alias("_cpos"), F.min_by("option_id", "option_pos").alias("_cid")
    )
    o = opts.join(counties, "code", "left")
    year = L.year_of(F.col("label"))
    dim = Window.partitionBy("code", "dim_index")
    o = o.select(
        "*",
        year.alias("_year"),
        F.max(year).over(dim).alias("_max_year"),
        F.max("option_pos").over(dim).alias("_last_pos"),
    )
    time_pick = F.min(F.when(F.col("_year") == F.col("_max_year"), F.col("option_pos"))).over(dim)
    o = o.withColumn("_time_pos", time_pick)
    keep = (
        F.when(is_loc, F.when(F.col("_cid").isNotNull(), F.col("parent_id") == F.col("_cid"))
               .otherwise(F.col("option_pos") < locality_sample))
        .when(is_county, F.coalesce(F.col("option_pos") == F.col("_cpos"), F.col("option_pos") == 0))
        .when(F.col("is_territorial"), F.lit(True))
        .when(F.col("_is_time"), F.when(F.col("_max_year").isNotNull(), F.col("option_pos") == F.col("_time_pos"))
              .otherwise(F.col("option_pos") == F.col("_last_pos")))
        .otherwise(F.col("option_pos") == 0)
    )
    return o.where(F.coalesce(keep, F.lit(False))).select("code", "dim_index", "option_pos", "label")


def selection_size(classified: DataFrame, terr_opts: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """For each level an indicator's territory reaches: options kept out of
    all, the exact cell count of that selection, and the levels left out."""
    total = L.is_exact_total(F.col("label"), vocab)
    per_dim_level = terr_opts.groupBy("code", "dim_index", "level").agg(F.count("*").alias("_n"))
    loc_counts = terr_opts.where("is_locality").groupBy("code", "dim_index").agg(
        F.count_if(~total).alias("_non_total"), F.count_if(total).alias("_total")
    )
    levels = terr_opts.groupBy("code").agg(L.order_levels(F.collect_set("level"), vocab).alias("_levels"))
    code_levels = levels.select("code", "_levels", F.explode("_levels").alias("level"))
    dims = classified.select("code", "dim_index", "n_options", "is_territorial", "is_locality")
    grid = code_levels.join(dims, "code")
    grid = grid.join(per_dim_level, ["code", "dim_index", "level"], "left").join(
        loc_counts, ["code", "dim_index"], "left"
    )
    kept = (
        F.when(~F.col("is_territorial"), F.col("n_options"))
        .when(F.col("is_locality"), F.when(F.col("level") == "localitate", F.col("_non_total")).otherwise(F.col("_total")))
        .otherwise(F.coalesce(F.col("_n"), F.lit(0)))
    ).cast("long")
    per = grid.groupBy("code", "level", "_levels").agg(
        F.sum(kept).alias("kept"),
        F.sum(F.col("n_options").cast("long")).alias("total"),
        F.array_sort(F.collect_list(F.struct("dim_index", kept.alias("k")))).alias("_k"),
    )
    return per.select(
        "code", "level", "kept", "total",
        cell_product(F.transform("_k", lambda x: x["k"])).alias("cells"),
        F.array_join(F.filter("_levels", lambda x: x != F.col("level")), ",").alias("left_out"),
    )


def indicator_extent(classified: DataFrame, terr_opts: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Territorial units per level (summed over territorial dimensions; a
    locality dimension counts its non-total options) and, per indicator with
    a time dimension, its period count and first and last year."""
    units_src = terr_opts.where(~(F.col("is_locality") & L.is_exact_total(F.col("label"), vocab)))
    units = units_src.groupBy("code", "level").agg(F.count("*").alias("units"))
    time_dims = classified.where(F.coalesce(F.col("dim_code") == F.col(vocab.time_key), F.lit(False)))
    periods = option_rows(time_dims).groupBy("code").agg(
        F.count("*").cast("int").alias("n_periods"),
        F.min(L.year_of(F.col("label"))).alias("first_year"),
        F.max(L.year_of(F.col("label"))).alias("last_year"),
    )
    with_units = units.join(periods, "code", "left")
    no_terr = periods.join(units.select("code").distinct(), "code", "left_anti").select(
        "code", F.lit(None).cast("string").alias("level"), F.lit(None).cast("long").alias("units"),
        "n_periods", "first_year", "last_year",
    )
    return with_units.select("code", "level", "units", "n_periods", "first_year", "last_year").unionByName(no_terr)


def option_keys(docs: DataFrame) -> DataFrame:
    """``code, dim_index, match_key, option_id, option_pos`` of the first
    option holding each match key in each dimension."""
    opts = option_rows(dimension_rows(docs))
    return opts.groupBy("code", "dim_index", L.match_key(F.col("label")).alias("match_key")).agg(
        F.min_by("option_id", "option_pos").alias("option_id"), F.min("option_pos").alias("option_pos")
    )


def observed_labels(obs_cells: DataFrame) -> DataFrame:
    """Distinct ``(code, dim_index, label)`` over all landed lines."""
    return obs_cells.select("code", F.posexplode("labels").alias("dim_index", "label")).distinct().withColumn(
        "dim_index", F.col("dim_index").cast("int")
    )


def attach_option_ids(obs_cells: DataFrame, docs: DataFrame) -> DataFrame:
    """Every observed label mapped back to the id of the first option with the
    same match key in its dimension; unmapped labels are flagged."""
    seen = observed_labels(obs_cells).withColumn("match_key", L.match_key(F.col("label")))
    keys = bounded_broadcast(option_keys(docs).select("code", "dim_index", "match_key", "option_id"))
    out = seen.join(keys, ["code", "dim_index", "match_key"], "left")
    return out.select("code", "dim_index", "label", "option_id", F.col("option_id").isNotNull().alias("mapped"))


def localities_by_county(classified: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Each locality option with the county option its parent id points to, in
    the first other territorial dimension that holds such an id."""
    loc = option_rows(classified.where(_nomloc(vocab))).select(
        "code", F.col("option_pos").alias("locality_pos"), F.col("label").alias("locality_label"), "parent_id"
    ).where(F.col("parent_id").isNotNull())
    others = classified.where(F.col("is_territorial") & ~_nomloc(vocab))
    firsts = option_rows(others).groupBy("code", "dim_index", "option_id").agg(
        F.min_by("label", "option_pos").alias("county_label")
    )
    parent_ids = loc.select("code", F.col("parent_id").alias("option_id")).distinct()
    county_dim = firsts.join(parent_ids, ["code", "option_id"], "left_semi").groupBy("code").agg(
        F.min("dim_index").alias("dim_index")
    )
    county = firsts.join(county_dim, ["code", "dim_index"], "left_semi").select(
        "code", F.col("option_id").alias("parent_id"), "county_label"
    )
    return loc.join(county, ["code", "parent_id"], "inner").select(
        "code", "locality_pos", "locality_label", "county_label"
    )


def territory_lookup(classified: DataFrame, gazetteer: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """One row per locality code across the catalogue: its name, settlement
    type and county from the smallest variant seen, and how many variants."""
    from sparsecube.operators.dimensions import gazetteer_keys, with_places

    loc = option_rows(classified.where(_nomloc(vocab))).where(L.strip(F.col("label")).rlike(r"(?U)^[0-9]+\s"))
    pairs = localities_by_county(classified, vocab).select(
        "code", F.col("locality_pos").alias("option_pos"), "county_label"
    )
    j = loc.join(pairs, ["code", "option_pos"], "left")
    parsed = with_places(j, "label", gazetteer_keys(gazetteer, vocab), vocab=vocab)
    triple = F.struct(
        F.col("place.name").alias("name"), F.col("place.type").alias("type"), F.col("county_label").alias("county")
    )
    per = parsed.groupBy(F.col("place.siruta").alias("siruta")).agg(
        F.min(triple).alias("_t"), F.count_distinct(triple).alias("n_variants")
    )
    return per.select("siruta", "_t.name", "_t.type", "_t.county", "n_variants")


def dimension_aliases(classified: DataFrame) -> DataFrame:
    """A short alias per dimension: the first label word of four or more
    characters (after stripping ``,.:()``) that names only this dimension, in
    lower case; else the full label."""
    labels = classified.groupBy("code").agg(
        F.collect_list(F.struct("dim_index", F.lower(L.strip(F.coalesce(F.col("label"), F.lit("")))).alias("l")))
        .alias("_all")
    )
    d = classified.select("code", "dim_index", "label").join(labels, "code")
    words = d.select(
        "code", "dim_index", "label", "_all",
        F.posexplode(F.split(L.strip(F.coalesce(F.col("label"), F.lit(""))), r"\s+")).alias("_wpos", "_w"),
    ).withColumn("_w", F.regexp_replace("_w", r"[,.:()]", "")).where(F.length("_w") >= 4)
    w = F.lower(F.col("_w"))
    own = F.lower(L.strip(F.coalesce(F.col("label"), F.lit(""))))
    others = F.filter("_all", lambda x: x["dim_index"] != F.col("dim_index"))
    resolves = ~F.exists(others, lambda x: x["l"] == w) & (
        (own == w) | (own.contains(w) & ~F.exists(others, lambda x: x["l"].contains(w)))
    )
    first = words.where(resolves).groupBy("code", "dim_index").agg(F.min_by(w, F.col("_wpos")).alias("_alias"))
    out = classified.select("code", "dim_index", "label").join(first, ["code", "dim_index"], "left")
    return out.select("code", "dim_index", F.coalesce(F.col("_alias"), F.col("label")).alias("alias"))


def _with_levels(classified: DataFrame, gazetteer: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``classified`` with ``levels``, the territorial levels that the options of each dimension cover."""
    from sparsecube.operators.dimensions import dimension_levels, territorial_options

    levels = dimension_levels(territorial_options(classified, gazetteer, vocab), vocab).select("code", "dim_index", "levels")
    return classified.join(levels, ["code", "dim_index"], "left")


def _meaning_rank(word: Column) -> Column:
    """How well a dimension of ``_with_levels`` fits ``word``: 1 is best, null not at all."""
    label = F.lower(L.strip(F.coalesce(F.col("label"), F.lit(""))))
    return (
        F.when((word == "teritoriu") & F.col("is_locality"), 1)
        .when((word == "teritoriu") & F.col("is_territorial"), 2)
        .when(F.col("is_territorial") & F.coalesce(F.array_contains("levels", word), F.lit(False)), 3)
        .when(F.col("role") == word, 4)
        .when(label == F.lower(word), 5)
        .when(F.contains(label, F.lower(word)), 6)
    )


def resolve_dimensions(classified: DataFrame, gazetteer: DataFrame, keys: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Match caller keys ``(code, key)`` to dimensions, both ways.

    Strict (for filters): the label equal to the key ignoring case and outer
    space, else the only label containing it; none or several is an error,
    reported in ``strict_error``. Lenient (for listings): the dimension with that
    index, else the one that ``locate_dimensions`` gives for the word.
    """
    lab = F.lower(L.strip(F.coalesce(F.col("label"), F.lit(""))))
    k = F.lower(L.strip(F.col("key")))
    dims = _with_levels(classified, gazetteer, vocab).select("code", "dim_index", "label", "role", "is_territorial", "is_locality", "levels")
    j = keys.join(dims, "code")
    exact = lab == k
    sub = lab.contains(k)
    strict = j.groupBy("code", "key").agg(
        F.count_if(exact).alias("_ne"), F.min(F.when(exact, F.col("dim_index"))).alias("_e"),
        F.count_if(sub).alias("_ns"), F.min(F.when(sub, F.col("dim_index"))).alias("_s"),
    )
    strict_dim = F.when(F.col("_ne") >= 1, F.col("_e")).when(F.col("_ns") == 1, F.col("_s"))
    strict_err = (
        F.when(F.col("_ne") > 1, F.lit("ambiguous"))
        .when(F.col("_ne") == 1, F.lit(None).cast("string"))
        .when(F.col("_ns") == 0, F.lit("unknown"))
        .when(F.col("_ns") > 1, F.lit("ambiguous"))
    )
    tier = F.when(F.col("key").try_cast("int").eqNullSafe(F.col("dim_index")), 0).otherwise(_meaning_rank(k))
    lenient = j.where(tier.isNotNull()).groupBy("code", "key").agg(
        F.min_by("dim_index", F.struct(tier, F.col("dim_index"))).alias("lenient_dim")
    )
    out = strict.join(lenient, ["code", "key"], "left")
    return out.select("code", "key", strict_dim.alias("strict_dim"), strict_err.alias("strict_error"), "lenient_dim")


# ---------------------------------------------------------------- dimensions by meaning

LOOKUP_WORDS = ("teritoriu", "national", "macroregiune", "regiune", "judet", "localitate", "timp", "caen", "um")


def locate_dimensions(classified: DataFrame, gazetteer: DataFrame, words: tuple[str, ...] = LOOKUP_WORDS, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The dimension of each indicator that each of ``words`` stands for.

    First match: the territory, with a locality dimension before others; a territorial dimension
    with options of that level; a dimension of that role; one whose label is the word, in any
    case; one whose label holds it. The lowest position wins. Words without a match give no row.
    """
    dims = _with_levels(classified, gazetteer, vocab).select("*", F.explode(F.array(*map(F.lit, words))).alias("word"))
    label = L.strip(F.coalesce(F.col("label"), F.lit("")))
    best = dims.withColumn("rank", _meaning_rank(F.col("word"))).where("rank is not null").groupBy("code", "word").agg(
        F.min(F.struct("rank", "dim_index", label.alias("label"))).alias("found")
    )
    return best.select("code", "word", "found.dim_index", "found.label")


def selection_preview(depths: DataFrame, classified: DataFrame) -> DataFrame:
    """What a selection by keywords keeps of every dimension, and how many cells it asks for.

    Of an indicator's classifications (neither territory, time nor unit), the longest with more
    than one depth takes ``parents``: the options above its deepest, and totals. The others take
    their ``total`` if they have one. All other dimensions stay whole. ``depths`` comes from
    ``hierarchy.option_depths``.
    """
    from sparsecube.operators.hierarchy import kind_flags

    counts = kind_flags(depths).groupBy("code", "dim_index").agg(
        F.max("n_depths").alias("n_depths"), F.count_if("is_group").alias("n_groups"), F.count_if("is_total").alias("n_totals")
    )
    dims = classified.select("code", "dim_index", "role", F.col("n_options").cast("long").alias("n_options")).join(counts, ["code", "dim_index"], "left")
    chosen = F.col("role").isin("alt", "caen")
    deep = F.when(chosen & (F.col("n_depths") > 1), F.struct("n_options", -F.col("dim_index")))
    longest = dims.groupBy("code").agg((-F.max(deep)["col2"]).alias("parents_dim"))
    keyword = F.when(F.col("dim_index") == F.col("parents_dim"), "parents").when(chosen & (F.col("n_totals") > 0), "total")
    kept = F.when(F.col("keyword") == "parents", F.col("n_groups")).when(F.col("keyword") == "total", F.col("n_totals")).otherwise(F.col("n_options"))
    out = dims.join(longest, "code").withColumn("keyword", keyword).withColumn("kept", kept)

    def product(column: str):
        return F.aggregate(F.collect_list(column), F.lit(1).cast("long"), lambda a, n: a * n)

    cells = out.groupBy("code").agg(product("kept").alias("cells"), product("n_options").alias("cells_whole"))
    return out.join(cells, "code").select("code", "dim_index", "keyword", "kept", "n_options", "cells", "cells_whole")
